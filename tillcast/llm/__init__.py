"""Text corpus preparation for language model training: filtering, deduplication, packing and web archives.

The operators read ``doc_id`` and ``text``. Other columns are ignored or passed through, regardless of their names.
"""

from pyspark import cloudpickle

import tillcast

# Pickle task functions by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(tillcast)
