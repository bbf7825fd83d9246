"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

# 2**14 registers give a standard error of about 0.8%, so an estimate that is 5% off is a six-sigma event.
REGISTER_BITS = 14


def distinct_sketch(*columns: str) -> Column:
    """Build a HyperLogLog sketch of the value combinations in ``columns``, skipping rows where any is null."""
    all_not_null = reduce(and_, (col(column).isNotNull() for column in columns))
    return hll_sketch_agg(when(all_not_null, xxhash64(*columns)), REGISTER_BITS)


def estimate_union_size(sketch_column: str) -> Column:
    """Merge a column of sketches and estimate the cardinality of their union."""
    return hll_sketch_estimate(hll_union_agg(sketch_column))
