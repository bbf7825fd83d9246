"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillcast.plans import (
    baselines,
    boosted,
    context,
    distributions,
    features,
    learned,
    loading,
    net_sales,
    orders,
    profiling,
    quality,
    series,
    training,
)
from tillcast.streaming import replays

Job = Callable[..., DataFrame | None]

JOB_MODULES = (
    loading,
    quality,
    orders,
    net_sales,
    series,
    features,
    training,
    baselines,
    boosted,
    learned,
    profiling,
    distributions,
    context,
    replays,
)

# Every public function in these modules is a job that takes a SparkSession, a data directory and keyword options.
JOBS: dict[str, Job] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
