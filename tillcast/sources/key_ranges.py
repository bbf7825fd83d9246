"""A table range-partitioned by key, so that small lookups avoid a full table scan."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillcast.sources.workspace import materialize, new_scratch_path

MAX_RANGES = 10_000


class KeyRanges:
    """A table split into roughly equal-sized range partitions on a non-null numeric key.

    The partition count is capped at ``MAX_RANGES``; beyond that, partitions exceed ``rows_per_range``.
    """

    def __init__(self, rows: DataFrame, key: str, rows_per_range: int) -> None:
        rows = materialize(rows, "unranged")
        count = min(math.ceil(rows.count() / rows_per_range), MAX_RANGES)
        bounds = (
            rows.approxQuantile(key, [i / count for i in range(count)], 0.1 / count)
            if count
            else [0.0]
        )
        self._ranger = Bucketizer(
            splits=[-math.inf, *sorted(set(bounds)), math.inf],
            inputCol=key,
            outputCol="_range",
        )
        bucketed_df = self._ranged(rows)
        path = new_scratch_path(rows.sparkSession, "key_ranges")
        bucketed_df.hint("rebalance", "key_range").write.parquet(
            path, partitionBy="key_range"
        )
        self._rows = rows.sparkSession.read.schema(bucketed_df.schema).parquet(path)

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows of the range partitions that cover the keys in ``keys_df``, pruning the rest."""
        range_ids = [
            row.key_range
            for row in self._ranged(keys_df).select("key_range").distinct().collect()
        ]
        return self._rows.filter(col("key_range").isin(range_ids)).drop("key_range")

    def _ranged(self, rows: DataFrame) -> DataFrame:
        return (
            self._ranger.transform(rows)
            .withColumn("key_range", col("_range").cast("int"))
            .drop("_range")
        )
