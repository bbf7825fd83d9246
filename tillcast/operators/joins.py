"""Joins that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, xxhash64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, in a form that adaptive query execution (AQE) can optimise.

    AQE broadcasts ``lookup_df`` if it is small at runtime, and otherwise splits skewed partitions across tasks. It can
    only split when both sides come directly from a shuffle and no downstream step relies on their partitioning, which
    is not the case when ``lookup_df`` was aggregated by ``keys`` or the result will be. Adding the keys' hash as an
    extra join key does not change which rows match, but gives the join its own partitioning.
    """
    key_hash = xxhash64(*keys)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup_df.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str, salts: int
) -> DataFrame:
    """Inner join, salting each key in ``df`` across ``salts`` partitions and replicating ``lookup_df`` once per salt.

    Intended for stream-stream joins, where AQE is disabled and a key's state cannot move between partitions.
    """
    return (
        df.withColumn("_salt", pmod(F.hash(salt_by), lit(salts)))
        .join(
            lookup_df.withColumn("_salt", explode(lit(list(range(salts))))),
            [*keys, "_salt"],
        )
        .drop("_salt")
    )
