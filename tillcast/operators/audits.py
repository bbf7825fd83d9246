"""Data quality reports on rows that the jobs would otherwise silently drop or double-count."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that evaluates to false or null, or null if all pass."""
    return coalesce(
        *[when(condition, None).otherwise(name) for name, condition in checks.items()]
    )


def build_check_report(
    counts_df: DataFrame, checks: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    """Return one row per check with ``checked_rows`` and ``failed_rows``, even if the input is empty.

    Each check is a pair: the ``counts_df`` column with the checked row count, and an expression for the failed count.
    """
    check_structs = [
        struct(
            lit(name).alias("check_name"),
            coalesce(F.sum(checked), lit(0)).alias("checked_rows"),
            coalesce(F.sum(failed), lit(0)).alias("failed_rows"),
        )
        for name, (checked, failed) in checks.items()
    ]
    return counts_df.agg(array(*check_structs).alias("checks")).select(inline("checks"))


def flag_known_keys(df: DataFrame, key: str, flag_column: str) -> DataFrame:
    """Select a table's unique key with a true flag, so that a null flag marks an unmatched key after a left join."""
    return df.select(key, lit(True).alias(flag_column))


def count_if_null(column: str, count_column: str) -> Column:
    """Return the row count in ``count_column`` if ``column`` is null, and null otherwise."""
    return when(col(column).isNull(), col(count_column))
