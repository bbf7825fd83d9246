"""Parsing for the nightly sales feed: raw CSV lines with inserts and corrections for the sales table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, size, split, struct, trunc, when

SALE_COLUMNS = (
    "row_id",
    "sale_date",
    "store_nbr",
    "item_nbr",
    "unit_sales",
    "onpromotion",
)

# The regex and data type of each field, in order. Fields are not trimmed or unquoted, and empty fields become null.
_ID_PATTERN = "[0-9]{1,18}"
FIELDS = {
    "row_id": (_ID_PATTERN, "bigint"),
    "sale_date": ("(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date"),
    "store_nbr": (_ID_PATTERN, "bigint"),
    "item_nbr": (_ID_PATTERN, "bigint"),
    "unit_sales": (rf"(?:-?{_ID_PATTERN}(?:\.[0-9]+)?)?", "double"),
    "onpromotion": ("(?:True|False)?", "boolean"),
}
HEADER_PREFIX = "row_id,"

VALID_STATUS = "valid"
IGNORABLE_STATUSES = ("empty", "header")
MALFORMED_STATUSES = ("field_count", "bad_value")


def parse_feed(feed_df: DataFrame) -> DataFrame:
    """Add a ``status`` to each line and parse valid lines into typed columns. Malformed lines never raise an error."""
    line = col("raw_line")
    typed = {
        name: get("_fields", index).try_cast(dtype)
        for index, (name, (_, dtype)) in enumerate(FIELDS.items())
    }
    is_well_formed = line.rlike(
        r"\A" + ",".join(pattern for pattern, _ in FIELDS.values()) + r"\z"
    )
    status = (
        when(line.isNull() | (line == ""), "empty")
        .when(line.startswith(HEADER_PREFIX), "header")
        .when(size("_fields") != len(FIELDS), "field_count")
        .when(~is_well_formed | typed["sale_date"].isNull(), "bad_value")
        .otherwise(VALID_STATUS)
    )
    return (
        feed_df.withColumn("_fields", split(line, ",", len(FIELDS) + 1))
        .withColumn("status", status)
        .withColumns(
            {
                name: when(col("status") == VALID_STATUS, value)
                for name, value in typed.items()
            }
        )
        .drop("_fields")
    )


def get_valid_sales(parsed_df: DataFrame) -> DataFrame:
    """Return the valid sales records, with ``line_id`` and ``received_at`` for version ordering."""
    return parsed_df.filter(col("status") == VALID_STATUS).select(
        *SALE_COLUMNS, "line_id", "received_at"
    )


def get_rejected_lines(
    parsed_df: DataFrame, statuses: Sequence[str] = MALFORMED_STATUSES
) -> DataFrame:
    """Return rejected lines with their source, arrival time, raw text and ``reason``, so that they can be fixed."""
    return parsed_df.filter(col("status").isin(*statuses)).select(
        "line_id",
        "file_name",
        "received_at",
        "raw_line",
        col("status").alias("reason"),
        trunc("received_at", "month").alias("received_month"),
    )


def get_latest_versions(versions_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest record per date, store and item, by ``received_at`` then ``line_id``; nulls rank lowest."""
    keys = ("sale_date", "store_nbr", "item_nbr")
    latest = F.max(
        struct("received_at", "line_id", "row_id", "unit_sales", "onpromotion")
    ).alias("_newest")
    return (
        versions_df.groupBy(*keys)
        .agg(latest, *extra_aggs)
        .select("*", "_newest.*")
        .drop("_newest")
    )
