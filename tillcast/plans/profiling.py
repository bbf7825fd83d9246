"""Data profiling jobs for the grocery tables: summary statistics, frequency tables and extracts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    desc,
    lit,
    row_number,
    trunc,
)

from tillcast.functions.sketches import distinct_sketch, estimate_union_size
from tillcast.operators.ordering import get_first_rows, get_head_and_tail
from tillcast.operators.profiles import (
    count_values_by_group,
    preview_tables,
    profile_tables,
    top_values,
    value_counts,
)
from tillcast.operators.series import SALE_KEYS, SERIES_KEYS, with_item_class
from tillcast.operators.store_days import compute_series_counts
from tillcast.sources.stored_table import StoredTable
from tillcast.sources.tables import GROCERY_TABLES, read_table
from tillcast.sources.workspace import new_scratch_path

LOAD_ORDER = ("row_id", *SALE_KEYS)

COUNTED_SALES_COLUMNS = {
    "daily_sales": ("store_nbr", "item_nbr", "onpromotion"),
    "forecast_requests": ("onpromotion",),
}
COUNTED_ATTRIBUTES = {
    "grocery_items": ("item_family", "item_class", "perishable"),
    "grocery_stores": ("city", "state_name", "store_type", "store_cluster"),
    "holiday_events": ("event_type", "locale", "locale_name", "transferred"),
}


def grocery_table_profile(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = GROCERY_TABLES
) -> DataFrame:
    """Profile every column of the given tables: table shape, null and distinct counts, and exact numeric statistics."""
    return profile_tables({name: read_table(spark, data_dir, name) for name in tables})


def grocery_table_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = GROCERY_TABLES,
    count: int = 5,
) -> DataFrame:
    """Return the first and last ``count`` rows of each table, sorted by all columns and unpivoted to long format."""
    return preview_tables(
        {name: read_table(spark, data_dir, name) for name in tables}, count
    )


def sales_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales rows per store, per item and per promotion flag, and forecast requests per promotion flag."""
    columns = COUNTED_SALES_COLUMNS
    return value_counts(
        {
            name: read_table(spark, data_dir, name).select(*columns[name])
            for name in columns
        }
    )


def dimension_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequency tables for the item, store and holiday attributes, each ranked by attribute value."""
    columns = COUNTED_ATTRIBUTES
    tables = {
        name: read_table(spark, data_dir, name).select(*columns[name])
        for name in columns
    }
    return value_counts(tables, ranked=True)


def top_labels(
    spark: SparkSession, data_dir: str, *, classes: int = 5, descriptions: int = 12
) -> DataFrame:
    """Return the most frequent item classes and holiday descriptions."""
    return top_values(
        read_table(spark, data_dir, "grocery_items"), "item_class", classes
    ).unionByName(
        top_values(
            read_table(spark, data_dir, "holiday_events"), "description", descriptions
        )
    )


def top_classes_per_store(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the top ``count`` item classes in each store by number of distinct sales rows."""
    series_counts = compute_series_counts(read_table(spark, data_dir, "daily_sales"))
    rank_window = Window.partitionBy("store_nbr").orderBy(
        desc("row_count"), "item_class"
    )
    return (
        with_item_class(series_counts, read_table(spark, data_dir, "grocery_items"))
        .filter(col("item_class").isNotNull())
        .groupBy("store_nbr", "item_class")
        .agg(F.sum("days").alias("row_count"))
        .select(
            "store_nbr",
            row_number().over(rank_window).alias("place"),
            "item_class",
            "row_count",
        )
        .filter(col("place") <= count)
    )


def group_counts_log(
    spark: SparkSession, data_dir: str, *, families: int = 20
) -> DataFrame:
    """Compute log-scaled non-null counts per column for treemaps, by city, by state and for the first item families."""
    stores = read_table(spark, data_dir, "grocery_stores")
    by_family = count_values_by_group(
        read_table(spark, data_dir, "grocery_items"), "item_family", families
    )
    return (
        count_values_by_group(stores, "city")
        .unionByName(count_values_by_group(stores, "state_name"))
        .unionByName(by_family)
    )


def sales_rows_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales rows per date, with monthly and yearly totals, ordered by date."""
    year = F.year("sale_date")
    month = F.month("sale_date")
    return (
        read_table(spark, data_dir, "daily_sales")
        .groupBy("sale_date")
        .agg(
            year.alias("sale_year"),
            month.alias("sale_month"),
            F.count("*").alias("row_count"),
        )
        .withColumn(
            "year_rows", F.sum("row_count").over(Window.partitionBy("sale_year"))
        )
        .withColumn(
            "month_rows",
            F.sum("row_count").over(Window.partitionBy("sale_year", "sale_month")),
        )
        .select(
            "sale_date",
            "sale_year",
            "sale_month",
            "row_count",
            "month_rows",
            "year_rows",
        )
        .orderBy("sale_date")
    )


def sales_head_tail(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the first and last ``count`` sales rows in load order."""
    return get_head_and_tail(
        read_table(spark, data_dir, "daily_sales"), LOAD_ORDER, count
    )


def sales_first_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Sequence[int] = (6_000_000, 6_000),
    output_dir: str | None = None,
) -> DataFrame:
    """Write an extract of the first sales rows in load order for each limit, and report its date coverage."""
    output_dir = output_dir or new_scratch_path(spark, "sales_extracts")
    indexed_df = get_first_rows(
        read_table(spark, data_dir, "daily_sales"), LOAD_ORDER, max(limits)
    )
    extracts = []
    for limit in sorted(set(limits)):
        extract = StoredTable(spark, f"{output_dir}/first_{limit}")
        extract.replace(indexed_df.filter(col("position") < limit).drop("position"))
        extracts.append(
            extract.read().withColumn("row_limit", lit(limit).cast("bigint"))
        )
    return (
        reduce(DataFrame.unionByName, extracts)
        .groupBy("row_limit", "sale_date")
        .agg(
            F.count("*").alias("row_count"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct items, series and quantities per month and overall (period ``all``).

    The overall estimate is the union of the monthly sketches, so the sales table is scanned only once.
    """
    sketch_cols = {
        "item": ("item_nbr",),
        "series": SERIES_KEYS,
        "quantity": ("unit_sales",),
    }
    monthly_sketches = (
        read_table(spark, data_dir, "daily_sales")
        .groupBy(trunc("sale_date", "month").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            *[distinct_sketch(*cols).alias(name) for name, cols in sketch_cols.items()],
        )
    )
    agg_exprs = [coalesce(F.sum("rows"), lit(0)).alias("row_count")]
    agg_exprs += [
        estimate_union_size(name).alias(f"{name}_estimate") for name in sketch_cols
    ]
    monthly_estimates = monthly_sketches.groupBy(
        date_format("month", "yyyy-MM").alias("period")
    ).agg(*agg_exprs)
    return monthly_estimates.unionByName(
        monthly_sketches.agg(lit("all").alias("period"), *agg_exprs)
    )
