"""Jobs that summarize the distribution of unit sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, ln, percentile_approx, when

from tillcast.operators.distributions import (
    compute_outlier_fences,
    compute_boxplot_stats,
    count_frequencies,
    histogram,
)
from tillcast.operators.joins import lookup_join
from tillcast.operators.series import SALE_KEYS
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import materialize

ESTIMATED_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def positive_sales_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each positive unit sales value, sorted by ascending value to show the long tail."""
    positive_sales = read_table(spark, data_dir, "daily_sales").filter(
        col("unit_sales") > 0
    )
    return (
        count_frequencies(positive_sales, "unit_sales")
        .withColumnRenamed("value", "unit_sales")
        .orderBy("unit_sales")
    )


def sales_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 50, below: float = 50.0
) -> DataFrame:
    """Compute a histogram of unit sales less than ``below``, which excludes the long tail."""
    filtered_sales = read_table(spark, data_dir, "daily_sales").filter(
        col("unit_sales") < below
    )
    return histogram(filtered_sales, col("unit_sales"), bins)


def returns_log_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Compute a histogram of the natural logarithm of returned quantities."""
    returns = read_table(spark, data_dir, "daily_sales").filter(col("unit_sales") < 0)
    return histogram(returns, ln(-col("unit_sales")), bins)


def sales_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for unit sales: quartiles, whiskers and outlier counts."""
    return compute_boxplot_stats(
        read_table(spark, data_dir, "daily_sales"), "unit_sales"
    )


def sales_outliers_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that fall outside their store's IQR outlier fences."""
    sales = read_table(spark, data_dir, "daily_sales").select(*SALE_KEYS, "unit_sales")
    fences = compute_outlier_fences(
        count_frequencies(sales.distinct(), "unit_sales", ["store_nbr"]), ["store_nbr"]
    )
    units = col("unit_sales")
    side = when(units < col("fence_low"), "low").when(units > col("fence_high"), "high")
    return (
        lookup_join(sales, materialize(fences, "fences"), ["store_nbr"], "inner")
        .select(*SALE_KEYS, "unit_sales", "fence_low", "fence_high", side.alias("side"))
        .filter(col("side").isNotNull())
        .distinct()
    )


def approx_sales_quantiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate the quartiles and 99th percentile of unit sales per store, using a single-pass mergeable sketch."""
    estimates = percentile_approx(
        "unit_sales", list(ESTIMATED_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        read_table(spark, data_dir, "daily_sales")
        .filter(col("unit_sales").isNotNull())
        .groupBy("store_nbr")
        .agg(
            count("*").alias("value_count"),
            *[
                estimates[index].alias(name)
                for index, name in enumerate(ESTIMATED_QUANTILES)
            ],
        )
    )
