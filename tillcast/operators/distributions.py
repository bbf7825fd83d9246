"""Distribution statistics for histograms, density curves and box plots."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
)

from tillcast.operators.ordering import exact_quantiles

# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5

# A density curve extends this many bandwidths beyond the data range.
CURVE_MARGIN = 3


def count_frequencies(
    df: DataFrame, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` of each non-null value of ``column`` per group."""
    non_null_df = df.filter(col(column).isNotNull())
    return non_null_df.groupBy(*keys, col(column).alias("value")).agg(
        F.count("*").alias("row_count")
    )


def histogram(df: DataFrame, column: Column, num_bins: int) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. A constant column gets a range of
    width 1. The result is empty if there are no non-null values.
    """
    values = df.select(column.cast("double").alias("value")).dropna()
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low is None:
        return _bin_counts(values, 0.0, 1.0, num_bins).limit(0)
    if low == high:
        low, high = low - 0.5, high + 0.5
    return _bin_counts(values, low, high, num_bins)


def density(
    df: DataFrame,
    column: str,
    num_bins: int,
    num_points: int,
    bandwidth: float | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density ``curve`` and a normalised ``histogram``.

    The bandwidth defaults to Scott's rule. Kernels are evaluated once per distinct value, not per row. The result is
    empty if there are fewer than two distinct values.
    """
    if num_points < 2 or (bandwidth is not None and bandwidth <= 0):
        raise ValueError(
            "A density curve needs at least two points and a positive bandwidth."
        )
    values = df.select(col(column).cast("double").alias("value")).dropna()
    count, low, high, stddev = values.agg(
        F.count("*"), F.min("value"), F.max("value"), F.stddev("value")
    ).first()
    if low == high:
        return df.sparkSession.createDataFrame(
            [], "kind string, point int, x double, density double"
        )
    bandwidth = bandwidth or stddev * count**-0.2
    start = low - CURVE_MARGIN * bandwidth
    x = start + col("point") * (
        (high + CURVE_MARGIN * bandwidth - start) / (num_points - 1)
    )
    kernel = exp(-0.5 * F.pow((x - col("value")) / bandwidth, 2)) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    curve_df = (
        count_frequencies(values, "value")
        .withColumn("point", explode(sequence(lit(0), lit(num_points - 1))))
        .groupBy("point")
        .agg((F.sum(kernel * col("row_count")) / count).alias("density"))
        .select(lit("curve").alias("kind"), "point", x.alias("x"), "density")
    )
    histogram_df = _bin_counts(values, low, high, num_bins).select(
        lit("histogram").alias("kind"),
        col("bin").alias("point"),
        ((col("bin_start") + col("bin_end")) / 2).alias("x"),
        (col("row_count") / count / ((high - low) / num_bins)).alias("density"),
    )
    return curve_df.unionByName(histogram_df)


def compute_outlier_fences(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each group's exact quartiles and outlier fences from the output of ``count_frequencies``."""
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1"))
    quartiles = exact_quantiles(
        counts_df, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    return quartiles.withColumns(
        {"fence_low": col("q1") - fence_offset, "fence_high": col("q3") + fence_offset}
    )


def compute_boxplot_stats(df: DataFrame, column: str) -> DataFrame:
    """Return one row with a column's quartiles, whiskers and outlier counts."""
    stats_row = compute_outlier_fences(count_frequencies(df, column)).first()
    stats = {
        name: lit(stats_row[name]).cast("double")
        for name in ("q1", "median", "q3", "fence_low", "fence_high")
    }
    inlier_value = when(
        col(column).between(stats["fence_low"], stats["fence_high"]), col(column)
    )
    return df.agg(
        F.count(column).alias("value_count"),
        *[stats[name].alias(name) for name in ("q1", "median", "q3")],
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        count_if(col(column) < stats["fence_low"]).alias("outliers_low"),
        count_if(col(column) > stats["fence_high"]).alias("outliers_high"),
    )


def _bin_counts(values: DataFrame, low: float, high: float, num_bins: int) -> DataFrame:
    bin_index = least(
        floor(num_bins * (col("value") - low) / (high - low)), lit(num_bins - 1)
    )
    all_bins = values.sparkSession.range(num_bins, numPartitions=1).select("id", lit(0))
    return (
        values.select(bin_index.alias("bin"), lit(1).alias("row_count"))
        .union(all_bins)
        .groupBy("bin")
        .agg(F.sum("row_count").alias("row_count"))
        .select(
            col("bin").cast("int"),
            (low + col("bin") * (high - low) / num_bins).alias("bin_start"),
            (low + (col("bin") + 1) * (high - low) / num_bins).alias("bin_end"),
            "row_count",
        )
    )
