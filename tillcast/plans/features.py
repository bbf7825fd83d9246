"""Jobs that compute time-window features for every series at a list of cutoffs."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.dates import DayRange, weekly
from tillcast.operators.features import (
    LAG_DAYS,
    LAGS,
    PRESENCE,
    PROMO,
    STAT_WINDOWS,
    WEEKDAY,
    WINDOW_STATS,
    WINDOW_STATS_SHIFTED,
    FeatureBlock,
    slice_at_cutoffs,
    compute_rolling_features,
    with_features,
)
from tillcast.operators.frames import (
    CLASS_STORE_PREFIX,
    ITEM_PREFIX,
    compute_grain_features,
)
from tillcast.operators.series import (
    CLASS_STORE_KEYS,
    ITEM_KEYS,
    SERIES_KEYS,
    class_store_series,
    item_series,
    with_item_class,
)
from tillcast.plans.inputs import (
    FORECAST_CUTOFF,
    MULTIGRAIN_SCHEDULE,
    SALES_PERIOD,
    read_series,
    read_series_window,
)
from tillcast.sources.stored_table import StoredTable
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import new_scratch_path

CUTOFFS = MULTIGRAIN_SCHEDULE.cutoffs

# All dates with enough sales history to fill the longest window.
DAILY_CUTOFFS = DayRange(
    SALES_PERIOD.first + timedelta(days=max(STAT_WINDOWS)), FORECAST_CUTOFF
)

LAST_THREE_WEEKS = weekly(FORECAST_CUTOFF - timedelta(weeks=2), 3)


def features_window_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = CUTOFFS,
    period: DayRange = SALES_PERIOD,
) -> DataFrame:
    """Compute mean, median, min, max, standard deviation, mean difference and decayed sum over six trailing windows."""
    return _compute_block_features(
        read_series(spark, data_dir, period), cutoffs, WINDOW_STATS
    )


def features_window_stats_shifted(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = CUTOFFS,
    period: DayRange = SALES_PERIOD,
) -> DataFrame:
    """Compute the window statistics as of one week before each cutoff, so models can capture week-over-week change."""
    return _compute_block_features(
        read_series(spark, data_dir, period), cutoffs, WINDOW_STATS_SHIFTED
    )


def features_presence(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = CUTOFFS,
    period: DayRange = SALES_PERIOD,
) -> DataFrame:
    """Compute the count and the first and last occurrence of sales and promotion days in five trailing windows."""
    return _compute_block_features(
        read_series(spark, data_dir, period), cutoffs, PRESENCE
    )


def features_promo(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = CUTOFFS,
    period: DayRange = SALES_PERIOD,
) -> DataFrame:
    """Compute promotion features before and after each cutoff; future promotions are planned, so known in advance."""
    series = read_series(
        spark, data_dir, period, planned_promotions=True, only=col("onpromotion")
    )
    return _compute_block_features(series, cutoffs, PROMO)


def features_lags(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = CUTOFFS,
    period: DayRange = SALES_PERIOD,
) -> DataFrame:
    """Compute lag features for the 15 calendar days before each cutoff."""
    required_range = DayRange(min(cutoffs), max(cutoffs)).widened(before=LAG_DAYS)
    return _compute_block_features(
        read_series_window(spark, data_dir, period, required_range), cutoffs, LAGS
    )


def features_weekday(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = CUTOFFS,
    period: DayRange = SALES_PERIOD,
) -> DataFrame:
    """Compute the mean for each weekday over the last 4 and 20 weeks; weekday 0 is the weekday of the cutoff."""
    return _compute_block_features(
        read_series(spark, data_dir, period), cutoffs, WEEKDAY
    )


def features_item_grain(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = CUTOFFS,
    period: DayRange = SALES_PERIOD,
) -> DataFrame:
    """Compute all 184 features on sales aggregated by item across stores, as one array per feature block."""
    series = item_series(read_series(spark, data_dir, period, planned_promotions=True))
    return compute_grain_features(series, ITEM_KEYS, cutoffs, ITEM_PREFIX)


def features_class_store_grain(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = CUTOFFS,
    period: DayRange = SALES_PERIOD,
) -> DataFrame:
    """Compute all 184 features on sales aggregated by item class and store, as one array per feature block."""
    series = read_series(spark, data_dir, period, planned_promotions=True)
    series = class_store_series(
        with_item_class(series, read_table(spark, data_dir, "grocery_items"))
    )
    return compute_grain_features(series, CLASS_STORE_KEYS, cutoffs, CLASS_STORE_PREFIX)


def features_rolling_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: DayRange = DAILY_CUTOFFS,
    period: DayRange = SALES_PERIOD,
) -> DataFrame:
    """Compute a small set of rolling features at daily cutoffs, for forecasts that may start on any day."""
    return compute_rolling_features(
        read_series(spark, data_dir, period), SERIES_KEYS, cutoffs
    )


def append_feature_cutoff(
    spark: SparkSession,
    data_dir: str,
    *,
    table_dir: str,
    cutoff: date,
    history_start: date = SALES_PERIOD.first,
) -> DataFrame:
    """Write one cutoff's features, computed from earlier sales, to a stored feature table and return the full table.

    The cutoff's partition is written atomically and overwrites any previous run. Other partitions are unchanged.
    """
    series = read_series(
        spark, data_dir, DayRange(history_start, cutoff - timedelta(days=1))
    )
    features = with_features(
        slice_at_cutoffs(series, [cutoff]), WINDOW_STATS, PROMO
    ).select(
        *SERIES_KEYS,
        "cutoff",
        "first_sale_date",
        "last_sale_date",
        *[f"mean_{days}" for days in STAT_WINDOWS],
        "promo_sum_14",
    )
    table = StoredTable(spark, table_dir, partition_by="cutoff")
    table.replace_partitions(features, [cutoff])
    return table.read()


def feature_table_append(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = LAST_THREE_WEEKS,
    table_dir: str | None = None,
) -> DataFrame:
    """Backfill a stored feature table by running the weekly append for each cutoff in order."""
    table_dir = table_dir or new_scratch_path(spark, "weekly_features")
    for cutoff in cutoffs:
        append_feature_cutoff(spark, data_dir, table_dir=table_dir, cutoff=cutoff)
    return StoredTable(spark, table_dir).read()


def _compute_block_features(
    series: DataFrame, cutoffs: Sequence[date], block: FeatureBlock
) -> DataFrame:
    return with_features(slice_at_cutoffs(series, cutoffs), block).select(
        *SERIES_KEYS, "cutoff", *block.features
    )
