"""Jobs that build daily time series from sales rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when, xxhash64

from tillcast.functions.dates import DayRange
from tillcast.operators.attributes import (
    ATTRIBUTE_COLUMNS,
    encode_labels,
    with_attributes,
)
from tillcast.operators.series import (
    CLASS_STORE_KEYS,
    HORIZON_DAYS,
    ITEM_KEYS,
    SERIES_KEYS,
    Timespan,
    class_store_series,
    explode_daily_rows,
    dense_promo,
    dense_sales,
    densify_sales,
    item_series,
    fit_linear_trend,
    log_sales,
    get_series_keys,
    slice_timespans,
    build_store_item_series,
    build_trading_calendars,
    find_unlikely_gaps,
    with_item_class,
)
from tillcast.plans.inputs import BOOSTED_SCHEDULE, SALES_PERIOD, read_series
from tillcast.sources.stored_table import StoredTable
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import new_scratch_path

TIMESPANS = (
    Timespan("daily", days_before=3, count=10),
    Timespan("weekly", days_before=140, count=20, step=7),
)


def sales_log_values(
    spark: SparkSession,
    data_dir: str,
    *,
    period: DayRange = SALES_PERIOD,
    table_dir: str | None = None,
) -> DataFrame:
    """Write and return the period's deduplicated, log-transformed sales, with negative sales clipped to zero."""
    table = StoredTable(spark, table_dir or new_scratch_path(spark, "log_sales"))
    table.replace(
        log_sales(
            read_table(spark, data_dir, "daily_sales").filter(period.holds("sale_date"))
        ).distinct()
    )
    return table.read()


def series_dense(
    spark: SparkSession, data_dir: str, *, period: DayRange = SALES_PERIOD
) -> DataFrame:
    """Return one row per store-item series and day of the period, filling missing days with zero."""
    return densify_sales(read_series(spark, data_dir, period), period)


def promo_matrix(
    spark: SparkSession, data_dir: str, *, period: DayRange = SALES_PERIOD
) -> DataFrame:
    """Return each series' daily promotion flags for the sales period and the forecast horizon."""
    return read_series(
        spark, data_dir, period, planned_promotions=True, only=col("onpromotion")
    ).select(
        *SERIES_KEYS,
        dense_promo(period.widened(after=HORIZON_DAYS)).alias("promo_flags"),
        F.size("promo").alias("promo_days"),
    )


def item_daily_series(
    spark: SparkSession, data_dir: str, *, period: DayRange = SALES_PERIOD
) -> DataFrame:
    """Return total log sales and the number of stores running a promotion, per item and day."""
    series = read_series(spark, data_dir, period, planned_promotions=True)
    return _explode_daily_totals(item_series(series), ITEM_KEYS, period)


def class_store_daily_series(
    spark: SparkSession, data_dir: str, *, period: DayRange = SALES_PERIOD
) -> DataFrame:
    """Return total log sales and the number of promoted items, per item class, store and day."""
    series = read_series(spark, data_dir, period, planned_promotions=True)
    items = read_table(spark, data_dir, "grocery_items")
    return _explode_daily_totals(
        class_store_series(with_item_class(series, items)), CLASS_STORE_KEYS, period
    )


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label encoding of every item family, city, state and store type."""
    return encode_labels(
        read_table(spark, data_dir, "grocery_items"),
        read_table(spark, data_dir, "grocery_stores"),
    )


def series_attributes(
    spark: SparkSession, data_dir: str, *, period: DayRange = SALES_PERIOD
) -> DataFrame:
    """Return the encoded item and store attributes and the sample weight for each series."""
    return with_attributes(
        get_series_keys(read_table(spark, data_dir, "daily_sales"), period),
        read_table(spark, data_dir, "grocery_items"),
        read_table(spark, data_dir, "grocery_stores"),
    ).select(*SERIES_KEYS, *ATTRIBUTE_COLUMNS, "weight")


def timespan_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    anchor: date = BOOSTED_SCHEDULE.train[0],
    timespans: Sequence[Timespan] = TIMESPANS,
    period: DayRange = SALES_PERIOD,
) -> DataFrame:
    """Slice each series into windows of evenly spaced days, relative to an anchor date."""
    return slice_timespans(read_series(spark, data_dir, period), anchor, timespans)


def series_trend(
    spark: SparkSession, data_dir: str, *, period: DayRange = SALES_PERIOD
) -> DataFrame:
    """Fit a linear trend to each store-item series to identify growing or declining sales."""
    return fit_linear_trend(read_series(spark, data_dir, period), period)


def series_stockouts(
    spark: SparkSession,
    data_dir: str,
    *,
    max_chance: float = 2e-5,
    period: DayRange = SALES_PERIOD,
) -> DataFrame:
    """Detect likely stockouts: zero-sales gaps that are too long to be explained by random variation in demand.

    Includes ``ongoing`` gaps. Days on which the whole store reported nothing are excluded from the probability.
    """
    calendars = build_trading_calendars(
        read_table(spark, data_dir, "daily_sales"), period
    )
    return find_unlikely_gaps(
        read_series(spark, data_dir, period), calendars, period, max_chance
    )


def promotion_lift(
    spark: SparkSession, data_dir: str, *, period: DayRange = SALES_PERIOD
) -> DataFrame:
    """Compute each item's promotional lift in log sales per store, then average it weighted by promotion days.

    Only days with a sale are compared, because the promotion status of a day without a row is unknown.
    """
    sales = read_table(spark, data_dir, "daily_sales").filter(
        period.holds("sale_date") & (col("unit_sales") > 0)
    )
    is_promoted = col("promo_flag") == 1
    lift = avg(when(is_promoted, col("log_sales"))) - avg(
        when(~is_promoted, col("log_sales"))
    )
    return (
        log_sales(sales.filter(col("onpromotion").isNotNull()))
        .distinct()
        .groupBy(*SERIES_KEYS)
        .agg(count_if(is_promoted).alias("days"), lift.alias("lift"))
        .filter(col("lift").isNotNull())
        .groupBy("item_nbr")
        .agg(
            count("*").alias("store_count"),
            F.sum("days").alias("promo_days"),
            (F.sum(col("lift") * col("days")) / F.sum("days")).alias("log_lift"),
        )
    )


def series_random_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 3,
    seed: int = 0,
    period: DayRange = SALES_PERIOD,
) -> DataFrame:
    """Return the full daily history of a random sample of series, for spot checks.

    Series are ranked by a seeded hash of their keys, so the sample is independent of row order and series size.
    """
    sales = read_table(spark, data_dir, "daily_sales")
    sampled = (
        get_series_keys(sales, period)
        .orderBy(xxhash64(lit(seed), *SERIES_KEYS), *SERIES_KEYS)
        .limit(size)
    )
    series = build_store_item_series(
        sales.join(sampled, list(SERIES_KEYS), "left_semi"), period
    )
    return explode_daily_rows(
        series, SERIES_KEYS, period, log_sales=dense_sales(period)
    )


def _explode_daily_totals(
    series: DataFrame, keys: Sequence[str], period: DayRange
) -> DataFrame:
    """Explode aggregated series into daily rows. Sales in the forecast horizon are null rather than zero."""
    span = period.widened(after=HORIZON_DAYS)
    daily_df = explode_daily_rows(
        series,
        keys,
        span,
        log_sales_sum=dense_sales(span),
        promo_count=dense_promo(span),
    )
    return daily_df.withColumns(
        {
            "log_sales_sum": when(period.holds("sale_date"), col("log_sales_sum")),
            "promo_count": col("promo_count").cast("bigint"),
        }
    )
