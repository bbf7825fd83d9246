"""Default dates and shared input readers for the jobs."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.dates import DayRange, month_ends, weekly
from tillcast.functions.scales import sample_weight
from tillcast.operators.customers import OrderTables
from tillcast.operators.forecasts import compute_daily_baselines, get_required_day_range
from tillcast.operators.joins import lookup_join
from tillcast.operators.schedules import Schedule
from tillcast.operators.series import build_store_item_series
from tillcast.sources.tables import read_table

# The as-of timestamp for customer labels, and the month-end cutoffs for backfills.
ORDER_CUTOFF = datetime(2017, 3, 31)
MONTHLY_CUTOFFS = month_ends(2015, 4, count=24)

# The sales history used for forecasting, and the start dates of the two validation periods and the final forecast.
SALES_PERIOD = DayRange(date(2017, 1, 1), date(2017, 8, 15))
VALIDATION_CUTOFF = date(2017, 7, 26)
EARLY_VALIDATION_CUTOFF = date(2017, 7, 19)
FORECAST_CUTOFF = SALES_PERIOD.next_day

# All cutoffs are Wednesdays, so a given horizon always falls on the same weekday.
BOOSTED_SCHEDULE = Schedule(
    weekly(date(2017, 5, 31), 6), VALIDATION_CUTOFF, FORECAST_CUTOFF
)
EARLY_BOOSTED_SCHEDULE = Schedule(
    weekly(date(2017, 5, 24), 7), EARLY_VALIDATION_CUTOFF, FORECAST_CUTOFF
)
MULTIGRAIN_SCHEDULE = Schedule(
    weekly(date(2017, 5, 31), 8), VALIDATION_CUTOFF, FORECAST_CUTOFF
)

ITEMS, STORES = "grocery_items", "grocery_stores"
_DIMENSION_KEYS = {ITEMS: "item_nbr", STORES: "store_nbr"}


def read_order_tables(spark: SparkSession, data_dir: str) -> OrderTables:
    return OrderTables(
        orders=read_table(spark, data_dir, "lab_orders"),
        lines=read_table(spark, data_dir, "lab_order_lines"),
        products=read_table(spark, data_dir, "lab_products"),
        accounts=read_table(spark, data_dir, "lab_accounts"),
    )


def read_series(
    spark: SparkSession,
    data_dir: str,
    period: DayRange,
    planned_promotions: bool = False,
    only: Column | None = None,
) -> DataFrame:
    """Read the store-item series for a period, optionally including promotions planned after it."""
    requests = (
        read_table(spark, data_dir, "forecast_requests") if planned_promotions else None
    )
    return build_store_item_series(
        read_table(spark, data_dir, "daily_sales"), period, requests, only
    )


def read_series_window(
    spark: SparkSession, data_dir: str, period: DayRange, required_range: DayRange
) -> DataFrame:
    """Read all series in the period, skipping days outside ``required_range`` only if that saves most of the work."""
    date_filter = (
        required_range.holds("sale_date")
        if 2 * len(required_range) < len(period)
        else None
    )
    return read_series(spark, data_dir, period, only=date_filter)


def read_baselines(
    spark: SparkSession,
    data_dir: str,
    period: DayRange,
    cutoffs: Sequence[date],
    *dimensions: str,
    **methods: str
) -> DataFrame:
    """Return daily baselines for every series, joined to the given dimension tables; ``ITEMS`` also adds ``weight``."""
    series = read_series_window(
        spark, data_dir, period, get_required_day_range(cutoffs, methods.values())
    )
    for table in dimensions:
        series = lookup_join(
            series, read_table(spark, data_dir, table), [_DIMENSION_KEYS[table]]
        )
    if ITEMS in dimensions:
        series = series.withColumn("weight", sample_weight(col("perishable")))
    return compute_daily_baselines(series, cutoffs, **methods)
