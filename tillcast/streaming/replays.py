"""Backfill each streaming job by replaying the stored tables until all available input is processed.

A replay loads historical data into a new job and is used to verify that the job matches its batch counterpart.
Rerunning with the same ``job_dir`` resumes from the last checkpoint.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.dates import DayRange
from tillcast.operators.customers import LABEL_RULES, NET_SALES_RULES, OrderRules
from tillcast.operators.net_sales import MonthWindows
from tillcast.operators.series import HORIZON_DAYS, SALE_KEYS
from tillcast.plans.inputs import (
    ITEMS,
    ORDER_CUTOFF,
    SALES_PERIOD,
    VALIDATION_CUTOFF,
    read_baselines,
    read_order_tables,
)
from tillcast.sources.stored_table import StoredTable
from tillcast.sources.streams import replay_table
from tillcast.sources.workspace import new_scratch_path
from tillcast.streaming.orders import net_sales_job, order_labels_job
from tillcast.streaming.sales import (
    feed_upsert_job,
    forecast_error_job,
    item_daily_job,
    series_features_job,
)

BATCHES = 3


def stream_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    job_dir: str | None = None,
) -> DataFrame:
    """Parse the sales feed, upsert the latest version of each sale, and quarantine rejected lines."""
    job_dir = job_dir or new_scratch_path(spark, "feed_upsert")
    feed = replay_table(spark, data_dir, "sales_feed", batches, job_dir)
    return feed_upsert_job(feed, job_dir).catch_up()


def stream_item_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    state_partitions: int | None = None,
    job_dir: str | None = None,
) -> DataFrame:
    """Incrementally aggregate store count, log sales and promotion count per item and day."""
    job_dir = job_dir or new_scratch_path(spark, "item_daily")
    sales = replay_table(spark, data_dir, "daily_sales", batches, job_dir)
    return item_daily_job(sales, job_dir).catch_up(state_partitions)


def stream_series_features(
    spark: SparkSession,
    data_dir: str,
    *,
    period: DayRange = SALES_PERIOD,
    batches: int = BATCHES,
    state_partitions: int | None = None,
    job_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each series' features for the next forecast."""
    job_dir = job_dir or new_scratch_path(spark, "series_features")
    sales = replay_table(spark, data_dir, "daily_sales", batches, job_dir)
    return series_features_job(sales, period, job_dir).catch_up(state_partitions)


def stream_forecast_error(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = VALIDATION_CUTOFF,
    period: DayRange = SALES_PERIOD,
    batches: int = BATCHES,
    state_partitions: int | None = None,
    job_dir: str | None = None,
) -> DataFrame:
    """Store the weekday baseline forecast for a cutoff, then track its daily error as actual sales arrive."""
    job_dir = job_dir or new_scratch_path(spark, "forecast_error")
    forecast_table = StoredTable(spark, f"{job_dir}/forecast", partition_by="sale_date")
    if not forecast_table.exists():
        baseline_df = read_baselines(
            spark, data_dir, period, [cutoff], ITEMS, predicted_log="weekday_4"
        )
        forecast_table.replace(
            baseline_df.select(*SALE_KEYS, "weight", "predicted_log")
        )
    sales = replay_table(spark, data_dir, "daily_sales", batches, job_dir)
    job = forecast_error_job(
        sales, forecast_table, DayRange.starting(cutoff, HORIZON_DAYS), job_dir
    )
    return job.catch_up(state_partitions)


def stream_net_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = ORDER_CUTOFF,
    rules: OrderRules = NET_SALES_RULES,
    batches: int = BATCHES,
    job_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each customer's historical net-sales windows as order lines arrive."""
    job_dir = job_dir or new_scratch_path(spark, "live_net_sales")
    order_lines = replay_table(spark, data_dir, "lab_order_lines", batches, job_dir)
    tables = read_order_tables(spark, data_dir)._replace(lines=order_lines)
    return net_sales_job(tables, cutoff, rules, MonthWindows(), job_dir).catch_up()


def stream_order_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = ORDER_CUTOFF,
    rules: OrderRules = LABEL_RULES,
    batches: int = BATCHES,
    state_partitions: int | None = None,
    job_dir: str | None = None,
) -> DataFrame:
    """Build order labels from the order and order-line streams, regardless of arrival order."""
    job_dir = job_dir or new_scratch_path(spark, "live_order_labels")
    tables = read_order_tables(spark, data_dir)._replace(
        orders=replay_table(spark, data_dir, "lab_orders", batches, job_dir),
        lines=replay_table(spark, data_dir, "lab_order_lines", batches, job_dir),
    )
    return order_labels_job(tables, cutoff, rules, job_dir).catch_up(state_partitions)
