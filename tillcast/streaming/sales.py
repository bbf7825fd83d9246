"""Streaming jobs for grocery sales. Results are independent of arrival order and micro-batch boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    inline,
    lit,
    shiftright,
    size,
    sqrt,
    struct,
    try_divide,
)

from tillcast.functions import arrays
from tillcast.functions.dates import DayRange
from tillcast.operators.features import (
    PRESENCE,
    PROMO,
    STAT_WINDOWS,
    WINDOW_STATS,
    slice_at_cutoffs,
    with_features,
)
from tillcast.operators.series import (
    SALE_KEYS,
    SERIES_KEYS,
    log_sales,
    build_store_item_series,
)
from tillcast.sources.feed import (
    MALFORMED_STATUSES,
    IGNORABLE_STATUSES,
    SALE_COLUMNS,
    get_latest_versions,
    parse_feed,
    get_rejected_lines,
    get_valid_sales,
)
from tillcast.sources.stored_table import StoredTable
from tillcast.streaming.runtime import (
    RETAINED_VERSIONS,
    BatchLog,
    StreamJob,
    is_batch_committed,
    latest_by,
    build_batch_log_job,
)

BLOCK_KEYS = ("item_nbr", "sale_date", "store_block")

LIVE_FEATURES = (
    *(f"mean_{days}" for days in STAT_WINDOWS),
    "mean_140_decay",
    "has_sales_days_in_last_140",
    "last_has_sales_day_in_last_140",
    "promo_sum_14",
)


def feed_upsert_job(
    feed: DataFrame, job_dir: str, keep_versions: int = RETAINED_VERSIONS
) -> StreamJob:
    """Build a job that upserts the latest version of each sale into ``sales`` and rejected lines to ``quarantine``.

    The ``sales`` table is the only state. Each batch rewrites only the affected date partitions, and replaced files
    are retained for ``keep_versions`` more batches.
    """
    spark = feed.sparkSession
    sales_table = StoredTable(
        spark, f"{job_dir}/sales", partition_by="sale_date", keep_versions=keep_versions
    )
    quarantine = BatchLog(
        spark, f"{job_dir}/quarantine", lambda df: df.drop("batch_id")
    )

    def write_batch(parsed_df: DataFrame, batch_id: int) -> None:
        parsed_df.persist()
        try:
            quarantine.write(
                get_rejected_lines(
                    parsed_df, (*MALFORMED_STATUSES, *IGNORABLE_STATUSES)
                ),
                batch_id,
            )
            if not is_batch_committed(sales_table, batch_id):
                sales_table.merge(
                    get_valid_sales(parsed_df).withColumn("versions", lit(1)),
                    lambda df: get_latest_versions(
                        df, F.sum("versions").alias("versions")
                    ),
                    {"batch_id": batch_id},
                    keys=SALE_KEYS,
                )
        finally:
            parsed_df.unpersist()

    def read_result() -> DataFrame:
        return sales_table.read().select(
            *SALE_COLUMNS, "line_id", "received_at", "versions"
        )

    return StreamJob(parse_feed(feed), "append", job_dir, write_batch, read_result)


def item_daily_job(sales: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that maintains daily totals per item. Each sale counts once, even if it is duplicated or late."""
    block_totals_df = _collect_sales_by_block(sales).select(
        *BLOCK_KEYS,
        size("sold").alias("store_count"),
        expr(arrays.total("sold.log_sales")).alias("log_sales_sum"),
        expr(arrays.total("sold.promo_flag", "0")).alias("promo_count"),
    )

    def aggregate_daily_totals(df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in df.columns if name not in BLOCK_KEYS
        ]
        return df.groupBy("item_nbr", "sale_date").agg(*sum_exprs)

    return build_batch_log_job(
        block_totals_df,
        "update",
        job_dir,
        latest_by(BLOCK_KEYS),
        finish=aggregate_daily_totals,
    )


def series_features_job(sales: DataFrame, period: DayRange, job_dir: str) -> StreamJob:
    """Build a job that maintains each series' features for the day after ``period``, reusing the batch feature code.

    The state is the series itself, bounded by ``period``. Only the series updated by a batch are recomputed.
    """
    sliced_df = slice_at_cutoffs(
        build_store_item_series(sales, period), [period.next_day]
    )
    features_df = with_features(sliced_df, WINDOW_STATS, PRESENCE, PROMO).select(
        *SERIES_KEYS, *LIVE_FEATURES
    )
    return build_batch_log_job(features_df, "update", job_dir, latest_by(SERIES_KEYS))


def forecast_error_job(
    sales: DataFrame, forecast_table: StoredTable, horizon: DayRange, job_dir: str
) -> StreamJob:
    """Build a job that tracks the daily weighted error of a stored forecast over ``horizon``.

    A sale that has not arrived counts as 0, so the initial squared error is ``predicted ** 2``. Each arriving sale
    changes it by ``actual * (actual - 2 * predicted)``, so the stream only has to sum these deltas. The forecast table
    is partitioned by date, and each batch reads only the partitions for its own dates.
    """
    actual = col("log_sales")
    predicted = col("predicted_log")
    weight = col("weight")

    def compute_error_deltas(batch_df: DataFrame) -> DataFrame:
        error_delta = weight * actual * (actual - 2 * predicted)
        batch_dates = [
            row.sale_date for row in batch_df.select("sale_date").distinct().collect()
        ]
        return (
            batch_df.select(*BLOCK_KEYS, inline("sold"))
            .join(forecast_table.read(batch_dates), list(SALE_KEYS), "left")
            .groupBy(*BLOCK_KEYS)
            .agg(
                count(predicted).alias("reported"), F.sum(error_delta).alias("squares")
            )
        )

    def compute_daily_errors(deltas_df: DataFrame) -> DataFrame:
        initial_errors_df = forecast_table.read().select(
            "sale_date", weight, (weight * predicted * predicted).alias("squares")
        )
        nwrmsle = sqrt(try_divide(greatest(F.sum("squares"), lit(0.0)), F.sum(weight)))
        return (
            initial_errors_df.unionByName(deltas_df, allowMissingColumns=True)
            .groupBy("sale_date")
            .agg(
                coalesce(F.sum("reported"), lit(0)).alias("reported_series"),
                nwrmsle.alias("nwrmsle"),
            )
        )

    blocks_df = _collect_sales_by_block(sales.filter(horizon.holds("sale_date")))
    return build_batch_log_job(
        blocks_df,
        "update",
        job_dir,
        latest_by(BLOCK_KEYS),
        prepare=compute_error_deltas,
        finish=compute_daily_errors,
    )


def _collect_sales_by_block(sales: DataFrame) -> DataFrame:
    """Collect the distinct sales seen so far into a ``sold`` array per item, date and block of 64 store numbers.

    Unlike ``dropDuplicates``, ``collect_set`` deduplicates before the shuffle and stores many sales in one state row.
    Grouping by store block bounds the size of each set.
    """
    return (
        log_sales(sales)
        .withColumn("store_block", shiftright("store_nbr", 6))
        .groupBy(*BLOCK_KEYS)
        .agg(collect_set(struct("store_nbr", "log_sales", "promo_flag")).alias("sold"))
    )
