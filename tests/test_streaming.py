import math
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from tests.helpers import (
    build_arrow_table,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
    stopped,
    write_tables,
)
from tillcast.functions.dates import DayRange
from tillcast.operators.customers import LABEL_RULES
from tillcast.plans.inputs import ORDER_CUTOFF, read_order_tables
from tillcast.sources.literals import create_literal_df
from tillcast.sources.stored_table import StoredTable
from tillcast.sources.streams import read_stream
from tillcast.streaming import replays, replays_sql
from tillcast.streaming.orders import order_labels_job
from tillcast.streaming.runtime import BatchLog, combine_within_tasks, latest_by
from tillcast.streaming.sales import feed_upsert_job, forecast_error_job, item_daily_job

DAY = date(2017, 8, 1)


class StreamInputDir:
    """A streaming source directory to which a test writes one file per micro-batch."""

    def __init__(self, spark, parent: Path, name: str) -> None:
        self.name = name
        self.folder = parent / f"{name}.parquet"
        self.numbers = count()
        self.folder.mkdir()
        self.stream = read_stream(spark, str(self.folder), name, files_per_batch=1)

    def deliver(self, *rows: tuple) -> None:
        pq.write_table(
            build_arrow_table(self.name, rows),
            self.folder / f"{next(self.numbers)}.parquet",
        )


@pytest.mark.parametrize(
    ("name", "writes_before_stop"),
    [
        ("stream_feed_upsert", 4),
        ("stream_item_daily", 2),
        ("stream_series_features", 2),
        ("stream_forecast_error", 3),
        ("stream_net_sales", 2),
        ("stream_order_labels", 3),
    ],
)
def test_job_interrupted_in_second_batch_resumes_with_complete_result(
    spark, awkward_dir, tmp_path, name, writes_before_stop
):
    with stopped(after=writes_before_stop):
        getattr(replays, name)(spark, awkward_dir, job_dir=str(tmp_path))
    assert [path.name for path in tmp_path.glob("checkpoint/commits/[0-9]")] == ["0"]
    resumed_df = getattr(replays, name)(spark, awkward_dir, job_dir=str(tmp_path))
    assert_tables_equal(
        resumed_df.toArrow(), run_sql(awkward_dir, getattr(replays_sql, name.upper()))
    )


@pytest.mark.parametrize(
    "name", ["stream_feed_upsert", "stream_item_daily", "stream_net_sales"]
)
def test_batch_committed_just_before_interruption_is_not_duplicated(
    spark, awkward_dir, tmp_path, name
):
    with stopped(after=2, just_published=True):
        getattr(replays, name)(spark, awkward_dir, job_dir=str(tmp_path))
    resumed_df = getattr(replays, name)(spark, awkward_dir, job_dir=str(tmp_path))
    assert_tables_equal(
        resumed_df.toArrow(), run_sql(awkward_dir, getattr(replays_sql, name.upper()))
    )


def test_item_totals_update_each_batch_and_ignore_late_duplicates(spark, tmp_path):
    sales_source = StreamInputDir(spark, tmp_path, "daily_sales")
    job = item_daily_job(sales_source.stream, f"{tmp_path}/job")
    sale = (1, DAY, 1, 10, 3.0, True)
    sales_source.deliver(sale, sale)
    assert collect_sorted_rows(job.catch_up()) == [
        (10, DAY, 1, pytest.approx(math.log(4)), 1)
    ]
    sales_source.deliver(sale, (2, DAY, 2, 10, -1.0, None))
    assert collect_sorted_rows(job.catch_up()) == [
        (10, DAY, 2, pytest.approx(math.log(4)), 1)
    ]


def test_first_run_sets_state_partition_count(spark, tmp_path):
    sales_source = StreamInputDir(spark, tmp_path, "daily_sales")
    sales_source.deliver((1, DAY, 1, 10, 3.0, True))
    item_daily_job(sales_source.stream, f"{tmp_path}/job").catch_up(state_partitions=3)
    assert sorted(
        path.name for path in tmp_path.glob("job/checkpoint/state/0/[0-9]")
    ) == ["0", "1", "2"]


def test_sales_batch_reads_only_matching_forecast_partitions(spark, tmp_path):
    date_range = DayRange(DAY, date(2017, 8, 2))
    forecast_table = StoredTable(
        spark, f"{tmp_path}/forecast", partition_by="sale_date"
    )
    schema = "sale_date date, store_nbr bigint, item_nbr bigint, weight double, predicted_log double"
    forecast_table.replace(
        create_literal_df(
            spark,
            [(day, 1, 10, 1.0, 2.0) for day in (date_range.first, date_range.last)],
            schema,
        )
    )
    sales_source = StreamInputDir(spark, tmp_path, "daily_sales")
    sales_source.deliver((1, DAY, 1, 10, math.expm1(0.5), True))
    job = forecast_error_job(
        sales_source.stream, forecast_table, date_range, f"{tmp_path}/job"
    )
    with mock.patch.object(
        forecast_table, "read", wraps=forecast_table.read
    ) as read_spy:
        job.start(state_partitions=1, availableNow=True).awaitTermination()
    read_spy.assert_called_once_with([DAY])
    assert collect_sorted_rows(job.result()) == [
        (date_range.first, 1, pytest.approx(1.5)),
        (date_range.last, 0, 2.0),
    ]


def test_multi_file_table_is_replayed_in_place(spark, tmp_path):
    sales_source = StreamInputDir(spark, tmp_path, "daily_sales")
    for store in range(4):
        sales_source.deliver((store, DAY, store, 10, None, None))
    totals_df = replays.stream_item_daily(
        spark, str(tmp_path), batches=2, job_dir=f"{tmp_path}/job"
    )
    assert collect_sorted_rows(totals_df) == [(10, DAY, 4, 0.0, 0)]
    assert sorted(path.name for path in (tmp_path / "job").iterdir()) == [
        "checkpoint",
        "result",
    ]
    assert StoredTable(spark, f"{tmp_path}/job/result").partitions() == {"0", "1"}


def test_late_arriving_older_version_only_increments_version_count(spark, tmp_path):
    feed_source = StreamInputDir(spark, tmp_path, "sales_feed")
    job = feed_upsert_job(feed_source.stream, f"{tmp_path}/job")
    feed_source.deliver((1, "b.csv", datetime(2017, 8, 3), "7,2017-08-01,1,10,5,True"))
    job.catch_up()
    # The second line is intentionally malformed.
    feed_source.deliver(
        (2, "a.csv", datetime(2017, 8, 2), "7,2017-08-01,1,10,4,"),
        (3, "a.csv", datetime(2017, 8, 2), "7;x"),
    )
    assert collect_sorted_rows(job.catch_up(), "line_id", "unit_sales", "versions") == [
        (1, 5.0, 2)
    ]
    assert collect_sorted_rows(
        StoredTable(spark, f"{tmp_path}/job/quarantine").read(), "line_id", "reason"
    ) == [(3, "field_count")]


def test_order_line_is_buffered_until_order_arrives_and_customer_is_eligible(
    spark, tmp_path
):
    static_dir = write_tables(
        tmp_path / "still",
        lab_accounts=[("a", 0, 0, 0, 0)],
        lab_products=[("p", "Fixed", "Denture", "LAB", 1)],
    )
    orders_source = StreamInputDir(spark, tmp_path, "lab_orders")
    lines_source = StreamInputDir(spark, tmp_path, "lab_order_lines")
    tables = read_order_tables(spark, static_dir)._replace(
        orders=orders_source.stream, lines=lines_source.stream
    )
    job = order_labels_job(tables, ORDER_CUTOFF, LABEL_RULES, f"{tmp_path}/job")
    line = (1, 1, "p", Decimal("10.00"), Decimal("1"), "New", None, None, None)
    lines_source.deliver(line)
    assert job.catch_up().isEmpty()
    orders_source.deliver((1, "a", datetime(2012, 1, 1), 20, "Remake", None))
    assert job.catch_up().isEmpty()
    orders_source.deliver(
        (2, "a", datetime(2017, 1, 1), 10, "New", None),
        (3, "a", datetime(2017, 1, 2), 10, "New", None),
    )
    lines_source.deliver(line)
    assert collect_sorted_rows(
        job.catch_up(), "order_id", "product_line", "total_charge"
    ) == [(1, "pl_Denture", Decimal("20.00"))]


def test_batch_log_compaction_reduces_partitions_and_preserves_results(spark, tmp_path):
    sum_log = BatchLog(
        spark,
        f"{tmp_path}/sums",
        lambda df: df.groupBy("key").sum("n").toDF("key", "n"),
        fold_every=2,
    )
    latest_log = BatchLog(spark, f"{tmp_path}/latest", latest_by(["key"]), fold_every=2)
    for batch_id in range(7):
        for log in (sum_log, latest_log):
            log.write(
                create_literal_df(
                    spark, [(batch_id % 3, batch_id)], "key int, n bigint"
                ),
                batch_id,
            )
    assert (
        sum_log.table.partitions() == latest_log.table.partitions() == {"3", "5", "6"}
    )
    assert collect_sorted_rows(sum_log.read()) == [(0, 9), (1, 5), (2, 7)]
    assert collect_sorted_rows(latest_log.read()) == [(0, 6), (1, 4), (2, 5)]


def test_map_side_combine_emits_one_row_per_key_per_task(spark):
    is_hot_key = col("id") % 2 == 0
    amount = when(is_hot_key, lit(Decimal("0.01"))).cast("decimal(24,2)")
    df = spark.range(60_000, numPartitions=2).select(
        when(is_hot_key, "hot").alias("key"), amount.alias("n")
    )
    assert (
        collect_sorted_rows(combine_within_tasks(df, ["key"]))
        == [(None, None)] * 2 + [("hot", Decimal("150.00"))] * 2
    )
