"""Tests that jobs writing stored tables can be interrupted at any write and rerun without losing or duplicating rows."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.awkward_rows import build_edge_case_tables
from tests.helpers import (
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
    stopped,
    write_tables,
)
from tillcast.functions.dates import wall_clock
from tillcast.plans import (
    features,
    features_sql,
    loading,
    loading_sql,
    net_sales,
    net_sales_sql,
    orders,
    orders_sql,
)
from tillcast.plans.inputs import MONTHLY_CUTOFFS, ORDER_CUTOFF
from tillcast.sources.stored_table import StoredTable


def test_resumed_backfill_computes_only_missing_cutoffs(spark, awkward_dir, tmp_path):
    with stopped(after=1):
        net_sales.net_sales_backfill(spark, awkward_dir, table_dir=str(tmp_path))
    table = StoredTable(spark, str(tmp_path))
    assert len(table.partitions()) == 12
    initial_files = set(table.read().inputFiles())
    for _ in range(2):
        resumed_df = net_sales.net_sales_backfill(
            spark, awkward_dir, table_dir=str(tmp_path)
        )
        assert_tables_equal(
            resumed_df.toArrow(), run_sql(awkward_dir, net_sales_sql.NET_SALES_BACKFILL)
        )
        assert initial_files < set(resumed_df.inputFiles())


def test_recompute_overwrites_only_requested_cutoff(
    spark, awkward_dir, empty_dir, tmp_path
):
    unchanged_cutoff, recomputed_cutoff = MONTHLY_CUTOFFS[-2:]
    before_df = net_sales.net_sales_backfill(
        spark,
        awkward_dir,
        cutoffs=[unchanged_cutoff, recomputed_cutoff],
        table_dir=str(tmp_path),
    )
    after_df = net_sales.net_sales_backfill(
        spark,
        empty_dir,
        cutoffs=[recomputed_cutoff],
        table_dir=str(tmp_path),
        recompute=True,
    )
    assert (
        collect_sorted_rows(after_df)
        == collect_sorted_rows(
            before_df.filter(col("cutoff") == wall_clock(unchanged_cutoff))
        )
        != []
    )


def test_label_refresh_is_resumable_and_idempotent(spark, awkward_dir, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with stopped(after=1):
        orders.order_labels_refresh(spark, awkward_dir, table_dir=str(tmp_path))
    assert table.properties() == {"cutoff": "2016-03-31T00:00:00"}
    for _ in range(2):
        refreshed_df = orders.order_labels_refresh(
            spark, awkward_dir, table_dir=str(tmp_path)
        )
        assert_tables_equal(
            refreshed_df.toArrow(),
            run_sql(awkward_dir, orders_sql.ORDER_LABELS_REFRESH),
        )
    assert table.properties() == {"cutoff": ORDER_CUTOFF.isoformat()}
    with pytest.raises(ValueError, match="cannot go back"):
        orders.advance_label_table(
            spark, awkward_dir, table_dir=str(tmp_path), cutoff=datetime(2016, 6, 30)
        )


def test_label_refresh_includes_late_arriving_lines_of_labelled_orders(spark, tmp_path):
    static_tables = {
        "lab_accounts": [("a", 0, 0, 0, 0)],
        "lab_orders": [
            (order_id, "a", datetime(2015 + order_id, 1, 5), 10, "New", None)
            for order_id in range(3)
        ],
        "lab_products": [
            ("d", None, "Denture", "LAB", 1),
            ("i", "Fixed", "Implant", "LAB", 1),
        ],
    }

    def write_snapshot(name, *lines):
        rows = [
            (1, *keys, Decimal(charge), Decimal(1), "New", None, None, None)
            for *keys, charge in lines
        ]
        return write_tables(tmp_path / name, **static_tables, lab_order_lines=rows)

    before_dir = write_snapshot("before", (0, "d", 1), (1, "d", 10))
    after_dir = write_snapshot(
        "after", (1, "d", 10), (1, "d", 5), (1, "i", 7), (2, "d", 3)
    )
    orders.advance_label_table(
        spark, before_dir, table_dir=f"{tmp_path}/labels", cutoff=datetime(2016, 3, 31)
    )
    refreshed_df = orders.order_labels_refresh(
        spark, after_dir, table_dir=f"{tmp_path}/labels"
    )
    assert collect_sorted_rows(refreshed_df.drop("is_new")) == collect_sorted_rows(
        orders.order_labels(spark, after_dir)
    )
    assert collect_sorted_rows(
        refreshed_df, "order_id", "product_line", "total_charge", "is_new"
    ) == [
        (1, "pl_Denture", 15, False),
        (1, "pl_Implant", 7, True),
        (2, "pl_Denture", 3, True),
    ]


def test_feed_upsert_rewrites_only_affected_date_partition(spark, tmp_path):
    sales = [
        (day, date(2017, 8, day), 2, item, 1.0, False)
        for day in (1, 2, 3)
        for item in (3, 4)
    ]
    initial_dir = write_tables(tmp_path / "a", daily_sales=sales)
    before_df = loading.sales_feed_upsert(spark, initial_dir, table_dir=f"{tmp_path}/t")
    feed_dir = write_tables(
        tmp_path / "b",
        sales_feed=[(1, "night.csv", datetime(2017, 8, 9), "2,2017-08-02,2,3,9,")],
    )
    after_df = loading.sales_feed_upsert(spark, feed_dir, table_dir=f"{tmp_path}/t")
    changed_files = set(after_df.inputFiles()) ^ set(before_df.inputFiles())
    assert {path.split("/")[-2] for path in changed_files} == {"sale_date=2017-08-02"}
    assert collect_sorted_rows(after_df, "unit_sales", "origin") == [
        (1.0, "kept")
    ] * 5 + [(9.0, "updated")]


def test_feature_append_hides_uncommitted_writes_and_overwrites_cutoff_on_rerun(
    spark, awkward_dir, tmp_path
):
    with stopped(after=1):
        features.feature_table_append(spark, awkward_dir, table_dir=str(tmp_path))
    assert StoredTable(spark, str(tmp_path)).partitions() == {"2017-08-02"}
    features_df = features.feature_table_append(
        spark, awkward_dir, table_dir=str(tmp_path)
    )
    assert_tables_equal(
        features_df.toArrow(), run_sql(awkward_dir, features_sql.FEATURE_TABLE_APPEND)
    )


def test_feed_ingest_does_not_duplicate_lines_on_rerun(spark, awkward_dir, tmp_path):
    with stopped(after=1):
        loading.sales_feed_ingest(spark, awkward_dir, output_dir=str(tmp_path))
    for _ in range(2):
        ingested_df = loading.sales_feed_ingest(
            spark, awkward_dir, output_dir=str(tmp_path)
        )
        assert_tables_equal(
            ingested_df.toArrow(), run_sql(awkward_dir, loading_sql.SALES_FEED_INGEST)
        )
    assert "2016-02-29" in StoredTable(spark, f"{tmp_path}/sales").partitions()
    quarantined_rows = collect_sorted_rows(
        StoredTable(spark, f"{tmp_path}/quarantine").read(),
        "file_name",
        "raw_line",
        "reason",
    )
    assert ("night.csv", "5;2017-08-01;1;10;1;True", "field_count") in quarantined_rows
    assert {reason for *_, reason in quarantined_rows} == {"field_count", "bad_value"}


def test_feed_ingest_preserves_lines_from_earlier_batches(spark, awkward_dir, tmp_path):
    feed = build_edge_case_tables()["sales_feed"]
    for batch_index, lines in enumerate((feed[6:], feed[:8])):
        feed_dir = write_tables(tmp_path / f"night{batch_index}", sales_feed=lines)
        ingested_df = loading.sales_feed_ingest(
            spark, feed_dir, output_dir=f"{tmp_path}/out"
        )
    assert_tables_equal(
        ingested_df.toArrow(), run_sql(awkward_dir, loading_sql.SALES_FEED_INGEST)
    )


def test_feed_upsert_is_resumable_and_idempotent(spark, awkward_dir, tmp_path):
    with stopped(after=1):
        loading.sales_feed_upsert(spark, awkward_dir, table_dir=str(tmp_path))
    assert StoredTable(spark, str(tmp_path)).read().count() == len(
        set(build_edge_case_tables()["daily_sales"])
    )
    for _ in range(2):
        merged_df = loading.sales_feed_upsert(
            spark, awkward_dir, table_dir=str(tmp_path)
        )
        assert_tables_equal(
            merged_df.toArrow(), run_sql(awkward_dir, loading_sql.SALES_FEED_UPSERT)
        )


def test_stale_feed_does_not_overwrite_newer_records(spark, tmp_path):
    for day, units in ((16, ""), (15, "9")):
        line = (
            1,
            "night.csv",
            datetime(2017, 8, day),
            f"1,2017-08-01,2,3,{units},True",
        )
        feed_dir = write_tables(tmp_path / f"night{day}", sales_feed=[line])
        merged_df = loading.sales_feed_upsert(
            spark, feed_dir, table_dir=f"{tmp_path}/sales"
        )
    assert collect_sorted_rows(merged_df) == [
        (1, date(2017, 8, 1), 2, 3, None, True, "inserted")
    ]
