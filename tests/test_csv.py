import re
from datetime import date

import pytest
from tests.helpers import get_physical_plan, collect_sorted_rows
from tillcast.operators.profiles import reconcile_tables
from tillcast.plans.loading import export_csv_tables, load_csv_tables
from tillcast.sources.tables import GROCERY_TABLES, read_table

SCHEMA = "id bigint, day date, units double, flag boolean"


def test_csv_round_trip_preserves_rows_after_partial_load(spark, awkward_dir, tmp_path):
    export_csv_tables(spark, awkward_dir, csv_dir=f"{tmp_path}/csv")
    load_csv_tables(
        spark,
        f"{tmp_path}/tables",
        csv_dir=f"{tmp_path}/csv",
        tables=GROCERY_TABLES[:2],
    )
    report_df = load_csv_tables(spark, f"{tmp_path}/tables", csv_dir=f"{tmp_path}/csv")
    row_counts = dict(collect_sorted_rows(report_df, "table_name", "row_count"))
    for table_name in GROCERY_TABLES:
        expected = collect_sorted_rows(
            read_table(spark, awkward_dir, table_name).replace("", None)
        )
        assert (
            collect_sorted_rows(read_table(spark, f"{tmp_path}/tables", table_name))
            == expected
        )
        assert row_counts[table_name] == len(expected)


def test_reconciliation_scales_partitions_with_row_count_and_stays_exact(spark):
    units_expr = "array(0D, -0D, double('nan'), NULL, 1.5D)[int(id % 5)] AS units"
    for num_rows, num_partitions in ((15_000, 150), (30_000, 300)):
        sales_df = spark.range(num_rows, numPartitions=2).selectExpr(
            "xxhash64(id) AS id", units_expr
        )
        report_df = reconcile_tables({"sales": sales_df}, cells_per_task=200)
        assert re.search(
            rf"hashpartitioning\(xxhash64\(.*\), {num_partitions}\)",
            get_physical_plan(report_df),
        )
        assert (
            len(re.findall(r"hashpartitioning\(.*whole", get_physical_plan(report_df)))
            == 1
        )
        counts = collect_sorted_rows(
            report_df, "column_name", "row_count", "null_count", "distinct_count"
        )
        assert counts == [
            ("id", num_rows, 0, num_rows),
            ("units", num_rows, num_rows // 5, 3),
        ]
