"""Tests for the physical plan properties that let jobs scale to large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.helpers import get_physical_plan, collect_sorted_rows
from tillcast.catalog import JOBS
from tillcast.operators.joins import lookup_join, salted_join
from tillcast.session import session_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Lower the thresholds so a test-sized partition counts as skewed, and turn off the session's forced skew optimization.
SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
}


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 100 != 1, col("id") % 1000)
    return spark.range(60_000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize(
    "name",
    [
        "series_dense",
        "timespan_slice",
        "series_trend",
        "features_window_stats",
        "features_presence",
        "features_weekday",
        "features_rolling_daily",
    ],
)
def test_series_features_use_one_shuffle_and_no_joins_or_python_udfs(
    spark, small_dir, name
):
    plan = get_physical_plan(JOBS[name](spark, small_dir))
    assert plan.count("Exchange") == 1
    assert "partial_collect_set" in plan
    assert not re.search("Join|Python|Arrow", plan)


def test_sales_scan_pushes_down_date_filter_and_prunes_columns(spark, small_dir):
    plan = get_physical_plan(JOBS["features_lags"](spark, small_dir))
    assert "GreaterThanOrEqual(sale_date,2017-01-01)" in plan
    assert (
        "ReadSchema: struct<sale_date:date,store_nbr:bigint,item_nbr:bigint,unit_sales:double>"
        in plan
    )


def test_net_sales_prunes_unused_order_line_columns(spark, small_dir):
    plan = get_physical_plan(JOBS["customer_net_sales"](spark, small_dir))
    assert "LessThanOrEqual(date_invoiced,2018-03-31T00:00)" in plan
    assert (
        "struct<order_id:bigint,product_id:string,total_charge:decimal(14,2),transaction_type:string>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "order_labels",
        "customer_net_sales",
        "customer_cutoff_calendar",
        "order_line_filter_audit",
        "forecast_backtest",
        "sales_outliers_by_store",
        "store_day_overview",
        "oil_trend",
        "store_calendar_gaps",
    ],
)
def test_no_broadcast_or_cross_join_when_auto_broadcast_is_disabled(
    spark, small_dir, name
):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Broadcast|Cartesian", get_physical_plan(JOBS[name](spark, small_dir))
        )


def test_lookup_join_enables_skew_optimization_unlike_plain_join(spark, skewed):
    with session_settings(spark, SKEW_JOIN_CONF):
        min_ids_df = skewed.groupBy("key").agg(F.min("id").alias("first"))
        joined_dfs = skewed.join(min_ids_df, "key", "left"), lookup_join(
            skewed, min_ids_df, ["key"]
        )
        plain_df, lookup_df = (
            df.groupBy("key").agg(F.sum(col("id") - col("first"))) for df in joined_dfs
        )
        assert collect_sorted_rows(lookup_df) == collect_sorted_rows(plain_df)
        assert "skew=true" in get_physical_plan(lookup_df)
        assert "skew=true" not in get_physical_plan(plain_df)


def test_salted_join_matches_plain_join(spark, skewed):
    names_df = spark.range(500).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )
    assert collect_sorted_rows(
        salted_join(skewed, names_df, ["key"], "id", salts=5)
    ) == collect_sorted_rows(skewed.join(names_df, "key"))
