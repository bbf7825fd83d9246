"""Data quality jobs that validate the inputs to labels and forecasts."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillcast.functions.dates import DayRange
from tillcast.operators.audits import (
    build_check_report,
    first_failed_check,
    flag_known_keys,
    count_if_null,
)
from tillcast.operators.customers import LABEL_RULES, OrderRules, get_eligible_customers
from tillcast.operators.joins import lookup_join
from tillcast.operators.labels import MONEY_TOTAL_TYPE
from tillcast.operators.schedules import Schedule, compute_cutoff_coverage
from tillcast.operators.series import SERIES_KEYS
from tillcast.operators.store_days import find_calendar_gaps, compute_series_counts
from tillcast.plans.inputs import (
    BOOSTED_SCHEDULE,
    EARLY_BOOSTED_SCHEDULE,
    MULTIGRAIN_SCHEDULE,
    ORDER_CUTOFF,
    SALES_PERIOD,
    read_order_tables,
)
from tillcast.sources.literals import create_literal_df
from tillcast.sources.tables import read_table

SCHEDULES = {
    "boosted_1": BOOSTED_SCHEDULE,
    "boosted_2": EARLY_BOOSTED_SCHEDULE,
    "multigrain": MULTIGRAIN_SCHEDULE,
}


def order_line_filter_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = ORDER_CUTOFF,
    rules: OrderRules = LABEL_RULES,
) -> DataFrame:
    """Reconcile labels with raw order lines: line counts and charges by first failed check, or ``kept`` if all pass."""
    tables = read_order_tables(spark, data_dir)
    order_checks = {
        "customer": col("eligible_since").isNotNull(),
        "period": rules.invoiced_by(cutoff),
    }
    line_checks = {
        "product": col("has_product"),
        **rules.product_tests(),
        "transaction_type": rules.transaction_counts(),
    }
    orders = lookup_join(
        tables.orders, get_eligible_customers(tables, cutoff, rules), ["doctor_id"]
    ).select(
        "order_id",
        lit(True).alias("has_order"),
        first_failed_check(order_checks).alias("order_failure"),
    )
    lines = (
        tables.lines.join(
            tables.products.withColumn("has_product", lit(True)), "product_id", "left"
        )
        .groupBy("order_id", first_failed_check(line_checks).alias("line_failure"))
        .agg(count("*").alias("lines"), F.sum("total_charge").alias("charge"))
    )
    outcome = coalesce(
        first_failed_check({"order": col("has_order")}),
        "order_failure",
        "line_failure",
        lit("kept"),
    )
    return (
        lines.join(orders, "order_id", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("lines").alias("line_count"),
            coalesce(F.sum("charge"), lit(0))
            .cast(MONEY_TOTAL_TYPE)
            .alias("total_charge"),
        )
    )


def order_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders and lines that would be silently dropped or double-counted in the labels."""
    tables = read_order_tables(spark, data_dir)
    distinct_lines = tables.lines.groupBy(*tables.lines.columns).agg(
        count("*").alias("copies")
    )
    lines = (
        lookup_join(
            distinct_lines,
            flag_known_keys(tables.products, "product_id", "has_product"),
            ["product_id"],
        )
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("lines"),
            F.sum(count_if_null("has_product", "copies")).alias("without_product"),
            F.sum(count_if_null("total_charge", "copies")).alias("without_charge"),
            F.sum(col("copies") - 1).alias("repeats"),
        )
    )
    accounts = flag_known_keys(
        tables.accounts.withColumnRenamed("account_id", "doctor_id"),
        "doctor_id",
        "has_account",
    )
    orders = lookup_join(tables.orders, accounts, ["doctor_id"]).withColumn(
        "orders", lit(1)
    )
    return build_check_report(
        orders.join(lines, "order_id", "full"),
        {
            "order_without_account": ("orders", count_if_null("has_account", "orders")),
            "order_not_invoiced": ("orders", count_if_null("date_invoiced", "orders")),
            "order_without_lines": ("orders", count_if_null("lines", "orders")),
            "line_without_order": ("lines", count_if_null("orders", "lines")),
            "line_without_product": ("lines", col("without_product")),
            "line_without_charge": ("lines", col("without_charge")),
            "line_repeated": ("lines", col("repeats")),
        },
    )


def grocery_integrity_report(
    spark: SparkSession, data_dir: str, *, period: DayRange = SALES_PERIOD
) -> DataFrame:
    """Count duplicate sales, unknown items and stores, nulls, negative units, and requests with no sales history."""
    sales = compute_series_counts(
        read_table(spark, data_dir, "daily_sales"),
        null_units=col("unit_sales").isNull(),
        negative_units=col("unit_sales") < 0,
        null_promotion=col("onpromotion").isNull(),
        history=period.holds("sale_date"),
    )
    requests = read_table(spark, data_dir, "forecast_requests")
    counts = sales.join(
        requests.groupBy(*SERIES_KEYS).agg(count("*").alias("requests")),
        list(SERIES_KEYS),
        "full",
    )
    for table, key in (("grocery_items", "item_nbr"), ("grocery_stores", "store_nbr")):
        counts = lookup_join(
            counts,
            flag_known_keys(read_table(spark, data_dir, table), key, f"has_{key}"),
            [key],
        )
    return build_check_report(
        counts,
        {
            "sale_repeated": ("rows", col("rows") - col("days")),
            "sale_unknown_item": ("rows", count_if_null("has_item_nbr", "rows")),
            "sale_unknown_store": ("rows", count_if_null("has_store_nbr", "rows")),
            "sale_null_units": ("rows", col("null_units")),
            "sale_negative_units": ("rows", col("negative_units")),
            "sale_null_promotion": ("rows", col("null_promotion")),
            "request_unknown_item": (
                "requests",
                count_if_null("has_item_nbr", "requests"),
            ),
            "request_without_history": (
                "requests",
                when(col("history") > 0, 0).otherwise(col("requests")),
            ),
        },
    )


def store_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a store has no sales rows, which the features would treat as zero sales."""
    return find_calendar_gaps(read_table(spark, data_dir, "daily_sales"))


def cutoff_schedule_check(
    spark: SparkSession,
    data_dir: str,
    *,
    schedules: Mapping[str, Schedule] = SCHEDULES,
    period: DayRange = SALES_PERIOD,
) -> DataFrame:
    """Report feature and target data coverage for each cutoff, and whether its targets leak into validation."""
    rows = [
        (name, cutoff, split, cutoff in schedule.leaking_cutoffs())
        for name, schedule in schedules.items()
        for cutoff, split in schedule.splits
    ]
    cutoffs = [cutoff for _, cutoff, _, _ in rows]
    sales = read_table(spark, data_dir, "daily_sales").filter(period.holds("sale_date"))
    return (
        create_literal_df(
            spark,
            rows,
            "schedule string, cutoff date, split string, overlaps_validation boolean",
        )
        .join(
            compute_cutoff_coverage(
                sales.select("sale_date").distinct(), ["sale_date"], cutoffs, "days"
            ),
            "cutoff",
        )
        .join(compute_cutoff_coverage(sales, SERIES_KEYS, cutoffs, "series"), "cutoff")
        .select(
            "schedule",
            "cutoff",
            "split",
            col("history_days").cast("int"),
            "history_series",
            col("label_days").cast("int"),
            "label_series",
            "overlaps_validation",
        )
    )
