"""Jobs that aggregate customer net sales before and after a cutoff."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, explode, lit, upper, when

from tillcast.functions.dates import add_months, wall_clock
from tillcast.functions.sketches import distinct_sketch, estimate_union_size
from tillcast.models.customer_value import fit_customer_value
from tillcast.operators.customers import NET_SALES_RULES, OrderRules
from tillcast.operators.labels import MONEY_TOTAL_TYPE
from tillcast.operators.net_sales import (
    MonthWindows,
    net_sales,
    build_net_sales_history,
)
from tillcast.plans.inputs import MONTHLY_CUTOFFS, ORDER_CUTOFF, read_order_tables
from tillcast.sources.stored_table import StoredTable
from tillcast.sources.workspace import materialize, new_scratch_path

WINDOWS = MonthWindows()


def customer_net_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = ORDER_CUTOFF,
    windows: MonthWindows = WINDOWS,
    rules: OrderRules = NET_SALES_RULES,
) -> DataFrame:
    """Return each eligible customer's net sales in the month windows around the cutoff, ordered by customer."""
    sales_df = net_sales(read_order_tables(spark, data_dir), [cutoff], rules, windows)
    return sales_df.drop("first_invoiced").orderBy("doctor_id")


def net_sales_as_of_cutoff(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = ORDER_CUTOFF,
    windows: MonthWindows = WINDOWS,
    rules: OrderRules = NET_SALES_RULES,
) -> DataFrame:
    """Return point-in-time net sales from orders invoiced by the cutoff, the only data available at scoring time."""
    sales_df = net_sales(
        read_order_tables(spark, data_dir), [cutoff], rules, windows, known_until=cutoff
    )
    return sales_df.drop("first_invoiced")


def net_sales_by_product_line(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = ORDER_CUTOFF,
    windows: MonthWindows = WINDOWS,
    rules: OrderRules = NET_SALES_RULES,
) -> DataFrame:
    """Return net sales per customer and upper-cased product line, to show where spend is growing or declining."""
    tables = read_order_tables(spark, data_dir)
    tables = tables._replace(
        products=tables.products.withColumn("product_line", upper("product_line"))
    )
    return net_sales(tables, [cutoff], rules, windows, by=["product_line"]).drop(
        "cutoff", "first_invoiced"
    )


def net_sales_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[datetime] = MONTHLY_CUTOFFS,
    table_dir: str | None = None,
    recompute: bool = False,
    cutoffs_per_pass: int = 12,
    windows: MonthWindows = WINDOWS,
    rules: OrderRules = NET_SALES_RULES,
) -> DataFrame:
    """Backfill a table, partitioned by cutoff, with past net sales and non-overlapping future labels.

    Each batch scans the orders once and commits its cutoffs atomically. Completed cutoffs are recorded and skipped, so
    an interrupted backfill can resume; ``recompute`` overwrites only the partitions for the given cutoffs.
    """
    table = StoredTable(
        spark, table_dir or new_scratch_path(spark, "net_sales"), partition_by="cutoff"
    )
    tables = read_order_tables(spark, data_dir)
    completed = set(table.properties().get("finished_cutoffs", []))
    pending = sorted(
        {
            cutoff
            for cutoff in cutoffs
            if recompute or cutoff.isoformat() not in completed
        }
    )
    for start in range(0, len(pending), cutoffs_per_pass):
        batch = pending[start : start + cutoffs_per_pass]
        completed.update(cutoff.isoformat() for cutoff in batch)
        history_df = build_net_sales_history(tables, batch, rules, windows)
        table.replace_partitions(
            history_df, batch, {"finished_cutoffs": sorted(completed)}
        )
    return table.read()


def future_net_sales_model(
    spark: SparkSession,
    data_dir: str,
    *,
    training_cutoffs: Sequence[datetime] = MONTHLY_CUTOFFS[:12],
    cutoff: datetime = ORDER_CUTOFF,
    rules: OrderRules = NET_SALES_RULES,
) -> DataFrame:
    """Predict each customer's log net sales for the 12 months after the cutoff, using lookback windows as features."""
    windows = MonthWindows(future=(12,))
    if windows.end(max(training_cutoffs)) > cutoff:
        raise ValueError(
            "Training labels must end by the cutoff, or the model would learn from what it predicts."
        )
    history = build_net_sales_history(
        read_order_tables(spark, data_dir), [*training_cutoffs, cutoff], rules, windows
    )
    history = materialize(history, "customer_history")
    is_scoring_cutoff = col("cutoff") == wall_clock(cutoff)
    model = fit_customer_value(
        history.filter(~is_scoring_cutoff), windows.past_columns(), "future12_net_sales"
    )
    return model.predict(history.filter(is_scoring_cutoff)).select(
        "doctor_id",
        "month12_net_sales",
        model.label().alias("actual_log"),
        "predicted_log",
    )


def customer_lapse_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[datetime] = MONTHLY_CUTOFFS,
    rules: OrderRules = NET_SALES_RULES,
) -> DataFrame:
    """Compute the share of customers with no positive net sales in the year after each cutoff, by purchase recency.

    ``recency_months`` is the shortest lookback window with positive net sales, or null if there is none.
    ``lost_sales`` is the lapsed customers' net sales in the year before the cutoff.
    """
    windows = MonthWindows(future=(12,))
    recency = coalesce(
        *[when(col(f"month{months}_net_sales") > 0, months) for months in windows.past]
    )
    lapsed = col("future12_net_sales") <= 0
    return (
        build_net_sales_history(
            read_order_tables(spark, data_dir), cutoffs, rules, windows
        )
        .groupBy("cutoff", recency.alias("recency_months"))
        .agg(
            count("*").alias("customers"),
            avg(lapsed.cast("int")).alias("lapse_rate"),
            F.sum(when(lapsed, col("month12_net_sales")).otherwise(0))
            .cast(MONEY_TOTAL_TYPE)
            .alias("lost_sales"),
        )
    )


def approx_buyers_per_product_line(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = ORDER_CUTOFF,
    months: Sequence[int] = WINDOWS.past,
) -> DataFrame:
    """Estimate distinct buyers and orders per product line and lookback window, across all accounts.

    The windows are nested, so each order line is sketched once, in the shortest window that contains it, and longer
    windows are computed as unions of those sketches.
    """
    tables = read_order_tables(spark, data_dir)
    months = sorted(set(months))
    in_window = {
        k: col("date_invoiced").between(
            wall_clock(add_months(cutoff, -k)), wall_clock(cutoff)
        )
        for k in months
    }
    min_window = coalesce(*[when(condition, k) for k, condition in in_window.items()])
    orders = tables.orders.filter(in_window[months[-1]]).select(
        "order_id", "doctor_id", min_window.alias("shortest")
    )
    products = tables.products.select(
        "product_id", upper("product_line").alias("product_line")
    ).dropna()
    return (
        tables.lines.filter(NET_SALES_RULES.transaction_counts())
        .join(products, "product_id")
        .join(orders, "order_id")
        .groupBy("product_line", "shortest")
        .agg(
            count("*").alias("lines"),
            distinct_sketch("doctor_id").alias("buyers"),
            distinct_sketch("order_id").alias("orders"),
        )
        .withColumn("months", explode(lit(months)))
        .filter(col("months") >= col("shortest"))
        .groupBy("product_line", "months")
        .agg(
            F.sum("lines").alias("line_count"),
            estimate_union_size("buyers").alias("buyer_estimate"),
            estimate_union_size("orders").alias("order_estimate"),
        )
    )
