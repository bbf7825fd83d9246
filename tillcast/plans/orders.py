"""Jobs that filter customers and order lines and aggregate them into spend labels."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat, desc, lit, row_number, to_date

from tillcast.functions.dates import add_months, wall_clock
from tillcast.models.purchases import fit_purchase_probability, purchase_pairs
from tillcast.operators.customers import (
    EXCLUDED_LINES,
    INCLUDED_LINES,
    LABEL_RULES,
    OrderRules,
    get_customer_order_lines,
    get_customer_orders,
    get_eligible_customers,
    get_qualifying_lines,
)
from tillcast.operators.labels import (
    LABEL_COLUMNS,
    compare_labels,
    aggregate_customer_labels,
    aggregate_order_labels,
)
from tillcast.operators.net_sales import MonthWindows, with_cutoffs
from tillcast.plans.inputs import MONTHLY_CUTOFFS, ORDER_CUTOFF, read_order_tables
from tillcast.sources.stored_table import StoredTable
from tillcast.sources.workspace import materialize, new_scratch_path

CALENDAR_WINDOWS = MonthWindows(past=(1, 2, 3, 4, 5, 6, 12, 18, 24))
PREVIOUS_ORDER_CUTOFF = add_months(ORDER_CUTOFF, -12)

LINE_COLUMNS = (
    "order_id",
    "doctor_id",
    "date_invoiced",
    "total_charge",
    "product_group",
    "product_line",
    "quantity",
)
LINE_DETAIL_COLUMNS = (
    "transaction_type",
    "remake_discount",
    "discount",
    "product_id",
    "discount_id",
    "due_date",
    "order_product_id",
    "department_id",
)


def active_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = ORDER_CUTOFF,
    rules: OrderRules = LABEL_RULES,
) -> DataFrame:
    """Return customers in good standing who placed a new order at the main facility by the cutoff."""
    return get_eligible_customers(
        read_order_tables(spark, data_dir), cutoff, rules
    ).select("doctor_id")


def customer_cutoff_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[datetime] = MONTHLY_CUTOFFS,
    windows: MonthWindows = CALENDAR_WINDOWS,
    rules: OrderRules = LABEL_RULES,
) -> DataFrame:
    """Return one row per cutoff and eligible customer, with a row label and the month window boundaries."""
    customers = get_eligible_customers(
        read_order_tables(spark, data_dir), max(cutoffs), rules
    )
    calendar_df = with_cutoffs(customers, cutoffs, windows).filter(
        col("eligible_since") <= col("cutoff")
    )
    row_label = concat(to_date("cutoff").cast("string"), lit(" "), "doctor_id")
    cutoff_col, *boundary_cols = windows.bounds(cutoffs[0])
    return calendar_df.select(
        "doctor_id", cutoff_col, row_label.alias("row_label"), *boundary_cols
    )


def order_lines_not_excluded(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = ORDER_CUTOFF,
    excluded_lines: Sequence[str] = EXCLUDED_LINES,
) -> DataFrame:
    """Return the order lines used for labels: eligible customers' new lines outside the excluded product lines."""
    rules = OrderRules(excluded_lines=excluded_lines)
    return get_customer_order_lines(
        read_order_tables(spark, data_dir), cutoff, rules
    ).select(*LINE_COLUMNS)


def order_lines_included(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = ORDER_CUTOFF,
    included_lines: Sequence[str] = INCLUDED_LINES,
) -> DataFrame:
    """Return the line details used for net sales: eligible customers' new lines in the included product lines."""
    rules = OrderRules(included_lines=included_lines)
    lines = get_customer_order_lines(read_order_tables(spark, data_dir), cutoff, rules)
    return lines.select(*LINE_COLUMNS, *LINE_DETAIL_COLUMNS)


def order_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = ORDER_CUTOFF,
    rules: OrderRules = LABEL_RULES,
) -> DataFrame:
    """Sum eligible customers' spend and quantity by order, product group and product line, up to the cutoff."""
    tables = read_order_tables(spark, data_dir)
    return aggregate_order_labels(
        get_customer_orders(tables, cutoff, rules), get_qualifying_lines(tables, rules)
    )


def customer_label_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = ORDER_CUTOFF,
    rules: OrderRules = LABEL_RULES,
) -> DataFrame:
    """Build a sparse customer-by-label matrix of spend, quantity, order count and last purchase date."""
    tables = read_order_tables(spark, data_dir)
    return aggregate_customer_labels(
        get_customer_orders(tables, cutoff, rules), get_qualifying_lines(tables, rules)
    )


def label_purchase_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = ORDER_CUTOFF,
    months_ahead: int = 3,
    training_periods: int = 4,
    rules: OrderRules = LABEL_RULES,
) -> DataFrame:
    """Rank all labels for each customer by purchase probability in the ``months_ahead`` months after the cutoff.

    The model is trained on ``training_periods`` consecutive periods of that length, ending at the cutoff. ``bought``
    is the observed outcome.
    """
    boundaries = [
        add_months(cutoff, months_ahead * offset)
        for offset in range(-training_periods, 2)
    ]
    pairs = materialize(
        purchase_pairs(read_order_tables(spark, data_dir), boundaries, rules),
        "purchase_pairs",
    )
    is_scoring_cutoff = col("cutoff") == wall_clock(cutoff)
    rank_window = Window.partitionBy("doctor_id").orderBy(desc("probability"), "label")
    return (
        pairs.filter(is_scoring_cutoff)
        .withColumn(
            "probability", fit_purchase_probability(pairs.filter(~is_scoring_cutoff))
        )
        .select("doctor_id", "label", "order_count", "bought", "probability")
        .withColumn("place", row_number().over(rank_window))
    )


def advance_label_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table_dir: str,
    cutoff: datetime,
    rules: OrderRules = LABEL_RULES,
) -> DataFrame:
    """Incrementally update the stored label table to a cutoff; ``is_new`` flags the rows inserted at that cutoff.

    Labels are merged on order, product group and product line. This picks up new and late-arriving invoices, the full
    history of newly eligible customers, and late-arriving lines of already labelled orders. Updated rows keep their
    original ``added_at``, and only changed partitions are rewritten. The rows and the cutoff watermark are committed
    atomically, so reruns are idempotent.
    """
    table = StoredTable(spark, table_dir, partition_by="added_at")
    labels = order_labels(spark, data_dir, cutoff=cutoff, rules=rules).withColumn(
        "added_at", wall_clock(cutoff)
    )
    changed_partitions = []
    if table.exists():
        watermark = datetime.fromisoformat(table.properties()["cutoff"])
        if cutoff < watermark:
            raise ValueError(
                f"The label table has reached {watermark} and cannot go back to {cutoff}."
            )
        merged = materialize(compare_labels(table.read(), labels), "merged_labels")
        changed_partitions = [
            row.added_at
            for row in merged.filter("changed").select("added_at").distinct().collect()
        ]
        needs_rewrite = col("added_at").isin(
            [wall_clock(added_at) for added_at in changed_partitions]
        )
        labels = merged.filter(needs_rewrite & col("current").isNotNull()).select(
            "current.*", "added_at"
        )
    table.replace_partitions(labels, changed_partitions, {"cutoff": cutoff.isoformat()})
    return table.read().select(
        *LABEL_COLUMNS, (col("added_at") == wall_clock(cutoff)).alias("is_new")
    )


def order_labels_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    first_cutoff: datetime = PREVIOUS_ORDER_CUTOFF,
    cutoff: datetime = ORDER_CUTOFF,
    table_dir: str | None = None,
) -> DataFrame:
    """Advance the label table to ``cutoff``, first building it as of ``first_cutoff`` if it does not exist."""
    table_dir = table_dir or new_scratch_path(spark, "order_labels")
    if not StoredTable(spark, table_dir).exists():
        advance_label_table(spark, data_dir, table_dir=table_dir, cutoff=first_cutoff)
    return advance_label_table(spark, data_dir, table_dir=table_dir, cutoff=cutoff)
