"""Streaming jobs for lab orders. Results are independent of arrival order and micro-batch boundaries."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.customers import (
    OrderRules,
    OrderTables,
    get_accounts_in_good_standing,
    get_customer_orders,
    get_qualifying_lines,
)
from tillcast.operators.joins import salted_join
from tillcast.operators.labels import (
    MONEY_TOTAL_TYPE,
    ORDER_LABEL_KEYS,
    with_product_labels,
    sum_labels,
)
from tillcast.operators.net_sales import (
    MonthWindows,
    aggregate_order_charges,
    sum_charges_by_window,
)
from tillcast.sources.key_ranges import KeyRanges
from tillcast.streaming.runtime import (
    StreamJob,
    combine_within_tasks,
    build_batch_log_job,
)

ORDER_COLUMNS = ("order_id", "doctor_id", "date_invoiced")


def net_sales_job(
    tables: OrderTables,
    cutoff: datetime,
    rules: OrderRules,
    windows: MonthWindows,
    folder: str,
    orders_per_range: int = 2_000_000,
) -> StreamJob:
    """Build a job that updates the past net-sales windows from streaming ``tables.lines``; other tables are static.

    Sums are additive, so the job is stateless: each micro-batch stores partial sums computed by the batch operators.
    Orders are range-partitioned by ID, and each micro-batch reads only the partitions that its lines reference.
    """
    windows = replace(windows, future=())
    columns = windows.past_columns()
    orders = KeyRanges(
        get_customer_orders(tables, cutoff, rules).select(*ORDER_COLUMNS),
        "order_id",
        orders_per_range,
    )

    def compute_partial_sums(lines: DataFrame) -> DataFrame:
        charges = aggregate_order_charges(
            orders.around(lines),
            get_qualifying_lines(tables._replace(lines=lines), rules),
        )
        return sum_charges_by_window(charges, [cutoff], windows).select(
            "doctor_id", *columns
        )

    def merge_partial_sums(sums: DataFrame) -> DataFrame:
        return sums.groupBy("doctor_id").agg(
            *[F.sum(name).cast(MONEY_TOTAL_TYPE).alias(name) for name in columns]
        )

    lines = tables.lines.select(
        "order_id", "product_id", "transaction_type", "total_charge"
    )
    return build_batch_log_job(
        lines, "append", folder, merge_partial_sums, prepare=compute_partial_sums
    )


def order_labels_job(
    tables: OrderTables,
    cutoff: datetime,
    rules: OrderRules,
    folder: str,
    customer_salts: int = 16,
) -> StreamJob:
    """Build a job that updates order labels from streaming ``tables.orders`` and ``tables.lines``.

    The first stream-stream join buffers each order until some order makes its customer eligible, and the second buffers
    each line until its order is emitted. To limit skew, customers are salted across ``customer_salts`` state partitions
    and order lines are pre-aggregated before the join. ``customer_salts`` cannot change once the job has run.
    """
    orders = tables.orders.filter(rules.invoiced_by(cutoff))
    eligible_customers = (
        orders.filter(rules.makes_eligible(cutoff))
        .select("doctor_id")
        .transform(combine_within_tasks, ["doctor_id"])
        .join(get_accounts_in_good_standing(tables.accounts), "doctor_id")
        .dropDuplicates(["doctor_id"])
    )
    eligible_orders = salted_join(
        orders.select(*ORDER_COLUMNS),
        eligible_customers,
        ["doctor_id"],
        "order_id",
        customer_salts,
    )
    partial_sums = combine_within_tasks(
        with_product_labels(get_qualifying_lines(tables, rules)), ORDER_LABEL_KEYS
    )
    return build_batch_log_job(
        partial_sums.join(eligible_orders, "order_id"), "append", folder, sum_labels
    )
