"""Spend and quantity labels: customer purchases aggregated by product group and product line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    struct,
)

ORDER_LABEL_KEYS = ("order_id", "product_group", "product_line")
LABEL_KEYS = ("doctor_id", "order_id", "date_invoiced", "product_group", "product_line")
LABEL_COLUMNS = (*LABEL_KEYS, "total_charge", "total_quantity")

# Prefixes prevent collisions between a product group and a product line with the same name.
GROUP_PREFIX = "pg_"
LINE_PREFIX = "pl_"

MONEY_TOTAL_TYPE = "decimal(24,2)"
QUANTITY_TOTAL_TYPE = "decimal(21,5)"


def with_product_labels(lines: DataFrame) -> DataFrame:
    """Prefix each order line's product group and line to form labels, and widen its amounts so sums do not overflow."""
    return lines.select(
        "order_id",
        concat(lit(GROUP_PREFIX), "product_group").alias("product_group"),
        concat(lit(LINE_PREFIX), "product_line").alias("product_line"),
        col("total_charge").cast(MONEY_TOTAL_TYPE),
        col("quantity").cast(QUANTITY_TOTAL_TYPE).alias("total_quantity"),
    )


def sum_labels(
    rows: DataFrame, keys: Sequence[str] = LABEL_KEYS, *extra: Column
) -> DataFrame:
    """Sum labelled lines or their partial aggregates by ``keys``. A total is null only if all its inputs are null."""
    return rows.groupBy(*keys).agg(
        F.sum("total_charge").cast(MONEY_TOTAL_TYPE).alias("total_charge"),
        F.sum("total_quantity").cast(QUANTITY_TOTAL_TYPE).alias("total_quantity"),
        *extra,
    )


def aggregate_order_labels(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate order lines to one row per order, product group and product line.

    Lines are pre-aggregated before the join to orders, so an order with very many lines does not skew the join.
    """
    order_totals = sum_labels(with_product_labels(lines), ORDER_LABEL_KEYS)
    return order_totals.join(orders, "order_id").select(*LABEL_COLUMNS)


def compare_labels(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Compare stored and current labels with a full outer join.

    For each key, return the ``current`` row (null if absent), whether it has ``changed``, and its first ``added_at``.
    """

    def to_keyed_rows(labels: DataFrame, name: str) -> DataFrame:
        key = struct(*ORDER_LABEL_KEYS)
        row = struct(*LABEL_COLUMNS)
        return labels.select(
            key.alias("key"), row.alias(name), col("added_at").alias(f"{name}_at")
        )

    joined_df = to_keyed_rows(stored, "stored").join(
        to_keyed_rows(current, "current"), "key", "full"
    )
    changed = ~col("current").eqNullSafe(col("stored"))
    return joined_df.select(
        "current",
        changed.alias("changed"),
        coalesce("stored_at", "current_at").alias("added_at"),
    )


def aggregate_customer_labels(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate to one row per customer and label, counting each order line under its group label and its line label.

    Pre-aggregating per order replaces a distinct count of orders with a plain count.
    """
    exploded_lines = with_product_labels(lines).withColumn(
        "label", explode(array("product_group", "product_line"))
    )
    order_totals = sum_labels(
        exploded_lines.filter(col("label").isNotNull()), ("order_id", "label")
    )
    return sum_labels(
        order_totals.join(orders, "order_id"),
        ("doctor_id", "label"),
        count("*").alias("order_count"),
        F.max("date_invoiced").alias("last_invoiced"),
    )
