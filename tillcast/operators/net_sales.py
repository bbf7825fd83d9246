"""Net sales over nested windows of calendar months before and after a cutoff."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, to_date

from tillcast.functions.dates import add_months, timestamp_ntz_literal
from tillcast.operators.customers import (
    OrderRules,
    OrderTables,
    get_eligible_customers,
    get_qualifying_lines,
)
from tillcast.operators.labels import MONEY_TOTAL_TYPE

HISTORY_TOTAL_COLUMN = "total_historical_sales"


@dataclass(frozen=True)
class MonthWindows:
    """Lookback and lookahead window lengths in months, relative to a cutoff."""

    past: Sequence[int] = (1, 2, 3, 6, 12, 18, 24)
    future: Sequence[int] = (1, 3, 6, 9, 12)

    def bounds(self, cutoff: datetime) -> dict[str, datetime]:
        """Return the cutoff and each window's outer bound, computed as a direct offset from the cutoff."""
        return {
            "cutoff": cutoff,
            **{f"month{months}": add_months(cutoff, -months) for months in self.past},
            **{f"future{months}": add_months(cutoff, months) for months in self.future},
        }

    def end(self, cutoff: datetime) -> datetime:
        """Return the latest timestamp covered by any window of the cutoff."""
        return add_months(cutoff, max(self.future, default=0))

    def past_columns(self) -> list[str]:
        """Return the output columns that depend only on invoices up to the cutoff."""
        return [
            *(f"month{months}_net_sales" for months in self.past),
            HISTORY_TOTAL_COLUMN,
        ]


def with_cutoffs(
    df: DataFrame, cutoffs: Sequence[datetime], windows: MonthWindows
) -> DataFrame:
    """Repeat each row once per cutoff, with the cutoff and its window bounds as columns."""
    struct_fields = [
        ", ".join(
            f"{timestamp_ntz_literal(bound)} AS {name}"
            for name, bound in windows.bounds(cutoff).items()
        )
        for cutoff in sorted(set(cutoffs))
    ]
    return df.select(
        "*", inline(array(*[expr(f"struct({fields})") for fields in struct_fields]))
    )


def aggregate_order_charges(
    orders: DataFrame, lines: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the total ``charge`` of each order that has lines, with its customer and invoice timestamp."""
    charges = lines.groupBy("order_id", *by).agg(F.sum("total_charge").alias("charge"))
    return charges.join(orders, "order_id").select(
        "doctor_id", *by, "date_invoiced", "charge"
    )


def sum_charges_by_window(
    charges: DataFrame,
    cutoffs: Sequence[datetime],
    windows: MonthWindows,
    by: Sequence[str] = (),
    cutoff_in_future: bool = True,
) -> DataFrame:
    """Sum the charges in each window per customer and cutoff, with the earliest invoice time as ``first_invoiced``.

    All bounds are inclusive, so a charge made exactly at the cutoff counts in both the past and future windows unless
    ``cutoff_in_future`` is False.
    """
    if len(cutoffs) > 1:
        # Pre-aggregate by day and partition by customer, so rows exploded per cutoff are summed without a shuffle.
        charges = _aggregate_daily_charges(charges, cutoffs, by).repartition(
            "doctor_id"
        )
    after_cutoff = f"date_invoiced {'>=' if cutoff_in_future else '>'} cutoff"
    conditions = {
        **{
            f"month{k}_net_sales": f"date_invoiced >= month{k} AND date_invoiced <= cutoff"
            for k in windows.past
        },
        **{
            f"future{k}_net_sales": f"{after_cutoff} AND date_invoiced <= future{k}"
            for k in windows.future
        },
        HISTORY_TOTAL_COLUMN: "date_invoiced <= cutoff",
    }
    return (
        with_cutoffs(charges, cutoffs, windows)
        .groupBy("doctor_id", *by, "cutoff")
        .agg(
            *[
                _sum_charges_where(condition).alias(name)
                for name, condition in conditions.items()
            ],
            F.min("date_invoiced").alias("first_invoiced"),
        )
    )


def net_sales(
    tables: OrderTables,
    cutoffs: Sequence[datetime],
    rules: OrderRules,
    windows: MonthWindows,
    *,
    known_until: datetime | None = None,
    by: Sequence[str] = (),
    cutoff_in_future: bool = True,
) -> DataFrame:
    """Apply ``sum_charges_by_window`` to the qualifying lines of the customers eligible at each cutoff.

    Invoices after ``known_until``, by default the end of the last window, are not read. Eligibility is joined after
    aggregation rather than to the orders, where a large customer would be a skewed join key.
    """
    last_cutoff = max(cutoffs)
    orders = tables.orders.filter(
        rules.invoiced_by(known_until or windows.end(last_cutoff))
    )
    charges = aggregate_order_charges(orders, get_qualifying_lines(tables, rules), by)
    return (
        sum_charges_by_window(charges, cutoffs, windows, by, cutoff_in_future)
        .join(get_eligible_customers(tables, last_cutoff, rules), "doctor_id")
        .filter(col("eligible_since") <= col("cutoff"))
        .drop("eligible_since")
    )


def build_net_sales_history(
    tables: OrderTables,
    cutoffs: Sequence[datetime],
    rules: OrderRules,
    windows: MonthWindows,
) -> DataFrame:
    """Build net sales for training without leakage.

    Future windows start strictly after the cutoff, and future invoices do not affect which customers are included.
    """
    totals = net_sales(tables, cutoffs, rules, windows, cutoff_in_future=False)
    return totals.filter(col("first_invoiced") <= col("cutoff")).drop("first_invoiced")


def _sum_charges_where(condition: str) -> Column:
    return expr(
        f"CAST(coalesce(sum(charge) FILTER (WHERE {condition}), 0) AS {MONEY_TOTAL_TYPE})"
    )


def _aggregate_daily_charges(
    charges: DataFrame, cutoffs: Sequence[datetime], by: Sequence[str]
) -> DataFrame:
    """Pre-aggregate charges to a few rows per customer and day, without merging across any window bound.

    Bounds share their cutoff's time of day, so it is enough to group by whether a charge is before, at or after it.
    """
    day = to_date("date_invoiced")
    boundary_flags = []
    for time_of_day in sorted({cutoff.time() for cutoff in cutoffs}):
        bound = day.cast("timestamp_ntz") + expr(
            f"INTERVAL '{time_of_day}' HOUR TO SECOND"
        )
        boundary_flags += [col("date_invoiced") < bound, col("date_invoiced") > bound]
    return (
        charges.groupBy("doctor_id", *by, day, *boundary_flags)
        .agg(
            F.min("date_invoiced").alias("date_invoiced"),
            F.sum("charge").alias("charge"),
        )
        .select(charges.columns)
    )
