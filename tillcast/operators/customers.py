"""Eligibility rules for the customers, orders and order lines included in labels and net sales."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, upper

from tillcast.functions.dates import wall_clock
from tillcast.operators.joins import lookup_join

# An account is in good standing when all of these flags are 0.
ACCOUNT_FLAGS = ("account_closed", "is_test_account", "in_house_account", "cod_only")

# Product lines excluded from labels because they are not lab work.
EXCLUDED_LINES = (
    "SHIPPING",
    "SAMPLE",
    "LICENSE",
    "LITERATURE",
    "PED SAMPLE SALES",
    "TRAINING COURSES",
)

# Product lines that count as net sales.
INCLUDED_LINES = (
    "COMPOSITE",
    "DENTURE",
    "FULL CAST",
    "IMPLANT",
    "NIGHTGUARD",
    "PARTIAL",
    "RETAINER",
)


class OrderTables(NamedTuple):
    orders: DataFrame
    lines: DataFrame
    products: DataFrame
    accounts: DataFrame


@dataclass(frozen=True)
class OrderRules:
    """Business rules expressed as filter predicates. Null values never pass.

    Transaction types and product lines match case-insensitively; order types and departments match exactly. Whitespace
    is not trimmed. If ``included_lines`` is ``None``, every product line that is not excluded is allowed.
    """

    history_start: datetime = datetime(2010, 1, 1)
    facilities: Sequence[int] = (10,)
    order_types: Sequence[str] = ("New",)
    transaction_types: Sequence[str] = ("NEW",)
    excluded_departments: Sequence[str] = ("DIRECT",)
    excluded_lines: Sequence[str] = ()
    included_lines: Sequence[str] | None = None

    def invoiced_by(self, cutoff: datetime) -> Column:
        return col("date_invoiced").between(
            wall_clock(self.history_start), wall_clock(cutoff)
        )

    def makes_eligible(self, cutoff: datetime) -> Column:
        """Return whether an order makes its account eligible at the cutoff, assuming it is in good standing."""
        return (
            self.invoiced_by(cutoff)
            & col("origin_facility").isin(*self.facilities)
            & col("order_type").isin(*self.order_types)
        )

    def transaction_counts(self) -> Column:
        return _isin_ignore_case("transaction_type", self.transaction_types)

    def product_tests(self) -> dict[str, Column]:
        """Return the named checks that a product must pass, in the order in which audits apply them."""
        is_valid_line = col("product_line").isNotNull() & ~_isin_ignore_case(
            "product_line", self.excluded_lines
        )
        if self.included_lines is not None:
            is_valid_line &= _isin_ignore_case("product_line", self.included_lines)
        department = col("department_id")
        return {
            "product_line": is_valid_line,
            "department": department.isNotNull()
            & ~department.isin(*self.excluded_departments),
            "unit": col("is_actual_unit") == 1,
        }


LABEL_RULES = OrderRules(excluded_lines=EXCLUDED_LINES)
NET_SALES_RULES = OrderRules(included_lines=INCLUDED_LINES)


def get_accounts_in_good_standing(accounts: DataFrame) -> DataFrame:
    """Return the ``doctor_id`` of every account whose flags are all 0. A null flag excludes the account."""
    for flag in ACCOUNT_FLAGS:
        accounts = accounts.filter(col(flag) == 0)
    return accounts.select(col("account_id").alias("doctor_id"))


def get_eligible_customers(
    tables: OrderTables, cutoff: datetime, rules: OrderRules
) -> DataFrame:
    """Return one row per customer eligible at the cutoff.

    Eligibility never expires, so ``eligible_since`` also determines eligibility at any earlier cutoff.
    """
    return (
        tables.orders.filter(rules.makes_eligible(cutoff))
        .groupBy("doctor_id")
        .agg(F.min("date_invoiced").alias("eligible_since"))
        .join(get_accounts_in_good_standing(tables.accounts), "doctor_id")
    )


def get_customer_orders(
    tables: OrderTables, cutoff: datetime, rules: OrderRules
) -> DataFrame:
    """Return all orders of eligible customers up to the cutoff, regardless of facility or order type."""
    orders = tables.orders.filter(rules.invoiced_by(cutoff))
    return lookup_join(
        orders,
        get_eligible_customers(tables, cutoff, rules).select("doctor_id"),
        ["doctor_id"],
        "inner",
    )


def get_qualifying_lines(tables: OrderTables, rules: OrderRules) -> DataFrame:
    """Return the order lines that pass the transaction and product rules, joined to their product.

    ``tables.lines`` may be a streaming DataFrame.
    """
    products = tables.products
    for condition in rules.product_tests().values():
        products = products.filter(condition)
    return tables.lines.filter(rules.transaction_counts()).join(products, "product_id")


def get_customer_order_lines(
    tables: OrderTables, cutoff: datetime, rules: OrderRules
) -> DataFrame:
    """Return the qualifying lines of eligible customers up to the cutoff, joined to their order and product."""
    return get_qualifying_lines(tables, rules).join(
        get_customer_orders(tables, cutoff, rules), "order_id"
    )


def _isin_ignore_case(column: str, values: Sequence[str]) -> Column:
    return upper(column).isin(*[upper(lit(value)) for value in values])
