"""Tests for order rules and net sales windows, using a dataset small enough to verify by hand."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from tests.helpers import collect_sorted_rows, write_tables
from tillcast.functions.dates import add_months, month_ends, wall_clock
from tillcast.operators.customers import OrderRules
from tillcast.operators.net_sales import MonthWindows
from tillcast.plans import net_sales, orders
from tillcast.session import session_settings

NOON = datetime(2017, 3, 31, 12)
TICK = timedelta(microseconds=1)
ONE_MONTH = MonthWindows(past=(1,), future=(1,))
SALES_TOTAL_COLUMNS = (
    "month1_net_sales",
    "future1_net_sales",
    "total_historical_sales",
)


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    """Write orders that each charge a distinct power of ten, so a total's digits identify the orders it includes."""
    start = datetime(2017, 2, 28, 12)
    end = datetime(2017, 4, 30, 12)
    timestamps = (start - TICK, start, NOON - TICK, NOON, NOON + TICK, end, end + TICK)
    lines = [
        (order_id, order_id, "denture", Decimal(10**order_id))
        for order_id in range(len(timestamps))
    ]
    lines += [(7, 0, "shipping", Decimal(0)), (8, 0, "unnamed", Decimal(0))]
    return write_tables(
        tmp_path_factory.mktemp("ledger"),
        lab_accounts=[("a", 0, 0, 0, 0)],
        lab_orders=[
            (order_id, "a", timestamp, 10, "New", None)
            for order_id, timestamp in enumerate(timestamps)
        ],
        lab_order_lines=[
            (*line, Decimal(1), "New", None, None, None) for line in lines
        ],
        lab_products=[
            ("denture", "Removable", "Denture", "LAB", 1),
            ("shipping", "Service", "Shipping", "LAB", 1),
            ("unnamed", "Service", None, "LAB", 1),
        ],
    )


@pytest.mark.parametrize(
    ("start", "months", "end"),
    [
        ("2016-03-31", -1, "2016-02-29"),
        ("2016-04-30", 1, "2016-05-30"),
        ("2016-02-29 08:15", -24, "2014-02-28 08:15"),
    ],
)
def test_add_months_preserves_day_or_clamps_to_month_end(start, months, end):
    assert add_months(datetime.fromisoformat(start), months) == datetime.fromisoformat(
        end
    )


def test_month_ends_handles_year_boundary_and_leap_day():
    assert month_ends(2015, 12, 3) == (
        datetime(2015, 12, 31),
        datetime(2016, 1, 31),
        datetime(2016, 2, 29),
    )


def test_rejects_timezone_aware_cutoff(spark):
    with pytest.raises(ValueError, match="no zone"):
        wall_clock(NOON.replace(tzinfo=UTC))


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_past_and_future_windows_include_cutoff_in_any_session_timezone(
    spark, ledger, zone
):
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        totals_df = net_sales.customer_net_sales(
            spark, ledger, cutoff=NOON, windows=ONE_MONTH
        )
        assert collect_sorted_rows(totals_df, "cutoff", *SALES_TOTAL_COLUMNS) == [
            (NOON, 1110, 111000, 1111)
        ]


def test_scoring_excludes_orders_after_cutoff(spark, ledger):
    totals_df = net_sales.net_sales_as_of_cutoff(
        spark, ledger, cutoff=NOON, windows=ONE_MONTH
    )
    assert collect_sorted_rows(totals_df, *SALES_TOTAL_COLUMNS) == [(1110, 1000, 1111)]


def test_backfill_past_and_future_windows_are_disjoint_for_intraday_cutoffs(
    spark, ledger
):
    cutoffs = [NOON - TICK, NOON, NOON]
    totals_df = net_sales.net_sales_backfill(
        spark, ledger, cutoffs=cutoffs, windows=ONE_MONTH
    )
    assert collect_sorted_rows(totals_df, "cutoff", *SALES_TOTAL_COLUMNS) == [
        (NOON - TICK, 111, 11000, 111),
        (NOON, 1110, 110000, 1111),
    ]


@pytest.mark.parametrize(
    ("excluded", "kept"),
    [(["denture", "DENTURE"], [("Shipping",)]), ([], [("Denture",), ("Shipping",)])],
)
def test_exclusion_list_is_case_insensitive_and_drops_null_product_lines(
    spark, ledger, excluded, kept
):
    lines_df = orders.order_lines_not_excluded(spark, ledger, excluded_lines=excluded)
    assert collect_sorted_rows(lines_df.select("product_line").distinct()) == kept


@pytest.mark.parametrize(
    ("included", "count"), [(["shipping", "Shipping"], 1), (["Ship"], 0), ([], 0)]
)
def test_allow_list_matches_full_names_without_duplicating_rows(
    spark, ledger, included, count
):
    assert (
        orders.order_lines_included(spark, ledger, included_lines=included).count()
        == count
    )


def test_active_customers_respects_order_rules_and_cutoff(spark, ledger):
    assert collect_sorted_rows(orders.active_customers(spark, ledger)) == [("a",)]
    assert orders.active_customers(
        spark, ledger, rules=OrderRules(facilities=(20,))
    ).isEmpty()
    assert orders.active_customers(
        spark, ledger, cutoff=datetime(2017, 2, 28)
    ).isEmpty()
