"""Tests for the exploration jobs, covering their options and the accuracy of approximate results."""

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tests.helpers import collect_sorted_rows, run_sql, write_tables
from tillcast.operators.profiles import profile_tables, value_counts
from tillcast.plans import context, distributions, net_sales, profiling
from tillcast.sources.literals import create_literal_df
from tillcast.sources.stored_table import StoredTable

DAY = date(2017, 1, 1)

EXACT_DISTINCT_COUNTS_SQL = """
SELECT coalesce(month, 'all'), count(*), count(DISTINCT item_nbr), count(DISTINCT (store_nbr, item_nbr)),
       count(DISTINCT unit_sales)
FROM (SELECT *, strftime(sale_date, '%Y-%m') AS month FROM daily_sales)
GROUP BY ROLLUP (month)
"""

EXACT_BUYERS_SQL = """
SELECT upper(product_line), months, count(*), count(DISTINCT doctor_id), count(DISTINCT order_id)
FROM (SELECT *, unnest([1, 2, 3, 6, 12, 18, 24]) AS months FROM lab_orders)
JOIN lab_order_lines USING (order_id)
JOIN lab_products USING (product_id)
WHERE upper(transaction_type) = 'NEW' AND product_line IS NOT NULL
  AND date_invoiced BETWEEN TIMESTAMP '2017-03-31' - to_months(months) AND TIMESTAMP '2017-03-31'
GROUP BY ALL
"""


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("job", "sql", "exact_columns"),
    [
        pytest.param(
            profiling.approx_distinct_counts, EXACT_DISTINCT_COUNTS_SQL, 2, id="sales"
        ),
        pytest.param(
            net_sales.approx_buyers_per_product_line, EXACT_BUYERS_SQL, 3, id="buyers"
        ),
    ],
)
def test_approx_distinct_counts_are_within_five_percent(
    spark, data_dir, job, sql, exact_columns
):
    exact_rows = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    exact_counts = {row[:exact_columns]: row[exact_columns:] for row in exact_rows}
    approx_counts = {
        row[:exact_columns]: row[exact_columns:]
        for row in collect_sorted_rows(job(spark, data_dir))
    }
    assert approx_counts.keys() == exact_counts.keys()
    for key, counts in exact_counts.items():
        assert approx_counts[key] == pytest.approx(counts, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sales_pdf = run_sql(
        data_dir,
        "SELECT store_nbr, unit_sales FROM daily_sales WHERE unit_sales IS NOT NULL",
    ).to_pandas()
    estimates = distributions.approx_sales_quantiles(spark, data_dir).collect()
    assert {row.store_nbr for row in estimates} == set(sales_pdf.store_nbr)
    for row in estimates:
        values = sales_pdf.unit_sales[sales_pdf.store_nbr == row.store_nbr].to_numpy()
        assert row.value_count == len(values)
        for name, probability in distributions.ESTIMATED_QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (probability - 0.001) * len(
                values
            ) - 1


def test_constant_values_fall_in_middle_bin_and_have_no_density(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        daily_sales=[(1, DAY, 1, 1, 3.0, None)] * 4,
        store_transactions=[(DAY, 1, 9), (DAY, 2, 9)],
    )
    histogram_df = distributions.sales_histogram(spark, data_dir, bins=2)
    assert collect_sorted_rows(histogram_df) == [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 4)]
    assert context.transactions_density(spark, data_dir).isEmpty()


def test_density_respects_bins_points_and_bandwidth_options(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        store_transactions=[(DAY, 1, 0), (DAY, 2, 2), (DAY, 3, 2), (DAY, 4, None)],
    )
    rows = collect_sorted_rows(
        context.transactions_density(spark, data_dir, bins=2, points=3, bandwidth=1.0)
    )
    assert [x for _, _, x, _ in rows] == [-3, 1, 5, 0.5, 1.5]
    assert rows[1][3] == pytest.approx(math.exp(-0.5) / math.sqrt(2 * math.pi))
    assert [density for *_, density in rows[3:]] == pytest.approx([1 / 3, 2 / 3])


def test_oil_trend_is_null_for_single_price(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, oil_prices=[(DAY, 50.0), (date(2017, 1, 2), None)]
    )
    assert (
        collect_sorted_rows(
            context.oil_trend(spark, data_dir),
            "slope",
            "intercept",
            "trend",
            "residual",
        )
        == [(None,) * 4] * 2
    )


@pytest.mark.parametrize(
    "job",
    [
        profiling.sales_rows_by_date,
        distributions.positive_sales_frequency,
        net_sales.customer_net_sales,
    ],
)
def test_ordered_reports_are_sorted_by_first_column(spark, small_dir, job):
    keys = [row[0] for row in job(spark, small_dir).collect()]
    assert keys == sorted(keys) != []


def test_pivot_has_one_column_per_store_in_numeric_order(spark, awkward_dir, tmp_path):
    context.transactions_pivot(spark, awkward_dir, table_dir=str(tmp_path))
    assert StoredTable(spark, str(tmp_path)).read().columns == [
        "txn_date",
        "1",
        "2",
        "10",
        "77",
    ]


def test_extracts_are_written_with_all_columns(spark, awkward_dir, tmp_path):
    profiling.sales_first_rows(
        spark, awkward_dir, limits=[100, 320], output_dir=str(tmp_path)
    )
    sorted_rows = run_sql(
        awkward_dir, "FROM daily_sales ORDER BY row_id, sale_date, store_nbr, item_nbr"
    ).to_pylist()
    for limit in (100, 320):
        extract_df = StoredTable(spark, f"{tmp_path}/first_{limit}").read()
        assert collect_sorted_rows(extract_df) == [
            tuple(row.values()) for row in sorted_rows[:limit]
        ]


def test_profiling_and_value_counts_support_arbitrary_schemas(spark):
    rows = [(Decimal("1.50"), DAY), (Decimal("10.00"), DAY), (Decimal("2.50"), None)]
    tables = {
        "prices": create_literal_df(
            spark, rows, "`list.price` decimal(6,2), since date"
        )
    }
    profile = {row.column_name: row for row in profile_tables(tables).collect()}
    assert profile["list.price"].p50 == 2.5
    assert profile["list.price"].std == pytest.approx(np.std([1.5, 10, 2.5], ddof=1))
    assert (
        profile["since"].null_count,
        profile["since"].distinct_count,
        profile["since"].mean,
    ) == (1, 1, None)
    counts = collect_sorted_rows(
        value_counts(tables, ranked=True),
        "column_name",
        "place",
        "value_text",
        "row_count",
    )
    assert [row[2:] for row in counts] == [
        ("1.50", 1),
        ("2.50", 1),
        ("10.00", 1),
        ("2017-01-01", 2),
    ]
