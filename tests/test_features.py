"""Test series, features and frames with non-default settings against hand-computed values."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from tests.awkward_rows import build_edge_case_tables
from tests.helpers import collect_sorted_rows, write_tables
from tillcast.functions.dates import DayRange
from tillcast.operators.features import ALL_BLOCKS
from tillcast.operators.frames import BASIC_LAYOUT, MULTIGRAIN_LAYOUT
from tillcast.operators.schedules import Schedule
from tillcast.operators.series import Timespan
from tillcast.plans import features, series

CUTOFF = date(2017, 2, 1)


@pytest.fixture(scope="module")
def edges(spark, tmp_path_factory):
    """Write sales for four items that exercise window boundaries and return the data directory.

    Item 1 never sells, item 2 sells only 7 days before the cutoff, and item 3 only the day before it.
    Item 4 sells on each of the 14 days before the cutoff, with log sales equal to ``days_before``.
    """
    log_sales_by_item = {
        1: {3: 0},
        2: {7: 2},
        3: {1: 2},
        4: {days_before: days_before for days_before in range(1, 15)},
    }
    rows = [
        (
            0,
            CUTOFF - timedelta(days=days_before),
            1,
            item_nbr,
            math.expm1(log_sales),
            False,
        )
        for item_nbr, history in log_sales_by_item.items()
        for days_before, log_sales in history.items()
    ]
    return write_tables(tmp_path_factory.mktemp("edges"), daily_sales=rows)


def test_feature_counts():
    assert sum(len(block.features) for block in ALL_BLOCKS) == 184
    assert len(set(BASIC_LAYOUT.names)) == 40
    assert len(set(MULTIGRAIN_LAYOUT.names)) == 561


def test_presence_features_at_window_boundaries(spark, edges):
    columns = (
        "has_sales_days_in_last_7",
        "last_has_sales_day_in_last_7",
        "first_has_sales_day_in_last_7",
    )
    actual = collect_sorted_rows(
        features.features_presence(spark, edges, cutoffs=[CUTOFF]), "item_nbr", *columns
    )
    assert actual == [(1, 0, 7, 0), (2, 1, 7, 7), (3, 1, 1, 1), (4, 7, 1, 7)]


def test_window_stats_for_decreasing_series_with_partial_history(spark, edges):
    row = (
        features.features_window_stats(spark, edges, cutoffs=[CUTOFF])
        .filter("item_nbr = 4")
        .first()
    )
    assert (row.mean_3, row.median_3, row.min_3, row.max_3, row.std_3) == pytest.approx(
        (2, 2, 1, 3, 1)
    )
    assert (row.diff_3_mean, row.mean_3_decay) == pytest.approx(
        (-1, 1 + 2 * 0.9 + 3 * 0.81)
    )
    assert (row.median_14, row.min_30, row.mean_140) == pytest.approx(
        (7.5, 0, 105 / 140)
    )


def test_timespan_can_start_before_period_and_extend_past_anchor(spark, edges):
    period = DayRange(CUTOFF - timedelta(days=8), CUTOFF)
    timespans = [Timespan("every_fourth", days_before=10, count=4, step=4)]
    sliced_df = series.timespan_slice(
        spark, edges, anchor=CUTOFF, timespans=timespans, period=period
    ).filter("item_nbr = 4")
    assert [
        value for _, value in collect_sorted_rows(sliced_df, "step_index", "log_sales")
    ] == pytest.approx([0, 6, 2, 0])


def test_conflicting_sales_on_same_day_raise_duplicate_key_error(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        daily_sales=[(1, CUTOFF, 1, 1, 2.0, False), (2, CUTOFF, 1, 1, 3.0, False)],
    )
    with pytest.raises(Exception, match="DUPLICATED_MAP_KEY"):
        series.series_dense(spark, data_dir).collect()


def test_schedule_rejects_duplicate_cutoffs_and_reports_leakage():
    with pytest.raises(ValueError, match="only once"):
        Schedule(train=[CUTOFF], validation=CUTOFF)
    train_cutoffs = [CUTOFF - timedelta(days=16), CUTOFF - timedelta(days=15)]
    assert Schedule(train_cutoffs, CUTOFF).leaking_cutoffs() == train_cutoffs[1:]


def test_random_sample_returns_complete_series_and_ignores_row_order(
    spark, awkward_dir, tmp_path
):
    reordered_dir = write_tables(
        tmp_path, daily_sales=build_edge_case_tables()["daily_sales"][::-1]
    )
    sample = collect_sorted_rows(
        series.series_random_sample(spark, awkward_dir, seed=5)
    )
    assert list(Counter(row[:2] for row in sample).values()) == [227] * 3
    assert set(sample) <= set(
        collect_sorted_rows(series.series_dense(spark, awkward_dir).drop("observed"))
    )
    assert sample == collect_sorted_rows(
        series.series_random_sample(spark, reordered_dir, seed=5)
    )


def test_every_series_can_be_sampled_regardless_of_row_count(spark, edges):
    sampled_items = [
        series.series_random_sample(spark, edges, size=1, seed=seed).first().item_nbr
        for seed in range(16)
    ]
    assert set(sampled_items) == {1, 2, 3, 4}
    assert series.series_random_sample(spark, edges, size=10).count() == 4 * 227
