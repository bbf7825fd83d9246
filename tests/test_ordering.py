"""Test the ordering operators against plain Python, with rows spread across many range partitions."""

import random

import numpy as np
import pytest

from tests.helpers import collect_sorted_rows
from tillcast.operators.distributions import count_frequencies
from tillcast.operators.ordering import (
    exact_quantiles,
    get_first_rows,
    get_head_and_tail,
    with_lag,
    with_position,
)
from tillcast.session import session_settings
from tillcast.sources.literals import create_literal_df

QUANTILES = {"least": 0.0, "p10": 0.1, "median": 0.5, "p99": 0.99, "greatest": 1.0}


@pytest.fixture(autouse=True)
def many_ranges(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "13",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def groups():
    rng = random.Random(1)
    return {
        "hot": [rng.gauss(0, 100) for _ in range(3000)],
        "tied": [float(rng.choice((1, 1, 1, 1, 2, 50))) for _ in range(500)],
        "pair": [1.0, 4.0],
        "single": [-7.5],
        None: [float(value) for value in range(300)],
    }


def test_quantiles_match_numpy_for_skewed_tied_small_and_null_key_groups(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    counts_df = count_frequencies(
        create_literal_df(spark, rows, "key string, units double"), "units", ["key"]
    )
    actual = {
        row.key: row for row in exact_quantiles(counts_df, ["key"], QUANTILES).collect()
    }
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        assert (actual[key].value_count, actual[key].distinct_count) == (
            len(values),
            len(set(values)),
        )
        assert [actual[key][name] for name in QUANTILES] == pytest.approx(
            np.quantile(values, list(QUANTILES.values()))
        )


def test_positions_are_contiguous_across_partitions(spark, groups):
    expected = [
        (key, value, position)
        for key in groups
        for position, value in enumerate(sorted(set(groups[key])))
    ]
    input_df = create_literal_df(
        spark, [row[:2] for row in reversed(expected)], "key string, units double"
    )
    numbered_df = with_position(input_df, ["key"], ["units"], "place")
    assert len(numbered_df.inputFiles()) > 5
    assert set(collect_sorted_rows(numbered_df)) == set(expected)


def test_lag_crosses_partition_boundaries(spark):
    values = [None if day % 5 == 0 else day * day for day in range(40)]
    input_df = create_literal_df(
        spark,
        [(3 * day, value) for day, value in enumerate(values)],
        "day int, price int",
    )
    lagged_df = with_lag(input_df, ["day"], "price", 7, "earlier")
    assert [
        lagged_price
        for _, lagged_price in collect_sorted_rows(lagged_df, "day", "earlier")
    ] == [None] * 7 + values[:-7]


@pytest.mark.parametrize("base", [0, 2**62 + 1])
@pytest.mark.parametrize("count", [1, 700, 9000])
def test_first_rows_is_exact_when_limit_falls_within_duplicates(spark, base, count):
    rows = [(base + i // 3, i % 3) for i in range(4000)] + [(base + 100, 0)] * 2000
    random.Random(2).shuffle(rows)
    first_rows_df = get_first_rows(
        create_literal_df(spark, rows, "id bigint, part int"), ["id", "part"], count
    )
    assert collect_sorted_rows(first_rows_df, "id", "part") == sorted(rows)[:count]


@pytest.mark.parametrize("ids", [range(10_000), [5] * 9, [1, 2]])
def test_head_and_tail_deduplicate_rows(spark, ids):
    rows = [(row_id, part) for part, row_id in enumerate(ids)]
    head_and_tail_df = get_head_and_tail(
        create_literal_df(spark, rows * 2, "id bigint, part int"), ["id", "part"], 4
    )
    expected = [
        ("head", position, *row) for position, row in enumerate(rows[:4], start=1)
    ]
    expected += [
        ("tail", position, *row) for position, row in enumerate(rows[::-1][:4], start=1)
    ]
    assert collect_sorted_rows(head_and_tail_df) == expected
