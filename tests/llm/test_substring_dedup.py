import random

import pyarrow as pa
import pytest

from tests.helpers import assert_tables_equal, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    odd_rows,
    generate_text,
    run_sql_on_table,
    split_on_whitespace,
)
from tillcast.llm import jobs, jobs_sql
from tillcast.llm.substring_dedup import (
    SubstringDedupSettings,
    _BlockWindows,
    _merge_and_estimate,
    remove_repeated_passages,
)


def brute_force_dedup(rows, window_size):
    def get_windows(words):
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= dict.fromkeys(get_windows(split_on_whitespace(text)), doc_id)
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        duplicate_starts = [
            i
            for i, window in enumerate(get_windows(words))
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def test_job_matches_reference_sql(spark, medium_dir):
    actual = jobs.repeated_passages(
        spark, medium_dir, settings=SubstringDedupSettings(block_bytes=300_000)
    ).toArrow()
    assert_tables_equal(
        actual, run_sql_on_table(medium_dir, "documents", jobs_sql.REPEATED_PASSAGES)
    )


@pytest.mark.parametrize(
    "settings",
    [
        pytest.param(SubstringDedupSettings(), id="one block"),
        pytest.param(
            SubstringDedupSettings(
                9, block_bytes=40_000, sketch_rows=1, counters_per_window=0.01
            ),
            id="full sketch",
        ),
    ],
)
def test_edge_case_and_heavily_duplicated_rows_match_brute_force(spark, settings):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices(["a", "A"], k=rng.randint(0, 40))))
        for doc_id in range(200)
    ]
    # These long words differ only in the middle, so they collide in the sketch.
    rows += [(300 + i, f"beginning{i}theending " * 14) for i in range(3)]
    rows += [*odd_rows(), *[(950, generate_text(907, 60))] * 300]
    deduped_df = remove_repeated_passages(documents(spark, rows), settings)
    assert collect_sorted_rows(deduped_df.drop("removed")) == sort_rows(
        brute_force_dedup(rows, settings.window_words)
    )


def test_duplicates_are_detected_in_original_text_and_reported_as_spans(spark):
    rows = [
        (1, "a b c"),
        (2, "a b\nc d e"),
        (3, "c d e x a b c"),
        (4, "p q r p q r"),
        (5, "A b c"),
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), SubstringDedupSettings(window_words=3, block_bytes=100)
    )
    assert [(row.text, row.removed) for row in sorted(deduped_df.collect())] == [
        ("a b c", []),
        ("d e", [(0, 3)]),
        ("x", [(0, 3), (4, 3)]),
        ("p q r p q r", []),
        ("A b c", []),
    ]
    assert get_physical_plan(deduped_df).count("ReusedExchange") >= 3


def test_sketch_has_no_false_negatives_and_few_false_positives():
    texts = [generate_text(seed, 1012) for seed in (*range(20), 0)]
    table = pa.table(
        {"doc_id": range(21), "text": texts, "block": pa.array([0] * 21, pa.int32())}
    )
    block = _BlockWindows(table, SubstringDedupSettings(), shards=1)
    candidate_doc_ids = block.suspects(
        _merge_and_estimate(block.sketch(), SubstringDedupSettings())
    )["doc_id"].to_pylist()
    assert candidate_doc_ids.count(0) == 1000
    assert len(candidate_doc_ids) - 1000 < 0.02 * 19_000


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_corpus_without_full_windows_is_unchanged(spark, rows):
    assert collect_sorted_rows(
        remove_repeated_passages(documents(spark, rows)).drop("removed")
    ) == list(brute_force_dedup(rows, 13))
