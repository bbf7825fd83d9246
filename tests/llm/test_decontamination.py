import random
import re

import pytest
import regex

from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    sort_rows,
    odd_rows,
    generate_text,
    read_table_rows,
)
from tillcast.llm import jobs
from tillcast.llm.decontamination import (
    ContainmentSettings,
    contamination_report,
    drop_contaminated,
    find_contamination,
)
from tillcast.sources.literals import create_literal_df


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_contamination(rows, items):
    shingled_items = [(item_id, shingles(text)) for item_id, text in set(items)]
    for doc_id, text in set(rows):
        doc_shingles = shingles(text)
        for item_id, item_shingles in shingled_items:
            if item_shingles and 5 * len(item_shingles & doc_shingles) >= 4 * len(
                item_shingles
            ):
                yield doc_id, item_id, len(item_shingles & doc_shingles) / len(
                    item_shingles
                )


def benchmark(spark, items):
    return create_literal_df(
        spark,
        [(*item, 7, 7) for item in items],
        "item_id long, text string, doc_id int, hash int",
    )


def test_job_matches_brute_force_comparison(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    report_df = jobs.benchmark_contamination(spark, medium_dir)
    report_rows = report_df.collect()
    pairs = sort_rows(
        (row.doc_id, *item) for row in report_rows for item in row["items"]
    )
    assert (
        pairs
        == sort_rows(
            brute_force_contamination(
                rows, read_table_rows(medium_dir, "benchmark", "item_id", "text")
            )
        )
        != []
    )
    assert sorted(row.doc_id for row in report_rows) == sorted(
        doc_id for doc_id, _ in rows
    )
    assert {row.doc_id for row in report_rows if row.contaminated} == {
        pair[0] for pair in pairs
    }
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(report_df)
    )


@pytest.mark.parametrize(
    "rule",
    [ContainmentSettings(), ContainmentSettings(broadcast_bytes=0)],
    ids=["broadcast", "shuffled"],
)
def test_finds_items_of_any_size_at_or_above_containment_threshold(spark, rule):
    rng = random.Random(0)
    items = [
        (size, generate_text(1000 + size, size))
        for size in (1, 4, 5, 6, 9, 14, 20, 21, 36, 37, 54, 300)
    ]
    items += [
        (None, generate_text(907, 20)),
        (2, None),
        (3, "?!"),
        (5, generate_text(910, 12)),
        items[4],
        (7, "la " * 30),
    ]
    rows = [*odd_rows(), (800, "la " * 5), (801, items[1][1].upper())]
    for doc_id in range(300):
        words = rng.choice(items[:12])[1].split()
        excerpt = ", ".join(
            words[: rng.randint(len(words) * 3 // 4, len(words))]
        ).upper()
        rows.append(
            (doc_id, f"{generate_text(doc_id, rng.choice([0, 3, 400]))}\n{excerpt}.")
        )
    matches_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), rule
    )
    expected = sort_rows(brute_force_contamination(rows, items))
    assert (
        collect_sorted_rows(matches_df, "doc_id", "item_id", "containment") == expected
    )
    assert 0.8 in {containment for *_, containment in expected}


def test_rows_with_duplicate_ids_are_checked_independently(spark):
    docs = documents(spark, odd_rows())
    benchmark_df = benchmark(spark, [(1, generate_text(907, 20))])
    expected = sort_rows(
        (doc_id, text == generate_text(907, 40)) for doc_id, text in odd_rows()
    )
    assert (
        collect_sorted_rows(
            contamination_report(docs, benchmark_df), "doc_id", "contaminated"
        )
        == expected
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        row for row in odd_rows() if row[1] != generate_text(907, 40)
    )
    assert_columns_preserved(clean_df, docs)


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        contamination_report(documents(spark, []), benchmark(spark, rows)).collect()
        == []
    )
    assert collect_sorted_rows(
        contamination_report(documents(spark, rows), benchmark(spark, []))
    ) == [(1, False, 0.0, [])]
