import random

import pytest

from tests.helpers import assert_tables_equal, get_physical_plan
from tests.llm.corpus import (
    documents,
    odd_rows,
    generate_text,
    run_sql_on_table,
    stored,
)
from tillcast.llm import jobs, jobs_sql
from tillcast.llm.license_scan import Notice, _NoticeMatcher, scan_licenses

# The license notices in this file are synthetic, and some are deliberately misspelled.
EDGE_CASE_DOCS = [
    (1, "CC-BY cc_by\ncc by"),
    (2, "acc by, cc bye, cc éby"),
    (3, "All rights reserved; ALL RIGHTS RESERVED"),
    (4, "GNU Lesser General\n  Public License"),
    (5, "É — the Genral Public Licence!"),
    (6, "small rights preserved"),
    (7, f"{generate_text(7, 100_000)} all rights reserved"),
]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_base_mentions_match_reference_sql(spark, medium_dir, tmp_path):
    unique_id_rows = [row for row in odd_rows() if row[0] not in (None, 907)]
    for data_dir in (
        medium_dir,
        stored(tmp_path, documents=documents(spark, EDGE_CASE_DOCS + unique_id_rows)),
    ):
        expected = run_sql_on_table(
            data_dir, "documents", jobs_sql.BASE_LICENSE_MENTIONS
        )
        assert_tables_equal(
            jobs.license_notices(spark, data_dir)
            .select(expected.column_names)
            .toArrow(),
            expected,
        )


def test_misspelled_notices_add_labels_and_spans_but_no_base_mention(spark, tmp_path):
    report_df = jobs.license_notices(
        spark, stored(tmp_path, documents=documents(spark, EDGE_CASE_DOCS))
    )
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    assert (rows_by_id[4].base_labels, rows_by_id[4].labels, rows_by_id[4].score) == (
        "gpl",
        "gpl,lgpl",
        1.0,
    )
    assert (
        rows_by_id[5].n_base,
        rows_by_id[5].first_word,
        rows_by_id[5].base_labels,
        rows_by_id[5].labels,
    ) == (0, None, "", "gpl")
    (notice,) = rows_by_id[5].notices
    assert dict(EDGE_CASE_DOCS)[5][notice.start : notice.end] == "Genral Public Licence"
    assert (notice.first_word, notice.edits, rows_by_id[5].score) == (
        3,
        2,
        pytest.approx(20 / 22),
    )
    assert (rows_by_id[6].labels, rows_by_id[6].score) == ("", 0.0)
    assert "Exchange" not in get_physical_plan(report_df)


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_seed_based_search_matches_brute_force(max_edits):
    notice = Notice("label", "aba ab aba", max_edits)
    rng = random.Random(max_edits)
    matcher = _NoticeMatcher([notice])
    for _ in range(100):
        text = " " + "".join(
            word + " "
            for word in rng.choices(["aba", "ab", "a", "abaab", "bba", "aé"], k=10)
        )
        space_positions = [i for i, char in enumerate(text) if char == " "]
        spans = [
            (space_pos + 1, end)
            for space_pos in space_positions
            for end in space_positions
            if 5 < end - space_pos < 16
        ]
        expected = []
        for edits, start, end in sorted(
            (edit_distance(text[slice(*span)], notice.phrase), *span) for span in spans
        ):
            if (
                not edits
                or edits <= max_edits
                and all(
                    end <= other_start or other_end <= start
                    for _, other_start, other_end in expected
                )
            ):
                expected.append((edits, start, end))
        assert sorted(match[:3] for match in matcher.find(text)) == expected


@pytest.mark.parametrize("rows", [odd_rows, list])
def test_edge_case_rows_pass_through_without_notices(spark, rows):
    actual = scan_licenses(documents(spark, rows())).collect()
    assert [(row.doc_id, row.notices) for row in actual] == [
        (doc_id, []) for doc_id, _ in rows()
    ]


@pytest.mark.parametrize("notices", [[], [Notice("x", "?!")], [Notice("x", "ab", 2)]])
def test_rejects_notices_that_would_match_any_text(spark, notices):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), notices)
