import re
from collections import Counter

import pytest

from tests.helpers import assert_tables_equal, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    lowercase_ascii,
    odd_rows,
    generate_text,
    run_sql_on_table,
    stored,
)
from tillcast.llm import jobs, jobs_sql
from tillcast.llm.exact_dedup import (
    _flag_duplicate_candidates,
    drop_exact_duplicates,
    exact_duplicates,
)

LONG_TEXT = generate_text(0, 100)
SIMILAR_DOCS = [
    (1, LONG_TEXT + "a"),
    (2, LONG_TEXT.upper() + "A"),
    (3, LONG_TEXT + "b"),
    (4, "b" + LONG_TEXT),
]
SIMILAR_DOCS += [(5, "É A"), (6, "é a"), (7, "É a")]


def test_job_matches_reference_sql(spark, medium_dir):
    report_df = jobs.exact_duplicate_groups(spark, medium_dir)
    assert_tables_equal(
        report_df.toArrow(),
        run_sql_on_table(medium_dir, "documents", jobs_sql.EXACT_DUPLICATE_GROUPS),
    )
    assert not re.search("Python|Arrow|Pandas|Window", get_physical_plan(report_df))


@pytest.mark.parametrize(
    "rows", [lambda: SIMILAR_DOCS + odd_rows(), list], ids=["odd", "empty"]
)
def test_edge_cases_and_empty_input_match_reference_sql(spark, tmp_path, rows):
    data_dir = stored(tmp_path, documents=documents(spark, rows()))
    actual = jobs.exact_duplicate_groups(spark, data_dir).toArrow()
    assert_tables_equal(
        actual, run_sql_on_table(data_dir, "documents", jobs_sql.EXACT_DUPLICATE_GROUPS)
    )


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(spark):
    flagged_df = _flag_duplicate_candidates(
        documents(spark, [*SIMILAR_DOCS, (8, LONG_TEXT)]), prefix=128
    )
    assert collect_sorted_rows(flagged_df.where("may_match"), "row.doc_id") == [
        (1,),
        (2,),
        (3,),
        (5,),
        (7,),
    ]


def test_drop_exact_duplicates_returns_only_rows_flagged_as_kept(spark):
    rows = SIMILAR_DOCS + odd_rows() + [(doc_id, "hot") for doc_id in range(1000, 4000)]
    docs = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == collect_sorted_rows(
        exact_duplicates(docs).where("kept"), "doc_id"
    )
    assert Counter(
        lowercase_ascii(text)
        for (text,) in collect_sorted_rows(deduplicated_df, "text")
    ) == {lowercase_ascii(text): 1 for _, text in rows}
    assert_columns_preserved(deduplicated_df, docs)
