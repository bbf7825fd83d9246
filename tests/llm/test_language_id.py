import zlib

import numpy as np
import pytest

from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    odd_rows,
    generate_text,
    read_table_rows,
)
from tillcast.llm import jobs
from tillcast.llm.language_id import (
    LanguageSettings,
    select_mixtures,
    train_language_model,
)

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages with partially overlapping alphabets.
ALPHABETS = {"aa": "abcdef", "bb": "efghij", "cc": "ijклмн"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 2000, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(3)
    ]
    rows += [
        (7, generate_text(7, 9000, ALPHABETS["aa"]), None),
        (8, None, "dd"),
        (9, "123", "ee"),
        rows[0],
    ]
    return train_language_model(documents(spark, rows, LABELLED_DOCS_SCHEMA))


def generate_multilingual_text(**word_counts):
    return " ".join(
        generate_text(99, count, ALPHABETS[lang]) for lang, count in word_counts.items()
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    true_labels = dict(read_table_rows(medium_dir, "documents", "doc_id", "lang"))
    report_df = jobs.document_languages(spark, medium_dir)
    predictions = report_df.collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) and 0 < row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
    assert "Exchange" not in get_physical_plan(report_df)


def test_predicts_language_proportions_of_multilingual_texts(spark, model):
    rows = [
        (1, generate_multilingual_text(bb=300)),
        (2, generate_multilingual_text(aa=120, cc=280)),
        (3, generate_multilingual_text(aa=2000, bb=600, cc=1400)),
    ]
    actual = [
        dict(row.languages)
        for row in sorted(model.predict(documents(spark, rows)).collect())
    ]
    expected = [{"bb": 1}, {"cc": 0.7, "aa": 0.3}, {"aa": 0.5, "cc": 0.35, "bb": 0.15}]
    assert actual == [pytest.approx(proportions, abs=0.02) for proportions in expected]
    assert list(map(list, actual)) == list(map(list, expected))


@pytest.mark.parametrize(
    ("penalty", "expected"), [(5.0, [0.9, 0.1]), (20.0, [1.0, 0.0])]
)
def test_language_is_selected_only_if_gain_exceeds_penalty(penalty, expected):
    log_likelihoods = np.array([[0.0] * 9 + [-20.0], [-20.0] * 9 + [0.0]])
    assert select_mixtures(
        log_likelihoods, np.array([10]), LanguageSettings(penalty=penalty)
    ).ravel() == pytest.approx(expected)


def test_only_texts_without_letters_are_undetermined_regardless_of_partitioning(
    spark, model
):
    assert model.languages == ["aa", "bb", "cc"]
    rows = [*odd_rows(), (1, "😀 — €"), (2, "語"), (3, "a")]
    docs = documents(spark, rows)
    for (doc_id, text), row in zip(rows, model.predict(docs).collect(), strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (row.doc_id, row.lang_pred != "und", row.score > 0) == (
            doc_id,
            has_letter,
            has_letter,
        )
    assert collect_sorted_rows(
        model.predict(docs.repartition(5))
    ) == collect_sorted_rows(model.predict(docs))


def test_ties_are_broken_alphabetically(spark):
    docs = documents(
        spark, [(1, "same words", "zz"), (2, "same words", "yy")], LABELLED_DOCS_SCHEMA
    )
    assert (
        collect_sorted_rows(
            train_language_model(docs).predict(docs), "lang_pred", "score"
        )
        == [("yy", 1.0)] * 2
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(docs, LanguageSettings(max_languages=1))


def test_filter_drops_non_alphabetic_evenly_mixed_and_unwanted_language_texts(
    spark, model
):
    rows = [
        (1, generate_multilingual_text(aa=50)),
        (1, None),
        (2, generate_multilingual_text(aa=200, bb=200, cc=200)),
        (3, generate_multilingual_text(bb=90, cc=30)),
        (None, "42"),
    ]
    docs = documents(spark, rows)
    assert collect_sorted_rows(model.keep_identified(docs), "doc_id", "text") == [
        rows[0],
        rows[3],
    ]
    single_language_df = model.keep_identified(docs, wanted=["bb"])
    assert collect_sorted_rows(single_language_df, "doc_id") == [(3,)]
    assert_columns_preserved(single_language_df, docs)


def test_untrained_model_predicts_undetermined_and_filters_no_language(spark):
    empty_df = documents(spark, [], LABELLED_DOCS_SCHEMA)
    docs = documents(spark, [(1, "word"), (2, "")])
    untrained_model = train_language_model(empty_df)
    assert untrained_model.predict(empty_df).collect() == []
    assert (
        collect_sorted_rows(untrained_model.predict(docs), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_rows(untrained_model.keep_identified(docs), "doc_id") == [
        (1,)
    ]
