import zlib

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    odd_rows,
    generate_text,
    stored,
    read_table_rows,
    split_on_whitespace,
)
from tillcast.llm import jobs
from tillcast.llm.quality import (
    Network,
    QualitySettings,
    forward,
    compute_gradients,
    train_quality_model,
)
from tillcast.llm.training import SampleBound, sample_labelled_docs
from tillcast.sources.literals import create_literal_df
from tillcast.sources.tables import read_table

LABELS_SCHEMA = "doc_id long, quality int"

# Synthetic spam text, exactly one passage long.
SPAM_PASSAGE = " ".join(["BUY$$$", "NOW!!!"] * 32)


def generate_text_with_spam(seed, num_passages, junk_at=None):
    return " ".join(
        SPAM_PASSAGE if i == junk_at else generate_text(seed * 100 + i, 64)
        for i in range(num_passages)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            seed,
            generate_text_with_spam(
                seed, 2 + seed % 7, seed % 2 if seed % 3 == 0 else None
            ),
        )
        for seed in range(150)
    ]
    labels = [(seed, int(seed % 3 > 0)) for seed in range(150)] + [
        (900, 0),
        (901, None),
        (None, 1),
        (907, 0),
        (907, 1),
    ]
    return train_quality_model(
        documents(spark, rows + odd_rows()),
        create_literal_df(spark, labels, LABELS_SCHEMA),
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    scores_df = jobs.quality_scores(spark, medium_dir)
    rows_by_id = {row.doc_id: row for row in scores_df.collect()}
    assert len(rows_by_id) == len(read_table_rows(medium_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in rows_by_id.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows_by_id.values())
    labels = read_table_rows(medium_dir, "labels", "doc_id", "quality")
    for target_class in (0, 1):
        held_out = [
            rows_by_id[doc_id]
            for doc_id, label in labels
            if label == target_class and rows_by_id[doc_id].held_out
        ]
        assert np.mean([row.predicted == target_class for row in held_out]) > 0.9
    assert "Exchange" not in get_physical_plan(scores_df)
    flipped_labels_df = create_literal_df(
        spark,
        [(doc_id, label ^ rows_by_id[doc_id].held_out) for doc_id, label in labels],
        LABELS_SCHEMA,
    )
    docs_df = (
        read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .orderBy(desc("doc_id"))
    )
    assert collect_sorted_rows(
        jobs.quality_scores(
            spark, stored(tmp_path, documents=docs_df, labels=flipped_labels_df)
        )
    ) == collect_sorted_rows(scores_df)


def test_single_spam_passage_lowers_score_and_gets_highest_attention(spark, model):
    rows = [
        (1, generate_text_with_spam(500, 8)),
        (2, generate_text_with_spam(500, 8, junk_at=7)),
    ]
    clean_row, spam_row = sorted(model.score(documents(spark, rows)).collect())
    assert clean_row.score > 0.8 and spam_row.score < 0.3
    assert np.argmax(spam_row.attention) == 7


def test_edge_case_rows_get_one_attention_weight_per_passage(spark, model):
    for (doc_id, text), row in zip(
        odd_rows(), model.score(documents(spark, odd_rows())).collect(), strict=True
    ):
        assert row.doc_id == doc_id and 0 <= row.score <= 1
        assert len(row.attention) == max(-(-len(split_on_whitespace(text)) // 64), 1)
        assert sum(row.attention) == pytest.approx(1, abs=1e-5)


def test_scores_default_to_half_without_training_data(spark):
    untrained_model = train_quality_model(
        documents(spark, []), create_literal_df(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert untrained_model.score(documents(spark, [])).collect() == []
    assert (
        collect_sorted_rows(
            untrained_model.score(documents(spark, [(1, None), (2, SPAM_PASSAGE)])),
            "score",
        )
        == [(0.5,)] * 2
    )


def test_sample_respects_limits_without_truncating_documents(spark):
    rows = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(40)] + odd_rows()
    labels_df = create_literal_df(
        spark, [(doc_id, 1) for doc_id, _ in rows] + [(0, 0)], LABELS_SCHEMA
    )
    count_limited, byte_limited = (
        sample_labelled_docs(
            documents(spark, rows), labels_df, ["quality"], limits
        ).collect()
        for limits in (SampleBound(documents=7), SampleBound(text_bytes=30_000))
    )
    assert len(count_limited) == 7
    assert {row.text for row in byte_limited} == {
        text or "" for doc_id, text in rows if doc_id not in (None, 905, 906)
    }
    assert [
        row.targets for row in byte_limited if row.text == generate_text(0, 50)
    ] == [[0.5]]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(QualitySettings().seed)
    network = Network(
        *(rng.normal(size=shape) for shape in [(3, 4), 4, (4, 2), (4, 2), 2, 4, 1])
    )
    inputs = rng.normal(size=(6, 3))
    sizes = np.array([1, 3, 2])
    targets = np.array([1, 0, 0.5])
    weights = [1, 2, 3]

    def compute_loss():
        scores = forward(network, inputs, sizes).scores
        return (
            -(targets * np.log(scores) + (1 - targets) * np.log(1 - scores)) @ weights
        )

    for param, gradient in zip(
        network,
        compute_gradients(network, inputs, sizes, targets, np.array(weights)),
        strict=True,
    ):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert gradient[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-4
            )
