import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import documents, odd_rows, generate_text, read_table_rows
from tillcast.llm.toxicity import (
    ChainSettings,
    extract_terms,
    fit_chain,
    train_toxicity_chain,
)
from tillcast.llm.training import fold, lbfgs
from tillcast.sources.literals import create_literal_df
from tillcast.sources.tables import read_table

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"

# Nonsense words used as placeholders for abusive language.
INSULT, THREAT = "snorfle", "blargh"


@pytest.fixture(scope="module")
def chain(spark):
    doc_flags = [(seed, int(seed % 5 == 0), int(seed % 7 == 0)) for seed in range(400)]
    rows = [
        (seed, f"{generate_text(seed, 30)} {INSULT * insult} {THREAT * threat}")
        for seed, insult, threat in doc_flags
    ]
    labels = [
        (seed, insult if seed % 3 else None, threat, insult | threat)
        for seed, insult, threat in doc_flags
    ]
    labels += [
        (900, 0, 0, 0),
        (901, None, None, None),
        (None, 1, 1, 1),
        (907, 0, 0, 0),
        (907, 0, 0, 1),
    ]
    return train_toxicity_chain(
        documents(spark, rows + odd_rows()),
        create_literal_df(spark, labels, LABELS_SCHEMA),
        CATEGORIES,
    )


def test_detects_held_out_toxic_documents(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scored_df = train_toxicity_chain(
        docs_df, labels_df.filter(fold(4) != 2), ["toxic"]
    ).score(docs_df.filter(fold(4) == 2))
    scores = dict(collect_sorted_rows(scored_df, "doc_id", "probabilities.toxic"))
    labels = read_table_rows(medium_dir, "labels", "doc_id", "toxic")
    predictions_and_labels = [
        (scores[doc_id] >= 0.5, toxic) for doc_id, toxic in labels if doc_id in scores
    ]
    assert (
        np.mean([flagged for flagged, toxic in predictions_and_labels if toxic]) > 0.6
    )
    assert (
        np.mean([flagged for flagged, toxic in predictions_and_labels if not toxic])
        < 0.03
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_distinguishes_categories_even_at_end_of_long_text(spark, chain):
    texts = [
        generate_text(1001, 30),
        f"{generate_text(1002, 20_000)} {INSULT.upper()}!",
        THREAT,
        f"{THREAT}, {INSULT}",
    ]
    scored_rows = sorted(chain.score(documents(spark, enumerate(texts))).collect())
    predictions = [
        [round(probability) for probability in row.probabilities] for row in scored_rows
    ]
    assert predictions == [[0, 0, 0], [1, 0, 1], [0, 1, 1], [1, 1, 1]]
    assert all(chain.links["toxic"].weights[-3:-1] > 0)


def test_downstream_model_gives_low_weight_to_overfitted_upstream_model():
    rng = np.random.default_rng(0)
    settings = ChainSettings(least_evidence=0.0, prior_strength=0.01)
    terms = extract_terms(
        pa.array([generate_text(seed, 3) for seed in range(600)]), settings
    )
    random_labels = rng.integers(2, size=600).astype(float)
    upstream, downstream = fit_chain(
        terms,
        np.column_stack([random_labels, random_labels]),
        np.arange(600) % settings.folds,
        settings,
    )
    assert (
        np.mean(upstream.predict(terms, np.empty((600, 0))).round() == random_labels)
        > 0.95
    )
    assert downstream.weights[-2] < 1


def test_scores_every_edge_case_row_in_order(spark, chain):
    scored_rows = chain.score(documents(spark, odd_rows())).collect()
    assert [row.doc_id for row in scored_rows] == [doc_id for doc_id, _ in odd_rows()]
    assert all(
        0 <= probability < 0.5
        for row in scored_rows
        for probability in row.probabilities
    )


def test_probabilities_default_to_half_without_labels(spark):
    docs_df = documents(spark, [(1, None), (2, INSULT)])
    untrained_chain = train_toxicity_chain(
        docs_df, create_literal_df(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert (
        collect_sorted_rows(untrained_chain.score(docs_df), "probabilities.*")
        == [(0.5, 0.5, 0.5)] * 2
    )
    assert untrained_chain.score(documents(spark, [])).collect() == []


def test_lbfgs_solves_least_squares():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 5)) * [1, 2, 5, 10, 20]
    targets = rng.normal(size=30)
    solution = lbfgs(
        lambda x: (
            ((matrix @ x - targets) ** 2).sum(),
            2 * (matrix @ x - targets) @ matrix,
        ),
        5,
    )
    np.testing.assert_allclose(solution, np.linalg.lstsq(matrix, targets)[0], atol=5e-3)
