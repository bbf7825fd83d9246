"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Categories are predicted in order, each by a logistic regression over the words of the full text and the probabilities
of the preceding categories. Later models are trained on out-of-fold predictions of earlier ones, so they do not
overestimate how reliable those predictions are on unseen documents. The chain is fitted on a bounded sample; scoring
covers every word of every document and needs no shuffle.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from tillcast.llm.texts import (
    SPACE,
    to_binary_array,
    members,
    splitmix64,
    find_run_offsets,
    split_batches,
    split_words,
)
from tillcast.llm.training import SampleBound, sample_labelled_docs, lbfgs, sigmoid

WORD_BYTE_TABLE = bytes(
    code if code > 127 or chr(code) in ascii_letters + digits else SPACE
    for code in range(256)
).lower()


@dataclass(frozen=True)
class ChainSettings:
    """Hyperparameters of the chain. Terms are hashed whole words and their prefixes of lengths ``stem_bytes``.

    Each model keeps at most ``terms`` of the most informative terms. A term needs a likelihood-ratio statistic of at
    least ``least_evidence`` and an odds ratio of at least ``least_odds_ratio``. In a large sample, significance alone
    would select every common word of a language or topic in which a category is slightly more frequent.
    """

    stem_bytes: tuple[int, ...] = (4, 5, 6, 7)
    hash_bits: int = 22
    terms: int = 2000
    least_evidence: float = 15.0
    least_odds_ratio: float = 4.0
    folds: int = 4
    prior_strength: float = 0.2
    sample: SampleBound = SampleBound()

    def __post_init__(self) -> None:
        if (
            self.folds < 2
            or not 1 <= self.hash_bits <= 31
            or not all(1 <= size <= 8 for size in self.stem_bytes)
        ):
            raise ValueError(
                "Give at least two folds, 1 to 31 hash bits, and stems of 1 to 8 bytes."
            )


class Terms(NamedTuple):
    """A sparse binary document-term matrix, stored as sorted, distinct (text, term) pairs."""

    text: np.ndarray
    term: np.ndarray

    def among(self, vocabulary: np.ndarray) -> "Terms":
        """Keep the pairs whose term is in the sorted ``vocabulary``, replacing each term with its index there."""
        in_vocabulary = np.zeros(
            max(self.term.max(initial=0), vocabulary.max(initial=0)) + 1, bool
        )
        in_vocabulary[vocabulary] = True
        mask = in_vocabulary[self.term]
        return Terms(self.text[mask], np.searchsorted(vocabulary, self.term[mask]))


class Link(NamedTuple):
    """The model for one category. ``weights`` is ordered as terms, preceding categories, then the intercept."""

    terms: np.ndarray
    weights: np.ndarray

    def predict(self, doc_terms: Terms, previous_probs: np.ndarray) -> np.ndarray:
        """Return each text's probability, given one column of probabilities per preceding category."""
        return sigmoid(
            _compute_logits(self.weights, doc_terms.among(self.terms), previous_probs)
        )


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain, with its models keyed by category in prediction order."""

    links: Mapping[str, Link]
    settings: ChainSettings

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``probabilities`` struct, with one field per category, for every row.

        Term features are binary and not normalised by length, so a short toxic passage is not diluted in a long text.
        A null or wordless text is scored as having no informative terms. Null ids and duplicate rows are preserved,
        and empty input gives an empty result.
        """

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                doc_terms = extract_terms(batch["text"], self.settings)
                probs = np.empty((len(batch), 0))
                for model in self.links.values():
                    probs = np.column_stack([probs, model.predict(doc_terms, probs)])
                values = pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * len(self.links), probs.ravel()
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "values": values})

        texts = docs.select(col("doc_id").cast("long"), "text")
        fields = [
            col("values")[index].alias(category)
            for index, category in enumerate(self.links)
        ]
        scores = texts.mapInArrow(score_batches, "doc_id long, values array<double>")
        return scores.select("doc_id", struct(*fields).alias("probabilities"))


def train_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ToxicityChain:
    """Train a classifier chain on a sample of labelled documents, limited by ``settings.sample``.

    ``labels`` has ``doc_id`` and a 0/1 column for each of ``categories``. A null label excludes the document from that
    category only, and conflicting labels are averaged. A category with no labels gets a probability of 0.5. Documents
    with identical terms are assigned to the same fold.
    """

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            text_indices, terms = extract_terms(batch["text"], settings)
            offsets = (
                np.searchsorted(text_indices, np.arange(len(batch) + 1))
                * terms.itemsize
            )
            yield batch.drop_columns("text").append_column(
                "terms", to_binary_array(terms.view(np.uint8), offsets)
            )

    sample = sample_labelled_docs(docs, labels, categories, settings.sample)
    sample = sample.mapInArrow(
        featurize_batches, "draw long, targets array<double>, terms binary"
    )
    doc_terms, targets, hashes = _collect_sample(sample, len(categories))
    models = fit_chain(doc_terms, targets, hashes % settings.folds, settings)
    return ToxicityChain(dict(zip(categories, models, strict=True)), settings)


def extract_terms(texts: pa.Array, settings: ChainSettings) -> Terms:
    """Return the distinct hashed terms of each text."""
    words = split_words(texts, WORD_BYTE_TABLE)
    text_keys, _ = members(words.counts)
    text_keys = text_keys.astype(np.uint64) << 32
    lengths = words.lengths
    prefixes = words.heads()
    pairs = [text_keys | words.hashes() >> 64 - settings.hash_bits]
    for size in settings.stem_bytes:
        has_stem = lengths >= size
        pairs.append(
            text_keys[has_stem]
            | splitmix64(prefixes[has_stem] & (1 << 8 * size) - 1)
            >> 64 - settings.hash_bits
        )
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    return Terms((pairs >> 32).astype(np.int32), pairs.astype(np.int32))


def fit_chain(
    doc_terms: Terms, targets: np.ndarray, fold_ids: np.ndarray, settings: ChainSettings
) -> list[Link]:
    """Fit one model per column of ``targets``, using out-of-fold predictions for the preceding columns as features."""
    models = []
    previous_probs = np.empty((len(targets), 0))
    for target in targets.T:
        models.append(_fit_category_model(doc_terms, previous_probs, target, settings))
        if len(models) < targets.shape[1]:
            out_of_fold_probs = np.empty(len(target))
            for held_out in (fold_ids == fold_id for fold_id in range(settings.folds)):
                fold_model = _fit_category_model(
                    doc_terms,
                    previous_probs,
                    np.where(held_out, np.nan, target),
                    settings,
                )
                out_of_fold_probs[held_out] = fold_model.predict(
                    doc_terms, previous_probs
                )[held_out]
            previous_probs = np.column_stack([previous_probs, out_of_fold_probs])
    return models


def _collect_sample(
    sample: DataFrame, num_categories: int
) -> tuple[Terms, np.ndarray, np.ndarray]:
    """Collect the sample's terms, targets and term-set hashes in deterministic order, copying the terms only once."""
    table = sample.withColumn("hash", xxhash64("terms")).toArrow()
    hashes = table["hash"].to_numpy()
    order = np.lexsort([hashes, table["draw"].to_numpy()])
    terms = [np.frombuffer(table["terms"][row].as_buffer(), np.int32) for row in order]
    text_indices = np.repeat(
        np.arange(len(terms), dtype=np.int32), list(map(len, terms))
    )
    targets = (
        table["targets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_categories)
    )
    return (
        Terms(text_indices, np.concatenate([np.empty(0, np.int32), *terms])),
        targets[order],
        hashes[order],
    )


def _fit_category_model(
    doc_terms: Terms,
    previous_probs: np.ndarray,
    target: np.ndarray,
    settings: ChainSettings,
) -> Link:
    """Fit an L2-regularised logistic regression on the texts whose target is not NaN."""
    is_labelled, target = ~np.isnan(target), np.nan_to_num(target)
    terms = _select_informative_terms(doc_terms, is_labelled, target > 0.5, settings)
    doc_terms = doc_terms.among(terms)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = _compute_logits(weights, doc_terms, previous_probs)
        errors = (sigmoid(logits) - target) * is_labelled
        gradients = [
            np.bincount(doc_terms.term, errors[doc_terms.text], len(terms)),
            errors @ previous_probs,
            [errors.sum()],
        ]
        log_loss = (np.logaddexp(0, logits) - target * logits) @ is_labelled
        l2_gradient = settings.prior_strength * weights
        return (
            log_loss + l2_gradient @ weights / 2,
            np.concatenate(gradients) + l2_gradient,
        )

    return Link(
        terms, lbfgs(loss_and_gradient, len(terms) + previous_probs.shape[1] + 1)
    )


def _select_informative_terms(
    doc_terms: Terms,
    is_labelled: np.ndarray,
    is_positive: np.ndarray,
    settings: ChainSettings,
) -> np.ndarray:
    """Select the terms most significantly over-represented in positive texts, using a likelihood-ratio test (G-test)."""
    terms, positives = np.unique(
        doc_terms.term[is_positive[doc_terms.text]], return_counts=True
    )
    doc_freq = np.zeros(1 << settings.hash_bits, np.int32)
    np.add.at(doc_freq, doc_terms.term[is_labelled[doc_terms.text]], np.int32(1))
    base_rate = np.clip(positives.sum() / max(doc_freq.sum(), 1), 1e-9, 1 - 1e-9)
    doc_freq = doc_freq[terms]
    negatives = doc_freq - positives
    g_scores = 2 * (
        positives * np.log(positives / (doc_freq * base_rate))
        + negatives * np.log(np.maximum(negatives, 1) / (doc_freq * (1 - base_rate)))
    )
    meets_odds_ratio = (
        positives * (1 - base_rate) >= settings.least_odds_ratio * negatives * base_rate
    )
    candidates = np.flatnonzero(
        meets_odds_ratio & (g_scores >= settings.least_evidence)
    )
    return np.sort(
        terms[
            candidates[
                np.argsort(-g_scores[candidates], kind="stable")[: settings.terms]
            ]
        ]
    )


def _compute_logits(
    weights: np.ndarray, doc_terms: Terms, previous_probs: np.ndarray
) -> np.ndarray:
    num_texts, num_categories = previous_probs.shape
    chain_logits = (
        previous_probs * weights[len(weights) - 1 - num_categories : -1]
    ).sum(axis=1)
    return (
        np.bincount(doc_terms.text, weights[doc_terms.term], num_texts)
        + chain_logits
        + weights[-1]
    )
