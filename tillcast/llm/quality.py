"""Document quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Labels apply to whole documents, but quality problems may affect only part of one, so each document is modelled as a
bag of passages. Every passage is encoded, gated attention learns passage weights from the document labels, and the
weighted sum of the encodings is scored. The model is trained on a bounded sample; scoring covers every passage of
every document and needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillcast.llm.texts import (
    GOLDEN_RATIO,
    KEEP_CASE_TABLE,
    Words,
    to_binary_array,
    sizes_to_offsets,
    members,
    splitmix64,
    to_byte_buffer,
    split_batches,
    split_words,
)
from tillcast.llm.training import SampleBound, adam, sample_labelled_docs, sigmoid

# Byte classes used as passage features. Two more are implicit: all other ASCII bytes, and non-ASCII bytes.
BYTE_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " ",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "|/\\<>[]{}",
)
MAX_WORD_LENGTH = 12
WORD_BUCKETS = 16
NUM_FEATURES = len(BYTE_CLASSES) + 2 + MAX_WORD_LENGTH + WORD_BUCKETS + 5

_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, characters in enumerate(BYTE_CLASSES)
            if chr(code) in characters
        ),
        len(BYTE_CLASSES) + code // 128,
    )
    for code in range(256)
)


@dataclass(frozen=True)
class QualitySettings:
    """Maximum words per passage, layer sizes, training hyperparameters and sample limits."""

    passage_words: int = 64
    encoding_size: int = 16
    attention_size: int = 8
    steps: int = 1000
    batch_documents: int = 128
    learning_rate: float = 0.01
    prior_strength: float = 3.0
    seed: int = 0
    sample: SampleBound = SampleBound()


class Network(NamedTuple):
    """Parameters of the passage encoder, the gated attention (two branches and an output) and the classifier."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray


class Activations(NamedTuple):
    """Outputs of a forward pass. The first four fields are per passage, the rest per document."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A trained network with the mean (``centre``) and standard deviation (``spread``) that standardise its inputs."""

    network: Network
    centre: np.ndarray
    spread: np.ndarray
    settings: QualitySettings

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` (the probability of label 1) and per-passage ``attention`` weights.

        Each text is split evenly into passages that cover all its words. A null or blank text is treated as one empty
        passage. Rows with null ids and duplicate rows are preserved. Empty input returns an empty result.
        """

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                features, bag_sizes = extract_passage_features(
                    batch["text"], self.settings.passage_words
                )
                activations = forward(
                    self.network, (features - self.centre) / self.spread, bag_sizes
                )
                # Round off floating-point noise in the matrix products, which depends on the other rows in the batch.
                scores = activations.scores.round(9)
                weights = activations.attention.round(9)
                attention = pa.ListArray.from_arrays(
                    sizes_to_offsets(bag_sizes), weights
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": scores, "attention": attention}
                )

        texts_df = docs.select(col("doc_id").cast("long"), "text")
        return texts_df.mapInArrow(
            score_batches, "doc_id long, score double, attention array<double>"
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train on documents with a binary ``label``, joined on ``doc_id`` and sampled up to ``settings.sample``.

    Null labels are ignored and conflicting labels are averaged. With no labelled documents, every score is 0.5.
    """

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features, bag_sizes = extract_passage_features(
                batch["text"], settings.passage_words
            )
            bags = to_binary_array(
                features.view(np.uint8),
                sizes_to_offsets(bag_sizes) * NUM_FEATURES * features.itemsize,
            )
            yield batch.drop_columns("text").append_column("bag", bags)

    sample_df = sample_labelled_docs(docs, labels, [label], settings.sample)
    bags = sample_df.mapInArrow(
        featurize_batches, "draw long, targets array<double>, bag binary"
    ).toArrow()
    rng = np.random.default_rng(settings.seed)
    network = _init_network(settings, rng)
    if not bags.num_rows:
        return QualityModel(
            network, np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES), settings
        )

    bags = bags.sort_by([("draw", "ascending"), ("bag", "ascending")])
    data, offsets = to_byte_buffer(bags["bag"].combine_chunks())
    features = data.view(np.float32).reshape(-1, NUM_FEATURES)
    offsets, targets = (
        offsets // features[0].nbytes,
        bags["targets"].combine_chunks().flatten().to_numpy(),
    )
    mean = features.mean(axis=0, dtype=np.float64)
    std = np.maximum(features.std(axis=0, dtype=np.float64), 0.1)

    def compute_batch_gradients() -> Network:
        sampled_idx = rng.integers(len(targets), size=settings.batch_documents)
        sampled_idx, sample_counts = np.unique(sampled_idx, return_counts=True)
        bag_sizes = offsets[sampled_idx + 1] - offsets[sampled_idx]
        bag_idx, position = members(bag_sizes)
        inputs = (features[offsets[sampled_idx][bag_idx] + position] - mean) / std
        gradients = compute_gradients(
            network,
            inputs,
            bag_sizes,
            targets[sampled_idx],
            sample_counts / settings.batch_documents,
        )
        for weight, gradient in zip(network[:-1], gradients, strict=False):
            gradient += weight * settings.prior_strength / len(targets)
        return gradients

    adam(network, compute_batch_gradients, settings.steps, settings.learning_rate)
    return QualityModel(network, mean, std, settings)


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the number of passages in each text.

    The features are the square roots of the relative frequencies of byte classes, word lengths, word hash buckets and
    repetitions, plus the log lengths of the passage and its document.
    """
    words = split_words(texts, KEEP_CASE_TABLE)
    bag_sizes = np.maximum(-(-words.counts // passage_words), 1)
    text_idx, position = members(words.counts)
    passage_idx = (
        sizes_to_offsets(bag_sizes)[text_idx]
        + position * bag_sizes[text_idx] // words.counts[text_idx]
    )
    num_passages = bag_sizes.sum()
    passage_lengths = np.bincount(passage_idx, minlength=num_passages)

    def compute_frequencies(flat_indices: np.ndarray, num_bins: int) -> np.ndarray:
        counts = np.bincount(flat_indices, minlength=num_passages * num_bins).reshape(
            num_passages, num_bins
        )
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    num_classes = len(BYTE_CLASSES) + 2
    hashes = words.hashes()
    byte_classes = np.frombuffer(
        words.data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    repeat_counts = [
        np.bincount(passage_idx[flags], minlength=num_passages)
        for flags in _compute_repetition_flags(words, hashes, text_idx, passage_idx)
    ]
    frequency_features = [
        compute_frequencies(
            np.repeat(passage_idx * num_classes, words.lengths + 1) + byte_classes,
            num_classes,
        ),
        compute_frequencies(
            passage_idx * MAX_WORD_LENGTH
            + np.minimum(words.lengths, MAX_WORD_LENGTH)
            - 1,
            MAX_WORD_LENGTH,
        ),
        compute_frequencies(
            passage_idx * WORD_BUCKETS + (hashes % WORD_BUCKETS).astype(np.intp),
            WORD_BUCKETS,
        ),
        np.column_stack(repeat_counts) / np.maximum(passage_lengths, 1)[:, None],
    ]
    length_features = [
        np.log1p(passage_lengths) / 10,
        np.log1p(np.repeat(words.counts, bag_sizes)) / 10,
    ]
    return (
        np.column_stack(
            [np.sqrt(np.hstack(frequency_features)), *length_features]
        ).astype(np.float32, order="C"),
        bag_sizes,
    )


def forward(network: Network, inputs: np.ndarray, bag_sizes: np.ndarray) -> Activations:
    """Run a forward pass over concatenated bags of passages."""
    bag_starts = sizes_to_offsets(bag_sizes)[:-1]
    encoded = np.tanh(inputs @ network.encoder + network.encoder_bias)
    content = np.tanh(encoded @ network.content)
    gate = sigmoid(encoded @ network.gate)
    exp_logits = np.exp((content * gate) @ network.attention)
    attention = exp_logits / np.repeat(
        np.add.reduceat(exp_logits, bag_starts), bag_sizes
    )
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    scores = sigmoid(pooled @ network.classifier + network.classifier_bias)
    return Activations(encoded, content, gate, attention, pooled, scores)


def compute_gradients(
    network: Network,
    inputs: np.ndarray,
    bag_sizes: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> Network:
    """Return the gradient of the bags' weighted cross-entropy loss with respect to each network parameter."""
    encoded, content, gate, attention, pooled, scores = forward(
        network, inputs, bag_sizes
    )
    d_logit = sample_weights * (scores - targets)
    d_passage = np.repeat(d_logit, bag_sizes) * attention
    d_attention_logit = d_passage * (
        (encoded - np.repeat(pooled, bag_sizes, axis=0)) @ network.classifier
    )
    d_gated = np.outer(d_attention_logit, network.attention)
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (
        np.outer(d_passage, network.classifier)
        + d_content @ network.content.T
        + d_gate @ network.gate.T
    )
    d_encoded *= 1 - encoded**2
    return Network(
        encoder=inputs.T @ d_encoded,
        encoder_bias=d_encoded.sum(axis=0),
        content=encoded.T @ d_content,
        gate=encoded.T @ d_gate,
        attention=d_attention_logit @ (content * gate),
        classifier=d_logit @ pooled,
        classifier_bias=d_logit.sum(keepdims=True),
    )


def _init_network(settings: QualitySettings, rng: np.random.Generator) -> Network:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    encoding_size = settings.encoding_size
    attention_size = settings.attention_size
    attention_params = (
        init_weights(encoding_size, attention_size),
        init_weights(encoding_size, attention_size),
        init_weights(attention_size),
    )
    return Network(
        init_weights(NUM_FEATURES, encoding_size),
        np.zeros(encoding_size),
        *attention_params,
        np.zeros(encoding_size),
        np.zeros(1)
    )


def _compute_repetition_flags(
    words: Words, hashes: np.ndarray, text_idx: np.ndarray, passage_idx: np.ndarray
) -> list[np.ndarray]:
    """Return per-word masks: equals the previous word, repeats in its passage, ends a trigram repeated in its text."""

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[words.text_bounds[:-1][words.counts > 0]] = 0
        return shifted

    def flag_duplicates(values: np.ndarray, group_idx: np.ndarray) -> np.ndarray:
        keys = splitmix64(values + group_idx.astype(np.uint64) * GOLDEN_RATIO)
        order = np.argsort(keys)
        duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
        flags = np.zeros(len(keys), bool)
        flags[order[duplicate_idx]] = flags[order[duplicate_idx + 1]] = True
        return flags

    trigram_hashes = hashes + 3 * lag(hashes + 5 * lag(hashes))
    return [
        hashes == lag(hashes),
        flag_duplicates(hashes, passage_idx),
        flag_duplicates(trigram_hashes, text_idx),
    ]
