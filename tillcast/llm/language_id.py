"""Language identification for multilingual texts (based on Lui, Lau and Baldwin, 2014).

Each language is a distribution over hashed byte n-grams, counted in a single pass over the labelled documents. A text
is modelled as a mixture: each segment of a few words is drawn from one language according to per-text mixture weights,
which are estimated by expectation-maximisation (EM). Languages are then added greedily in descending order of share,
and the set with the highest likelihood after a per-language penalty is selected. Prediction requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    size,
    struct,
    when,
)

from tillcast.llm.sieve import row_hash, drop_rejected_docs
from tillcast.llm.texts import (
    SPACE,
    Words,
    sizes_to_offsets,
    members,
    split_batches,
    split_words,
)
from tillcast.sources.workspace import materialize

UNDETERMINED = "und"

# Keep lowercased ASCII letters and all non-ASCII bytes; digits and punctuation carry little language signal.
LETTER_BYTE_TABLE = bytes(
    code if code > 127 or chr(code) in ascii_letters else SPACE for code in range(256)
).lower()

MIXTURES_SCHEMA = "doc_id long, row_hash long, has_letter boolean, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageSettings:
    """Hyperparameters. The model is at most ``max_languages`` by ``2 ** hash_bits`` values, regardless of corpus size.

    ``penalty`` is the log-likelihood gain required to add a language, on top of the Bayesian information criterion.
    """

    ngram_bytes: int = 4
    hash_bits: int = 18
    smoothing: float = 0.01
    max_languages: int = 256
    segment_words: int = 4
    iterations: int = 8
    penalty: float = 8.0

    def __post_init__(self) -> None:
        if not (
            1 <= self.ngram_bytes <= 4
            and 0 < self.smoothing < 1
            and self.segment_words > 0
        ):
            raise ValueError(
                "N-grams take 1 to 4 bytes, smoothing lies in (0, 1), and a segment needs a word."
            )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the sorted language labels and, for each, the log-probability of every n-gram hash."""

    languages: Sequence[str]
    log_probabilities: np.ndarray
    settings: LanguageSettings

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``row_hash``, ``lang_pred``, its share as ``score``, and all ``languages`` for each row.

        ``languages`` lists the selected languages by descending share, with ties broken by name. Null texts and texts
        without letters get ``und`` with a score of 0, as do all texts if the model has no languages. Null ids and
        duplicate rows are preserved, and empty input produces an empty result.
        """
        broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )
        language_names = pa.array(self.languages, pa.string())
        settings = self.settings

        def predict_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                shares = _estimate_language_shares(
                    split_words(batch["text"], LETTER_BYTE_TABLE),
                    broadcast_log_probs.value,
                    settings,
                )
                ranked = np.argsort(-shares, axis=1, kind="stable")
                shares = np.take_along_axis(shares, ranked, axis=1)
                is_selected = shares > 0
                entries = pa.StructArray.from_arrays(
                    [language_names.take(ranked[is_selected]), shares[is_selected]],
                    ["lang", "share"],
                )
                languages = pa.ListArray.from_arrays(
                    sizes_to_offsets(is_selected.sum(axis=1)), entries
                )
                yield batch.drop_columns("text").append_column("languages", languages)

        has_letter = col("text").rlike(r"\p{L}").alias("has_letter")
        texts = docs.select(col("doc_id").cast("long"), row_hash(), has_letter, "text")
        languages = when(col("has_letter"), col("languages")).otherwise(array())
        return texts.mapInArrow(predict_batches, MIXTURES_SCHEMA).select(
            "doc_id",
            "row_hash",
            coalesce(get(languages, 0)["lang"], lit(UNDETERMINED)).alias("lang_pred"),
            coalesce(get(languages, 0)["share"], lit(0.0)).alias("score"),
            languages.alias("languages"),
        )

    def keep_identified(
        self, docs: DataFrame, min_share: float = 0.4, wanted: Sequence[str] = ()
    ) -> DataFrame:
        """Keep rows whose primary language is in ``wanted`` (default: any) with a share of at least ``min_share``.

        All columns are preserved. Texts without letters are always dropped; a model with no languages drops only those.
        """
        if not self.languages:
            return docs.filter(col("text").rlike(r"\p{L}"))
        is_accepted = col("lang_pred").isin(*(wanted or self.languages)) & (
            col("score") >= min_share
        )
        return drop_rejected_docs(
            docs, self.predict(docs).filter(~is_accepted | (size("languages") == 0))
        )


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model from per-``lang`` n-gram counts over each full ``text``. Rows with a null in either are ignored."""
    labelled = docs.select(col("lang").cast("string"), "text").dropna()
    counts = labelled.mapInArrow(
        partial(_count_ngrams, settings), "lang string, ngram long, count long"
    )
    counts = counts.groupBy("lang", "ngram").agg(
        F.sum("count").cast("float").alias("count")
    )
    entries = collect_list(struct(col("ngram").cast("int"), "count")).alias("entries")
    counts_by_lang = materialize(counts.groupBy("lang").agg(entries), "ngram_counts")
    if counts_by_lang.count() > settings.max_languages:
        raise ValueError(
            f"The documents are labelled with more than {settings.max_languages} languages."
        )
    counts_by_lang = counts_by_lang.toArrow().sort_by("lang")
    languages = counts_by_lang["lang"].to_pylist()
    frequencies = np.zeros((len(languages), 1 << settings.hash_bits), np.float32)
    for row, lang_entries in zip(frequencies, counts_by_lang["entries"], strict=True):
        ngrams, ngram_counts = lang_entries.values.flatten()
        row[ngrams.to_numpy()] = ngram_counts.to_numpy()
    # Smooth with a uniform distribution so an unseen n-gram has the same probability in rare and common languages.
    frequencies *= (1 - settings.smoothing) / frequencies.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages,
        np.log(frequencies + settings.smoothing / frequencies.shape[1]),
        settings,
    )


def _hash_ngrams(words: Words, settings: LanguageSettings) -> np.ndarray:
    """Hash the n-gram ending at each byte of ``words``, left-padding each text with spaces."""
    padded = np.concatenate([np.full(3, SPACE, np.uint8), words.data])
    ngrams = np.ndarray(len(words.data), "<u4", padded, strides=(1,)).copy()
    text_offsets = words.byte_bounds[words.text_bounds]
    for offset in range(3):
        indices = text_offsets[:-1][np.diff(text_offsets) > offset] + offset
        pad_mask = np.uint32((1 << 8 * (3 - offset)) - 1)
        ngrams[indices] = ngrams[indices] & ~pad_mask | np.uint32(0x20202020) & pad_mask
    ngrams >>= 8 * (4 - settings.ngram_bytes)
    return (ngrams * np.uint32(0x9E3779B1) >> 32 - settings.hash_bits).astype(np.intp)


def _count_ngrams(
    settings: LanguageSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            lang, counts = counts_by_lang.popitem()
            ngrams = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "ngram": ngrams,
                    "count": counts[ngrams],
                }
            )

    counts_by_lang = defaultdict(lambda: np.zeros(1 << settings.hash_bits, np.int64))
    for batch in split_batches(batches):
        for lang in batch["lang"].unique().to_pylist():
            words = split_words(
                batch["text"].filter(pc.equal(batch["lang"], lang)), LETTER_BYTE_TABLE
            )
            np.add.at(counts_by_lang[lang], _hash_ngrams(words, settings), 1)
            if len(counts_by_lang) > settings.max_languages:
                yield from flush()
    yield from flush()


def _estimate_language_shares(
    words: Words, log_probabilities: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    """Return a (texts, languages) array of shares, with zeros for unselected languages and texts without words."""
    shares = np.zeros((len(words.counts), len(log_probabilities)))
    segment_counts = -(-words.counts // settings.segment_words)
    if segment_counts.any() and len(log_probabilities):
        text_idx, segment_idx = members(segment_counts)
        starts = words.byte_bounds[
            words.text_bounds[text_idx]
            + segment_idx * words.counts[text_idx] // segment_counts[text_idx]
        ]
        ngrams = _hash_ngrams(words, settings)
        # Each byte appears in ngram_bytes overlapping n-grams, so divide to avoid overcounting its evidence.
        log_likelihoods = (
            np.array(
                [np.add.reduceat(row[ngrams], starts) for row in log_probabilities]
            )
            / settings.ngram_bytes
        )
        shares[segment_counts > 0] = select_mixtures(
            log_likelihoods, segment_counts[segment_counts > 0], settings
        ).T
    return shares


def select_mixtures(
    log_likelihoods: np.ndarray, segment_counts: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    """Compute (languages, texts) shares from (languages, segments) log-likelihoods and per-text segment counts.

    Languages are ranked by their share in the full mixture, then added greedily while the penalised likelihood improves.
    """
    starts = sizes_to_offsets(segment_counts)[:-1]
    active_texts = np.arange(len(segment_counts))
    log_likelihoods = (log_likelihoods - log_likelihoods.max(axis=0)).astype(np.float64)
    likelihoods = np.exp(log_likelihoods) + np.finfo(np.float64).tiny ** 0.5
    ranked = np.argsort(
        -_estimate(likelihoods, segment_counts, settings)[0], axis=0, kind="stable"
    )
    shares = np.zeros(ranked.shape)
    shares[ranked[0], active_texts] = 1
    best_scores = np.add.reduceat(log_likelihoods, starts, axis=1)[
        ranked[0], active_texts
    ]
    for num_languages in range(2, len(log_likelihoods) + 1):
        text_idx, segment_idx = members(segment_counts[active_texts])
        candidates = ranked[:num_languages, active_texts]
        candidate_shares, scores = _estimate(
            likelihoods[
                candidates[:, text_idx], starts[active_texts][text_idx] + segment_idx
            ],
            segment_counts[active_texts],
            settings,
        )
        scores -= (num_languages - 1) * (
            settings.penalty + np.log(segment_counts[active_texts]) / 2
        )
        improved = scores > best_scores[active_texts]
        active_texts = active_texts[improved]
        if not len(active_texts):
            break
        best_scores[active_texts] = scores[improved]
        shares[candidates[:, improved], active_texts] = candidate_shares[:, improved]
    return shares


def _estimate(
    likelihoods: np.ndarray, segment_counts: np.ndarray, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorised EM over all texts and return their language shares and the resulting log-likelihoods."""
    starts = sizes_to_offsets(segment_counts)[:-1]
    shares = np.full((len(likelihoods), len(segment_counts)), 1 / len(likelihoods))
    for _ in range(settings.iterations):
        joint = likelihoods * np.repeat(shares, segment_counts, axis=1)
        shares = (
            np.add.reduceat(joint / joint.sum(axis=0), starts, axis=1) / segment_counts
        )
    joint = likelihoods * np.repeat(shares, segment_counts, axis=1)
    return shares, np.add.reduceat(np.log(joint.sum(axis=0)), starts)
