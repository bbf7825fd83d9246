"""Exact substring deduplication across documents, with a count-min sketch prefilter.

Grouping every word window in a corpus would shuffle many times the corpus size, even though most windows are unique.
Instead, documents are hash-partitioned into blocks of bounded size, and each block is processed in three passes:

1. Sketch the document frequency of each window. The sketches are merged to tell each block which of its windows are
   estimated to occur in multiple documents. Count-min never underestimates, so there are no false negatives.
2. Group only those candidates exactly, by a 128-bit digest of their words, to find the first document containing each.
3. Rewrite the block's texts.

A fixed-size sketch would saturate, and one that grows with the corpus could not be broadcast, so the sketch is
hash-partitioned into as many shards as there are blocks. A block sends each shard a sparse partial sketch of four bytes
per window and receives one bit per window back. Windows are deduplicated within each block before both shuffles.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tillcast.llm.texts import (
    GOLDEN_RATIO,
    KEEP_CASE_TABLE,
    ROW_BYTES,
    to_binary_array,
    sizes_to_offsets,
    members,
    splitmix64,
    to_byte_buffer,
    find_run_offsets,
    split_words,
    text_or_empty,
)

SKETCH_PARTS_SCHEMA = "shard int, block int, entries binary"
ESTIMATES_SCHEMA = "block int, shard int, size int, repeated binary"
CANDIDATES_SCHEMA = "high long, low long, doc_id long, block int, suspect int"
REWRITTEN_SCHEMA = (
    "doc_id long, copies long, n_words long, n_removed long, text string, "
    "removed array<struct<first_word: long, n_words: long>>"
)


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Window length, block size and sketch dimensions. All but the window length only affect performance."""

    window_words: int = 13
    block_bytes: int = 4 << 20
    sketch_rows: int = 3
    counters_per_window: float = 4.0

    def __post_init__(self) -> None:
        if (
            min(
                self.window_words,
                self.block_bytes,
                self.sketch_rows,
                self.counters_per_window,
            )
            <= 0
        ):
            raise ValueError("All settings must be positive.")


def remove_repeated_passages(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Remove every word covered by a window of consecutive words that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, ``n_words``, ``n_removed``, remaining ``text`` (words joined by single spaces) and
    ``removed`` word spans. Text is split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input, and repeats within a single document are kept.

    A null text has no words, and a text shorter than a window keeps all its words. Rows with the same id are not
    deduplicated against each other. Rows with a null id are excluded from matching but still returned. Empty input
    returns an empty result.
    """
    texts_df, num_blocks = _assign_blocks(
        docs.select(col("doc_id").cast("long"), text_or_empty()), settings
    )

    def build_sketch(rows: pa.Table) -> pa.Table:
        return _BlockWindows(rows, settings, num_blocks).sketch()

    def estimate_repeats(sketch_parts: pa.Table) -> pa.Table:
        return _merge_and_estimate(sketch_parts, settings)

    def find_candidates(rows: pa.Table, estimates: pa.Table) -> pa.Table:
        return _BlockWindows(rows, settings, num_blocks).suspects(estimates)

    def rewrite_block(rows: pa.Table, match_results: pa.Table) -> pa.Table:
        estimates = match_results.filter(match_results["shard"].is_valid())
        return _BlockWindows(rows, settings, num_blocks).rewritten(
            estimates, pc.list_flatten(match_results["suspects"]).to_numpy()
        )

    sketch_parts_df = texts_df.groupBy("block").applyInArrow(
        build_sketch, SKETCH_PARTS_SCHEMA
    )
    # Two passes read the estimates. Repartition so that both reuse the shuffle output instead of recomputing them.
    estimates_df = (
        sketch_parts_df.groupBy("shard")
        .applyInArrow(estimate_repeats, ESTIMATES_SCHEMA)
        .repartition("block")
    )
    duplicates_df = (
        texts_df.groupBy("block")
        .cogroup(estimates_df.groupBy("block"))
        .applyInArrow(find_candidates, CANDIDATES_SCHEMA)
        .withColumn("first_id", F.min("doc_id").over(Window.partitionBy("high", "low")))
        .filter(col("first_id") < col("doc_id"))
        .groupBy("block")
        .agg(collect_list("suspect").alias("suspects"))
    )
    match_results_df = estimates_df.unionByName(duplicates_df, allowMissingColumns=True)
    rewritten_df = (
        texts_df.groupBy("block")
        .cogroup(match_results_df.groupBy("block"))
        .applyInArrow(rewrite_block, REWRITTEN_SCHEMA)
    )
    return _explode_copies(rewritten_df)


def _assign_blocks(
    texts_df: DataFrame, settings: SubstringDedupSettings
) -> tuple[DataFrame, int]:
    """Add ``block`` and ``copies`` columns, pre-aggregating duplicate rows if they could skew a block."""
    row_key = xxhash64("doc_id", "text")
    row_size = octet_length("text") + lit(ROW_BYTES).cast("long")
    sizes_df = texts_df.groupBy(row_key).agg(
        F.sum(row_size).alias("all"), F.min(row_size).alias("one")
    )
    total_bytes, max_duplicate_bytes = (
        sizes_df.agg(F.sum("all"), F.max(col("all") - col("one"))).na.fill(0).first()
    )
    if max_duplicate_bytes > settings.block_bytes:
        texts_df = texts_df.groupBy("doc_id", "text").agg(count("*").alias("copies"))
    else:
        texts_df = texts_df.withColumn("copies", lit(1).cast("long"))
    num_blocks = max(math.ceil(total_bytes / settings.block_bytes), 1)
    return (
        texts_df.withColumn("block", pmod(row_key, lit(num_blocks)).cast("int")),
        num_blocks,
    )


def _explode_copies(rows: DataFrame, chunk_size: int = 1 << 16) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in two steps to avoid building large arrays."""
    chunk_start = explode(sequence(lit(0), col("copies") - 1, lit(chunk_size)))
    copy_number = explode(
        sequence(lit(1), least(col("copies") - col("done"), lit(chunk_size)))
    )
    return (
        rows.withColumn("done", chunk_start)
        .withColumn("copy", copy_number)
        .drop("copies", "done", "copy")
    )


def _merge_and_estimate(
    sketch_parts: pa.Table, settings: SubstringDedupSettings
) -> pa.Table:
    """Merge one shard's partial sketches and return a bitmap per block of entries with an estimated count above 1."""
    data, offsets = to_byte_buffer(sketch_parts["entries"].combine_chunks())
    entries, offsets = data.view("<u4"), offsets // 4
    keys = (entries >> 1).astype(np.uint64)
    counts = (entries & 1) + np.uint32(1)
    sketch_width = math.ceil(len(entries) * settings.counters_per_window)
    is_repeated = np.ones(len(entries), bool)
    for sketch_row in range(settings.sketch_rows):
        counter_idx = (splitmix64(keys + (sketch_row << 32)) % sketch_width).astype(
            np.intp
        )
        counters = np.zeros(sketch_width, np.uint32)
        np.add.at(counters, counter_idx, counts)
        is_repeated &= counters[counter_idx] > 1
    bitmaps = [
        np.packbits(is_repeated[start:stop]).tobytes()
        for start, stop in pairwise(offsets)
    ]
    sizes = np.diff(offsets).astype(np.int32)
    return pa.table(
        {
            "block": sketch_parts["block"],
            "shard": sketch_parts["shard"],
            "size": sizes,
            "repeated": bitmaps,
        }
    )


class _BlockWindows:
    """The word windows of one block, ordered deterministically across passes and task retries."""

    def __init__(
        self, rows: pa.Table, settings: SubstringDedupSettings, shards: int
    ) -> None:
        self._rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._number = rows["block"][0]
        self._width = settings.window_words
        self._words = words = split_words(
            self._rows["text"].combine_chunks(), KEEP_CASE_TABLE
        )
        has_id = self._rows["doc_id"].is_valid().to_numpy()
        self._row, position = members(
            np.maximum(words.counts - self._width + 1, 0) * has_id
        )
        self._first_word = words.text_bounds[self._row] + position

        word_hashes = words.hashes()
        window_hashes = np.zeros(max(len(word_hashes) - self._width + 1, 0), np.uint64)
        for shift in range(self._width):
            window_hashes *= GOLDEN_RATIO
            window_hashes += word_hashes[shift : shift + len(window_hashes)]
        window_hashes = splitmix64(window_hashes[self._first_word])
        # The high bits of a key hold the window's shard; the low 31 bits select its counters within that shard.
        keys = ((window_hashes >> 32) * shards >> 32 << 31) | (
            window_hashes & 0x7FFFFFFF
        )
        self._by_key = np.argsort(keys)
        keys = keys[self._by_key]
        self._key_bounds = find_run_offsets(keys)
        self._keys = keys[self._key_bounds[:-1]]

    def sketch(self) -> pa.Table:
        """Return one partial sketch per shard. Each entry is a key plus a low bit set if multiple documents have it."""
        row_idx = self._row[self._by_key]
        key_starts = self._key_bounds[:-1]
        row_change_counts = sizes_to_offsets(row_idx[1:] != row_idx[:-1])
        in_multiple_docs = (
            row_change_counts[self._key_bounds[1:] - 1] > row_change_counts[key_starts]
        )
        entries = (self._keys << 1 | in_multiple_docs).astype("<u4")
        shard_ids = (self._keys >> 31).astype(np.int32)
        shard_offsets = find_run_offsets(shard_ids)
        return pa.table(
            {
                "shard": shard_ids[shard_offsets[:-1]],
                "block": pa.repeat(self._number, len(shard_offsets) - 1),
                "entries": to_binary_array(entries.view(np.uint8), 4 * shard_offsets),
            }
        )

    def suspects(self, estimates: pa.Table) -> pa.Table:
        """Return the distinct candidate windows, each with a candidate id and its smallest ``doc_id`` in this block."""
        window_idx, candidate_ids, digests = self._suspects(estimates)
        return pa.table(
            {
                "high": digests[:, 0],
                "low": digests[:, 1],
                "doc_id": self._ids(window_idx)[
                    _first_occurrence_indices(candidate_ids)
                ],
                "block": pa.repeat(self._number, len(digests)),
                "suspect": np.arange(len(digests), dtype=np.int32),
            }
        )

    def rewritten(
        self, estimates: pa.Table, duplicate_candidate_ids: np.ndarray
    ) -> pa.Table:
        """Return the deduplicated texts, given the candidates that occur in another block with a smaller ``doc_id``."""
        window_idx, candidate_ids, _ = self._suspects(estimates)
        doc_ids = self._ids(window_idx)
        words = self._words
        is_duplicate = (
            doc_ids > doc_ids[_first_occurrence_indices(candidate_ids)][candidate_ids]
        ) | np.isin(candidate_ids, duplicate_candidate_ids, kind="table")
        row_idx, starts, stops = self._runs(window_idx[is_duplicate])
        segment_bounds = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), words.text_bounds[-1:]]
        )
        segment_sizes = np.diff(words.byte_bounds[segment_bounds])
        retained_bytes = words.data[
            np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        ]
        span_offsets = np.searchsorted(row_idx, np.arange(len(self._rows) + 1))
        retained_offsets = (
            words.byte_bounds[words.text_bounds]
            - sizes_to_offsets(segment_sizes[1::2])[span_offsets]
        )
        removed_spans = pa.StructArray.from_arrays(
            [starts - words.text_bounds[row_idx], stops - starts],
            ["first_word", "n_words"],
        )
        return pa.table(
            {
                "doc_id": self._rows["doc_id"],
                "copies": self._rows["copies"],
                "n_words": words.counts,
                "n_removed": np.diff(sizes_to_offsets(stops - starts)[span_offsets]),
                "text": pc.ascii_rtrim(
                    to_binary_array(retained_bytes, retained_offsets).view(pa.string()),
                    " ",
                ),
                "removed": pa.ListArray.from_arrays(span_offsets, removed_spans),
            }
        )

    def _suspects(
        self, estimates: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate window indices in text order, their candidate ids, and distinct digests as int64 pairs."""
        estimates = estimates.sort_by("shard")
        bitmaps, offsets = to_byte_buffer(estimates["repeated"].combine_chunks())
        bitmap_idx, position = members(estimates["size"].to_numpy())
        is_candidate = np.empty(len(self._by_key), bool)
        is_candidate[self._by_key] = np.repeat(
            np.unpackbits(bitmaps)[8 * offsets[bitmap_idx] + position],
            np.diff(self._key_bounds),
        )
        window_idx = np.flatnonzero(is_candidate)
        starts = self._first_word[window_idx]
        digests = np.fromiter(
            map(
                xxhash.xxh3_128_digest, self._words.spans(starts, starts + self._width)
            ),
            "V16",
        )
        digest_array = pa.Array.from_buffers(
            pa.binary(16), len(digests), [None, pa.py_buffer(digests.view(np.uint8))]
        )
        candidate_ids = digest_array.dictionary_encode().indices.to_numpy()
        return (
            window_idx,
            candidate_ids,
            digests[_first_occurrence_indices(candidate_ids)]
            .view("<i8")
            .reshape(-1, 2),
        )

    def _ids(self, window_idx: np.ndarray) -> np.ndarray:
        return self._rows["doc_id"].fill_null(0).to_numpy()[self._row[window_idx]]

    def _runs(
        self, window_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent windows within a text and return each span's row, start and exclusive end."""
        row_idx = self._row[window_idx]
        starts = self._first_word[window_idx]
        is_new_span = (np.diff(starts, prepend=0) > self._width) | (
            np.diff(row_idx, prepend=0) > 0
        )
        offsets = find_run_offsets(np.cumsum(is_new_span))
        return (
            row_idx[offsets[:-1]],
            starts[offsets[:-1]],
            starts[offsets[1:] - 1] + self._width,
        )


def _first_occurrence_indices(ids: np.ndarray) -> np.ndarray:
    """Return the index of each id's first occurrence, assuming ids were assigned in order of first occurrence."""
    return find_run_offsets(np.maximum.accumulate(ids))[:-1]
