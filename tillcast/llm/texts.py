"""Vectorised word splitting over NumPy arrays, avoiding per-character work in Python."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

SPACE = ord(" ")

# Translation tables that map ASCII whitespace to a space; the second also lowercases A-Z.
KEEP_CASE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TABLE = KEEP_CASE_TABLE.lower()

# Text bytes a task processes per batch. Each row adds a fixed overhead, so batches of empty rows stay bounded too.
MAX_BATCH_BYTES = 1 << 19
ROW_BYTES = 64

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_SPANS_PER_CHUNK = 1 << 16


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit("")).alias("text")


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``size`` bytes of text each, not counting the slice's first row."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in pairwise(
            find_run_offsets(np.cumsum(text_sizes + ROW_BYTES) // size)
        ):
            yield batch.slice(start, stop - start)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous groups to their start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def members(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of contiguous groups."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """The words of a batch of texts, concatenated in ``data`` with one space after each word."""

    data: np.ndarray
    byte_bounds: np.ndarray
    text_bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.text_bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return np.diff(self.byte_bounds) - 1

    def heads(self, size: int = 8) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of each word, packed into an integer."""
        return (
            self._eight_bytes(self.byte_bounds[:-1])
            & _BYTE_MASKS[np.minimum(self.lengths, size)]
        )

    def hashes(self) -> np.ndarray:
        """Hash each word's length and first and last eight bytes. Suits sketches and features, not equality checks."""
        lengths = self.lengths
        suffixes = self._eight_bytes(
            self.byte_bounds[:-1] + np.maximum(lengths - 8, 0)
        ) * (lengths > 8)
        return splitmix64(
            splitmix64(self.heads())
            + suffixes * GOLDEN_RATIO
            + lengths.astype(np.uint64)
        )

    def spans(self, word_starts: np.ndarray, word_stops: np.ndarray) -> Iterator[bytes]:
        """Yield the space-joined words of each half-open range given by ``word_starts`` and ``word_stops``."""
        data = self.data.tobytes()
        for chunk_start in range(0, len(word_starts), _SPANS_PER_CHUNK):
            chunk = slice(chunk_start, chunk_start + _SPANS_PER_CHUNK)
            starts, ends = (
                self.byte_bounds[word_starts[chunk]],
                self.byte_bounds[word_stops[chunk]] - 1,
            )
            yield from [
                data[start:end]
                for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
            ]

    def _eight_bytes(self, starts: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))[starts]


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Map the texts' bytes through ``translation_table``, then split on spaces. A null text has no words."""
    raw, offsets = to_byte_buffer(texts)
    data = np.frombuffer(
        np.insert(raw, offsets[1:], SPACE).tobytes().translate(translation_table),
        np.uint8,
    )
    in_word = data != SPACE
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    in_word[word_ends] = True
    data = data[in_word]
    byte_bounds = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    return Words(
        data, byte_bounds, np.searchsorted(word_ends, offsets + np.arange(len(offsets)))
    )
