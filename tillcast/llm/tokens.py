"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path
from string import ascii_letters, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillcast.llm.texts import (
    to_binary_array,
    sizes_to_offsets,
    members,
    to_byte_buffer,
    split_batches,
)

PIECES = "doc_id long, piece int, start long, length long, ids binary"
ID_BYTES = 4

SLAB_BYTES = 4 << 20

# Per-task memory limit for cached words and their ids. No eviction is needed, as common words appear early.
MEMO_BYTES = 48 << 20

# Maximum number of uncached words joined into one tokenizer input, to amortise the per-text overhead.
WORDS_AT_ONCE = 256

CLAUSE_MARKS = ".,;:!?"

# The final UTF-8 bytes of all non-ASCII whitespace characters.
WIDE_SPACE_ENDS = {*range(0x80, 0x8B), 0x8E, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF}


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the result into pieces of at most ``capacity`` ids.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document's ids, its ``length``, and
    its ``ids`` as little-endian unsigned 32-bit integers. Only a document's first piece can be partial. A null or empty
    text yields one piece containing only ``end_id``. Rows with a null ``doc_id`` and duplicate rows are preserved.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    # Broadcast the fixed-size tokenizer definition so that executors do not need a copy of the file.
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, SLAB_BYTES):
            encoder = encoder or CachingEncoder(tokenizer_json.value)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            row_indices, piece_indices = members(-(-token_counts // capacity))
            first_lengths = (token_counts[row_indices] - 1) % capacity + 1
            lengths = np.where(piece_indices == 0, first_lengths, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": first_lengths + piece_indices * capacity - lengths,
                    "length": lengths,
                    "ids": to_binary_array(
                        ids.view(np.uint8), ID_BYTES * sizes_to_offsets(lengths)
                    ),
                }
            )

    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    ).mapInArrow(tokenize_batches, PIECES)


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of each distinct word without changing the output.

    Byte-level BPE never merges across word boundaries, so texts can be split there and the parts cached. With any
    other kind of tokenizer, each text is encoded whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = _find_safe_split_points(json.loads(tokenizer_json)).ravel()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = to_byte_buffer(texts)
        if not self._cuts.any():
            return self._tokenized(data, text_offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut(data[:-1], data[1:])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view("<u4"),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_BYTES,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        indices = pc.index_in(words, self._known_words).fill_null(-1).to_numpy()
        new_words = words.filter(indices < 0)
        all_ids = pa.concat_arrays([self._known_ids, self._new_ids(new_words)])
        indices = np.where(
            indices < 0, len(self._known_ids) + np.cumsum(indices < 0) - 1, indices
        )
        if self._known_words.nbytes + new_words.nbytes + all_ids.nbytes <= MEMO_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                all_ids,
            )
        return all_ids.take(indices)

    def _new_ids(self, words: pa.Array) -> pa.Array:
        """Concatenate words at safe split points, tokenize them, and map the ids back to words by byte offset."""
        data, offsets = to_byte_buffer(words)
        is_boundary = np.ones(len(offsets), bool)
        is_boundary[1:-1] = ~self._may_cut(data[offsets[1:-1] - 1], data[offsets[1:-1]])
        is_boundary[::WORDS_AT_ONCE] = True
        ids, _ = self._tokenized(data, offsets[is_boundary])
        return to_binary_array(
            ids.view(np.uint8),
            ID_BYTES
            * np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets),
        )

    def _tokenized(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = (data[start:end].tobytes().decode() for start, end in pairwise(offsets))
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), sizes_to_offsets(
            list(map(len, ids))
        )

    def _may_cut(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        return self._cuts[before.astype(np.uint16) << 8 | after]


def _find_safe_split_points(config: dict) -> np.ndarray:
    """Return a lookup table of the adjacent byte pairs where a text can be split without changing its token ids."""

    def is_split_safe(token: dict) -> bool:
        is_plain = token["content"].isascii() and not set(token["content"]) & {
            *whitespace,
            *CLAUSE_MARKS,
        }
        return is_plain and not (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    can_split = np.zeros((256, 256), bool)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        <= pre_tokenizer.items()
        and not (
            config["normalizer"]
            or model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(map(is_split_safe, config["added_tokens"]))
    ):
        word_end_bytes = [
            *(ascii_letters + digits + punctuation).encode(),
            *set(range(0x80, 0xC0)) - WIDE_SPACE_ENDS,
        ]
        can_split[np.ix_(word_end_bytes, list(whitespace.encode()))] = True
        can_split[
            np.ix_(list((ascii_letters + digits).encode()), list(CLAUSE_MARKS.encode()))
        ] = True
    return can_split
