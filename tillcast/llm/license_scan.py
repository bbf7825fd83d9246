"""Detect short license notices in text, using fuzzy matching to tolerate typos and OCR errors.

A phrase that allows k edits is split into k + 1 seeds, so any match contains at least one seed exactly. A single
Aho-Corasick pass finds all seeds, and bounded edit-distance matching then checks only the few words around each hit.
The scan requires no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, product
from string import ascii_letters, digits
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.llm.texts import SPACE, split_batches, split_words

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
WORD_BYTE_TABLE = bytes(
    code if code > 127 or chr(code) in ascii_letters + digits else SPACE
    for code in range(256)
).lower()

RESULT_SCHEMA = (
    "doc_id long, n_words long, notices array<struct<"
    "label: string, first_word: long, start: long, end: long, edits: int, similarity: double>>"
)


class Notice(NamedTuple):
    """A phrase that identifies a license, and the maximum Levenshtein distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Common license phrases. Short ones must match exactly, since a single edit could turn them into ordinary words.
NOTICES = (
    Notice("agpl", "affero general public license", 2),
    Notice("apache", "apache license", 1),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "cc by"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("creative-commons", "creative commons", 1),
    Notice("gpl", "general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license"),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "public domain", 1),
    Notice("reserved", "all rights reserved", 2),
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``notices`` found in each row's full text, ordered by start offset.

    Phrases match whole words, after lowercasing A-Z and collapsing separators to a single space. Each match has a
    ``label``, a zero-based ``first_word`` index, ``start`` and exclusive ``end`` character offsets in the original
    text, ``edits``, and ``similarity`` (1 - edits / phrase length). All exact matches are reported. A fuzzy match is
    dropped if it overlaps a match of the same phrase that has fewer edits, or the same number and an earlier position.

    Null and empty texts have no words and no notices. Null ids and duplicate rows are preserved.
    """
    phrase_words = split_words(
        pa.array([notice.phrase for notice in notices], pa.string()), WORD_BYTE_TABLE
    )
    phrases = [
        span.decode()
        for span in phrase_words.spans(
            phrase_words.text_bounds[:-1], phrase_words.text_bounds[1:]
        )
    ]
    notices = [
        notice._replace(phrase=phrase)
        for notice, phrase in zip(notices, phrases, strict=True)
    ]
    if (
        not notices
        or not all(phrase_words.counts)
        or not all(0 <= notice.max_edits < len(notice.phrase) for notice in notices)
    ):
        raise ValueError(
            "Give at least one notice, each with more characters than it may have edits."
        )
    schema = to_arrow_schema(StructType.fromDDL(RESULT_SCHEMA))

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _NoticeMatcher(notices)
        for batch in split_batches(batches):
            words = split_words(batch["text"], WORD_BYTE_TABLE)
            matches_per_row = []
            for row_idx, (start, end) in enumerate(
                pairwise(words.byte_bounds[words.text_bounds])
            ):
                normalised_text = " " + words.data[start:end].tobytes().decode(
                    errors="replace"
                )
                matches = matcher.find(normalised_text)
                matches_per_row.append(
                    _locate_matches(matches, normalised_text, batch["text"][row_idx])
                    if matches
                    else []
                )
            yield pa.record_batch(
                [batch["doc_id"], words.counts, matches_per_row], schema=schema
            )

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(
        scan_batches, RESULT_SCHEMA
    )


class _Match(NamedTuple):
    edits: int
    start: int
    end: int
    notice: Notice


class _NoticeMatcher:
    """Finds notices in normalised text, which has a single space before, between and after its words."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self._seeds = ahocorasick.Automaton()
        self._by_edits = {}
        for notice in notices:
            num_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(notice.phrase) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seed = notice.phrase[start:end]
                self._seeds.add_word(seed, [*self._seeds.get(seed, []), (notice, end)])
            escaped_phrase = regex.escape(notice.phrase)
            self._by_edits[notice] = [
                regex.compile(f"(?:{escaped_phrase}){{e<={edits}}}")
                for edits in range(num_seeds)
            ]
        self._seeds.make_automaton()

    def find(self, text: str) -> list[_Match]:
        candidates = {
            (notice, last_idx + 1 - end)
            for last_idx, entries in self._seeds.iter(text)
            for notice, end in entries
        }
        matches, covered_positions = [], set()
        for match in sorted(
            {
                match
                for notice, start in candidates
                for match in self._verify(text, notice, start)
            }
        ):
            match_positions = {
                (match.notice, pos) for pos in range(match.start, match.end)
            }
            if not match.edits or covered_positions.isdisjoint(match_positions):
                matches.append(match)
                covered_positions |= match_positions
        return sorted(matches, key=lambda match: (match.start, match.end, match.notice))

    def _verify(
        self, text: str, notice: Notice, expected_start: int
    ) -> Iterator[_Match]:
        """Yield matching whole-word spans whose start and end are within ``max_edits`` of the expected offsets."""

        def find_nearby_spaces(offset: int) -> list[int]:
            window = range(
                max(offset - notice.max_edits, 0),
                min(offset + notice.max_edits + 1, len(text)),
            )
            return [pos for pos in window if text[pos] == " "]

        patterns = self._by_edits[notice]
        for leading_space, end in product(
            find_nearby_spaces(expected_start - 1),
            find_nearby_spaces(expected_start + len(notice.phrase)),
        ):
            span = text[leading_space + 1 : end]
            if span and patterns[-1].fullmatch(span):
                edits = next(
                    edits
                    for edits, pattern in enumerate(patterns)
                    if pattern.fullmatch(span)
                )
                yield _Match(edits, leading_space + 1, end, notice)


def _locate_matches(
    matches: Sequence[_Match], normalised_text: str, original_text: pa.StringScalar
) -> list[tuple]:
    """Map match offsets in the normalised text to word indices and character offsets in the original text."""
    normalised_starts, normalised_ends = _find_word_boundaries(normalised_text)
    starts, ends = _find_word_boundaries(
        original_text.as_buffer()
        .to_pybytes()
        .translate(WORD_BYTE_TABLE)
        .decode(errors="replace")
    )
    rows = []
    for edits, start, end, notice in matches:
        first_word = np.searchsorted(normalised_starts, start)
        last_word = np.searchsorted(normalised_ends, end)
        rows.append(
            (
                notice.label,
                first_word,
                starts[first_word],
                ends[last_word],
                edits,
                1 - edits / len(notice.phrase),
            )
        )
    return rows


def _find_word_boundaries(text: str) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32) != SPACE
    return np.flatnonzero(~in_word[:-1] & in_word[1:]), np.flatnonzero(
        in_word[:-1] & ~in_word[1:]
    )
