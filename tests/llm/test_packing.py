import bisect
import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, sort_rows, odd_rows, stored, read_table_rows
from tillcast.llm import jobs, tokens
from tillcast.llm.packing import assemble_sequences, pack_pieces
from tillcast.llm.tokens import (
    CachingEncoder,
    default_tokenizer_file,
    tokenize_documents,
)
from tillcast.session import run_concurrently


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(token_ids), 0, -capacity))])
        ):
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(remaining_capacities, length)
        bisect.insort(
            remaining_capacities,
            (
                remaining_capacities.pop(index)
                if index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


def assert_well_packed(packed_df, capacity):
    sequences = defaultdict(list)
    rows = collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    for sequence_id, offset, length in rows:
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        *offsets, total = accumulate((length for _, length in pieces), initial=0)
        assert [offset for offset, _ in pieces] == offsets and total <= capacity
    assert (
        len(sequences)
        <= 1.01 * best_fit_decreasing([row[2] for row in rows], capacity) + 1
    )


def build_pieces_df(spark, lengths):
    pieces_df = documents(
        spark, enumerate(lengths), "doc_id long, tokens long"
    ).selectExpr("*", "map(1, 2) AS tags")
    return pieces_df.drop("length").withColumnRenamed("tokens", "length")


def test_job_splits_documents_losslessly_and_packs_as_well_as_best_fit_decreasing(
    spark, small_dir
):
    packed_df = jobs.packed_sequences(spark, small_dir)
    pieces = expected_pieces(
        read_table_rows(small_dir, "documents", "doc_id", "text"), 1024
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert collect_sorted_rows(packed_df, *packed_df.columns[:5]) == sort_rows(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    assert_well_packed(packed_df, 1024)


def test_edge_case_rows_round_trip_through_sequences(spark):
    pieces_df = tokenize_documents(
        documents(spark, odd_rows()), default_tokenizer_file(), 512, end_id=2
    )
    actual = [
        (
            piece.doc_id,
            piece.piece,
            bytes(row.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]),
        )
        for row in assemble_sequences(pack_pieces(pieces_df, 512)).collect()
        for piece in row.pieces
    ]
    assert sort_rows(actual) == sort_rows(
        (*piece[:2], piece[4]) for piece in expected_pieces(odd_rows(), 512)
    )


def test_training_sequences_contain_document_token_ids(spark, tmp_path):
    data_dir = stored(
        tmp_path, documents=documents(spark, [(1, "one two three"), (2, None)])
    )
    (sequence,) = jobs.training_sequences(
        spark, data_dir, capacity=5, end_id=9
    ).collect()
    token_ids = (
        Tokenizer.from_file(default_tokenizer_file())
        .encode("one two three", add_special_tokens=False)
        .ids
    )
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [*token_ids, 9, 9]
    assert [(piece.doc_id, piece.offset) for piece in sequence.pieces] == [
        (1, 0),
        (2, 4),
    ]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 10_000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], vocabulary).read_text()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = CachingEncoder(tokenizer_json)
    rng = random.Random(0)
    fragments = [
        *"  \n\t\r\v\f\x1c\x85   　.,!?'-7sàé日😀",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    for _ in range(20):
        texts = [
            None,
            *(
                "".join(rng.choices(fragments, k=rng.randint(0, 25)))
                for _ in range(200)
            ),
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected


def test_adversarial_length_distributions_pack_as_well_as_best_fit_decreasing(spark):
    rng = random.Random(0)
    length_cases = [
        [52] * 50 + [1] * 2400,
        [30] * 300 + [50],
        [100, 100, 51, 51],
        [rng.randint(1, 12) for _ in range(900)],
    ]
    packing_tasks = [
        lambda lengths=lengths: pack_pieces(build_pieces_df(spark, lengths), 100)
        for lengths in length_cases
    ]
    for lengths, packed_df in zip(
        length_cases, run_concurrently(spark, packing_tasks), strict=True
    ):
        assert collect_sorted_rows(packed_df, "doc_id", "length") == list(
            enumerate(lengths)
        )
        assert_well_packed(packed_df, 100)


def test_placement_is_best_fit_regardless_of_partitioning(spark):
    pieces_df = build_pieces_df(spark, [6, 7, 7, 8, 9, 3, 3, 2])
    baseline_rows, repartitioned_rows = (
        collect_sorted_rows(
            pack_pieces(df, 10), "sequence_id", "offset", "doc_id", "length"
        )
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert baseline_rows == repartitioned_rows
    lengths_by_sequence = [
        [
            length
            for sequence_id, *_, length in baseline_rows
            if sequence_id == target_id
        ]
        for target_id in range(5)
    ]
    assert sorted(lengths_by_sequence) == [[6], [7, 3], [7, 3], [8, 2], [9]]


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(build_pieces_df(spark, [4, length]), 10)


def test_empty_input_produces_no_pieces(spark):
    assert jobs.build_packing_plan(documents(spark, [])).collect() == []
