import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    lowercase_ascii,
    sort_rows,
    odd_rows,
    split_on_whitespace,
)
from tillcast.llm import sieve
from tillcast.llm.texts import LOWERCASE_TABLE, split_batches, split_words


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.none() | st.text("aB é\n\t \0😀", max_size=30), max_size=6),
    st.integers(0, 2),
)
def test_split_words_matches_regex_tokenizer(texts, offset):
    words = split_words(pa.array(texts, pa.string())[offset:], LOWERCASE_TABLE)
    expected = [split_on_whitespace(lowercase_ascii(text)) for text in texts[offset:]]
    positions = np.arange(words.counts.sum())
    actual = [word.decode() for word in words.spans(positions, positions + 1)]
    assert list(words.counts) == list(map(len, expected))
    assert actual == sum(expected, [])
    assert len(set(zip(actual, words.hashes(), strict=True))) == len(set(actual))


def test_split_batches_preserves_rows_and_limits_size_excluding_first_row():
    texts = ["a" * size for size in (10, 5000, 300, 300, 300, 0, 900, 900)] + [
        None
    ] * 50
    chunks = [
        batch["text"].to_pylist()
        for batch in split_batches([pa.record_batch({"text": texts})], size=1000)
    ]
    assert sum(chunks, []) == texts
    assert all(
        sum(len(text or "") for text in chunk[1:]) <= 1000 and len(chunk) < 20
        for chunk in chunks
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 20_000, 10).select(xxhash64("id"))
    flagged_ids = {
        row.id
        for row in sieve.flag_possible_matches(
            spark.range(20_000), xxhash64("id"), keys_df
        )
        .filter("may_match")
        .collect()
    }
    assert flagged_ids >= set(range(0, 20_000, 10)) and len(flagged_ids) < 2010


def test_drops_only_rejected_docs_when_bloom_filter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 1)
    rows = [*odd_rows(), *((doc_id, "word " * (doc_id % 2)) for doc_id in range(600))]
    docs_df = documents(spark, rows)
    filtered_df = sieve.drop_rejected_docs(
        docs_df,
        docs_df.filter("coalesce(text, '') = ''").select("doc_id", sieve.row_hash()),
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(
        row for row in rows if row[1]
    )
    assert_columns_preserved(filtered_df, docs_df)
