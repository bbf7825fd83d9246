"""Bitmap prefilter that keeps long texts out of shuffles by ruling out non-matching rows during the scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tillcast.operators.joins import lookup_join
from tillcast.sources.workspace import materialize

# The bitmap is broadcast as one row per non-zero 64-bit word, so this caps its row count.
SIEVE_WORDS = 1 << 21


def flag_possible_matches(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Add ``may_match``, which is false only if ``key`` is absent from the single column of ``keys``.

    Both must be 64-bit hashes. The keys are stored in a fixed-size bitmap (a single-hash Bloom filter), so the false
    positive rate grows with the number of keys.
    """

    def word_index(hash_col: Column) -> Column:
        return pmod(shiftright(hash_col, 6), lit(SIEVE_WORDS))

    def bit_mask(hash_col: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), hash_col.bitwiseAND(63).cast("int")
        )

    bitmap_df = keys.groupBy(word_index(keys[0]).alias("_word")).agg(
        bit_or(bit_mask(keys[0])).alias("_bits")
    )
    joined_df = rows.withColumn("_key", key).join(
        broadcast(bitmap_df), word_index(col("_key")) == col("_word"), "left"
    )
    may_match = coalesce(
        col("_bits").bitwiseAND(bit_mask(col("_key"))) != 0, lit(False)
    )
    return joined_df.select(*rows.columns, may_match.alias("may_match"))


def wrap_in_struct(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct so that ``extra_columns`` can be added without name collisions."""
    return df.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_columns.items()]
    )


def row_hash() -> Column:
    """Hash ``doc_id`` and ``text``. Used with ``doc_id`` to distinguish documents with duplicate or null ids."""
    return xxhash64(col("doc_id").cast("long"), col("text")).alias("row_hash")


def drop_rejected_docs(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` and ``row_hash`` are in ``rejected_df``, shuffling only possible matches."""
    doc_key = struct(col("doc_id").cast("long").alias("doc_id"))
    rejected_df = materialize(
        rejected_df.select("row_hash", doc_key.alias("identity")).distinct(), "rejected"
    )
    keyed_df = wrap_in_struct(docs, row_hash=row_hash(), identity=doc_key)
    keyed_df = flag_possible_matches(
        keyed_df, col("row_hash"), rejected_df.select("row_hash")
    )
    false_positives_df = lookup_join(
        keyed_df.filter("may_match"), rejected_df, ["row_hash", "identity"], "left_anti"
    )
    return (
        keyed_df.filter("NOT may_match")
        .select("row")
        .union(false_positives_df.select("row"))
        .select("row.*")
    )
