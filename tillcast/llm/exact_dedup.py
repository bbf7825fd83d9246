"""Exact deduplication by progressive refinement: by length, then by a hash of the prefix, then by a full hash.

Each step looks only at the groups that the one before left with several members, so a text is normalised and hashed
in full only if another one has its length and its beginning. Every grouping is combined before its shuffle, and
everything runs in built-in functions.

Texts are equal if they are identical after lower-casing A-Z. A null text counts as empty.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from tillcast.llm.sieve import flag_possible_matches, wrap_in_struct
from tillcast.operators.joins import lookup_join
from tillcast.sources.workspace import materialize

PREFIX_CHARACTERS = 128


def normalised(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null becomes empty."""
    text = coalesce(text, lit(""))
    ascii_only = octet_length(text) == F.length(text)
    return when(ascii_only, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), prefix: int = PREFIX_CHARACTERS
) -> DataFrame:
    """For every row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, and the columns named in ``carry``.

    Of equal texts, the row with the largest ``doc_id`` is kept; a null id is the smallest. Repeated rows all count
    towards ``group_size``, and exactly one row of each group is kept. An empty table gives an empty result.
    """
    rows = _flag_duplicate_candidates(
        docs.select(
            "doc_id", "text", struct(*carry, lit(0).alias("_")).alias("carried")
        ),
        prefix,
    )
    claim = struct(
        col("row.doc_id"), monotonically_increasing_id().alias("copy")
    ).alias("claim")
    digest = when(col("may_match"), _full_hash()).alias("digest")
    hashed = materialize(rows.select(claim, digest, "row.carried"), "full_hashes")
    compared = hashed.filter(col("digest").isNotNull())
    groups = compared.groupBy("digest").agg(
        F.max("claim").alias("winner"), count("*").alias("size")
    )
    winner = coalesce("winner", "claim")
    return (
        lookup_join(compared, groups, ["digest"])
        .unionByName(hashed.filter(col("digest").isNull()), allowMissingColumns=True)
        .select(
            "claim.doc_id",
            winner["doc_id"].alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (winner["copy"] == col("claim.copy")).alias("kept"),
            *[col("carried")[name].alias(name) for name in carry],
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix: int = PREFIX_CHARACTERS
) -> DataFrame:
    """The rows that ``exact_duplicates`` keeps, with all their columns. Only likely copies are shuffled.

    Of rows that tie in both text and id, any one stays.
    """
    rows = _flag_duplicate_candidates(docs, prefix)
    winners = (
        rows.filter("may_match")
        .groupBy(_full_hash())
        .agg(max_by("row", struct("row.doc_id")).alias("row"))
    )
    return (
        rows.filter("NOT may_match")
        .select("row")
        .union(winners.select("row"))
        .select("row.*")
    )


def _flag_duplicate_candidates(docs: DataFrame, prefix: int) -> DataFrame:
    """Whole rows, with ``may_match`` set on those whose group outlasts the steps by length and by prefix."""
    rows = wrap_in_struct(docs)
    length = coalesce(octet_length("row.text"), lit(0))
    prefix_hash = xxhash64(normalised(substring("row.text", 1, prefix)))
    heads = materialize(
        rows.select(length.alias("length"), prefix_hash.alias("prefix_hash")),
        "text_heads",
    )
    same_length = lookup_join(
        heads, _find_duplicate_keys(heads, "length"), ["length"], "left_semi"
    )
    survivors = _find_duplicate_keys(same_length, "length", "prefix_hash").select(
        xxhash64("length", "prefix_hash")
    )
    return flag_possible_matches(rows, xxhash64(length, prefix_hash), survivors)


def _find_duplicate_keys(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).count().filter(col("count") > 1).select(*keys)


def _full_hash() -> Column:
    return unhex(sha2(normalised(col("row.text")), 256))
