"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

A pivot table stores each fingerprint's Hamming distances to a set of reference fingerprints. By the triangle
inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their own distance.
Pairs whose bound exceeds the threshold are pruned, and only the remaining pairs are compared exactly.

A single table over the whole corpus would still have to consider every pair, so the distinct fingerprints are bucketed
first. Given k + 1 disjoint sets of bits, two fingerprints within distance k agree on at least one set and share its
bucket. Oversized buckets are split recursively on their remaining bits, which bounds group sizes without losing any
edges. Each task emits a spanning forest instead of all its edges.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    struct,
)

from tillcast.llm.components import connected_components
from tillcast.llm.sieve import row_hash, flag_possible_matches, wrap_in_struct
from tillcast.llm.texts import (
    LOWERCASE_TABLE,
    GOLDEN_RATIO,
    members,
    splitmix64,
    split_batches,
    split_words,
)
from tillcast.operators.joins import lookup_join
from tillcast.sources.workspace import materialize

HASH_SEED = 42
BUCKET_KEYS = ["mask", "bits"]

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle length and maximum Hamming distance for a match. The other settings only affect performance."""

    shingle_words: int = 4
    max_distance: int = 4
    pivots: int = 32
    bucket_rows: int = 4096

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.pivots < 1
            or not 1 <= 2**self.max_distance <= self.bucket_rows
        ):
            raise ValueError(
                "Give at least one word and one pivot, and buckets of at least 2 ** max_distance rows."
            )


def near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_hash``, 64-bit ``fingerprint``, and its group's id, size and ``root``.

    A group is a connected component of matching fingerprints. ``component_id`` is its smallest ``doc_id`` (null only
    if all its ids are null), ``group_size`` its row count including duplicates, and ``root`` its smallest fingerprint.

    Text is split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set in more than half of
    the shingles' XXH64 hashes, so ties give 0. A text shorter than a shingle is treated as one shingle. A null or
    blank text has fingerprint 0, which is matched like any other. Empty input returns an empty result.
    """
    texts_df = docs.select(col("doc_id").cast("long"), row_hash(), "text")
    hashed_df = texts_df.mapInArrow(
        partial(_compute_fingerprints, settings),
        "doc_id long, row_hash long, fingerprint long",
    )
    hashed_df = materialize(hashed_df, "fingerprints")
    distinct_df = hashed_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct_df = materialize(distinct_df, "different_fingerprints")
    components_df = connected_components(
        link_fingerprints(distinct_df.select("fingerprint"), settings)
    )
    with_root_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_root_df = with_root_df.withColumn("root", coalesce("root", "fingerprint"))
    group_stats_df = with_root_df.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("group_size")
    )
    membership_df = lookup_join(
        with_root_df.select("fingerprint", "root"), group_stats_df, ["root"]
    )
    return lookup_join(hashed_df, membership_df, ["fingerprint"]).select(
        *hashed_df.columns, "component_id", "group_size", "root"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ``doc_id`` and then the smallest ``row_hash``.

    All columns are preserved. Null ids sort last. Among rows with the same text and id, an arbitrary one is kept.
    """
    join_keys = [
        struct(col("doc_id").cast("long").alias("doc_id")).alias("identity"),
        "row_hash",
    ]
    duplicates_df = near_duplicates(docs, settings).filter("group_size > 1")
    is_first = col("doc_id").eqNullSafe(col("component_id")).alias("first")
    duplicates_df = materialize(
        duplicates_df.select(*join_keys, "root", is_first).distinct(),
        "linked_documents",
    )
    flagged_df = flag_possible_matches(
        wrap_in_struct(docs, identity=join_keys[0], row_hash=row_hash()),
        col("row_hash"),
        duplicates_df.select("row_hash"),
    )
    joined_df = lookup_join(
        flagged_df.filter("may_match"), duplicates_df, ["identity", "row_hash"]
    )
    canonical_df = (
        joined_df.filter("first")
        .groupBy("root")
        .agg(min_by("row", "row_hash").alias("row"))
    )
    singletons_df = (
        flagged_df.filter("NOT may_match")
        .select("row")
        .union(joined_df.filter("root IS NULL").select("row"))
    )
    return singletons_df.union(canonical_df.select("row")).select("row.*")


def link_fingerprints(
    fingerprints_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same connected components as all matching pairs."""
    pending_df = fingerprints_df.select(
        "fingerprint", lit(0).cast("long").alias("mask")
    )
    buckets_df = None
    while True:
        bucketed_df = pending_df.select(
            "fingerprint", explode(_extend_mask(col("mask"), settings)).alias("mask")
        )
        bucketed_df = materialize(
            bucketed_df.withColumn("bits", col("fingerprint").bitwiseAND(col("mask"))),
            "buckets",
        )
        oversized_df = (
            bucketed_df.groupBy(*BUCKET_KEYS)
            .count()
            .filter(col("count") > settings.bucket_rows)
        )
        oversized_df = materialize(oversized_df, "full_buckets")
        is_done = oversized_df.isEmpty()
        within_limit_df = (
            bucketed_df
            if is_done
            else bucketed_df.join(oversized_df, BUCKET_KEYS, "left_anti")
        )
        buckets_df = (
            within_limit_df
            if buckets_df is None
            else buckets_df.unionByName(within_limit_df)
        )
        if is_done:
            sorted_df = buckets_df.repartition(*BUCKET_KEYS).sortWithinPartitions(
                *BUCKET_KEYS
            )
            return sorted_df.mapInArrow(
                partial(_build_spanning_forests, settings),
                "fingerprint long, linked long",
            )
        pending_df = bucketed_df.join(oversized_df, BUCKET_KEYS, "left_semi")


def _extend_mask(mask: Column, settings: SimHashSettings) -> Column:
    """Split the unset bits of ``mask`` round-robin into ``max_distance + 1`` sets and return each ORed with it."""
    num_masks = settings.max_distance + 1
    single_bits = lit((np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64))
    unset_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(mask) == 0)

    def set_bit_and_rotate(masks: Column, bit: Column) -> Column:
        return array(*[masks[i] for i in range(1, num_masks)], masks[0].bitwiseOR(bit))

    return aggregate(unset_bits, array(*[mask] * num_masks), set_bit_and_rotate)


def _compute_fingerprints(
    settings: SimHashSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(batch["text"], LOWERCASE_TABLE)
        shingle_widths = np.minimum(words.counts, settings.shingle_words)
        shingle_counts = np.where(
            shingle_widths > 0, words.counts - shingle_widths + 1, 0
        )
        text_idx, position = members(shingle_counts)
        starts = words.text_bounds[text_idx] + position
        digests = map(
            xxhash.xxh64_intdigest,
            words.spans(starts, starts + shingle_widths[text_idx]),
            repeat(HASH_SEED),
        )
        hash_bytes = (
            np.fromiter(digests, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)
        )
        byte_histograms = [
            np.bincount(text_idx * 256 + byte, minlength=len(batch) * 256)
            for byte in hash_bytes.T
        ]
        bit_counts = np.hstack(
            [
                histogram.reshape(-1, 256) @ _BYTE_TO_BITS
                for histogram in byte_histograms
            ]
        )
        fingerprints = (
            np.packbits(
                2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
            )
            .view("<i8")
            .ravel()
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def _build_spanning_forests(
    settings: SimHashSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bucket_ids, fingerprints in _iter_complete_buckets(batches):
        fingerprints, roots = _cluster_within_buckets(
            bucket_ids, fingerprints.view(np.uint64), settings
        )
        is_non_root = fingerprints != roots
        edge_columns = [
            fingerprints[is_non_root].view(np.int64),
            roots[is_non_root].view(np.int64),
        ]
        yield pa.record_batch(edge_columns, names=["fingerprint", "linked"])


def _iter_complete_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket ids and fingerprints from sorted batches, buffering each last bucket as it may be incomplete."""
    buffered_rows = np.empty((0, 3), np.int64)
    for batch in filter(len, batches):
        rows = np.vstack(
            [
                buffered_rows,
                np.column_stack(
                    [batch[name] for name in (*BUCKET_KEYS, "fingerprint")]
                ),
            ]
        )
        bucket_ids = np.concatenate(
            [[0], np.cumsum((rows[1:, :2] != rows[:-1, :2]).any(axis=1))]
        )
        is_complete = bucket_ids < bucket_ids[-1]
        yield bucket_ids[is_complete], rows[is_complete, 2]
        buffered_rows = rows[~is_complete]
    yield np.zeros(len(buffered_rows), np.int64), buffered_rows[:, 2].copy()


def _cluster_within_buckets(
    bucket_ids: np.ndarray, fingerprints: np.ndarray, settings: SimHashSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the reordered fingerprints and the root of each one's connected component within its bucket."""
    max_distance = settings.max_distance
    pivots = splitmix64(
        np.arange(1, settings.pivots + 1, dtype=np.uint64) * GOLDEN_RATIO
    )
    pivot_distances = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)
    # Sort by bucket and distance to the first pivot, so each row's candidates form a contiguous range after it.
    sort_key = bucket_ids * 256 + pivot_distances[0]
    order = np.argsort(sort_key)
    sort_key = sort_key[order]
    pivot_distances = pivot_distances[:, order].copy()
    fingerprints = fingerprints[order]
    range_ends = np.searchsorted(sort_key, sort_key + max_distance, side="right")
    active_idx = np.arange(len(order))
    roots = np.arange(len(order))
    for offset in count(1):
        active_idx = active_idx[active_idx + offset < range_ends[active_idx]]
        if not len(active_idx):
            return fingerprints, fingerprints[roots]
        left = active_idx[roots[active_idx] != roots[active_idx + offset]]
        for distances in pivot_distances[1:]:
            left = left[
                np.abs(distances[left] - distances[left + offset]) <= max_distance
            ]
        left = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
            <= max_distance
        ]
        roots = _union_sets(roots, left, left + offset)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of paired rows. On input and output, ``roots`` maps each row to the smallest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots
