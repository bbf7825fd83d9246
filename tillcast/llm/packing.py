"""Bulk-synchronous best-fit packing of token pieces into training sequences.

Best-fit decreasing assigns each piece, longest first, to the smallest gap (a sequence's remaining capacity) that fits
it. This implementation matches all pending pieces in parallel, repeating these steps:

1. Open new sequences, using a lower bound on the number the pending pieces need.
2. Range-partition and sort pieces and gaps together by descending size.
3. Compute a running total of free slots, which gaps increment and pieces decrement. Each partition is summed
   independently and offset by the total of the preceding partitions.
4. Match each piece to the nearest preceding gap. Conflicts are resolved by rank: each piece takes the last slot
   offered at its own level of the running total, or stays pending if there is none.
5. Subtract the lengths of the placed pieces from their gaps.

Only a few iterations are needed, each over fewer rows than the last. Group sizes are bounded by a small multiple of
the capacity, regardless of how many pieces have the same length.
"""

import math
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from tillcast.llm.sieve import wrap_in_struct
from tillcast.sources.literals import create_literal_df
from tillcast.sources.workspace import materialize

# Once the longest pending piece fits in a sequence this many times, sequences are also opened based on total length.
SMALL_PIECE_RATIO = 4

SWEEP_ORDER = ("minus_size", "is_piece", "tie", "id")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, replacing existing columns of those names.

    Raises ``ValueError`` if any ``length`` is null or not between 1 and ``capacity``. Sequences are numbered from 0
    and filled contiguously. Pieces of equal length are ordered by a hash of their columns, so the result does not
    depend on the partitioning. Duplicate rows are each placed. Empty input returns an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashable_cols = [
        pieces[f"`{name}`"]
        for name, dtype in pieces.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    indexed_df = materialize(
        wrap_in_struct(
            pieces, tie=xxhash64(*hashable_cols), id=monotonically_increasing_id()
        ),
        "pieces",
    )
    entries_df = indexed_df.selectExpr(
        "true AS is_piece", "CAST(row.length AS long) AS size", "tie", "id"
    )
    placements_df = create_literal_df(
        pieces.sparkSession, [], "id long, sequence_id long, offset long"
    )
    num_sequences = 0
    while True:
        length_counts, gap_counts = _collect_size_histograms(entries_df, capacity)
        if not length_counts:
            return indexed_df.join(placements_df, "id").select(
                "row.*", "sequence_id", "offset"
            )
        num_new = _count_new_sequences(length_counts, gap_counts, capacity)
        new_gaps_df = pieces.sparkSession.range(
            num_sequences, num_sequences + num_new
        ).select(*_gap_columns(lit(capacity), col("id")))
        num_sequences, gap_counts[capacity] = (
            num_sequences + num_new,
            gap_counts[capacity] + num_new,
        )
        active_df = entries_df.filter(col("size") >= min(length_counts)).union(
            new_gaps_df
        )
        updated_df = materialize(
            _apply_placements(
                _match_pieces_to_gaps(active_df, length_counts, gap_counts), capacity
            ),
            "packing",
        )
        placements_df = placements_df.union(
            updated_df.filter("is_piece AND sequence_id IS NOT NULL").select(
                *placements_df.columns
            )
        )
        entries_df = updated_df.filter("NOT is_piece OR sequence_id IS NULL").select(
            *entries_df.columns
        )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its total ``length``, concatenated ``ids`` and source ``pieces``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "length", "ids"))
    )
    return packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        aggregate(
            sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece["ids"])
        ).alias("ids"),
        transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _gap_columns(size: Column, sequence_id: Column) -> list[Column]:
    return [
        lit(False).alias("is_piece"),
        size.cast("long").alias("size"),
        sequence_id.alias("tie"),
        sequence_id,
    ]


def _collect_size_histograms(
    entries_df: DataFrame, capacity: int
) -> tuple[Counter, Counter]:
    """Count pending pieces by length and gaps by size, collecting at most two rows per size to the driver."""
    valid_size = when(col("size").between(1, capacity), col("size"))
    length_counts, gap_counts = Counter(), Counter()
    for is_piece, size, count in (
        entries_df.groupBy("is_piece", valid_size).count().collect()
    ):
        (length_counts if is_piece else gap_counts)[size or 0] = count
    if length_counts[0]:
        raise ValueError(
            f"{length_counts[0]} pieces have no length between 1 and {capacity}."
        )
    return length_counts, gap_counts


def _count_new_sequences(
    length_counts: Counter, gap_counts: Counter, capacity: int
) -> int:
    """Return the number of sequences to open in this iteration.

    To guarantee progress, this is enough to place every piece that fits in a sequence as many times as the longest
    one does. For small pieces it also covers the shortfall in total capacity. That is not done for large pieces, as
    they would then skip tighter gaps.
    """
    max_length = max(length_counts)
    slots_per_sequence = capacity // max_length
    num_new = slot_deficit = capacity_deficit = 0
    for size in sorted({*length_counts, *gap_counts}, reverse=True):
        slot_deficit += length_counts[size] - gap_counts[size] * max(
            size // max_length, 1
        )
        capacity_deficit += size * (length_counts[size] - gap_counts[size])
        if size * (slots_per_sequence + 1) > capacity:
            num_new = max(num_new, math.ceil(slot_deficit / slots_per_sequence))
        if slots_per_sequence >= SMALL_PIECE_RATIO:
            num_new = max(num_new, math.ceil(capacity_deficit / capacity))
    return num_new


def _match_pieces_to_gaps(
    entries_df: DataFrame, length_counts: Counter, gap_counts: Counter
) -> DataFrame:
    """Add ``sequence_id``: the gap's own id for gaps, the matched gap's id for pieces, or null for unmatched pieces."""
    max_length = max(length_counts)
    is_piece = col("is_piece")
    # Slots are sized for the longest piece, so any pieces assigned to a gap's slots are guaranteed to fit together.
    num_slots = greatest(floor(col("size") / max_length), lit(1))
    running_total_df = _with_running_total(
        entries_df.withColumn("step", when(is_piece, -1).otherwise(num_slots))
    )
    # The running total cannot drop this low again, so slots up to this level do not need to be exploded into rows.
    unreachable_level = (
        sum(count * (size // max_length) for size, count in gap_counts.items())
        - length_counts.total()
    )
    min_level = least(
        greatest(col("free") - col("step"), lit(unreachable_level)) + 1, col("free")
    )
    levels = when(is_piece, array(col("free") + 1)).otherwise(
        sequence(min_level, col("free"))
    )
    preceding_gap_id = lag(when(~is_piece, col("id"))).over(
        Window.partitionBy("level").orderBy(*SWEEP_ORDER)
    )
    return (
        running_total_df.withColumn("level", explode(levels))
        .withColumn(
            "sequence_id", when(is_piece, preceding_gap_id).otherwise(col("id"))
        )
        .filter(is_piece | (col("level") == col("free")))
        .select(*entries_df.columns, "sequence_id")
    )


def _with_running_total(entries_df: DataFrame) -> DataFrame:
    """Range-partition the entries and add ``free``, the global running total of ``step``.

    Range boundaries are sampled, so the partitioned data is materialized to keep them stable across retries.
    """
    partitioned_df = entries_df.withColumn(
        "minus_size", -col("size")
    ).repartitionByRange(*SWEEP_ORDER)
    partitioned_df = materialize(
        partitioned_df.withColumn("part", spark_partition_id()), "sweep"
    )
    partition_totals = sorted(partitioned_df.groupBy("part").sum("step").collect())
    offsets = accumulate((total for _, total in partition_totals), initial=0)
    offsets_df = create_literal_df(
        entries_df.sparkSession,
        zip((part for part, _ in partition_totals), offsets),
        "part int, before long",
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy(*SWEEP_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned_df.join(broadcast(offsets_df), "part").withColumn(
        "free", col("before") + F.sum("step").over(running_window)
    )


def _apply_placements(matched_df: DataFrame, capacity: int) -> DataFrame:
    """Compute each matched piece's ``offset`` and subtract its length from its gap."""
    is_piece = col("is_piece")
    # Give each unmatched piece its own window partition.
    sequence_window = Window.partitionBy(coalesce(col("sequence_id"), -1 - col("id")))
    sequence_window = sequence_window.orderBy("is_piece", desc("size"), "tie", "id")
    size_delta = when(is_piece, -col("size")).otherwise(col("size"))
    running_gap_size = F.sum(size_delta).over(
        sequence_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    final_gap_size = F.sum(size_delta).over(
        sequence_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return matched_df.select(
        "is_piece",
        when(is_piece, col("size")).otherwise(final_gap_size).alias("size"),
        "tie",
        "id",
        "sequence_id",
        (capacity - running_gap_size - matched_df["size"]).alias("offset"),
    )
