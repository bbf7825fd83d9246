"""Exact row numbers, quantiles and top-N rows, without sorting a whole group in one task.

A window such as ``row_number() OVER (ORDER BY ...)`` sends a whole group to a single task. These operators
range-partition the rows evenly instead. Only the range sizes need an ordered cumulative sum; each range then computes
its own row positions from its starting offset.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tillcast.sources.workspace import materialize

# Relative error of the approximate quantile used to pre-filter a table before its first rows are numbered exactly.
with_row_index = 1e-3

# Number of hash buckets that supply candidate bounds when selecting the head and tail of a table.
END_BUCKETS = 4096


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 0-based row number per group, ascending by ``order_by``, which should be unique within the group."""
    partitioned_df, offsets = _partition_by_range(df, keys, order_by, lit(1))
    position = col("_before") + col("_row") - col("_first_row")
    return partitioned_df.join(offsets, "_range").select(
        *df.columns, position.alias(output_col)
    )


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group from a frequency table of ``value`` and ``row_count``.

    ``quantiles`` maps output column names to probabilities. ``value_count`` and ``distinct_count`` give the group's
    total count and its number of rows in ``counts``. Other columns of ``counts`` only break ties. Only the ranges that
    contain a requested position are sorted.
    """
    order_by = [
        "value",
        *(
            column
            for column in counts.columns
            if column not in (*keys, "value", "row_count")
        ),
    ]
    partitioned_df, offsets = _partition_by_range(
        counts, keys, order_by, col("row_count")
    )
    positions = [
        probability * (col("_total") - 1) for probability in quantiles.values()
    ]
    has_quantile = lit(False)
    for position in positions:
        has_quantile |= (ceil(position) >= col("_before")) & (
            floor(position) < col("_before") + col("_size")
        )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    candidates = partitioned_df.join(offsets.filter(has_quantile), "_range")
    candidates = candidates.withColumn(
        "_end", col("_before") + F.sum("row_count").over(running_window)
    )

    def get_value_at(position: Column) -> Column:
        return F.min(when(col("_end") > position, col("value").cast("double")))

    def interpolate(position: Column) -> Column:
        low = get_value_at(floor(position))
        high = get_value_at(ceil(position))
        return low + (high - low) * F.max(position - floor(position))

    return candidates.groupBy(*keys).agg(
        coalesce(F.max("_total"), lit(0)).alias("value_count"),
        coalesce(F.max("_group_rows"), lit(0)).alias("distinct_count"),
        *[
            interpolate(position).alias(name)
            for name, position in zip(quantiles, positions, strict=True)
        ],
    )


def get_top_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based row number in ``place``. Each task emits at most ``n`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


def get_head_and_tail(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first and last ``n`` distinct rows, labeled by ``side`` and ``place``.

    The leading sort column must not contain nulls. Deduplicating the whole table would require a full shuffle. The
    minima of different hash buckets are distinct values, so the ``n``-th smallest is an upper bound for the head, and
    only rows within that bound are deduplicated. The tail uses the maxima in the same way.
    """
    sort_col = col(order_by[0])
    bucket_bounds = (
        df.groupBy(pmod(F.hash(sort_col), lit(END_BUCKETS)))
        .agg(F.min(sort_col), F.max(sort_col))
        .collect()
    )
    head = tail = df
    if len(bucket_bounds) >= n > 0:
        head = df.filter(sort_col <= sorted(low for _, low, _ in bucket_bounds)[n - 1])
        tail = df.filter(sort_col >= sorted(high for _, _, high in bucket_bounds)[-n])
    head = get_top_rows(
        head.distinct(), [asc(column) for column in order_by], n
    ).withColumn("side", lit("head"))
    tail = get_top_rows(
        tail.distinct(), [desc(column) for column in order_by], n
    ).withColumn("side", lit("tail"))
    return head.unionByName(tail).select("side", "place", *df.columns)


def get_first_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows, including duplicates, with their ``position``.

    Use this when ``limit`` would overload a single task. The leading sort column must be a non-null integer. An
    approximate quantile of that column filters out most later rows before sorting.
    """
    fraction = n / max(df.count(), 1) + 2 * with_row_index
    if fraction < 1:
        (bound,) = df.agg(
            percentile_approx(order_by[0], fraction, round(1 / with_row_index))
        ).first()
        # percentile_approx computes in doubles, so use the next representable double to include ids it rounded down.
        df = df.filter(
            col(order_by[0]) <= min(int(math.nextafter(bound, math.inf)), 2**63 - 1)
        )
    indexed_df = df.withColumn("_copy", monotonically_increasing_id())
    return (
        with_position(indexed_df, [], [*order_by, "_copy"], "position")
        .filter(col("position") < n)
        .drop("_copy")
    )


def with_lag(
    df: DataFrame, order_by: Sequence[str], column: str, lag: int, output_col: str
) -> DataFrame:
    """Add the value of ``column`` from ``lag`` rows earlier, ordering the whole DataFrame by ``order_by``."""
    numbered_df = with_position(df, [], order_by, "_position")
    lagged_df = numbered_df.select(
        (col("_position") + lag).alias("_position"), col(column).alias(output_col)
    )
    return numbered_df.join(lagged_df, "_position", "left").drop("_position")


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the rows tagged with a ``_range`` id and a ``_row`` number consecutive within it, and per-range offsets.

    The offsets hold each range's weight, the cumulative weight before it, and its group's totals. Range bounds are
    sampled, so the tagged rows are materialized: both results must use the same bounds even if an executor is lost.
    """
    id_columns = {"_part": spark_partition_id(), "_row": monotonically_increasing_id()}
    tagged_df = (
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(id_columns)
    )
    partitioned_df = materialize(tagged_df, "ranges")
    range_id = struct(*keys, "_part").alias("_range")
    running_window = Window.partitionBy(*keys).orderBy("_part")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned_df.groupBy(*keys, "_part")
        .agg(
            F.sum(weight).alias("_size"),
            count("*").alias("_count"),
            F.min("_row").alias("_first_row"),
        )
        .select(
            range_id,
            "_size",
            "_first_row",
            (F.sum("_size").over(running_window) - col("_size")).alias("_before"),
            F.sum("_size").over(group_window).alias("_total"),
            F.sum("_count").over(group_window).alias("_group_rows"),
        )
    )
    return partitioned_df.select(*df.columns, "_row", range_id), materialize(
        offsets, "range_offsets"
    )
