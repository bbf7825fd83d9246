"""Column profiles and frequency tables for any set of tables."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    desc_nulls_first,
    inline,
    length,
    lit,
    log1p,
    stddev_samp,
    struct,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from tillcast.operators.distributions import count_frequencies
from tillcast.operators.ordering import exact_quantiles, get_top_rows, with_position
from tillcast.sources.literals import create_literal_df

COLUMN_KEYS = ("table_name", "column_name")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Target number of input cells per reconciliation task, which roughly bounds the distinct values a task must hold.
CELLS_PER_TASK = 2_000_000

# Maps each preview value column to the source data type it accepts and its output SQL type.
PREVIEW_VALUE_COLUMNS = {
    "long_value": (IntegralType, "bigint"),
    "double_value": (DoubleType, "double"),
    "date_value": (DateType, "date"),
    "text_value": (StringType, "string"),
    "flag_value": (BooleanType, "boolean"),
}


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column with the table shape, null count, exact distinct count and exact numeric statistics."""
    summary_stats = _unpivot_columns(tables, _summary_stats_struct)
    quartiles = exact_quantiles(
        _count_cells(_unpivot_tables(tables).filter(_has_value())),
        ["column_id"],
        QUARTILES,
    )
    count_cols = ["row_count", "column_count", "null_count", "distinct_count"]
    return (
        _build_column_metadata(tables)
        .join(summary_stats, "column_id")
        .join(quartiles, "column_id", "left")
        .fillna({"distinct_count": 0})
        .select(
            *COLUMN_KEYS,
            *count_cols,
            "mean",
            "std",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def preview_tables(tables: Mapping[str, DataFrame], n: int) -> DataFrame:
    """Return the first and last ``n`` rows of each table, unpivoted to one row per cell.

    Rows are sorted by all columns, nulls last. Each value goes in the output column for its data type, and other types
    are cast to string. Each task emits only a few rows.
    """

    def build_preview_struct(field: StructField) -> Column:
        matching_cols = (
            name
            for name, (dtype, _) in PREVIEW_VALUE_COLUMNS.items()
            if isinstance(field.dataType, dtype)
        )
        target_col = next(matching_cols, "text_value")
        values = {
            name: col(f"`{field.name}`") if name == target_col else lit(None)
            for name in PREVIEW_VALUE_COLUMNS
        }
        typed_values = [
            value.cast(PREVIEW_VALUE_COLUMNS[name][1]).alias(name)
            for name, value in values.items()
        ]
        return struct(lit(field.name).alias("column_name"), *typed_values)

    previews = [
        get_top_rows(
            df.select(struct("*").alias("row")),
            [sort_order(col("row")[name]) for name in df.columns],
            n,
        )
        .select(col("place").alias("_place"), "row.*")
        .select(
            lit(table_name),
            lit(side),
            "_place",
            inline(array(*map(build_preview_struct, df.schema))),
        )
        for table_name, df in tables.items()
        for side, sort_order in (("head", asc_nulls_last), ("tail", desc_nulls_first))
    ]
    return reduce(DataFrame.union, previews).toDF(
        "table_name", "side", "place", "column_name", *PREVIEW_VALUE_COLUMNS
    )


def reconcile_tables(
    tables: Mapping[str, DataFrame], cells_per_task: int = CELLS_PER_TASK
) -> DataFrame:
    """Return one row per column with reconciliation metrics for detecting data loss or corruption in a load."""
    totals = (
        _count_cells_partitioned(tables, cells_per_task)
        .groupBy("column_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(when(~_has_value(), col("row_count"))).alias("null_count"),
            count_if(_has_value()).alias("distinct_count"),
            F.sum(length("text") * col("row_count")).alias("characters"),
            F.min("whole").alias("least"),
            F.max("whole").alias("greatest"),
        )
    )
    count_cols = ["row_count", "null_count", "distinct_count"]
    is_text, is_date = (
        col("data_type") == dtype.simpleString() for dtype in (StringType(), DateType())
    )
    return (
        _build_column_metadata(tables)
        .join(totals, "column_id", "left")
        .fillna(0, [*count_cols, "characters"])
        .select(
            *COLUMN_KEYS,
            *count_cols,
            when(is_text, col("characters")).alias("text_length"),
            when(is_date, date_from_unix_date("least")).alias("first_date"),
            when(is_date, date_from_unix_date("greatest")).alias("last_date"),
        )
    )


def value_counts(tables: Mapping[str, DataFrame], ranked: bool = False) -> DataFrame:
    """Count each non-null value of every column. ``ranked`` adds its rank in the column's sort order as ``place``."""
    counts = _count_cells(_unpivot_tables(tables).filter(_has_value()))
    rank_cols = []
    if ranked:
        counts = with_position(
            counts, ["column_id"], ["value", "whole", "text"], "position"
        )
        rank_cols = [(col("position") + 1).cast("int").alias("place")]
    dtype = col("data_type")
    value_text = (
        when(dtype == "boolean", col("whole").cast("boolean").cast("string"))
        .when(dtype == "date", date_from_unix_date("whole").cast("string"))
        .otherwise(
            coalesce("text", col("whole").cast("string"), col("value").cast("string"))
        )
    )
    counts_with_metadata = counts.join(_build_column_metadata(tables), "column_id")
    return counts_with_metadata.select(
        *COLUMN_KEYS, value_text.alias("value_text"), "row_count", *rank_cols
    )


def top_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return a column's ``n`` most frequent non-null values, breaking ties by ascending value."""
    top_df = get_top_rows(
        count_frequencies(df, column), [desc("row_count"), asc("value")], n
    )
    label = col("value").cast("string").alias("label")
    return top_df.select(lit(column).alias("column_name"), "place", label, "row_count")


def count_values_by_group(
    df: DataFrame, group_col: str, max_groups: int | None = None
) -> DataFrame:
    """Count the non-null values of every other column per non-null ``group_col`` value, raw and log-scaled."""
    value_cols = [column for column in df.columns if column != group_col]
    counts = (
        df.filter(col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(*[count(name).alias(name) for name in value_cols])
    )
    if max_groups is not None:
        counts = counts.orderBy(group_col).limit(max_groups)
    return counts.unpivot(
        group_col, value_cols, "counted_column", "non_null_count"
    ).select(
        lit(group_col).alias("group_column"),
        col(group_col).alias("group_label"),
        "counted_column",
        "non_null_count",
        log1p("non_null_count").alias("log_count"),
    )


def _fields(tables: Mapping[str, DataFrame]) -> Sequence[tuple[int, str, StructField]]:
    columns = [(name, field) for name, df in tables.items() for field in df.schema]
    return [(column_id, name, field) for column_id, (name, field) in enumerate(columns)]


def _build_column_metadata(tables: Mapping[str, DataFrame]) -> DataFrame:
    rows = [
        (
            column_id,
            name,
            field.name,
            field.dataType.simpleString(),
            len(tables[name].columns),
        )
        for column_id, name, field in _fields(tables)
    ]
    schema = "column_id int, table_name string, column_name string, data_type string, column_count int"
    return create_literal_df(next(iter(tables.values())).sparkSession, rows, schema)


def _unpivot_columns(
    tables: Mapping[str, DataFrame], build_struct: Callable[[int, StructField], Column]
) -> DataFrame:
    """Unpivot each column with ``build_struct``, giving one row per cell, or one per column if it aggregates."""
    unpivoted_dfs = []
    for name, df in tables.items():
        structs = [
            build_struct(column_id, field)
            for column_id, table_name, field in _fields(tables)
            if table_name == name
        ]
        unpivoted_dfs.append(df.select(inline(array(*structs))))
    return reduce(DataFrame.unionByName, unpivoted_dfs)


def _summary_stats_struct(column_id: int, field: StructField) -> Column:
    column = col(f"`{field.name}`")
    value = (column if isinstance(field.dataType, NumericType) else lit(None)).cast(
        "double"
    )
    return struct(
        lit(column_id).alias("column_id"),
        count("*").alias("row_count"),
        count_if(column.isNull()).alias("null_count"),
        avg(value).alias("mean"),
        stddev_samp(value).alias("std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def _unpivot_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all tables into one long-format DataFrame, so that a single aggregation covers every column."""
    return _unpivot_columns(tables, _cell_struct)


def _cell_struct(column_id: int, field: StructField) -> Column:
    """Encode a cell in a common schema: ``value`` for arithmetic, and ``whole`` or ``text`` where a double is lossy."""
    column = col(f"`{field.name}`")
    dtype = field.dataType
    value = column if isinstance(dtype, NumericType) else lit(None)
    long_value = text_value = lit(None)
    if isinstance(dtype, IntegralType | BooleanType):
        long_value = column
    elif isinstance(dtype, DateType):
        long_value = unix_date(column)
    elif not isinstance(dtype, DoubleType):
        text_value = column
    return struct(
        lit(column_id).alias("column_id"),
        value.cast("double").alias("value"),
        long_value.cast("bigint").alias("whole"),
        text_value.cast("string").alias("text"),
    )


def _has_value() -> Column:
    return col("value").isNotNull() | col("whole").isNotNull() | col("text").isNotNull()


def _count_cells(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*cells.columns).agg(count("*").alias("row_count"))


def _count_cells_partitioned(
    tables: Mapping[str, DataFrame], cells_per_task: int
) -> DataFrame:
    """Count each distinct cell value, scaling the partition count with the input to keep task size bounded.

    A plain aggregation holds all distinct values of an input split, which is one per row for an id column. Here values
    are pre-aggregated per Arrow batch before the shuffle, which is enough to reduce skew from frequent values.
    """
    table_sizes = [
        df.agg((count("*") * len(df.columns)).alias("cells")) for df in tables.values()
    ]
    total_df = reduce(DataFrame.union, table_sizes).agg(F.sum("cells"))
    num_partitions = max(
        math.ceil(total_df.first()[0] / cells_per_task),
        total_df.sparkSession.sparkContext.defaultParallelism,
    )
    partial_counts = [
        _count_cells_per_batch(
            df,
            {
                column_id: field
                for column_id, table_name, field in _fields(tables)
                if table_name == name
            },
        )
        for name, df in tables.items()
    ]
    cell_cols = ("column_id", "value", "whole", "text")
    # Also group by the hash so the aggregation reuses this partitioning, which it would not for a double-typed key.
    partitioned_df = reduce(DataFrame.union, partial_counts).repartition(
        num_partitions, xxhash64(*cell_cols)
    )
    return partitioned_df.groupBy(xxhash64(*cell_cols), *cell_cols).agg(
        F.sum("row_count").alias("row_count")
    )


def _count_cells_per_batch(
    df: DataFrame, fields: Mapping[int, StructField]
) -> DataFrame:
    """Count values per Arrow batch and ``column_id``, using the ``_cell_struct`` field that stores them losslessly."""
    lossless_types = (
        ("whole", IntegralType | BooleanType | DateType),
        ("value", DoubleType),
        ("text", object),
    )
    value_cols = {
        key: next(
            name
            for name, dtype in lossless_types
            if isinstance(fields[key].dataType, dtype)
        )
        for key in fields
    }
    arrow_types = {"value": pa.float64(), "whole": pa.int64(), "text": pa.string()}

    def count_batch_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (column_id, value_col), column in zip(
                value_cols.items(), batch.columns, strict=True
            ):
                values, counts = column.value_counts().flatten()
                cells = {
                    name: values if name == value_col else pa.nulls(len(values), dtype)
                    for name, dtype in arrow_types.items()
                }
                column_ids = pa.repeat(pa.scalar(column_id, pa.int32()), len(values))
                yield pa.record_batch(
                    {"column_id": column_ids, **cells, "row_count": counts}
                )

    columns = [
        _cell_struct(column_id, fields[column_id])[name].alias(f"_{column_id}")
        for column_id, name in value_cols.items()
    ]
    schema = "column_id int, value double, whole bigint, text string, row_count bigint"
    return df.select(*columns).mapInArrow(count_batch_values, schema)
