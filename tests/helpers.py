"""Test helpers for writing input tables, comparing results, and simulating job failures."""

import itertools
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.session import session_settings
from tillcast.sources.commits import Commit, CommitLog
from tillcast.sources.tables import SCHEMAS, table_path


def build_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **rows: Iterable[tuple]) -> str:
    """Write the given rows as Parquet tables in ``data_dir``. All other tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, rows.pop(name, [])), table_path(str(data_dir), name)
        )
    assert not rows, f"unknown tables {list(rows)}"
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert [_format_type(field.type) for field in actual.schema] == [
        _format_type(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            sortable_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_columns_equal(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _format_type(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _assert_columns_equal(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"lengths differ in {name}"
        _assert_columns_equal(name, actual.flatten(), expected.flatten())
    elif pa.types.is_floating(actual.type):
        actual_values = actual.drop_null().to_numpy()
        expected_values = expected.drop_null().to_numpy()
        np.testing.assert_allclose(
            actual_values,
            expected_values,
            rtol=1e-10,
            atol=1e-10,
            equal_nan=False,
            err_msg=name,
        )
    else:
        assert actual.equals(expected), f"{name} differs: {actual.diff(expected)[:500]}"


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped(after: int = 0, just_published: bool = False) -> Iterator[None]:
    """Allow ``after`` commits, then fail the job just before the next one (just after it if ``just_published``)."""
    original_publish = CommitLog.publish
    call_counter = itertools.count()

    def publish_or_fail(commit_log: CommitLog, commit: Commit) -> None:
        should_fail = next(call_counter) >= after
        if just_published or not should_fail:
            original_publish(commit_log, commit)
        if should_fail:
            raise SimulatedJobFailure("stopped on purpose")

    with mock.patch.object(CommitLog, "publish", publish_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final adaptive plan."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("+- == Initial Plan ==")[0]
        )


def read_published_csv(path: Path) -> pd.DataFrame:
    """Recursively read all CSV files under ``path`` into one pandas DataFrame, without using Spark."""
    return pd.concat(
        [
            pd.read_csv(part_file, float_precision="round_trip")
            for part_file in sorted(path.rglob("*.csv"))
        ]
    )
