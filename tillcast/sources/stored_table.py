"""Versioned Parquet tables maintained by restartable jobs."""

from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tillcast.sources.commits import Commit, CommitLog

Properties = Mapping[str, Any] | None

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StoredTable:
    """A Parquet table with atomic writes, optionally partitioned by one column.

    ``properties`` are committed atomically with the data, so a job can record its progress. The partition column
    should have low cardinality, such as dates or cutoffs. Concurrent writers are not supported.

    With ``keep_versions``, files written by this instance are deleted that many commits after the one that superseded
    them, which bounds the storage used by a long-running job. Files from other runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        rows_per_file: int = 0,
        keep_versions: int | None = None,
    ) -> None:
        self.spark = spark
        self.partition_by = partition_by
        self.write_options = (
            {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        )
        self.keep_versions = keep_versions
        self.log = CommitLog(spark, path)
        self._replaced: deque[list[str]] = deque()

    def exists(self) -> bool:
        return self.log.latest().number > 0

    def properties(self) -> dict[str, Any]:
        return self.log.latest().properties

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions as strings."""
        return set(self.log.latest().folders)

    def folder(self) -> str:
        """Return the current data directory of an unpartitioned table, for tools that read plain Parquet."""
        return f"{self.log.path}/{self.log.latest().folders['']}"

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the latest snapshot. If ``partitions`` is given, only those partitions are listed and read.

        The DataFrame remains valid across later writes, up to the ``keep_versions`` retention limit.
        """
        commit = self.log.latest()
        if not commit.number:
            raise FileNotFoundError(f"No table has been written to {self.log.path}.")
        return self._read(
            commit,
            (
                commit.folders
                if partitions is None
                else map(_format_partition_value, partitions)
            ),
        )

    def replace(self, df: DataFrame, properties: Properties = None) -> None:
        """Overwrite the entire table with ``df``."""
        base = self.log.latest()
        self._write(base, self._gathered(df), base.folders, properties)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Any], properties: Properties = None
    ) -> None:
        """Overwrite the few partitions listed in ``partitions`` or present in ``df``, clearing any with no new rows."""
        self._write(
            self.log.latest(), df, map(_format_partition_value, partitions), properties
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        properties: Properties = None,
        keys: Sequence[str] = (),
    ) -> None:
        """Rewrite only the affected partitions, applying ``merge_fn`` to the union of their rows and ``changes_df``.

        If ``keys`` is given, existing rows with no matching change bypass ``merge_fn``. Key columns must be non-null.
        """
        base = self.log.latest()
        if not base.folders:
            self._write(base, self._gathered(merge_fn(changes_df)), [], properties)
            return
        partition_value = coalesce(
            col(self.partition_by).cast("string"), lit(NULL_PARTITION)
        )
        affected_partitions = [
            row[0] for row in changes_df.select(partition_value).distinct().collect()
        ]
        existing_df = self._read(base, affected_partitions)
        matched_df = (
            existing_df.join(changes_df, list(keys), "left_semi")
            if keys
            else existing_df
        )
        merged_df = self._gathered(merge_fn(matched_df.unionByName(changes_df)))
        if keys:
            merged_df = merged_df.unionByName(
                existing_df.join(changes_df, list(keys), "left_anti")
            )
        self._write(base, merged_df, affected_partitions, properties)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files while splitting skewed partitions across tasks."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def _read(self, commit: Commit, partitions: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        paths = [
            f"{self.log.path}/{commit.folders[value]}"
            for value in partitions
            if value in commit.folders
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.log.path)
            .parquet(*paths)
            .select(schema.names)
        )

    def _write(
        self,
        base: Commit,
        df: DataFrame,
        dropped: Iterable[str],
        properties: Properties,
    ) -> None:
        folder = self.log.write_folder(base)
        df.write.options(**self.write_options).parquet(
            f"{self.log.path}/{folder}", partitionBy=self.partition_by
        )
        written = {"": folder}
        if self.partition_by:
            written = {
                unquote(name.partition("=")[2]): f"{folder}/{name}"
                for name in self.log.subfolders(folder)
            }
        dropped = set(dropped)
        retained = {
            value: path for value, path in base.folders.items() if value not in dropped
        }
        self.log.publish(
            Commit(
                base.number + 1,
                df.schema.jsonValue(),
                retained | written,
                {**base.properties, **(properties or {})},
            )
        )
        if self.keep_versions is not None:
            self._replaced.append(
                [
                    path
                    for value, path in base.folders.items()
                    if value in dropped | set(written)
                ]
            )
            if len(self._replaced) > self.keep_versions:
                self.log.discard(self._replaced.popleft())


def _format_partition_value(value: Any) -> str:
    """Format a partition value as Spark does in directory names."""
    if isinstance(value, datetime) and value.microsecond:
        return str(value).rstrip("0")
    return str(value)
