"""Shared runtime for streaming jobs: query startup and exactly-once micro-batch writes."""

import itertools
import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from tillcast.session import session_settings
from tillcast.sources.stored_table import StoredTable

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# These jobs never drop late data, so state grows with the input. Use RocksDB to keep it on disk, off the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Number of batches for which a running job retains replaced files, so that in-flight reads can finish.
RETAINED_VERSIONS = 20

# Maximum number of Arrow batches (10,000 rows each by default) that a task buffers in memory for pre-aggregation.
COMPACTION_THRESHOLD = 100

# A query copies the session config at startup, so concurrent starts must not modify it at the same time.
_START_LOCK = threading.Lock()

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its sink. Restarting with the same ``folder`` resumes from the checkpoint."""

    stream: DataFrame
    output_mode: str
    folder: str
    write_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def start(
        self, state_partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start the query; ``trigger`` takes the arguments of ``DataStreamWriter.trigger``.

        ``state_partitions`` cannot be changed after the first start, so size it for the job's eventual state volume.
        It defaults to the session's shuffle partition count if set, and otherwise to one partition per core.
        """
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.write_batch)
        )
        spark = self.stream.sparkSession
        default_partitions = (
            spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
            or spark.sparkContext.defaultParallelism
        )
        partitions = state_partitions or default_partitions
        with _START_LOCK, session_settings(
            spark, {**STATE_STORE_SETTINGS, SHUFFLE_PARTITIONS_KEY: str(partitions)}
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available input, stop the query, and return the result."""
        self.start(state_partitions, availableNow=True).awaitTermination()
        return self.result()


class BatchLog:
    """A merge-on-read table with one partition per micro-batch, merged by the ``fold`` function.

    A regular write stores only the batch's own rows. Recent small partitions are periodically compacted into one, so
    ``fold`` must accept its own output as input. It may read the ``batch_id`` column but must not return it.
    """

    def __init__(
        self, spark: SparkSession, path: str, fold: Transform, fold_every: int = 8
    ) -> None:
        self.table = StoredTable(
            spark, path, partition_by="batch_id", keep_versions=RETAINED_VERSIONS
        )
        self.fold = fold
        self.fold_every = fold_every

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, skipping a committed batch that is replayed after a restart."""
        if is_batch_committed(self.table, batch_id):
            # Force evaluation with a no-op write: stateful operators only commit state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        output_df = batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        start_batch_id = self._first_folded(batch_id)
        partitions_to_compact = [
            value for value in self.table.partitions() if int(value) >= start_batch_id
        ]
        if partitions_to_compact:
            recent_df = self.table.read().filter(col("batch_id") >= start_batch_id)
            output_df = self.fold(output_df.unionByName(recent_df)).withColumn(
                "batch_id", lit(batch_id).cast("bigint")
            )
        self.table.replace_partitions(
            output_df, partitions_to_compact, {"batch_id": batch_id}
        )

    def read(self) -> DataFrame:
        return self.fold(self.table.read())

    def _first_folded(self, batch_id: int) -> int:
        """Return the first batch ID to compact when writing ``batch_id``.

        Compaction is tiered: by default every 8th batch compacts the last 8, every 64th the last 64, and so on, so
        each row is rewritten O(log n) times.
        """
        num_batches = 1
        while (batch_id + 1) % (num_batches * self.fold_every) == 0:
            num_batches *= self.fold_every
        return batch_id + 1 - num_batches


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def build_batch_log_job(
    stream: DataFrame,
    output_mode: str,
    job_dir: str,
    fold: Transform,
    prepare: Transform | None = None,
    finish: Transform = _identity,
) -> StreamJob:
    """Build a job that writes each micro-batch to a ``BatchLog``.

    ``prepare`` transforms each batch before the write, and ``finish`` transforms the merged log into the job's result.
    The batch is cached, so ``prepare`` may read it more than once.
    """
    batch_log = BatchLog(stream.sparkSession, f"{job_dir}/result", fold)

    def prepare_and_write(batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_log.write(prepare(batch_df.persist()), batch_id)
        finally:
            batch_df.unpersist()

    return StreamJob(
        stream,
        output_mode,
        job_dir,
        prepare_and_write if prepare else batch_log.write,
        lambda: finish(batch_log.read()),
    )


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch is already committed. Each write must record its ``batch_id`` as a table property."""
    return batch_id <= table.properties().get("batch_id", -1)


def latest_by(keys: Sequence[str]) -> Transform:
    """Return a ``BatchLog`` merge function for update mode that keeps the row with the highest ``batch_id`` per key."""

    def deduplicate(rows: DataFrame) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(*keys).orderBy(desc("batch_id"))
        )
        return (
            rows.withColumn("_age", recency_rank)
            .filter(col("_age") == 1)
            .drop("_age", "batch_id")
        )

    return deduplicate


def combine_within_tasks(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns by ``keys`` within each task (map-side combine) to reduce shuffle skew from hot keys.

    Spark does this for ``groupBy``, but does not allow aggregation without a watermark before a stream-stream join.
    """
    keys = list(keys)
    measures = [column for column in rows.columns if column not in keys]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(batches, COMPACTION_THRESHOLD):
            table = pa.Table.from_batches(chunk)
            sums = table.group_by(keys, use_threads=False).aggregate(
                [(name, "sum") for name in measures]
            )
            sums = sums.select([*keys, *(f"{name}_sum" for name in measures)])
            yield from sums.rename_columns(table.column_names).cast(
                table.schema
            ).to_batches()

    projected_df = rows.select(*keys, *measures)
    return projected_df.mapInArrow(aggregate_partition, projected_df.schema)
