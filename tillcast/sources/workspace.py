"""Scratch directories and checkpoints on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``, which Spark's own checkpoints then use too.

    Only a single-machine session may leave it unset, and is then given a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not root:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="tillcast-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. An application's paths share a parent directory, so they can expire together."""
    return f"{get_shared_root(spark)}/tillcast/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint``, it gives downstream steps
    column pruning and accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage by checkpointing to shared storage. The row format outperforms Parquet for long arrays."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def rolling_checkpoint(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``checkpoint`` function for loops. Each call deletes the previous checkpoint; exiting deletes the last.

    The current checkpoint is cached on the executors, so repeated scans only reread lost partitions from storage.
    """
    checkpoint_rdds = []

    def delete_checkpoints(keep: int) -> None:
        while len(checkpoint_rdds) > keep:
            path = spark._jvm.org.apache.hadoop.fs.Path(
                checkpoint_rdds.pop(0).unpersist(False).getCheckpointFile().get()
            )
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    def rotate_checkpoint(df: DataFrame) -> DataFrame:
        checkpointed_df = checkpoint(df)
        # Persist the RDD: caching the DataFrame would convert the rows to columnar format, and back on every scan.
        storage_level = (
            spark._jvm.org.apache.spark.storage.StorageLevel.MEMORY_AND_DISK()
        )
        checkpoint_rdds.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .persist(storage_level)
        )
        delete_checkpoints(keep=1)
        return checkpointed_df

    try:
        yield rotate_checkpoint
    finally:
        delete_checkpoints(keep=0)
