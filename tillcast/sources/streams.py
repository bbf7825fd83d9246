"""Streaming file sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.stored_table import StoredTable
from tillcast.sources.tables import SCHEMAS, read_table, table_path

# Below this many rows per file, task overhead outweighs the benefit of reading a batch in parallel.
MIN_ROWS_PER_FILE = 50_000


def read_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, using the named table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_table(
    spark: SparkSession, data_dir: str, name: str, num_batches: int, staging_dir: str
) -> DataFrame:
    """Replay a stored table as a stream of about ``num_batches`` micro-batches.

    A table with enough files is read in place. A micro-batch cannot be smaller than a file, so any other table is
    first split into smaller files under ``staging_dir``. This happens once; a restarted stream reuses the same files.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    staging_table = StoredTable(spark, f"{staging_dir}/{name}")
    if not staging_table.exists() and len(df.inputFiles()) < max(num_batches, 2):
        batch_rows = max(1, math.ceil(df.count() / num_batches))
        batch_files = min(
            math.ceil(batch_rows / MIN_ROWS_PER_FILE),
            spark.sparkContext.defaultParallelism,
        )
        StoredTable(
            spark,
            staging_table.log.path,
            rows_per_file=math.ceil(batch_rows / batch_files),
        ).replace(df)
    if staging_table.exists():
        df = staging_table.read()
        path = staging_table.folder()
    return read_stream(spark, path, name, math.ceil(len(df.inputFiles()) / num_batches))
