from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from tests.helpers import get_physical_plan, collect_sorted_rows, stopped
from tillcast.session import session_settings
from tillcast.sources.commits import Commit, ConcurrentWriteError
from tillcast.sources.key_ranges import KeyRanges
from tillcast.sources.literals import create_literal_df
from tillcast.sources.stored_table import StoredTable
from tillcast.sources.workspace import materialize, rolling_checkpoint, get_shared_root

MONDAY = date(2017, 1, 2)
TUESDAY = date(2017, 1, 3)


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(spark, rows, "day date, units bigint")


@pytest.fixture
def table(spark, tmp_path, frame):
    stored_table = StoredTable(spark, str(tmp_path / "a table"), partition_by="day")
    stored_table.replace(frame((MONDAY, 1), (TUESDAY, 2), (None, 3)), {"step": 1})
    return stored_table


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("units").alias("units"))


def test_table_does_not_exist_before_first_commit(spark, tmp_path, frame):
    table = StoredTable(spark, str(tmp_path))
    with stopped():
        table.replace(frame((MONDAY, 1)))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(table, frame):
    table.replace_partitions(frame((MONDAY, 10)), [MONDAY, TUESDAY])
    assert collect_sorted_rows(table.read()) == [(None, 3), (MONDAY, 10)]


def test_merge_rewrites_only_affected_partitions(table, frame):
    unaffected_files_df = (
        table.read().filter(col("day") == TUESDAY).select(input_file_name())
    )
    table.merge(frame((MONDAY, 10), (None, 10)), add_up)
    assert collect_sorted_rows(table.read()) == [(None, 13), (MONDAY, 11), (TUESDAY, 2)]
    assert collect_sorted_rows(
        table.read().filter(col("day") == TUESDAY).select(input_file_name())
    ) == collect_sorted_rows(unaffected_files_df)


def test_interrupted_merge_leaves_rows_and_properties_unchanged(table, frame):
    with stopped():
        table.merge(frame((MONDAY, 10)), add_up, {"step": 2})
    assert collect_sorted_rows(table.read()) == [(None, 3), (MONDAY, 1), (TUESDAY, 2)]
    assert table.properties() == {"step": 1}
    table.merge(frame((MONDAY, 10)), add_up, {"step": 2})
    assert (MONDAY, 11) in collect_sorted_rows(table.read())


def test_read_snapshot_is_isolated_from_later_writes(table, frame):
    snapshot_df = table.read()
    table.replace(frame())
    assert snapshot_df.count() == 3
    assert table.read().count() == 0
    assert table.read().dtypes == snapshot_df.dtypes


def test_only_fully_replaced_directories_are_superseded(table, frame):
    table.replace_partitions(frame((MONDAY, 10)), [MONDAY])
    assert table.log.superseded_folders() == []
    table.replace(frame((MONDAY, 20)))
    assert len(table.log.superseded_folders()) == 2


def test_rejects_concurrent_write(table):
    with pytest.raises(ConcurrentWriteError):
        table.log.publish(Commit(number=1))


def test_partitions_by_timestamp_with_fractional_seconds(spark, tmp_path):
    timestamp = datetime(2017, 3, 31, 12, 30, 10, 500_000)
    table = StoredTable(spark, str(tmp_path), partition_by="cutoff")
    df = create_literal_df(spark, [(timestamp, 1)], "cutoff timestamp_ntz, units int")
    table.replace(df)
    assert collect_sorted_rows(table.read()) == [(timestamp, 1)]
    table.replace_partitions(df.limit(0), [timestamp])
    assert table.partitions() == set()


def test_keyed_merge_combines_only_rows_with_matching_keys(table, frame):
    table.replace(frame((MONDAY, 1), (MONDAY, 2), (MONDAY, 2), (TUESDAY, 1)))
    keys = ["day", "units"]
    table.merge(
        frame((MONDAY, 1)),
        lambda rows: add_up(rows).selectExpr("day", "-units AS units"),
        keys=keys,
    )
    assert collect_sorted_rows(table.read()) == [
        (MONDAY, -2),
        (MONDAY, 2),
        (MONDAY, 2),
        (TUESDAY, 1),
    ]


def test_retention_deletes_only_superseded_files_from_current_run(
    spark, table, frame, tmp_path
):
    previous_run_files = set(tmp_path.rglob("*.parquet"))
    current_run_table = StoredTable(
        spark, table.log.path, partition_by="day", keep_versions=1
    )
    current_run_table.merge(frame((MONDAY, 10), (TUESDAY, 10)), add_up)
    for _ in range(3):
        previous_version_df = current_run_table.read()
        current_run_table.merge(frame((MONDAY, 10)), add_up)
    assert collect_sorted_rows(current_run_table.read()) == [
        (None, 3),
        (MONDAY, 41),
        (TUESDAY, 12),
    ]
    assert (MONDAY, 31) in collect_sorted_rows(previous_version_df)
    assert previous_run_files < set(tmp_path.rglob("*.parquet"))
    assert len(list(tmp_path.rglob(f"day={MONDAY}"))) == 3


def test_key_range_lookup_prunes_unmatched_partitions(spark):
    ranges = KeyRanges(
        spark.range(1000).selectExpr("id * id * id AS key"), "key", rows_per_range=100
    )
    pruned_df = ranges.around(create_literal_df(spark, [(8,), (999**3,)], "key bigint"))
    assert {(8,), (999**3,)} < set(collect_sorted_rows(pruned_df))
    assert (
        len(set(collect_sorted_rows(pruned_df.select(input_file_name())))) == 2
        and pruned_df.count() < 250
    )
    assert "PartitionFilters: [key_range" in get_physical_plan(pruned_df)


def test_materialize_writes_to_shared_directory(spark, frame):
    materialized_df = materialize(frame((MONDAY, 1)), "example")
    assert collect_sorted_rows(materialized_df) == [(MONDAY, 1)]
    assert all(
        get_shared_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_rolling_checkpoint_retains_only_latest_checkpoint(spark, frame):
    def list_checkpoints():
        return set(
            Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob(
                "rdd-*"
            )
        )

    get_shared_root(spark)
    existing_checkpoints = list_checkpoints()
    df = frame((MONDAY, 1))
    with rolling_checkpoint(spark) as checkpoint:
        for _ in range(3):
            df = checkpoint(df.withColumn("units", col("units") * 2))
        assert (
            collect_sorted_rows(df) == [(MONDAY, 8)]
            and len(list_checkpoints() - existing_checkpoints) == 1
        )
    assert list_checkpoints() == existing_checkpoints


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=mock.Mock()
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_root(configured_session) == "hdfs:///shared"
    context.setCheckpointDir.assert_called_once_with("hdfs:///shared")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "tillcast.example": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("tillcast.example", None) is None


def test_rolling_checkpoint_is_cached_and_reads_from_files_after_eviction(spark):
    with rolling_checkpoint(spark) as checkpoint:
        # Use random values so that any recomputation changes the result.
        df = checkpoint(
            spark.range(20, numPartitions=2).selectExpr(
                "reflect('java.lang.Math', 'random') AS draw"
            )
        )
        checkpoint_rdd = df._jdf.queryExecution().analyzed().rdd()
        expected_rows = df.collect()
        block_manager = spark._jsc.sc().env().blockManager()
        block_id = spark._jvm.org.apache.spark.storage.RDDBlockId(
            checkpoint_rdd.id(), 1
        )
        assert block_manager.getStatus(block_id).isDefined()
        block_manager.removeRdd(checkpoint_rdd.id())
        assert (
            block_manager.getStatus(block_id).isEmpty()
            and df.collect() == expected_rows
        )
    assert not spark._jsc.getPersistentRDDs().containsKey(checkpoint_rdd.id())
