"""Data skew tests: one duplicate group holds a third of all rows and must not be processed by a single task."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, md5, when

from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.test_plans import SKEW_JOIN_CONF
from tillcast.llm.exact_dedup import exact_duplicates
from tillcast.llm.simhash import near_duplicates
from tillcast.llm.substring_dedup import SubstringDedupSettings, _assign_blocks
from tillcast.session import session_settings


@pytest.fixture
def docs(spark):
    text = when(col("id") % 3 == 0, "the same text").otherwise(
        md5(col("id").cast("string"))
    )
    return spark.range(9000, numPartitions=4).select(
        col("id").alias("doc_id"), text.alias("text")
    )


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates])
def test_join_back_to_duplicates_splits_skewed_partition(spark, docs, operator):
    with session_settings(
        spark, {**SKEW_JOIN_CONF, "spark.sql.shuffle.partitions": "12"}
    ):
        group_sizes_df = (
            operator(docs).groupBy("group_size").agg(F.count("doc_id"), F.max("doc_id"))
        )
        assert collect_sorted_rows(group_sizes_df) == [
            (1, 6000, 8999),
            (3000, 3000, 8997),
        ]
        assert "skew=true" in get_physical_plan(group_sizes_df)


@pytest.mark.parametrize("copy_id", ["doc_id", "NULL"], ids=["own ids", "one id"])
def test_duplicates_do_not_skew_block_sizes(docs, copy_id):
    input_df = docs.withColumn("doc_id", expr(f"if(doc_id % 3 = 0, {copy_id}, doc_id)"))
    texts_df, num_blocks = _assign_blocks(
        input_df, SubstringDedupSettings(block_bytes=40_000)
    )
    assert (
        max(
            count for _, count in collect_sorted_rows(texts_df.groupBy("block").count())
        )
        < 1.5 * 9000 / num_blocks
    )
