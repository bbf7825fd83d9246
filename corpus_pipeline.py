"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last are
filters that return rows of ``docs`` unchanged, including any extra columns. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm.decontamination import drop_contaminated
from tillcast.llm.exact_dedup import drop_exact_duplicates
from tillcast.llm.jobs import build_packing_plan
from tillcast.llm.language_id import train_language_model
from tillcast.llm.simhash import drop_near_duplicates
from tillcast.llm.training import fold
from tillcast.sources.commits import Commit, CommitLog
from tillcast.sources.tables import read_table, table_path
from tillcast.sources.workspace import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on 80% of the documents; drop texts that are null or have no letters or main language."""
    return train_language_model(docs.filter(~fold(5).eqNullSafe(0))).keep_identified(
        docs
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring ASCII case and keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per SimHash group. Null texts and texts with no words form a single group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token pieces into sequences. A null or empty text yields only the end-of-document token."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, work_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output as Parquet.

    Pass the ``work_dir`` of an interrupted run to resume after its last completed stage. Resuming assumes the input
    tables have not changed, and raises ``ValueError`` if ``work_dir`` was written for a different data directory.
    """
    commit_log = CommitLog(spark, work_dir or new_scratch_path(spark, "corpus"))
    commit = commit_log.latest()
    source_properties = {"documents": table_path(sf_dir, "documents")}
    if commit.number and commit.properties != source_properties:
        raise ValueError(
            f"{commit_log.path} holds the work of another run: {commit.properties}."
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in commit.folders:
            folder = commit_log.write_folder(commit)
            stage(spark, docs, sf_dir).write.parquet(f"{commit_log.path}/{folder}")
            commit = Commit(
                commit.number + 1,
                folders={**commit.folders, name: folder},
                properties=source_properties,
            )
            commit_log.publish(commit)
        docs = spark.read.parquet(f"{commit_log.path}/{commit.folders[name]}")
    return docs
