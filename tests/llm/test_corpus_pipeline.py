import pytest
from pyspark.sql.functions import col, raise_error

import corpus_pipeline
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    odd_rows,
    generate_text,
    stored,
)
from tillcast.sources.literals import create_literal_df
from tillcast.sources.workspace import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_text(77, 30)


def write_test_data(spark, data_dir, rows):
    docs = documents(
        spark,
        [(*row, "en" if row[0] else None, None, None) for row in rows],
        DOCUMENTS_SCHEMA,
    )
    return stored(
        data_dir,
        documents=docs,
        benchmark=create_literal_df(
            spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
        ),
    )


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rows = [
        (1, generate_text(1, 200)),
        (2, generate_text(1, 200).upper()),
        (3, generate_text(3, 3000)),
        (4, generate_text(3, 3001)),
        (5, f"{generate_text(5, 500)} {BENCHMARK_TEXT} {generate_text(6, 500)}"),
    ]
    data_dir = write_test_data(spark, tmp_path, rows + odd_rows())
    min_id, max_id = -(2**63), 2**63 - 1
    expected_ids_by_stage = [
        [None, None, min_id, 1, 2, 3, 4, 5, 904, 905, 906, 907, 907, 907, max_id],
        [None, 2, 3, 4, 5, 904, 905, 906, 907, 907, max_id],
        [None, 2, 3, 5, 904, 905, 906, 907, 907, max_id],
        [None, 2, 3, 904, 905, 906, 907, 907, max_id],
    ]
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (name, stage), expected_ids in zip(
        filter_stages, expected_ids_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, data_dir), name)
        assert collect_sorted_rows(docs, "doc_id") == list(zip(expected_ids))
        assert_columns_preserved(docs, input_df)
    assert collect_sorted_rows(
        packing_stage(spark, docs, data_dir).filter("piece = 0"), "doc_id"
    ) == list(zip(expected_ids_by_stage[-1]))


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def make_drop_stage(doc_id):
        def stage(spark, docs, data_dir):
            started_stages.append(doc_id)
            return docs.filter(
                raise_error("stopped").isNull()
                if started_stages == [1, 2]
                else col("doc_id") != doc_id
            )

        return f"without_{doc_id}", stage

    started_stages = []
    work_dir = str(tmp_path / "work")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(1), make_drop_stage(2), make_drop_stage(3)],
    )
    data_dir = write_test_data(
        spark, tmp_path, [(doc_id, generate_text(doc_id, 5)) for doc_id in range(1, 6)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, data_dir, work_dir=work_dir)
    resumed_df = corpus_pipeline.run(spark, data_dir, work_dir=work_dir)
    assert collect_sorted_rows(resumed_df, "doc_id") == [
        (4,),
        (5,),
    ] and started_stages == [1, 2, 2, 3]
    assert_columns_preserved(
        resumed_df, spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    with pytest.raises(ValueError, match="another run"):
        corpus_pipeline.run(spark, str(tmp_path / "other"), work_dir=work_dir)


def test_handles_empty_input(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_test_data(spark, tmp_path, []))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
