import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, odd_rows
from tillcast.llm import jobs
from tillcast.llm.language_id import LanguageSettings, train_language_model
from tillcast.llm.model_store import load_model, save_model
from tillcast.llm.quality import QualitySettings
from tillcast.llm.toxicity import ChainSettings
from tillcast.llm.training import SampleBound


@pytest.mark.parametrize(
    ("job", "settings", "score"),
    [
        (
            jobs.document_languages,
            LanguageSettings(ngram_bytes=3, hash_bits=12),
            "languages",
        ),
        (
            jobs.quality_scores,
            QualitySettings(
                passage_words=20, steps=50, sample=SampleBound(documents=60)
            ),
            "score",
        ),
        (
            jobs.toxicity_scores,
            ChainSettings(stem_bytes=(5,), least_evidence=3.0),
            "probabilities.toxic",
        ),
    ],
    ids=["language", "quality", "toxicity"],
)
def test_saved_model_reproduces_training_job_scores(
    spark, small_dir, tmp_path, job, settings, score
):
    report_df = job(spark, small_dir, settings=settings, model_dir=str(tmp_path))
    expected = collect_sorted_rows(
        report_df, "doc_id", score if score in report_df.columns else "score"
    )
    assert (
        collect_sorted_rows(
            jobs.saved_model_scores(spark, small_dir, model_dir=str(tmp_path)),
            "doc_id",
            score,
        )
        == expected
    )
    assert len({str(value) for _, value in expected}) > 1
    assert load_model(spark, str(tmp_path)).settings == settings


def test_loads_latest_model_even_if_trained_on_empty_data(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    for rows in ([(1, "some words", "en")], []):
        model = train_language_model(
            documents(spark, rows, "doc_id long, text string, lang string")
        )
        save_model(spark, model, str(tmp_path))
    predictions_df = load_model(spark, str(tmp_path)).predict(
        documents(spark, odd_rows())
    )
    assert collect_sorted_rows(predictions_df, "lang_pred") == [("und",)] * len(
        odd_rows()
    )
