"""Save and load fitted document models so they can be reused across corpora.

A model is stored as its labels, its settings and a Parquet table of raw arrays, so loading never executes stored code.
"""

from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from tillcast.llm.language_id import LanguageModel, LanguageSettings
from tillcast.llm.quality import Network, QualityModel, QualitySettings
from tillcast.llm.toxicity import ChainSettings, Link, ToxicityChain
from tillcast.llm.training import SampleBound
from tillcast.sources.commits import Commit, CommitLog
from tillcast.sources.literals import create_literal_df

DocumentModel = LanguageModel | QualityModel | ToxicityChain

ARRAYS_SCHEMA = "place int, dtype string, shape array<long>, data binary"


def save_model(spark: SparkSession, model: DocumentModel, model_dir: str) -> None:
    """Save a model atomically. Scoring jobs see the previous version until the new one is committed."""
    labels, arrays = _serialize_model(model)
    commit_log = CommitLog(spark, model_dir)
    base_commit = commit_log.latest()
    folder = commit_log.write_folder(base_commit)
    rows = [
        (index, array.dtype.str, array.shape, array.tobytes())
        for index, array in enumerate(arrays)
    ]
    create_literal_df(spark, rows, ARRAYS_SCHEMA).write.parquet(
        f"{commit_log.path}/{folder}"
    )
    metadata = {
        "kind": type(model).__name__,
        "labels": labels,
        "settings": asdict(model.settings),
    }
    commit_log.publish(
        Commit(base_commit.number + 1, folders={"": folder}, properties=metadata)
    )


def load_model(spark: SparkSession, model_dir: str) -> DocumentModel:
    """Load the latest saved model. Its size is bounded by its settings, regardless of the training data."""
    commit_log = CommitLog(spark, model_dir)
    commit = commit_log.latest()
    if not commit.number:
        raise FileNotFoundError(f"No model has been saved to {commit_log.path}.")
    rows = sorted(
        spark.read.schema(ARRAYS_SCHEMA)
        .parquet(f"{commit_log.path}/{commit.folders['']}")
        .collect()
    )
    return _deserialize_model(
        [np.frombuffer(row.data, row.dtype).reshape(row.shape) for row in rows],
        **commit.properties,
    )


def _serialize_model(model: DocumentModel) -> tuple[list[str], list[np.ndarray]]:
    match model:
        case LanguageModel():
            return list(model.languages), list(model.log_probabilities)
        case QualityModel():
            return [], [model.centre, model.spread, *model.network]
        case ToxicityChain():
            return list(model.links), [
                array
                for category_model in model.links.values()
                for array in category_model
            ]
    raise TypeError(f"{type(model).__name__} is no document model.")


def _deserialize_model(
    arrays: list[np.ndarray], kind: str, labels: list[str], settings: dict
) -> DocumentModel:
    if kind == LanguageModel.__name__:
        log_probabilities = np.array(arrays, np.float32).reshape(
            len(labels), 1 << settings["hash_bits"]
        )
        return LanguageModel(labels, log_probabilities, LanguageSettings(**settings))
    settings = {**settings, "sample": SampleBound(**settings["sample"])}
    if kind == QualityModel.__name__:
        centre, scale, *network_params = arrays
        return QualityModel(
            Network(*network_params), centre, scale, QualitySettings(**settings)
        )
    category_models = dict(
        zip(labels, map(Link, arrays[::2], arrays[1::2]), strict=True)
    )
    return ToxicityChain(
        category_models,
        ChainSettings(**{**settings, "stem_bytes": tuple(settings["stem_bytes"])}),
    )
