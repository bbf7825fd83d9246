"""Measure feature drift between the training split and the held-out splits."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.models.batches import as_matrix, feature_quantiles, reduce_batches
from tillcast.operators.frames import ROW_KEYS
from tillcast.operators.layout import FeatureLayout
from tillcast.operators.schedules import TEST, TRAIN, VALIDATION
from tillcast.sources.literals import create_literal_df

SPLITS = (TRAIN, VALIDATION, TEST)
NUM_THRESHOLDS = 1024

# Round values to this many decimals before comparing, so that floating-point error is not reported as drift.
DECIMALS = 5

DRIFT_SCHEMA = (
    "feature string, position int, split string, train_null_share double, split_null_share double, "
    "train_mean double, split_mean double, distance double"
)


def compute_feature_drift(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Compare each feature's null rate, mean and distribution in each non-empty held-out split with the training split.

    ``distance`` is the Kolmogorov-Smirnov distance, evaluated at quantiles of the training split. All rows are counted
    in a single pass without a shuffle. The distance can be underestimated by up to the fraction of training rows
    between two adjacent quantiles, which is about 0.001.
    """
    num_features = len(layout.names)
    features_df = df.select(
        *ROW_KEYS,
        layout.vector().alias("features", metadata={"feature_names": layout.names})
    )
    quantiles = feature_quantiles(
        features_df.filter(features_df["split"] == TRAIN), NUM_THRESHOLDS
    )
    thresholds = [
        np.resize(values.round(DECIMALS), NUM_THRESHOLDS) for values in quantiles
    ]

    def summarise_feature(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
        non_null = np.sort(values[~np.isnan(values)])
        cumulative_counts = [
            np.searchsorted(non_null.round(DECIMALS), edges, side)
            for side in ("left", "right")
        ]
        return np.concatenate(
            [[len(values), len(non_null), non_null.sum()], *cumulative_counts]
        )

    def summarise_batch(batch: pa.RecordBatch) -> np.ndarray:
        features = as_matrix(batch["features"], num_features)
        splits = batch["split"].to_numpy(zero_copy_only=False)
        return np.array(
            [
                list(map(summarise_feature, features[splits == split].T, thresholds))
                for split in SPLITS
            ]
        )

    initial_stats = np.zeros((len(SPLITS), num_features, 3 + 2 * NUM_THRESHOLDS))
    train, *held_out = reduce_batches(
        features_df.select("split", "features"), summarise_batch, initial_stats
    )
    feature_keys = [
        (column, position)
        for column, names in layout.columns.items()
        for position in range(len(names or [column]))
    ]
    report = [
        (*feature_key, split, *_compute_drift_metrics(train_stats, split_stats))
        for split, stats_by_feature in zip(SPLITS[1:], held_out, strict=True)
        for feature_key, train_stats, split_stats in zip(
            feature_keys, train, stats_by_feature, strict=True
        )
        if train_stats[0] and split_stats[0]
    ]
    return create_literal_df(df.sparkSession, report, DRIFT_SCHEMA)


def _compute_drift_metrics(
    train_stats: np.ndarray, split_stats: np.ndarray
) -> list[float | None]:
    """Compute the null rates, means and Kolmogorov-Smirnov distance from two summaries of a feature.

    Each summary holds the row count, the non-null count, the sum, and the cumulative counts at each threshold.
    """
    null_rates = [1 - stats[1] / stats[0] for stats in (train_stats, split_stats)]
    means = [
        stats[2] / stats[1] if stats[1] else None
        for stats in (train_stats, split_stats)
    ]
    distance = (
        np.abs(
            train_stats[3:] / train_stats[1] - split_stats[3:] / split_stats[1]
        ).max()
        if train_stats[1] and split_stats[1]
        else None
    )
    return [*null_rates, *means, distance]
