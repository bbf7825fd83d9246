"""Shared training utilities for the document classifiers: bounded sampling and two small optimisers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from tillcast.llm.texts import ROW_BYTES, text_or_empty
from tillcast.sources.literals import create_literal_df
from tillcast.sources.workspace import materialize


@dataclass(frozen=True)
class SampleBound:
    """The maximum document count and total text bytes of a classifier's training sample."""

    documents: int = 20_000
    text_bytes: int = 64 << 20


def fold(num_folds: int) -> Column:
    """Assign each ``doc_id`` a deterministic fold index below ``num_folds``, for holdout splits."""
    return crc32(col("doc_id").cast("string")) % num_folds


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_columns: Sequence[str],
    limits: SampleBound,
) -> DataFrame:
    """Sample whole labelled documents within ``limits``.

    Returns ``draw`` (a hash of the id), ``text``, and the ``label_columns`` as the array ``targets``. Documents are
    taken in ``draw`` order, skipping any that would exceed the limits. Multiple labels for one id are averaged, and a
    missing label gives a NaN target. Duplicate documents count once.
    """
    valid_labels = labels.select(
        "doc_id", *[col(name).cast("double") for name in label_columns]
    ).dropna("all", subset=label_columns)
    targets = array(
        *[coalesce(avg(name), lit(float("nan"))) for name in label_columns]
    ).alias("targets")
    texts = docs.select("doc_id", text_or_empty())
    sizes = texts.select(
        "doc_id", xxhash64("text"), (octet_length("text") + ROW_BYTES).alias("size")
    ).distinct()
    totals = sizes.groupBy("doc_id").agg(
        count("*").alias("texts"), F.sum("size").alias("size")
    )
    labelled = totals.join(
        valid_labels.groupBy("doc_id").agg(targets), "doc_id"
    ).withColumn("draw", xxhash64("doc_id"))
    labelled = materialize(labelled, "labelled_documents")
    # Hashes are uniform, so the lowest lie well within this fraction of the range. Prefilter so tasks emit only those.
    fraction = min((2 * limits.documents + 100) / max(labelled.count(), 1), 1)
    candidates = (
        labelled.filter(col("draw") <= 2.0**64 * (fraction - 0.5))
        .orderBy("draw", "doc_id")
        .take(limits.documents)
    )
    selected_rows, num_docs, total_bytes = [], 0, 0
    for row in candidates:
        if (
            num_docs + row.texts <= limits.documents
            and total_bytes + row.size <= limits.text_bytes
        ):
            selected_rows.append((row.doc_id, row.draw, row.targets))
            num_docs = num_docs + row.texts
            total_bytes = total_bytes + row.size
    selected_df = create_literal_df(
        docs.sparkSession,
        selected_rows,
        "doc_id long, draw long, targets array<double>",
    )
    return (
        texts.join(broadcast(selected_df), "doc_id")
        .select("draw", "text", "targets")
        .distinct()
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Update weights in place from stochastic gradients using Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            weights, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)


def lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS, starting from zero. ``loss_fn`` returns its value and gradient."""
    params, history = np.zeros(num_params), []
    loss, gradient = loss_fn(params)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        while (trial := loss_fn(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        params = params + direction
        grad_delta = trial[1] - gradient
        if loss - trial[0] <= 1e-6 * loss or direction @ grad_delta <= 0:
            break
        history = [*history[-9:], (direction, grad_delta)]
        loss, gradient = trial
    return params
