"""Size-limited sampling of labelled documents, and the logistic regression used to train classifiers on them."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshield.llm.corpus import select_keyed_texts
from colshield.sources.storage import materialize


def sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` ``(doc_id, label)`` rows, selected by a hash of the id so the result is deterministic.

    Rows with a null id or a label other than 0 or 1 are ignored. An id with both labels is labelled 1.
    """
    valid = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
    valid = valid.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    deduped = valid.groupBy("doc_id").agg(F.max("label").alias("label"))
    return materialize(deduped.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))


def join_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the ``text`` column to ``sample``, dropping rows whose ``doc_id`` is not in ``docs``.

    ``sample`` must be small enough to broadcast.
    """
    joined = select_keyed_texts(docs).join(F.broadcast(sample), "doc_id")
    return joined.groupBy(*sample.columns).agg(
        F.max_by("text", "text_key").alias("text")
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression with the damped Newton method.

    Minimizes the summed logistic loss plus ``penalty / 2`` times the squared norm of the weights.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalty / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + penalty * weights
        hessian = (features.T * (probs * (1 - probs))) @ features + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights
