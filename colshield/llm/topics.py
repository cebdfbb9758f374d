"""Cluster an unlabeled corpus into topics for data mixing: spherical k-means on hashed TF-IDF (Dhillon and Modha, 2001).

Language would otherwise dominate the clustering and is already a separate mixing dimension, so each text vector is
centered on the mean of its language. IDF weights, means and centroids are all aggregated over the full corpus.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.llm.arrays import segment_value_counts, to_numpy
from colshield.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    map_texts_to_struct,
    iter_text_chunks,
    iter_text_slices,
)
from colshield.sources.storage import materialize

_WORD_BUCKETS = 1 << 16
_LANGUAGE_BUCKETS = 1 << 10
_DIMENSIONS = 256
_STORAGE_DTYPE = np.dtype("<f2")
# Centroids are initialized from a sample of this many documents, then refined by passes over the full corpus.
_INIT_SAMPLE_ROWS = 2_000
_INIT_ITERATIONS = 20
_FIT_ITERATIONS = 2


@dataclass(frozen=True)
class TopicModel:
    """An IDF weight per word bucket, a mean vector per language bucket, and a unit-length centroid per topic."""

    idf: np.ndarray
    means: np.ndarray
    centres: np.ndarray

    def topic(self, language: Column) -> Column:
        """Return the index of the topic nearest to the full ``text``. Ties and texts without words get the lowest."""

        @F.arrow_udf("int")
        def predict_topic(texts: pa.Array, language_buckets: pa.Array) -> pa.Array:
            centered_chunks = (
                self.relative(
                    _vectorize_texts(texts[text_slice], self.idf),
                    language_buckets[text_slice],
                )
                for text_slice in iter_text_slices(texts)
            )
            return pa.array(
                np.concatenate([np.zeros(0, int), *map(self.nearest, centered_chunks)]),
                pa.int32(),
            )

        return predict_topic(F.col("text").cast("string"), _language_bucket(language))

    def relative(self, vectors: np.ndarray, language_buckets: pa.Array) -> np.ndarray:
        return _l2_normalize(
            vectors
            - self.means[to_numpy(language_buckets)]
            * vectors.any(axis=1, keepdims=True)
        )

    def nearest(self, centered: np.ndarray) -> np.ndarray:
        return (centered @ self.centres.T).argmax(axis=1)

    def assigned(
        self, batch: pa.RecordBatch | pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        centered = self.relative(_unpack_vectors(batch), batch["slot"])
        return self.nearest(centered), centered


def fit_topics(docs: DataFrame, n_topics: int, language: Column) -> TopicModel:
    """Fit a topic model on the ``text`` of all rows. Scans the input twice and returns a fixed-size model."""
    idf = _compute_idf(docs)

    def pack_vectors(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "vector": pa.array(
                [
                    row.tobytes()
                    for row in _vectorize_texts(texts, idf).astype(_STORAGE_DTYPE)
                ],
                pa.binary(),
            )
        }

    def key_by_language_with_count(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray]:
        vectors = _unpack_vectors(batch)
        return to_numpy(batch["slot"]), np.column_stack([vectors, vectors.any(axis=1)])

    vector = map_texts_to_struct(pack_vectors, "vector binary")["vector"]
    vectors_df = materialize(
        docs.select(_language_bucket(language).alias("slot"), vector.alias("vector"))
    )
    sums = _summed(
        vectors_df, key_by_language_with_count, (_LANGUAGE_BUCKETS, _DIMENSIONS + 1)
    )
    means = (sums[:, :-1] / np.maximum(sums[:, -1:], 1)).astype(np.float32)

    model = _init_centroids(
        TopicModel(idf, means, np.zeros((n_topics, _DIMENSIONS))), vectors_df
    )
    for _ in range(_FIT_ITERATIONS):
        model = replace(
            model,
            centres=_l2_normalize(
                _summed(vectors_df, model.assigned, model.centres.shape)
            ),
        )
    return model


def _language_bucket(language: Column) -> Column:
    return F.pmod(F.xxhash64(language.cast("string")), F.lit(_LANGUAGE_BUCKETS))


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each word bucket. An extra final counter holds the total number of documents."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_WORD_BUCKETS + 1)
        for chunk in iter_text_chunks(batches):
            words = TokenizedTexts(chunk["text"], NON_ALPHANUMERIC, lower=True)
            _, buckets, _ = segment_value_counts(
                words.hashes() % _WORD_BUCKETS, words.counts
            )
            doc_freqs += np.append(
                np.bincount(buckets, minlength=_WORD_BUCKETS), len(chunk)
            )
        yield _entries(doc_freqs)

    doc_freqs = _sum_partial_arrays(
        docs.select(F.col("text").cast("string")), count_doc_freqs, _WORD_BUCKETS + 1
    )
    return np.log((doc_freqs[-1] + 2) / (doc_freqs[:-1] + 1))


def _vectorize_texts(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Build unit TF-IDF vectors by feature hashing. Separate hash bits select a word's weight, dimension and sign."""
    words = TokenizedTexts(texts, NON_ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    flat_idx = words.owners() * _DIMENSIONS + (hashes >> 32) % _DIMENSIONS
    weights = np.copysign(idf[hashes % _WORD_BUCKETS], hashes)
    return _l2_normalize(
        np.bincount(flat_idx, weights, len(texts) * _DIMENSIONS).reshape(
            -1, _DIMENSIONS
        )
    )


def _unpack_vectors(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return (
        np.frombuffer(b"".join(batch["vector"].to_pylist()), _STORAGE_DTYPE)
        .reshape(-1, _DIMENSIONS)
        .astype(float)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _init_centroids(model: TopicModel, vectors_df: DataFrame) -> TopicModel:
    """Initialize the centroids by farthest-first traversal of a sample, then run k-means on that sample."""
    sample = (
        vectors_df.orderBy(F.xxhash64("vector", "slot"))
        .limit(_INIT_SAMPLE_ROWS)
        .toArrow()
    )
    points = model.relative(_unpack_vectors(sample), sample["slot"])
    if not len(points := points[points.any(axis=1)]):
        return model
    centroids = points[:1]
    while len(centroids) < len(model.centres):
        centroids = np.vstack(
            [centroids, points[(points @ centroids.T).max(axis=1).argmin()]]
        )
    for _ in range(_INIT_ITERATIONS):
        centroids = _l2_normalize(
            np.eye(len(centroids))[(points @ centroids.T).argmax(axis=1)].T @ points
        )
    return replace(model, centres=centroids)


def _summed(
    vectors_df: DataFrame,
    to_keyed_vectors: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum vectors by key over all rows. ``to_keyed_vectors`` maps each batch to its integer keys and vectors."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for keys, vectors in map(to_keyed_vectors, batches):
            for key in np.unique(keys):
                sums[key] += vectors[keys == key].sum(axis=0)
        yield _entries(sums.ravel())

    return _sum_partial_arrays(vectors_df, sum_partition, shape[0] * shape[1]).reshape(
        shape
    )


def _entries(totals: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"place": np.flatnonzero(totals), "total": totals[totals != 0]}
    )


def _sum_partial_arrays(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    size: int,
) -> np.ndarray:
    """Combine the sparse partial sums of all partitions into one fixed-size array, using a shuffle."""
    totals = (
        df.mapInArrow(aggregate_partition, "place long, total double")
        .groupBy("place")
        .sum("total")
        .toArrow()
    )
    return np.bincount(*map(to_numpy, totals.columns), size)
