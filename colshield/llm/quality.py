"""Rank documents by quality with a Bradley-Terry model.

Each document has a strength that is linear in its features. The probability that one document is preferred to
another is the logistic function of their strength difference, so the weights are fitted with logistic loss on
feature differences. Strengths have no natural zero, so the quality threshold is set as a quantile of the corpus.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    ranges,
    segment_value_counts,
    to_list_array,
    to_numpy,
)
from colshield.llm.labelled import fit_logistic, sample_labels, join_texts
from colshield.llm.words import TokenizedTexts, map_texts_to_struct, ngram_hashes
from colshield.sources.storage import materialize

# Byte classes: lowercase (including all non-ASCII), uppercase, digits, prose punctuation, spaces, line breaks.
# Any other byte is classed as a symbol.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:!?'\"",
    b" \t",
    b"\r\n",
)
_SYMBOL_CLASS = len(_BYTE_CLASSES)
_BYTE_CLASS_TABLE = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        _SYMBOL_CLASS,
    )
    for byte in range(256)
)

_N_FEATURES = 17
_KNOT_QUANTILES = (0, 0.02, 0.1, 0.5, 0.9, 0.98, 1)
_BUCKETS_PER_UNIT = 64


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of language-agnostic features per text: length, byte class shares, word shapes and repetition."""
    words, n_texts = TokenizedTexts(texts), len(texts)
    text_ids = words.owners()
    hashes = words.hashes()
    lengths = words.lengths()
    byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASS_TABLE), np.uint8)
    bounds = zip(words.text_starts, words.text_starts[1:] - 1)
    class_counts = np.array(
        [
            np.bincount(byte_classes[start:end], minlength=_SYMBOL_CLASS + 1)
            for start, end in bounds
        ]
    )

    def mean_per_word(segment_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(segment_ids, values, n_texts) / np.maximum(words.counts, 1)

    word_text_ids, _, word_counts = segment_value_counts(hashes, words.counts)
    n_trigrams = np.maximum(words.counts - 2, 0)
    trigrams = ngram_hashes(hashes, 3)[ranges(words.offsets[:-1], n_trigrams)]
    trigram_text_ids, _, trigram_counts = segment_value_counts(trigrams, n_trigrams)
    return np.column_stack(
        [
            np.log1p(words.counts),
            class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1),
            mean_per_word(text_ids, lengths),
            mean_per_word(text_ids, lengths <= 3),
            mean_per_word(text_ids, lengths >= 15),
            mean_per_word(text_ids, byte_classes[words.starts] == _SYMBOL_CLASS),
            mean_per_word(text_ids, byte_classes[words.ends - 1] == _SYMBOL_CLASS),
            mean_per_word(
                text_ids[1:],
                (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1]),
            ),
            mean_per_word(word_text_ids, word_counts - 1),
            mean_per_word(word_text_ids, word_counts * (word_counts - 1))
            / np.maximum(words.counts, 1),
            mean_per_word(trigram_text_ids, trigram_counts - 1),
        ]
    )


@dataclass(frozen=True)
class Ranker:
    """A strength model that is piecewise linear in each feature and constant outside the training range."""

    knots: np.ndarray
    weights: np.ndarray

    def strength(self) -> Column:
        """Return an expression that computes the strength of the ``text`` column."""

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            return {
                "strength": (
                    _piecewise_linear_basis(extract_text_features(texts), self.knots)
                    * self.weights
                ).sum(axis=1)
            }

        return map_texts_to_struct(score_batch, "strength double")["strength"]


def build_preference_pairs(
    labels: DataFrame, max_examples: int = 20_000, max_pairs: int = 30_000
) -> DataFrame:
    """Pair documents labelled 1 with documents labelled 0, returning up to ``max_pairs`` ``(winner_id, loser_id)`` rows.

    At most ``max_examples`` labelled rows are used, cycling through each class, so the number of pairs does not grow
    quadratically with the labels. Returns no pairs unless both classes are present.
    """
    sample = sample_labels(labels, max_examples).toArrow().sort_by("doc_id")
    ids = to_numpy(sample["doc_id"])
    is_positive = to_numpy(sample["label"]) == 1
    n_pairs = min(max_pairs, 4 * len(ids), is_positive.sum() * (~is_positive).sum())
    rng = np.random.default_rng(0)
    cycled_ids = (
        np.resize(rng.permutation(ids[mask]), n_pairs)
        for mask in (is_positive, ~is_positive)
    )
    winners, losers = map(rng.permutation, cycled_ids)
    return labels.sparkSession.createDataFrame(
        pa.table({"winner_id": winners, "loser_id": losers})
    )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 30_000,
    penalty: float = 1.0,
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` ``(winner_id, loser_id)`` rows, sampled deterministically by hash.

    Duplicate pairs count once per occurrence. Pairs that reference a null or unknown document are ignored. If there
    are no pairs, all strengths are 0.
    """
    pairs = preferences.select(
        F.col("winner_id").cast("long"), F.col("loser_id").cast("long")
    ).dropna()
    pairs = materialize(
        pairs.orderBy(F.xxhash64(*pairs.columns), *pairs.columns).limit(max_pairs)
    )
    paired_docs = join_texts(
        pairs.select(F.explode(F.array(*pairs.columns)).alias("doc_id")).distinct(),
        docs,
    )

    def featurize_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "features": to_list_array(
                np.full(len(texts), _N_FEATURES), extract_text_features(texts).ravel()
            )
        }

    features_col = map_texts_to_struct(featurize_batch, "features array<double>")[
        "features"
    ].alias("features")
    collected = paired_docs.select("doc_id", features_col).toArrow().sort_by("doc_id")
    ids = to_numpy(collected["doc_id"])
    features = from_list_array(collected["features"])[1].reshape(-1, _N_FEATURES)
    knots = np.quantile(
        features if len(ids) else np.zeros((1, _N_FEATURES)), _KNOT_QUANTILES, axis=0
    )

    pair_ids = np.stack([to_numpy(column) for column in pairs.toArrow().columns])
    winners, losers = ids.searchsorted(pair_ids[:, np.isin(pair_ids, ids).all(axis=0)])
    basis = _piecewise_linear_basis(features, knots)
    return Ranker(
        knots,
        fit_logistic(basis[winners] - basis[losers], np.ones(len(winners)), penalty),
    )


def rank_documents(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Return ``doc_id``, ``strength`` and ``quantile`` (the fraction of rows with lower strength) for each input row.

    The quantile is computed exactly over all rows from strengths floored to multiples of 1/64, so ties share a quantile
    and no global sort is needed. Strength depends only on the full text: null text is treated as empty, ids may be null
    or duplicated, and other columns are ignored. Empty input returns no rows.
    """
    scored = materialize(
        docs.select("doc_id", ranker.strength().alias("strength"))
    ).withColumn("step", _strength_bucket())
    # Strength is bounded by the L1 norm of the weights, which limits the number of buckets collected.
    histogram = scored.groupBy("step").count().toArrow().sort_by("step")
    n_below = lengths_to_offsets(to_numpy(histogram["count"]))
    quantiles = pa.table(
        {
            "step": to_numpy(histogram["step"]),
            "quantile": n_below[:-1] / max(n_below[-1], 1),
        }
    )
    return scored.join(
        F.broadcast(docs.sparkSession.createDataFrame(quantiles)), "step"
    ).drop("step")


def find_best_threshold_quantile(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the corpus quantile at which a threshold misclassifies the fewest ``(doc_id, label)`` rows.

    Ties are broken by the widest strength gap below the threshold. Returns 0 if there are no negative labels, and 1
    (which no row reaches) if all labels are negative.
    """
    labelled = ranked.join(
        labels.select("doc_id", F.col("label").cast("int")), "doc_id", "left"
    )
    label_counts = [
        F.count_if(F.col("label") == label).alias(name)
        for label, name in enumerate(("bad", "good"))
    ]
    histogram = (
        labelled.groupBy(_strength_bucket().alias("step"), "quantile")
        .agg(*label_counts)
        .toArrow()
        .sort_by("step")
    )
    buckets, quantiles, n_negative, n_positive = (
        to_numpy(column) for column in histogram.columns
    )
    if not n_negative.any():
        return 0.0
    if not n_positive.any():
        return 1.0
    errors = lengths_to_offsets(n_positive - n_negative)
    gaps = np.diff(buckets, prepend=buckets[0], append=buckets[-1])
    return float(np.append(quantiles, 1)[np.lexsort((-gaps, errors))[0]])


def threshold_by_quantile(
    ranked: DataFrame, quantile: float, score_at_threshold: float = 0.5
) -> DataFrame:
    """Add ``kept`` (true at or above ``quantile``) and a ``score`` in [0, 1] to the output of :func:`rank_documents`.

    The score is the probability of being preferred to a fixed baseline, calibrated so that a row scores at least
    ``score_at_threshold`` if and only if it is kept. Tied rows are kept or dropped together.
    """
    is_kept = F.col("quantile") >= quantile
    min_kept_bucket, max_bucket = ranked.agg(
        F.min(F.when(is_kept, _strength_bucket())), F.max(_strength_bucket())
    ).first()
    threshold = (
        (max_bucket or 0) + 1 if min_kept_bucket is None else min_kept_bucket
    ) / _BUCKETS_PER_UNIT
    baseline = threshold - math.log(score_at_threshold / (1 - score_at_threshold))
    win_prob = 1 / (1 + F.exp(baseline - F.col("strength")))
    max_dropped_score = F.lit(math.nextafter(score_at_threshold, 0))
    score = F.when(is_kept, F.greatest(win_prob, F.lit(score_at_threshold))).otherwise(
        F.least(win_prob, max_dropped_score)
    )
    return ranked.withColumns({"score": score, "kept": is_kept})


def _strength_bucket() -> Column:
    return F.floor(F.col("strength") * _BUCKETS_PER_UNIT)


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each feature as its relative position between each pair of consecutive knots, clipped to [0, 1]."""
    widths = np.diff(knots, axis=0)
    scaled = (features[:, None, :] - knots[:-1]) / np.where(widths > 0, widths, np.inf)
    return scaled.clip(0, 1).reshape(len(features), widths.size)
