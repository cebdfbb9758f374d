"""Models for estimating step cost, classifying sensitive columns and detecting ciphertext.

The classifiers are cross-fitted: rows are assigned to folds by a hash of their group key, and each
fold is scored by a logistic regression trained on the remaining folds.
"""

import json
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import combinations_with_replacement
from math import sqrt
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.functions.cells import BASE64_ALPHABET, MIN_CIPHERTEXT_LENGTH
from colshield.functions.ciphers import AesEcb
from colshield.session import run_in_parallel
from colshield.sources.storage import materialize

NUM_FOLDS = 3
NEUTRAL_SCORE = 0.5
_NUM_NAME_FEATURES = 2**12


class LinearFit(NamedTuple):
    """A least-squares fit. ``coefficients`` starts with the intercept, or is None if there is no unique solution."""

    row_count: int
    coefficients: list[float] | None
    rmse: float | None


def fit_least_squares(
    rows: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearFit:
    """Fit a linear regression with an intercept on integer columns, ignoring rows with nulls.

    One aggregation computes exact sums of products, and the normal equations are solved with rational
    arithmetic. Nearly collinear features therefore lose no precision, and exact collinearity is detected.
    """
    terms = [
        F.lit(1),
        *[F.col(name).cast("decimal(19,0)") for name in (*feature_cols, label_col)],
    ]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = (
        rows.dropna(subset=[*feature_cols, label_col])
        .agg(*[F.sum(terms[i] * terms[j]) for i, j in pairs])
        .first()
    )
    if sums[0] is None:
        return LinearFit(0, None, None)

    moments = dict(zip(pairs, map(Fraction, sums), strict=True))
    matrix = [
        [moments[min(i, j), max(i, j)] for j in range(len(terms))]
        for i in range(len(terms))
    ]
    # After Gauss-Jordan elimination, the last column holds the coefficients followed by the sum of squared errors.
    for pivot in range(len(terms) - 1):
        if not matrix[pivot][pivot]:
            return LinearFit(sums[0], None, None)
        pivot_row = [value / matrix[pivot][pivot] for value in matrix[pivot]]
        matrix = [
            [value - row[pivot] * p for value, p in zip(row, pivot_row, strict=True)]
            for row in matrix
        ]
        matrix[pivot] = pivot_row
    *coefficients, squared_error = (float(row[-1]) for row in matrix)
    return LinearFit(sums[0], coefficients, sqrt(squared_error / sums[0]))


def score_columns(catalog_df: DataFrame) -> DataFrame:
    """Add a ``score`` from 0 to 1 to column catalog rows, training on the rows that have a ``label``.

    The features are the column's name tokens, data type and width. To avoid leakage, a column is never
    scored by a model trained on labels from its own table.
    """
    name_tokens = F.split("column_name", "_")
    last_token = F.substring_index("column_name", "_", -1)
    tokens = F.concat(
        name_tokens,
        F.array(
            F.concat(F.lit("ends:"), last_token),
            F.concat(F.lit("ends:"), F.substring_index("column_name", "_", -2)),
            F.concat(F.lit("type:"), "data_type"),
            F.concat_ws(":", F.lit("width"), "character_maximum_length"),
        ),
    )
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_NUM_NAME_FEATURES,
        binary=True,
    )
    features_df = materialize(
        hashing_tf.transform(
            catalog_df.withColumns(
                {"tokens": tokens, "fold": _assign_fold("table_name")}
            )
        )
    )
    examples_df = features_df.filter(F.col("label").isNotNull()).withColumn(
        "count", F.lit(1)
    )

    def compute_margin(weights: list[float]) -> Column:
        weight_array = F.from_json(F.lit(json.dumps(weights)), "array<double>")
        return F.aggregate(
            F.unwrap_udt("features")["indices"],
            F.lit(0.0),
            lambda acc, i: acc + weight_array[i],
        )

    return features_df.select(
        *catalog_df.columns,
        _out_of_fold_score(examples_df, compute_margin, penalty=0.01).alias("score"),
    )


def score_cells(cells_df: DataFrame, group: str) -> DataFrame:
    """Replace ``cell`` with a ``score`` from 0 to 1, training only on ``label`` and the cell's text.

    There are only a few binary features, so any number of cells aggregates to a small weighted training
    set, and scoring is a sum of coefficients in generated code. The labelled features are materialized
    once, which avoids a second pass with the encryption key and does not persist any cell values.
    """
    features = {
        f"trait_{i}": feature.cast("double")
        for i, feature in enumerate(_text_features(F.col("cell")))
    }
    features_df = materialize(
        cells_df.withColumns({**features, "fold": _assign_fold(group)}).drop("cell")
    )
    pattern_counts = features_df.groupBy("fold", "label", *features).count()
    examples_df = materialize(
        pattern_counts.withColumn("features", array_to_vector(F.array(*features)))
    )

    def compute_margin(weights: list[float]) -> Column:
        return sum(
            F.col(feature) * weight
            for feature, weight in zip(features, weights, strict=True)
        )

    return features_df.withColumn(
        "score", _out_of_fold_score(examples_df, compute_margin, penalty=0.0001)
    ).drop("fold", *features)


def _text_features(cell: Column) -> list[Column]:
    """Return binary features of the text's character set and length. None requires a key or decryption."""
    byte_length = F.octet_length(cell)
    is_long = byte_length >= MIN_CIPHERTEXT_LENGTH
    patterns = (
        f"[{ascii_uppercase}]",
        f"[{ascii_lowercase}]",
        f"[{digits}]",
        f"[^{BASE64_ALPHABET}=]",
    )
    return [
        is_long,
        byte_length % 4 == 0,
        cell.endswith("="),
        cell.contains("+") | cell.contains("/"),
        AesEcb.resembles(cell),
        *[is_long & cell.rlike(pattern) for pattern in patterns],
    ]


def _assign_fold(group: str) -> Column:
    return F.pmod(F.xxhash64(group), F.lit(NUM_FOLDS))


def _out_of_fold_score(
    examples_df: DataFrame,
    compute_margin: Callable[[list[float]], Column],
    penalty: float,
) -> Column:
    """Score each ``fold`` with a model trained on the other folds, using balanced class weights.

    Each example represents ``count`` rows. ``compute_margin`` returns the dot product of a row's features and
    the model weights. If the training folds are missing a class, no model is fit and the score is ``NEUTRAL_SCORE``.
    """
    class_counts = examples_df.groupBy("fold", "label").agg(F.sum("count")).collect()

    def fit_fold(held_out: int) -> LogisticRegressionModel | None:
        num_neg, num_pos = (
            sum(
                n
                for fold, label, n in class_counts
                if fold != held_out and label == cls
            )
            for cls in (0, 1)
        )
        if not num_neg or not num_pos:
            return None
        weight = F.col("count") / F.when(F.col("label") == 1, num_pos).otherwise(
            num_neg
        )
        train_df = examples_df.filter(F.col("fold") != held_out).withColumn(
            "weight", weight
        )
        return LogisticRegression(
            weightCol="weight", regParam=penalty, maxIter=25, tol=1e-4
        ).fit(train_df)

    score = F.lit(NEUTRAL_SCORE)
    for fold, model in enumerate(
        run_in_parallel(examples_df.sparkSession, fit_fold, range(NUM_FOLDS))
    ):
        if model is not None:
            log_odds = (
                compute_margin(model.coefficients.toArray().tolist()) + model.intercept
            )
            score = F.when(F.col("fold") == fold, 1 / (1 + F.exp(-log_odds))).otherwise(
                score
            )
    return score
