"""Emission probabilities for the rare words that a hidden Markov model maps to symbol 0, stored in a DataFrame.

Each state has its own distribution over the words that share that symbol. Each text is joined only with the rows
for its own words, so no task holds the full vocabulary. Input texts have a unique ``row`` id, packed ``symbols``,
and a ``rare`` column with the hash of each rare word, in order.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from colshield.llm.arrays import from_list_array, portions, to_numpy
from colshield.llm.hmm import HiddenMarkovModel
from colshield.sources.storage import materialize, create_small_dataframe

# Pseudo-count that smooths each word's state distribution towards that of all rare words.
_PRIOR_OCCURRENCES = 1.0
_WORD_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class WordEmissions:
    """Unnormalized per-state emission weights: ``masses`` by word ``key``, the unknown-word mass, and their totals."""

    table: DataFrame
    unknown: np.ndarray
    totals: np.ndarray


def fit_word_emissions(
    texts: DataFrame, model: HiddenMarkovModel, n_iterations: int, smoothing: float
) -> WordEmissions:
    """Fit rare-word emissions with ``n_iterations`` of Baum-Welch, keeping the rest of ``model`` fixed."""
    state_cols = [f"state_{state}" for state in range(len(model.initial))]
    uniform = np.ones(len(state_cols))
    word_emissions = WordEmissions(
        create_small_dataframe(
            texts.sparkSession, [], "key long, masses array<double>"
        ),
        uniform,
        uniform,
    )
    for _ in range(n_iterations):
        word_emissions = _estimate_emissions(
            materialize(_expected_counts(texts, model, word_emissions, state_cols)),
            state_cols,
            smoothing,
        )
    return word_emissions


def with_scores(
    texts: DataFrame, model: HiddenMarkovModel, word_emissions: WordEmissions
) -> DataFrame:
    """Replace ``symbols`` and ``rare`` with ``score``, the exact log10 probability of each text."""
    passthrough_schema = texts.drop("symbols", "rare").schema
    unknown = word_emissions.unknown
    totals = word_emissions.totals

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            _, extended_model, symbols, lengths = _extend_model(
                chunk, model, unknown, totals
            )
            scores = pa.array(extended_model.log10_likelihoods(symbols, lengths))
            yield chunk.select(passthrough_schema.names).append_column("score", scores)

    return _with_known_words(texts, word_emissions.table).mapInArrow(
        score_partition,
        StructType([*passthrough_schema, StructField("score", DoubleType())]),
    )


def _with_known_words(texts: DataFrame, emissions_df: DataFrame) -> DataFrame:
    """Add ``known``, the emission table rows that match each text's distinct rare words."""
    matched_df = texts.select(
        "row", F.explode(F.array_distinct("rare")).alias("key")
    ).join(emissions_df, "key")
    known_df = (
        matched_df.repartition("row")
        .groupBy("row")
        .agg(F.collect_list(F.struct("key", "masses")).alias("known"))
    )
    return texts.join(known_df, "row", "left")


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in portions(from_list_array(batch["rare"])[0], _WORD_BATCH_SIZE):
            yield batch[row_slice]


def _extend_model(
    chunk: pa.RecordBatch,
    model: HiddenMarkovModel,
    unknown: np.ndarray,
    totals: np.ndarray,
) -> tuple[np.ndarray, HiddenMarkovModel, np.ndarray, np.ndarray]:
    """Extend the model with one symbol per distinct rare word in the chunk.

    Returns the word keys, the extended model, and the re-encoded symbols and lengths of the texts.
    """
    keys, key_indices = np.unique(
        from_list_array(chunk["rare"])[1], return_inverse=True
    )
    known_keys, known_masses = chunk["known"].flatten().flatten()
    masses = np.tile(unknown, (len(keys), 1))
    masses[np.searchsorted(keys, to_numpy(known_keys))] = from_list_array(known_masses)[
        1
    ].reshape(-1, len(unknown))
    base_symbols, lengths = model.unpacked(chunk["symbols"].to_pylist())
    symbols = base_symbols.astype(np.int64)
    symbols[base_symbols == 0] = len(model.emissions) + key_indices
    emissions = np.vstack([model.emissions, model.emissions[0] * masses / totals])
    return keys, replace(model, emissions=emissions), symbols, lengths


def _expected_counts(
    texts: DataFrame,
    model: HiddenMarkovModel,
    word_emissions: WordEmissions,
    state_cols: list[str],
) -> DataFrame:
    """E-step: compute the expected number of times each state emits each rare word."""
    unknown = word_emissions.unknown
    totals = word_emissions.totals

    def count_emissions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            keys, extended_model, symbols, lengths = _extend_model(
                chunk, model, unknown, totals
            )
            emission_counts = extended_model.expected_counts(symbols, lengths)[
                len(model.emissions) : len(extended_model.emissions)
            ]
            yield pa.record_batch([keys, *emission_counts.T], ["key", *state_cols])

    schema = ", ".join(["key long", *[f"{state} double" for state in state_cols]])
    partial_counts_df = _with_known_words(
        texts.select("row", "symbols", "rare"), word_emissions.table
    ).mapInArrow(count_emissions, schema)
    return partial_counts_df.groupBy("key").agg(
        *[F.sum(state).alias(state) for state in state_cols]
    )


def _estimate_emissions(
    counts_df: DataFrame, state_cols: list[str], smoothing: float
) -> WordEmissions:
    """M-step: distribute each word's smoothed count across the states."""
    state_prior = (
        _sum_columns(counts_df, [F.col(state) for state in state_cols])
        + _PRIOR_OCCURRENCES
    )
    state_prior /= state_prior.sum()
    word_count = sum(F.col(state) for state in state_cols)
    masses = [
        (word_count + smoothing)
        * (F.col(state) + _PRIOR_OCCURRENCES * prior)
        / (word_count + _PRIOR_OCCURRENCES)
        for state, prior in zip(state_cols, state_prior.tolist(), strict=True)
    ]
    emissions_df = counts_df.select("key", F.array(*masses).alias("masses"))
    unknown = smoothing * state_prior
    return WordEmissions(
        emissions_df, unknown, unknown + _sum_columns(counts_df, masses)
    )


def _sum_columns(df: DataFrame, columns: list[Column]) -> np.ndarray:
    return np.array(
        df.agg(*[F.coalesce(F.sum(column), F.lit(0.0)) for column in columns]).first()
    )
