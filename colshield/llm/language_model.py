"""Score texts with a hidden Markov language model trained on the corpus itself.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end-of-text token. Each of the
most frequent tokens has its own symbol. All other tokens share one symbol, whose probability is split among them
according to their exact counts, which stay in a DataFrame. This bounds the size of the model sent to each task while
still giving every word in the corpus its own probability. Optional extra passes learn a separate split per state.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.llm.arrays import HashIndex, lengths_to_offsets, to_list_array, to_numpy
from colshield.llm.corpus import collect_most_frequent
from colshield.llm.hmm import HiddenMarkovModel, symbol_dtype
from colshield.llm.word_emissions import fit_word_emissions, with_scores
from colshield.llm.words import TokenizedTexts, iter_text_chunks
from colshield.sources.storage import materialize

_END_MARK = 0
_COUNTS_AT_ONCE = 1 << 20
_ENCODED = "doc_id long, held_out boolean, n_tokens long, symbols binary, frequent_score double, rare array<long>"


@dataclass(frozen=True)
class Vocabulary:
    """The frequent tokens (symbols 1 and up) and each symbol's smoothed count. Symbol 0 covers all other tokens."""

    frequent: HashIndex
    masses: np.ndarray
    train_tokens: int


def score_with_language_model(
    docs: DataFrame,
    held_out: Column,
    n_states: int = 8,
    passes: int = 5,
    n_symbols: int = 32_768,
    smoothing: float = 0.1,
    seed: int = 0,
    word_passes: int = 0,
) -> DataFrame:
    """Run ``passes`` Baum-Welch iterations on the rows where ``held_out`` is not true, then score every row.

    Returns one row per row of ``docs`` with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under a unigram model with additive ``smoothing``),
    ``score`` (log10 probability under the hidden Markov model) and its ``perplexity``. Both models cover the known
    tokens plus one unknown token. Training and scoring treat each text as a single sequence, regardless of length.
    Words are identified by 64-bit hashes. ``n_symbols`` sets the size of the model held by every task, at 8 bytes per
    symbol and state; if it exceeds the vocabulary size, every word has its own emission probabilities. For larger
    vocabularies, ``word_passes`` extra passes learn the remaining words' emissions in a table joined to the texts.

    A null or empty text contains only the end-of-text token. Ids may be null or duplicated, and duplicate rows are
    counted separately. With no training rows, every token is unknown and has probability 1. Other columns are
    ignored, and an empty input produces an empty result.
    """
    if n_symbols < 1 or word_passes < 0:
        raise ValueError(
            "n_symbols must be positive, and word_passes must not be negative"
        )
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("text").cast("string"),
    )
    counts = materialize(_count_tokens(rows.filter(~F.col("held_out"))))
    vocabulary = _build_vocabulary(counts, n_symbols, smoothing)
    # Materialize the row ids before using them so that a task retry cannot change them.
    encoded = materialize(
        _encode_texts(rows, vocabulary).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    unigram = vocabulary.masses / vocabulary.masses.sum()
    model = HiddenMarkovModel.random(unigram, n_states, seed)
    for _ in range(passes):
        expected_counts = _compute_expected_counts(
            encoded.filter(~F.col("held_out")), model
        )
        model = HiddenMarkovModel.from_counts(expected_counts, unigram)
    rare_scores = materialize(_score_rare_tokens(encoded, counts, smoothing))
    if not word_passes:
        return _scored(encoded, rare_scores, vocabulary, model)
    word_emissions = fit_word_emissions(
        encoded.filter(~F.col("held_out")), model, word_passes, smoothing
    )
    return _build_report(
        with_scores(encoded, model, word_emissions).join(rare_scores, "row", "left"),
        vocabulary,
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes and the token count of each text, including the end-of-text token."""
    words = TokenizedTexts(texts, lower=True)
    return np.insert(words.hashes(), words.offsets[1:], _END_MARK), words.counts + 1


def _count_tokens(train_df: DataFrame) -> DataFrame:
    def merge_counts(buffered_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = (
            pa.Table.from_batches(buffered_counts)
            .group_by("key", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            sums.select(["key", "count_sum"])
            .rename_columns(["key", "count"])
            .to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_counts = []
        for chunk in iter_text_chunks(batches):
            tokens, counts = np.unique(_tokens(chunk["text"])[0], return_counts=True)
            buffered_counts.append(pa.record_batch({"key": tokens, "count": counts}))
            if sum(map(len, buffered_counts)) > _COUNTS_AT_ONCE:
                yield from merge_counts(buffered_counts)
                buffered_counts = []
        if buffered_counts:
            yield from merge_counts(buffered_counts)

    partial_counts = train_df.select("text").mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _build_vocabulary(
    counts: DataFrame, n_symbols: int, smoothing: float
) -> Vocabulary:
    n_distinct, n_tokens = counts.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    frequent = collect_most_frequent(counts, n_symbols - 1)
    frequent_counts = to_numpy(frequent["count"])
    rare_mass = (
        n_tokens
        - frequent_counts.sum()
        + smoothing * (n_distinct - len(frequent_counts) + 1)
    )
    return Vocabulary(
        HashIndex(to_numpy(frequent["key"])),
        np.append(rare_mass, frequent_counts + smoothing),
        n_tokens,
    )


def _encode_texts(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text as packed symbols, rare-token hashes and the summed log10 masses of its frequent tokens."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_masses = np.append(0, np.log10(vocabulary.masses[1:]))
        for chunk in iter_text_chunks(batches):
            tokens, lengths = _tokens(chunk["text"])
            symbols = (vocabulary.frequent.find(tokens) + 1).astype(
                symbol_dtype(len(log_masses))
            )
            is_rare, offsets = symbols == 0, lengths_to_offsets(lengths)
            columns = {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_tokens": lengths,
                "symbols": [
                    sequence.tobytes() for sequence in np.split(symbols, offsets[1:-1])
                ],
                "frequent_score": np.add.reduceat(log_masses[symbols], offsets[:-1]),
                "rare": to_list_array(
                    np.add.reduceat(is_rare, offsets[:-1]), tokens[is_rare]
                ),
            }
            yield pa.record_batch(columns)

    return rows.mapInArrow(encode, _ENCODED)


def _compute_expected_counts(
    train_df: DataFrame, model: HiddenMarkovModel
) -> np.ndarray:
    """Run one E-step over the corpus. Counts are pre-aggregated per partition, then summed by matrix row."""
    n_states = len(model.initial)
    shape = (len(model.emissions) + n_states + 1, n_states)
    state_cols = [f"state_{state}" for state in range(n_states)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros(shape)
        for batch in batches:
            expected_counts += model.expected_counts(
                *model.unpacked(batch["symbols"].to_pylist())
            )
        nonzero_rows = np.flatnonzero(expected_counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *expected_counts[nonzero_rows].T], ["line", *state_cols]
        )

    schema = ", ".join(["line long", *[f"{state} double" for state in state_cols]])
    totals = (
        train_df.select("symbols")
        .mapInArrow(count_partition, schema)
        .groupBy("line")
        .sum(*state_cols)
        .toArrow()
    )
    expected_counts = np.zeros(shape)
    expected_counts[to_numpy(totals["line"])] = np.column_stack(
        [to_numpy(column) for column in totals.columns[1:]]
    )
    return expected_counts


def _score_rare_tokens(
    encoded: DataFrame, counts: DataFrame, smoothing: float
) -> DataFrame:
    """For each row with rare tokens, sum their log10 masses and count those not seen in training."""
    rare_tokens = encoded.select("row", F.explode("rare").alias("key")).join(
        counts, "key", "left"
    )
    by_row = rare_tokens.select("row", "count").repartition("row").groupBy("row")
    mass = F.coalesce("count", F.lit(0)) + smoothing
    return by_row.agg(
        F.sum(F.log10(mass)).alias("rare_score"),
        F.count_if(F.col("count").isNull()).alias("n_unknown"),
    )


def _scored(
    encoded: DataFrame,
    rare_scores: DataFrame,
    vocabulary: Vocabulary,
    model: HiddenMarkovModel,
) -> DataFrame:
    def score_sequences(packed: pa.Array) -> pa.Array:
        return pa.array(model.log10_likelihoods(*model.unpacked(packed.to_pylist())))

    score_cols = {
        "chain_score": F.arrow_udf(score_sequences, "double")("symbols"),
        "n_rare": F.size("rare"),
    }
    rows = encoded.withColumns(score_cols).join(rare_scores, "row", "left")
    rare_log_prob = F.coalesce("rare_score", F.lit(0.0)) - F.col("n_rare") * math.log10(
        vocabulary.masses[0]
    )
    return _build_report(
        rows.withColumn("score", F.col("chain_score") + rare_log_prob), vocabulary
    )


def _build_report(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    n_tokens = F.col("n_tokens")
    score = F.col("score")
    rare_score = F.coalesce("rare_score", F.lit(0.0))
    return rows.select(
        "doc_id",
        "held_out",
        n_tokens,
        (n_tokens - F.coalesce("n_unknown", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("frequent_score")
            + rare_score
            - n_tokens * math.log10(vocabulary.masses.sum())
        ).alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / n_tokens).alias("perplexity"),
    )
