"""Sample a corpus to target token shares using iterative proportional fitting (Deming and Stephan, 1940).

Targets are specified per dimension, such as source, language and topic, but the dimensions are correlated:
downsampling a source also shifts the language distribution. Each value of each dimension therefore gets a factor, a
document's sampling probability is the product of its factors, and the factors are raked until all margins match.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.llm.arrays import to_numpy
from colshield.llm.topics import fit_topics
from colshield.llm.words import TokenizedTexts, map_texts_to_struct
from colshield.sources.storage import materialize

log = logging.getLogger(__name__)

CONVERGED = "converged"
INFEASIBLE = "infeasible"
UNFINISHED = "unfinished"

_SWEEPS_PER_EXTRAPOLATION = 8
# Maximum change to a log factor in a single extrapolation step.
_MAX_EXTRAPOLATION_FACTOR = 16
_EPSILON = 1e-12

# One array per target column, with one element per distinct value.
MarginArrays = Sequence[np.ndarray]


@dataclass(frozen=True)
class MarginTarget:
    """Target token shares for the values of one column. Values are compared as strings, and null counts as a value.

    If ``weights`` is set, shares are proportional to it and unlisted values get 0. Otherwise they are proportional
    to the corpus shares raised to ``exponent``: 1 preserves the distribution and 0 makes it uniform. Values with no
    tokens are ignored.
    """

    column: str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def shares(self, values: pa.Array, tokens: np.ndarray) -> np.ndarray:
        if self.weights is None:
            raw_shares = tokens.astype(float) ** self.exponent
        else:
            raw_shares = np.array(
                [self.weights.get(value, 0.0) for value in values.to_pylist()], float
            )
        raw_shares = np.where(tokens > 0, raw_shares, 0.0)
        return raw_shares / (raw_shares.sum() or 1)


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture. ``outcome`` is ``CONVERGED``, ``INFEASIBLE`` (provably unreachable targets) or ``UNFINISHED``.

    ``margins`` maps each column to a table with each ``value``'s ``tokens``, ``wanted_tokens``, ``expected_tokens``,
    ``miss`` (the relative error of expected against wanted tokens) and ``log_factor``.
    """

    margins: Mapping[str, pa.Table]
    outcome: str

    @property
    def converged(self) -> bool:
        return self.outcome == CONVERGED

    @property
    def worst_miss(self) -> float:
        return max(
            to_numpy(margin["miss"]).max(initial=0) for margin in self.margins.values()
        )


def with_tokens_and_topic(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add or replace ``n_tokens``, the full text's word count. If ``topic`` is missing, fit topics and add it."""
    n_tokens = map_texts_to_struct(
        lambda texts: {"n_tokens": TokenizedTexts(texts).counts}, "n_tokens long"
    )["n_tokens"]
    if "topic" in docs.columns:
        return docs.withColumn("n_tokens", n_tokens)
    language = F.col("lang") if "lang" in docs.columns else F.lit("")
    return docs.withColumns(
        {
            "n_tokens": n_tokens,
            "topic": fit_topics(docs, n_topics, language).topic(language),
        }
    )


def fit_mixture(
    docs: DataFrame,
    targets: Sequence[MarginTarget],
    token_share: float,
    tolerance: float = 1e-6,
    max_sweeps: int | None = None,
    max_values: int = 1_000_000,
    fetched_cells: int = 1_000_000,
) -> Mixture:
    """Fit factors so that a sample of ``token_share`` of the total ``n_tokens`` meets every target in expectation.

    Sampling is without replacement, so probabilities are capped at 1 and other documents cover the shortfall. Raking
    continues until all margins match, or until they stabilize and the targets are proven infeasible. The first target
    is raked last, so it is matched most closely in that case. Null and negative token counts are treated as 0.

    Documents are aggregated once into cells, one per combination of values. Up to ``fetched_cells`` cells are
    collected to the driver; above that, margins are aggregated on the cluster with the same result. The factors are
    broadcast, so a column with more than ``max_values`` distinct values is rejected.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError("mixing needs a target, and a token_share in (0, 1]")
    names = [f"value_{dim}" for dim in range(len(targets))]
    by_cell = docs.groupBy(
        *[_as_string(target.column).alias(name) for target, name in zip(targets, names)]
    )
    cells = materialize(
        by_cell.agg(
            F.sum(F.greatest(F.col("n_tokens").cast("long"), F.lit(0))).alias("tokens")
        )
    )
    totals = [_collect_margin_totals(cells, name, max_values) for name in names]
    values = [total["value"].combine_chunks() for total in totals]
    tokens = [to_numpy(total["tokens"]) for total in totals]
    budget = token_share * tokens[0].sum()
    target_tokens = [
        budget * target.shares(keys, counts)
        for target, keys, counts in zip(targets, values, tokens)
    ]

    aggregator = (_LocalCells if cells.count() <= fetched_cells else _DistributedCells)(
        cells, dict(zip(names, values))
    )
    log_factors, outcome = _rake(aggregator, target_tokens, tolerance, max_sweeps)

    def build_margin_table(dim: int) -> pa.Table:
        margin = target_tokens[dim]
        expected = aggregator.expected(log_factors, dim)
        fitted = {
            "wanted_tokens": margin,
            "expected_tokens": expected,
            "log_factor": log_factors[dim],
        }
        relative_error = np.abs(expected - margin) / np.where(margin > 0, margin, 1)
        return pa.table(
            {
                "value": values[dim],
                "tokens": tokens[dim],
                **fitted,
                "miss": relative_error,
            }
        )

    mixture = Mixture(
        {target.column: build_margin_table(dim) for dim, target in enumerate(targets)},
        outcome,
    )
    if not mixture.converged:
        reason = (
            "the corpus cannot meet all mixing targets"
            if outcome == INFEASIBLE
            else "the raking was stopped"
        )
        log.warning("%s; a margin is off by %.2g%%", reason, 100 * mixture.worst_miss)
    return mixture


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add or replace ``probability``, ``sampled`` and ``margin_miss`` on every row of ``docs``, without a shuffle.

    ``margin_miss`` is the largest ``miss`` among the row's values, and is near 0 if the targets were met. Sampling
    hashes ``doc_id`` and ``seed``, so it is deterministic across reruns and task retries, and rows with the same id
    (including null) get the same random draw. Values not seen during fitting have probability 0. A document with no
    tokens is sampled like any other in its cell. Empty input returns no rows.
    """
    return _with_probability(docs, mixture).withColumn("sampled", _is_sampled(seed))


def draw_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return the rows selected by :func:`sample_mixture`, adding only ``probability`` and ``margin_miss``."""
    return _with_probability(docs, mixture).filter(_is_sampled(seed))


def _is_sampled(seed: int) -> Column:
    draw = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit("mixture"), F.lit(seed), F.col("doc_id").cast("long")), 11
        )
        / 2.0**53
    )
    return draw < F.col("probability")


def _as_string(column: str) -> Column:
    return F.col(column).cast("string")


def _collect_margin_totals(cells: DataFrame, column: str, max_values: int) -> pa.Table:
    by_value = cells.groupBy(F.col(column).alias("value"))
    totals = (
        by_value.agg(F.sum("tokens").alias("tokens")).limit(max_values + 1).toArrow()
    )
    if len(totals) > max_values:
        raise ValueError(
            f"a mixing column has more than {max_values} values; group them or raise max_values"
        )
    return totals.sort_by("value")


class _LocalCells:
    """Aggregations over a cell table small enough to collect to the driver."""

    def __init__(self, cells: DataFrame, values: Mapping[str, pa.Array]):
        table = cells.toArrow().sort_by([(name, "ascending") for name in values])
        self._codes = [
            to_numpy(pc.index_in(table[name], keys)) for name, keys in values.items()
        ]
        self._tokens = to_numpy(table["tokens"])

    def expected(self, log_factors: MarginArrays, dim: int) -> np.ndarray:
        """Return the expected token count for each value of dimension ``dim``, given all log factors."""
        probability = np.exp(np.minimum(self._summed(log_factors), 0))
        return np.bincount(
            self._codes[dim], probability * self._tokens, len(log_factors[dim])
        )

    def best_worth(self, duals: MarginArrays) -> float:
        """Return the maximum objective of any sample, weighting each token by the sum of its cell's dual variables."""
        return np.maximum(self._summed(duals), 0) @ self._tokens

    def _summed(self, terms: MarginArrays) -> np.ndarray:
        return sum(dim_terms[codes] for dim_terms, codes in zip(terms, self._codes))


class _DistributedCells:
    """The same aggregations as :class:`_LocalCells`, computed on the cluster."""

    def __init__(self, cells: DataFrame, values: Mapping[str, pa.Array]):
        self._cells, self._values = cells, values

    def expected(self, log_factors: MarginArrays, dim: int) -> np.ndarray:
        by_value = self._summed(log_factors).groupBy(
            F.col(list(self._values)[dim]).alias("value")
        )
        expected = by_value.agg(
            F.sum(_capped_probability(F.col("sum")) * F.col("tokens")).alias("tokens")
        )
        return to_numpy(expected.toArrow().sort_by("value")["tokens"])

    def best_worth(self, duals: MarginArrays) -> float:
        return (
            self._summed(duals)
            .agg(F.sum(F.greatest("sum", F.lit(0.0)) * F.col("tokens")))
            .first()[0]
        )

    def _summed(self, terms: MarginArrays) -> DataFrame:
        dimensions = zip(self._values.items(), terms)
        tables = {
            name: pa.table({"value": keys, "number": dim_terms})
            for (name, keys), dim_terms in dimensions
        }
        joined, entries = _join_lookup_tables(self._cells, tables)
        return joined.select(
            *self._cells.columns, sum(entry["number"] for entry in entries).alias("sum")
        )


def _rake(
    cells: _LocalCells | _DistributedCells,
    targets: MarginArrays,
    tolerance: float,
    max_sweeps: int | None,
) -> tuple[MarginArrays, str]:
    """Rescale each dimension's factors to its target margin in turn, until a full sweep is within tolerance.

    Periodically, a sweep's corrections are used as dual variables. If the targets' objective exceeds the maximum for
    any sample, they are infeasible (Farkas' lemma). Otherwise the factors are extrapolated to speed up convergence.
    """
    log_factors = [np.where(margin > 0, 0.0, -np.inf) for margin in targets]
    infeasible = False
    prev_corrections = None
    for sweep in count(1):
        steps = [np.zeros(0)] * len(targets)
        for dim in reversed(range(len(targets))):
            steps[dim] = _log_correction(targets[dim], cells.expected(log_factors, dim))
            log_factors[dim] = log_factors[dim] + steps[dim]
        corrections = np.concatenate(steps)
        if np.abs(corrections).max(initial=0) <= max(tolerance, _EPSILON):
            return log_factors, CONVERGED
        if infeasible and np.allclose(
            corrections, prev_corrections, rtol=0, atol=max(tolerance, _EPSILON)
        ):
            return log_factors, INFEASIBLE
        if sweep == max_sweeps:
            return log_factors, INFEASIBLE if infeasible else UNFINISHED
        prev_corrections = corrections
        if sweep % _SWEEPS_PER_EXTRAPOLATION == 0 and not infeasible:
            duals = [
                np.where(margin > 0, step, -np.inf)
                for margin, step in zip(targets, steps)
            ]
            objective, scale = (
                np.concatenate(targets) @ weights
                for weights in (corrections, np.abs(corrections))
            )
            infeasible = objective > cells.best_worth(duals) + _EPSILON * scale
            log_factors = (
                log_factors
                if infeasible
                else _extrapolate(cells, targets, log_factors, steps)
            )


def _log_correction(target: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return ``log(target / expected)``, using 0 where the target is 0, and 1 where only the expected count is 0."""
    valid = (target > 0) & (expected > 0)
    return np.where(
        valid,
        np.log(np.where(valid, target, 1)) - np.log(np.where(valid, expected, 1)),
        target > 0,
    )


def _extrapolate(
    cells: _LocalCells | _DistributedCells,
    targets: MarginArrays,
    log_factors: MarginArrays,
    steps: MarginArrays,
) -> MarginArrays:
    """Reapply a sweep's corrections with a doubling step size, stopping before they overshoot the target margins."""
    multiplier, max_step = 1, np.abs(np.concatenate(steps)).max()
    while multiplier * max_step <= _MAX_EXTRAPOLATION_FACTOR:
        candidate = [
            log_factor + multiplier * step
            for log_factor, step in zip(log_factors, steps)
        ]
        if (
            sum(
                step @ (targets[dim] - cells.expected(candidate, dim))
                for dim, step in enumerate(steps)
            )
            <= 0
        ):
            break
        log_factors, multiplier = candidate, 2 * multiplier
    return log_factors


def _capped_probability(log_probability: Column) -> Column:
    return F.exp(F.least(log_probability, F.lit(0.0)))


def _with_probability(df: DataFrame, mixture: Mixture) -> DataFrame:
    tables = {
        column: margin.select(["value", "log_factor", "miss"])
        for column, margin in mixture.margins.items()
    }
    joined, entries = _join_lookup_tables(df, tables)
    probability = _capped_probability(
        sum(F.coalesce(entry["log_factor"], F.lit(-np.inf)) for entry in entries)
    )
    max_error = F.greatest(F.lit(0.0), *[entry["miss"] for entry in entries])
    return joined.withColumns(
        {"probability": probability, "margin_miss": max_error}
    ).drop(*entries)


def _join_lookup_tables(
    df: DataFrame, tables: Mapping[str, pa.Table]
) -> tuple[DataFrame, list[Column]]:
    """Broadcast join each column's lookup table. Entries are returned as column references to avoid name collisions."""
    entries = []
    for column, table in tables.items():
        lookup_df = df.sparkSession.createDataFrame(table).select(
            F.struct("*").alias(f"entry of {len(entries)}")
        )
        df = df.join(
            F.broadcast(lookup_df),
            _as_string(column).eqNullSafe(lookup_df[0]["value"]),
            "left",
        )
        entries.append(lookup_df[0])
    return df, entries
