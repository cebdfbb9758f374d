"""Exact deduplication using composable polynomial fingerprints (Karp and Rabin, 1987).

A text's UTF-8 bytes, four at a time, form the coefficients of a polynomial. The fingerprint is its value at a fixed
point modulo a prime. Since ``f(a + b) = f(a) + point ** len(a) * f(b)``, chunks can be hashed independently in any
task, shifted by their offset, and summed. Equal fingerprints only identify candidate duplicates: each candidate is
then compared with its group's representative (the ``leader``), chunk by chunk.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.llm.bloom import BloomFilter
from colshield.operators.layout import union_all
from colshield.session import get_shuffle_partitions
from colshield.sources.storage import materialize

DUPLICATES_PER_TASK = 2_000

_COEFFICIENT_BYTES = 4
# Powers are split into limbs so that a chunk's dot product with one limb does not overflow 64 bits.
_LIMB_BITS = 16
_MAX_CHUNK_BYTES = 1 << 18
_FINGERPRINT_COLUMNS = ["n_bytes", "fingerprint"]


@dataclass(frozen=True)
class PolynomialHash:
    """Fingerprint parameters. Chunks of texts larger than ``huge_bytes`` are repartitioned across the cluster.

    The fingerprint does not depend on ``chunk_bytes`` or ``huge_bytes``, and no field affects deduplication results.
    """

    point: int = 0x1D2C3B4A59687F01
    prime: int = 2**61 - 1
    chunk_bytes: int = 1 << 15
    huge_bytes: int = 1 << 22

    def __post_init__(self) -> None:
        if (
            self.chunk_bytes % _COEFFICIENT_BYTES
            or not 0 < self.chunk_bytes <= _MAX_CHUNK_BYTES
            or self.prime >= 2**63
        ):
            raise ValueError(
                f"chunks take a multiple of 4 bytes up to {_MAX_CHUNK_BYTES}, and the prime up to 63 bits"
            )

    def term(self, chunk: bytes, chunk_no: int) -> int:
        """Return the chunk's contribution to the fingerprint of its text."""
        coefficients = np.frombuffer(
            chunk + bytes(-len(chunk) % _COEFFICIENT_BYTES), "<u4"
        ).astype(np.uint64)
        limb_sums = (self._powers[:, : len(coefficients)] @ coefficients).tolist()
        value = sum(total << _LIMB_BITS * limb for limb, total in enumerate(limb_sums))
        return (
            value
            * pow(
                self.point,
                chunk_no * self.chunk_bytes // _COEFFICIENT_BYTES,
                self.prime,
            )
            % self.prime
        )

    @cached_property
    def _powers(self) -> np.ndarray:
        factors = repeat(self.point, self.chunk_bytes // _COEFFICIENT_BYTES - 1)
        powers = np.fromiter(
            accumulate(
                factors, lambda power, point: power * point % self.prime, initial=1
            ),
            "<u8",
        )
        return np.ascontiguousarray(
            powers.view("<u2").reshape(len(powers), -1).T, np.uint64
        )


def group_exact_duplicates(
    docs: DataFrame,
    *extra_columns: Column,
    polynomial: PolynomialHash = PolynomialHash(),
    copies_per_task: int = DUPLICATES_PER_TASK,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``extra_columns`` for each row of ``docs``.

    Rows with identical text, of any length, form a group; null text is treated as empty. The largest id in each
    group is kept, with null ids ordered first. Rows with the same id and text are each counted and share the same
    ``kept`` value. Other columns of ``docs`` are ignored, and empty input returns no rows.

    ``extra_columns`` are per-row expressions, materialized during the fingerprint scan. Only texts that share a
    fingerprint are shuffled, and identical chunks are deduplicated map-side. If a large group has chunks that differ
    from its representative's, it is salted into buckets of about ``copies_per_task`` rows, and each bucket is
    compared with its own copy of the representative's chunks.
    """
    packed_columns = {
        f"carried_{i}": F.struct(column) for i, column in enumerate(extra_columns)
    }
    chunks_df = _scan_chunks(docs, polynomial, **packed_columns)
    rows_df = chunks_df.filter(F.col("chunk_no") == 0).select(
        "identity", "identity.doc_id", *packed_columns
    )
    joined_df = _join_duplicates(
        rows_df, _verify_duplicates(docs, polynomial, copies_per_task, chunks_df)
    )
    keep_id = F.coalesce("leader.doc_id", "doc_id")
    return joined_df.select(
        "doc_id",
        keep_id,
        F.coalesce("group_size", F.lit(1)),
        keep_id.eqNullSafe(F.col("doc_id")),
        *[f"{name}.*" for name in packed_columns],
    ).toDF(
        "doc_id", "keep_id", "group_size", "kept", *docs.select(*extra_columns).columns
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that :func:`group_exact_duplicates` keeps, with all columns unchanged."""
    duplicates_df = _verify_duplicates(docs, PolynomialHash(), DUPLICATES_PER_TASK)
    to_drop_df = duplicates_df.filter(F.col("identity") != F.col("leader"))
    return docs.join(to_drop_df, _row_identity() == to_drop_df["identity"], "left_anti")


def fingerprints(
    docs: DataFrame,
    polynomial: PolynomialHash = PolynomialHash(),
    chunks_df: DataFrame | None = None,
) -> DataFrame:
    """Compute ``n_bytes``, ``fingerprint`` and ``n_rows`` for each ``identity``, a struct of id and text hash.

    Pass ``chunks_df`` from an earlier scan with the same polynomial to avoid reading ``docs`` again.
    """
    if chunks_df is None:
        chunks_df = _scan_chunks(docs, polynomial)
    is_huge = F.col("n_bytes") > polynomial.huge_bytes
    repartitioned_df = chunks_df.filter(is_huge).repartition(
        get_shuffle_partitions(docs.sparkSession), "identity", "chunk_no"
    )
    terms_df = chunks_df.filter(~is_huge).unionByName(
        repartitioned_df.withColumn(
            "term", _chunk_hash_term(F.col("chunk"), polynomial)
        )
    )

    n_rows = F.count_if(F.col("chunk_no") == 0)
    total = (F.sum(F.col("term").cast("decimal(19,0)")) / n_rows).cast("decimal(29,0)")
    fingerprint = (total % polynomial.prime).cast("long")
    return terms_df.groupBy("identity", "n_bytes").agg(
        fingerprint.alias("fingerprint"), n_rows.alias("n_rows")
    )


def _scan_chunks(
    docs: DataFrame, polynomial: PolynomialHash, **extra_columns: Column
) -> DataFrame:
    """Materialize one row per chunk, with its hash ``term``, or the raw ``chunk`` if the text exceeds ``huge_bytes``."""
    chunk = F.col("chunk")
    is_huge = F.col("n_bytes") > polynomial.huge_bytes
    chunk_columns = {
        "term": _chunk_hash_term(F.when(~is_huge, chunk), polynomial),
        "chunk": F.when(is_huge, chunk),
    }
    return materialize(
        _split_into_chunks(
            _encode_texts(docs, **extra_columns), polynomial.chunk_bytes, *extra_columns
        ).withColumns(chunk_columns)
    )


def _chunk_hash_term(chunk: Column, polynomial: PolynomialHash) -> Column:
    @F.arrow_udf("long")
    def compute_terms(chunks: pa.Array, chunk_numbers: pa.Array) -> pa.Array:
        pairs = zip(chunks, chunk_numbers.to_pylist(), strict=True)
        return pa.array(
            [
                polynomial.term(value.as_py(), chunk_no) if value.is_valid else None
                for value, chunk_no in pairs
            ],
            pa.int64(),
        )

    return compute_terms(chunk, "chunk_no")


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _row_identity() -> Column:
    """Build a composite key of id and text hash that distinguishes rows even when ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(_text_or_empty()).alias("key"),
    ).alias("identity")


def _encode_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    aliased_columns = [column.alias(name) for name, column in extra_columns.items()]
    return docs.select(
        _row_identity(),
        _text_or_empty().cast("binary").alias("bytes"),
        *aliased_columns,
    )


def _split_into_chunks(
    encoded_df: DataFrame, chunk_bytes: int, *extra_columns: str
) -> DataFrame:
    """Split texts into numbered chunks, with ``extra_columns`` set only on the first. An empty text is one chunk."""
    n_bytes = F.length("bytes")
    offsets = F.sequence(
        F.lit(0), F.greatest(n_bytes - 1, F.lit(0)), F.lit(chunk_bytes)
    )
    exploded_df = encoded_df.select(
        "*", n_bytes.alias("n_bytes"), F.posexplode(offsets).alias("chunk_no", "offset")
    )
    chunk = F.substring("bytes", F.col("offset") + 1, chunk_bytes).alias("chunk")
    first_chunk_columns = [
        F.when(F.col("chunk_no") == 0, F.col(name)).alias(name)
        for name in extra_columns
    ]
    return exploded_df.select(
        "identity", "n_bytes", "chunk_no", chunk, *first_chunk_columns
    )


def _join_duplicates(rows_df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Left join on ``identity``, using a Bloom filter so rows that definitely have no duplicate skip the shuffle."""
    key = F.xxhash64("identity")
    bloom_filter = BloomFilter(duplicates_df.select(key))
    joined_df = bloom_filter.screen(rows_df, key).join(
        duplicates_df, "identity", "left"
    )
    return joined_df.unionByName(
        bloom_filter.rule_out(rows_df, key), allowMissingColumns=True
    )


def _verify_duplicates(
    docs: DataFrame,
    polynomial: PolynomialHash,
    copies_per_task: int,
    chunks_df: DataFrame | None = None,
) -> DataFrame:
    """Return the ``leader`` and ``group_size`` of every ``identity`` whose text is duplicated.

    Candidates that differ from their leader (fingerprint collisions) are regrouped and compared with each other.
    """
    pending_df = materialize(fingerprints(docs, polynomial, chunks_df))
    verified_dfs = []
    while not verified_dfs or not pending_df.isEmpty():
        groups_df = pending_df.groupBy(*_FINGERPRINT_COLUMNS).agg(
            F.max("identity").alias("leader"), F.sum("n_rows").alias("nominees")
        )
        candidate_groups_df = materialize(groups_df.filter(F.col("nominees") > 1))
        key = F.xxhash64(*_FINGERPRINT_COLUMNS)
        candidates_df = materialize(
            BloomFilter(candidate_groups_df.select(key))
            .screen(pending_df, key)
            .join(candidate_groups_df, _FINGERPRINT_COLUMNS)
        )
        mismatched_df = materialize(
            _find_mismatched_candidates(
                docs, candidates_df, polynomial.chunk_bytes, copies_per_task
            )
        )
        verified_dfs.append(candidates_df.join(mismatched_df, "identity", "left_anti"))
        pending_df = candidates_df.join(mismatched_df, "identity", "left_semi").select(
            *pending_df.columns
        )

    members_df = union_all(verified_dfs)
    group_sizes_df = materialize(
        members_df.groupBy("leader").agg(F.sum("n_rows").alias("group_size"))
    )
    return materialize(
        members_df.join(group_sizes_df, "leader").select(
            "identity", "leader", "group_size"
        )
    )


def _find_mismatched_candidates(
    docs: DataFrame, candidates_df: DataFrame, chunk_bytes: int, copies_per_task: int
) -> DataFrame:
    """Return the candidates with at least one chunk that differs from their leader's.

    One shuffle over all chunks finds the text hashes with mismatches, and a sort-merge join then identifies the rows.
    In that join a task buffers one leader chunk and streams the other candidates' chunks with the same number.
    """
    key = F.xxhash64("identity")
    prefiltered_chunks_df = _split_into_chunks(
        BloomFilter(candidates_df.select(key)).screen(_encode_texts(docs), key),
        chunk_bytes,
    )
    mismatched_hashes_df = materialize(
        _find_mismatched_hashes(prefiltered_chunks_df, candidates_df)
    )
    if mismatched_hashes_df.isEmpty():
        return candidates_df.select("identity").limit(0)

    n_salt_buckets = F.ceil(F.col("nominees") / copies_per_task).alias("portions")
    affected_df = candidates_df.join(
        mismatched_hashes_df,
        F.col("identity.key") == mismatched_hashes_df["key"],
        "left_semi",
    )
    chunks_df = materialize(
        prefiltered_chunks_df.join(
            materialize(affected_df.select("identity", "leader", n_salt_buckets)),
            "identity",
        )
    )

    is_leader = F.col("identity") == F.col("leader")
    leader_chunks_df = chunks_df.filter(is_leader).select(
        "leader", "chunk_no", "portions", F.col("chunk").alias("original")
    )
    leader_chunks_df = leader_chunks_df.distinct().withColumn(
        "portion", F.explode(F.sequence(F.lit(0), F.col("portions") - 1))
    )
    member_chunks_df = chunks_df.filter(~is_leader).withColumn(
        "portion", F.pmod(key, "portions")
    )
    joined_df = member_chunks_df.hint("merge").join(
        leader_chunks_df, ["leader", "chunk_no", "portion"]
    )
    return (
        joined_df.filter(F.col("chunk") != F.col("original"))
        .select("identity")
        .distinct()
    )


def _find_mismatched_hashes(
    chunks_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return a superset of the text hashes of all mismatched candidates and their leaders.

    A true duplicate has the same hash as its leader, so their chunks are grouped without a join. Identical chunks
    are deduplicated map-side first, so large groups do not cause skew. A chunk that differs from the leader's remains
    as a second distinct value for its hash and chunk number.
    """
    distinct_chunks_df = chunks_df.select(
        "identity.key", "chunk_no", "chunk"
    ).distinct()
    conflicts_df = (
        distinct_chunks_df.groupBy("key", "chunk_no").count().filter(F.col("count") > 1)
    )
    different_hash_df = candidates_df.filter(
        F.col("identity.key") != F.col("leader.key")
    )
    return union_all(
        [
            conflicts_df.select("key"),
            different_hash_df.select("identity.key"),
            different_hash_df.select("leader.key"),
        ]
    ).distinct()
