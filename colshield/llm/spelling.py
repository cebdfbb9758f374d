"""Group spelling variants with a PartEnum similarity join (Arasu, Ganti and Kaushik, VLDB 2006).

Each word is encoded as a binary vector with one dimension for the first ``a``, one for the second ``a`` and so on, so
a single edit changes at most two dimensions. PartEnum partitions the dimensions and enumerates which parts to ignore,
which guarantees that such vectors share a signature. An equi-join on signatures yields candidate pairs to verify.

Letter counts cannot distinguish anagrams, which are very common in a large vocabulary. Signatures are therefore joined
within *blocks* of bounded size. The words in a block are identical outside one span, which must contain the edit.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import ceil
from string import ascii_letters, ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.llm.arrays import mix64, lengths_to_segment_ids, ranges, runs, to_numpy
from colshield.operators.layout import union_all
from colshield.operators.ordering import with_position
from colshield.session import default_setting
from colshield.sources.storage import materialize

# A-Z, a-z and U+00C0 to U+00FF. Listed individually because Java regexes match listed characters by table lookup.
LATIN_LETTERS = ascii_letters + "".join(map(chr, range(0xC0, 0x100)))
BLOCK_WORDS = 1_024

_DIMENSIONS = 64
_MAX_HAMMING_DISTANCE = 2
_CODE_POINT_BITS = 21
# Spark's edit distance is quadratic in the string length, so longer spans are split first.
_MAX_SPAN_LENGTH = 4_096
_WORDS_PER_TASK = 200_000


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme that splits the dimensions into ``partitions`` of ``parts``. More parts are more selective."""

    partitions: int = 1
    parts: int = 4

    def masks(self) -> list[int]:
        """Return the dimensions of each signature as a signed 64-bit mask.

        By the pigeonhole principle, some partition has at most its even share of the differing bits. These fall in at
        most that many parts, and for every choice of that many parts the partition has a signature that omits them.
        """
        n_ignored = _MAX_HAMMING_DISTANCE // self.partitions
        n_parts = self.partitions * self.parts
        if self.parts <= n_ignored:
            raise ValueError(
                f"{self.partitions} partitions need more than {n_ignored} parts each"
            )
        part_masks = [
            sum(1 << bit for bit in range(part, _DIMENSIONS, n_parts))
            for part in range(n_parts)
        ]
        partitions = [
            part_masks[start :: self.partitions] for start in range(self.partitions)
        ]
        masks = [
            sum(subset)
            for partition in partitions
            for subset in combinations(partition, self.parts - n_ignored)
        ]
        return np.array(masks, np.uint64).view(np.int64).tolist()


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 7, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of ``min_length`` or more ``letters``, with A-Z lowercased.

    ``letters`` is the body of a regex character class. Texts are not truncated, null texts yield no words, and rows
    are not deduplicated.
    """
    matches = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(f"[{letters}]{{{min_length},}}+"), 0
    )
    occurrences = docs.select("doc_id", F.explode(matches).alias("word"))
    return occurrences.withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase)
    )


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return each ``word`` of at least ``min_length`` code points that occurs ``n >= min_count`` times."""
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate stops Spark from pushing the length filter into the scan, which would compute every word twice.
    return word_counts.filter(
        F.when(F.col("n") >= min_count, F.length("word")) >= min_length
    )


def group_spellings(
    vocabulary: DataFrame,
    ratio: float = 10,
    scheme: PartEnum = PartEnum(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return each vocabulary ``word`` with its ``form``, ``root``, count ``n``, ``n_near`` and ``form_n``.

    Two words are neighbors if they differ by one inserted, deleted or replaced code point. A word's form is its most
    frequent neighbor, with ties broken by code-point order, if that neighbor is at least ``ratio`` times as frequent;
    otherwise it is null. The root is found by following forms transitively. Words may have any length. Counts of
    duplicate words are summed. Rows with a null word or no positive count are ignored, as are extra columns, and
    empty input returns no rows.

    The result is exact for any ``scheme`` and ``block_words``. Pairs are aggregated in the task that finds them.
    """
    if ratio <= 1:
        raise ValueError("a form must be commoner than its variants")
    typed = vocabulary.select(F.col("word").cast("string"), F.col("n").cast("long"))
    word_counts = (
        typed.filter(F.col("word").isNotNull() & (F.col("n") > 0))
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    ranked = with_position(
        materialize(word_counts).withColumn("rarity", -F.col("n")),
        "rank",
        ["rarity", "word"],
    )
    words = materialize(
        ranked.select(
            "rank",
            "word",
            "n",
            F.arrow_udf(letter_vectors, "long")("word").alias("vector"),
        )
    )

    neighbor_stats = _find_similar_words(
        union_all(_blocks(words.drop("n"), block_words)), scheme
    )
    rank_lookup = words.select(
        F.col("rank").alias("commonest"), F.struct("word", "n").alias("best")
    )
    with_neighbors = words.join(
        neighbor_stats.join(rank_lookup, "commonest"), "rank", "left"
    )
    form = F.when(F.col("best.n") >= ratio * F.col("n"), F.col("best"))
    form_columns = {
        "form": form["word"],
        "form_n": form["n"],
        "n_near": F.coalesce("n_near", F.lit(0)),
    }
    with_forms = materialize(
        with_neighbors.withColumns(form_columns).select("word", "n", *form_columns)
    )
    with_roots = with_forms.join(_roots(with_forms), "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def letter_vectors(words: pa.Array) -> pa.Array:
    """Encode each word's letter multiset in 64 bits. XOR-folding dimensions never increases the Hamming distance."""
    code_points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
    word_idx = lengths_to_segment_ids(to_numpy(pc.utf8_length(words)))
    sorted_keys = np.sort(word_idx << _CODE_POINT_BITS | code_points)
    occurrence_idx = ranges(0, runs(sorted_keys)[1])
    dimensions = (
        mix64(
            occurrence_idx << _CODE_POINT_BITS | sorted_keys % (1 << _CODE_POINT_BITS)
        )
        % _DIMENSIONS
    )
    vectors = np.zeros(len(words), np.int64)
    np.bitwise_xor.at(vectors, word_idx, 1 << dimensions)
    return pa.array(vectors)


def _blocks(words: DataFrame, block_words: int) -> Iterator[DataFrame]:
    """Assign words to blocks so that each pair of neighbors shares the block whose span contains their edit.

    A block covers pairs whose longer word has ``size`` letters, and its span runs from ``low`` to ``high`` in that
    word. Spans are halved while their block is oversized. For a one-letter span, the alphabet bounds the block size.
    """
    length = F.length("word")
    low = F.col("low")
    high = F.col("high")
    middle = F.shiftright(low + high, 1)
    halves = F.array(
        *[
            F.struct(a.alias("low"), b.alias("high"))
            for a, b in ((low, middle), (middle, high))
        ]
    )
    block_key = F.xxhash64(
        "size", low, high, F.left("word", low), F.right("word", F.col("size") - high)
    )
    is_oversized = (high - low > _MAX_SPAN_LENGTH) | (
        (high - low > 1) & (F.col("members") > block_words)
    )

    with_size = words.withColumn("size", F.explode(F.array(length, length + 1)))
    to_split = with_size.withColumns({"low": F.lit(0), "high": F.col("size")})
    while True:
        halved = (
            to_split.select(*with_size.columns, F.inline(halves))
            .filter(low < high)
            .withColumn("block", block_key)
        )
        counts = halved.groupBy("block").agg(
            F.count("*").alias("members"), F.max(length - F.col("size")).alias("gap")
        )
        candidate_blocks = materialize(
            counts.filter((F.col("members") > 1) & (F.col("gap") == 0)).drop("gap")
        )
        assigned = materialize(halved.join(candidate_blocks.hint("merge"), "block"))
        yield assigned.filter(~is_oversized)
        if (to_split := assigned.filter(is_oversized)).isEmpty():
            return


def _find_similar_words(blocks: DataFrame, scheme: PartEnum) -> DataFrame:
    """For each ``rank`` with neighbors, return their count (``n_near``) and the most frequent's rank (``commonest``).

    Words are repartitioned by block before signatures are computed, so the signature join needs no extra shuffle.
    """
    spark, masks = blocks.sparkSession, scheme.masks()
    n_partitions = max(
        spark.sparkContext.defaultParallelism, ceil(blocks.count() / _WORDS_PER_TASK)
    )
    length_gap = F.col("size") - F.length("word")
    partitioned = blocks.select(
        "block",
        "rank",
        "vector",
        "word",
        "high",
        length_gap.alias("missing"),
        F.substring(
            "word", F.col("low") + 1, F.col("high") - F.col("low") - length_gap
        ).alias("span"),
        "low",
    ).repartition(n_partitions, "block")
    signatures = F.array(
        *[
            F.xxhash64("block", F.lit(mask), F.col("vector").bitwiseAND(mask))
            for mask in masks
        ]
    )
    with_signatures = partitioned.select(
        "*", F.posexplode(signatures).alias("number", "signature")
    )

    left = with_signatures.alias("one")
    right = with_signatures.alias("other")
    pairs = (
        left.hint("merge")
        .join(right, ["signature", "block"])
        .filter(_is_first_verified_match(masks))
    )
    both_directions = F.stack(
        F.lit(2), "one.rank", "other.rank", "other.rank", "one.rank"
    )
    by_rank = pairs.select(both_directions.alias("rank", "near")).groupBy("rank")
    with default_setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    ):
        return materialize(
            by_rank.agg(F.count("*").alias("n_near"), F.min("near").alias("commonest"))
        )


def _is_first_verified_match(masks: list[int]) -> Column:
    """Build a predicate that verifies and deduplicates candidate pairs, running the cheapest checks first.

    A pair is kept only for its first shared signature, in the block that contains its first differing letter.
    """

    def col_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"one.{name}"), F.col(f"other.{name}")

    (rank, other_rank), (word, other_word), (span, other_span) = (
        col_pair("rank"),
        col_pair("word"),
        col_pair("span"),
    )
    low = F.col("one.low")
    high = F.col("one.high")
    diff_bits = F.col("one.vector").bitwiseXOR(F.col("other.vector"))
    first_shared_idx = F.coalesce(
        *[F.when(diff_bits.bitwiseAND(mask) == 0, i) for i, mask in enumerate(masks)]
    )
    return (
        (F.bit_count(diff_bits) <= _MAX_HAMMING_DISTANCE)
        & (rank < other_rank)
        & (F.least(*col_pair("missing")) == 0)
        & (first_shared_idx == F.col("one.number"))
        & (F.levenshtein(span, other_span, 1) == 1)
        & (F.overlay(word, other_span, low + 1, F.length(span)) == other_word)
        & (F.left(word, high) != F.left(other_word, high))
    )


def _roots(with_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of every ``word`` with a form by pointer jumping. Each pass doubles the path length covered."""
    pointers = with_forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        jumped = materialize(
            pointers.join(
                pointers.toDF("root", "further").hint("merge"), "root", "left"
            )
        )
        pointers = jumped.select("word", F.coalesce("further", "root").alias("root"))
        if jumped.filter(F.col("further").isNotNull()).isEmpty():
            return pointers
