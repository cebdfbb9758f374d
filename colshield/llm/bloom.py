"""A size-bounded Bloom filter, built with DataFrame functions only, for pre-filtering rows before a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.sources.storage import materialize

# At 16 bits per key, a filter of this capacity takes 64 MiB and has a false positive rate of about 0.5%.
CAPACITY = 1 << 25

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5
_WORDS_PER_ROW = 256


class BloomFilter:
    """A blocked Bloom filter over a materialized single-column table of 64-bit hashes.

    All bits for a hash are in one word, so a probe takes one read. The filter stops growing at ``capacity`` keys.
    Additional keys raise the false positive rate but never cause false negatives.
    """

    def __init__(self, hashes: DataFrame, capacity: int = CAPACITY):
        self._n_words = min(hashes.count(), capacity) // _KEYS_PER_WORD + 1
        key = hashes[0]
        zero_words = hashes.sparkSession.range(self._n_words).select(
            F.col("id").alias("word"), F.lit(0).alias("bits")
        )
        masks = zero_words.union(hashes.select(self._word_of(key), _bit_mask(key)))
        words = masks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
        sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
        self._rows = materialize(
            words.groupBy(_row_start_index(F.col("word")).alias("_row")).agg(
                sorted_words.alias("_words")
            )
        )

    def screen(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return the ``rows`` whose ``key`` might be in the filter, without a shuffle."""
        return self._probe(rows, key, passing=True)

    def rule_out(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return the ``rows`` whose ``key`` is definitely not in the filter, without a shuffle."""
        return self._probe(rows, key, passing=False)

    def _probe(self, rows: DataFrame, key: Column, passing: bool) -> DataFrame:
        word = self._word_of(F.col("_key"))
        mask = _bit_mask(F.col("_key"))
        stored_bits = F.col("_words")[(word % _WORDS_PER_ROW).cast("int")]
        might_contain = F.bitwise_not(stored_bits).bitwiseAND(mask) == 0
        join_condition = (_row_start_index(word) == F.col("_row")) & (
            might_contain if passing else ~might_contain
        )
        # A semi join would be pushed below the projection and recompute the key for each of its bits.
        return (
            rows.withColumn("_key", key)
            .join(F.broadcast(self._rows), join_condition)
            .drop("_key", "_row", "_words")
        )

    def _word_of(self, key: Column) -> Column:
        return F.shiftrightunsigned(key, 6 * _BITS_PER_KEY) % self._n_words


def _row_start_index(word: Column) -> Column:
    return word - word % _WORDS_PER_ROW


def _bit_mask(key: Column) -> Column:
    mask = F.lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        bit_position = F.shiftright(key, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )
    return mask
