"""Convert texts to sets of word shingles, ordered for prefix filtering."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshield.llm.arrays import (
    ArrowColumn,
    HashIndex,
    lengths_to_offsets,
    ranges,
    segment_value_counts,
    to_numpy,
)
from colshield.llm.corpus import collect_most_frequent
from colshield.llm.words import (
    TokenizedTexts,
    ngram_hashes,
    iter_text_chunks,
    iter_text_slices,
)
from colshield.sources.storage import materialize

_ORDER_SAMPLE_FRACTION = 1 / 64
_MAX_COMMON_SHINGLES = 1 << 19
_HASH_BITS = 56


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sets of shingle tokens, encoded so that shingles likely to be rare sort first.

    The top byte of a token is its rank: long shingles, then short ones, then those known to be common.
    Any fixed order yields the same matching pairs, but a good one keeps the posting lists short.
    """

    n: int
    common: HashIndex
    common_ranks: np.ndarray

    @classmethod
    def knowing(cls, n: int, hashes: np.ndarray, counts: np.ndarray) -> "Shingler":
        return cls(n, HashIndex(hashes), 64 + np.log2(counts).astype(np.int64))

    def sets(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return the size of each text's shingle set and the concatenated tokens, ascending within each set."""
        sizes, tokens = zip(
            *[self._sets(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        )
        return np.concatenate(sizes), np.concatenate(tokens)

    def _sets(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        counts, hashes, lengths = _hash_shingles(texts, self.n)
        ranks = 63 - np.minimum(lengths, 63)
        common_idx = self.common.find(hashes)
        ranks[common_idx >= 0] = self.common_ranks[common_idx[common_idx >= 0]]
        text_idx, tokens, _ = segment_value_counts(
            ranks << _HASH_BITS | hashes & ((1 << _HASH_BITS) - 1), counts
        )
        return np.bincount(text_idx, minlength=len(texts)), tokens


def _hash_shingles(
    texts: pa.Array, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingle count of each text, and the hash and byte length of every shingle."""
    words = TokenizedTexts(texts, lower=True)
    padded_offsets = lengths_to_offsets(np.maximum(words.counts, n))
    padded = np.zeros((2, padded_offsets[-1]), np.int64)
    word_positions = ranges(padded_offsets[:-1], words.counts)
    padded[0, word_positions], padded[1, word_positions] = (
        words.hashes(),
        words.lengths(),
    )
    counts = np.maximum(words.counts - n + 1, words.counts > 0)
    starts = ranges(padded_offsets[:-1], counts)
    byte_offsets = lengths_to_offsets(padded[1])
    return (
        counts,
        ngram_hashes(padded[0], n)[starts],
        byte_offsets[starts + n] - byte_offsets[starts],
    )


def fit_shingler(texts: DataFrame, n: int) -> Shingler:
    """Learn a bounded list of common shingles from a sample. The list affects only token order, never the result."""

    def extract_distinct_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            counts, hashes, _ = _hash_shingles(chunk["text"], n)
            yield pa.record_batch({"key": segment_value_counts(hashes, counts)[1]})

    sample = texts.select("text").sample(_ORDER_SAMPLE_FRACTION, seed=0)
    counts = (
        sample.mapInArrow(extract_distinct_shingles, "key long").groupBy("key").count()
    )
    common = collect_most_frequent(
        materialize(counts.filter(F.col("count") > 1)), _MAX_COMMON_SHINGLES
    )
    return Shingler.knowing(n, to_numpy(common["key"]), to_numpy(common["count"]))
