"""A compressed word-level FM-index with batched phrase search.

Backward search follows Ferragina and Manzini (FOCS 2000). Matching statistics follow Ohlebusch, Gog
and Kügel (SPIRE 2010): a match that cannot be extended falls back to the enclosing LCP interval.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from colshield.llm.arrays import lengths_to_offsets, ranges, runs, to_numpy


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )

    def __len__(self) -> int:
        return 64 * len(self._words)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(
            1
        )
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & low_bits_mask
        )


class _WaveletLevel(NamedTuple):
    bits: BitVector
    start: int
    first_child: int
    child_shifts: np.ndarray


class WaveletTree:
    """A wavelet tree shaped by a Shannon code, which uses less than one bit per symbol above the entropy.

    Symbols must be numbered in descending order of frequency. Their canonical codes are then ascending, so the
    nodes of each level are contiguous in one bit vector and the leaves are in symbol order.
    """

    def __init__(self, symbols: np.ndarray):
        self._depths = np.ceil(np.log2(len(symbols) / np.bincount(symbols))).astype(
            np.int64
        )
        self._height = int(self._depths[-1])
        self._codes = lengths_to_offsets(1 << (self._height - self._depths))[:-1]
        self._levels: list[_WaveletLevel] = []
        codes = self._codes[symbols]
        for depth in range(self._height):
            codes = codes[
                codes >= self._codes[np.searchsorted(self._depths, depth, "right")]
            ]
            children = codes >> (self._height - depth - 1)
            self._levels.append(self._level(children, start=len(symbols) - len(codes)))
            children -= children.min()
            codes = codes[
                np.argsort(
                    children.astype(np.min_scalar_type(children.max())), kind="stable"
                )
            ]

    @staticmethod
    def _level(children: np.ndarray, start: int) -> _WaveletLevel:
        bits = BitVector((children & 1).astype(bool))
        first_child = int(children.min()) & ~1
        child_starts = lengths_to_offsets(np.bincount(children - first_child))[:-1]
        child_indices = np.arange(len(child_starts))
        node_starts = child_starts[child_indices & ~1]
        ones = bits.rank(node_starts)
        return _WaveletLevel(
            bits,
            start,
            first_child,
            start
            + child_starts
            - np.where(child_indices & 1, ones, node_starts - ones),
        )

    def size_in_bits(self) -> int:
        return sum(len(level.bits) for level in self._levels)

    def leaf_positions(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping for each row of ``positions``: the count of smaller symbols plus the symbol's rank."""
        order = np.argsort(self._depths[symbols].astype(np.uint8), kind="stable")
        depths = self._depths[symbols[order]]
        codes = self._codes[symbols[order]]
        mapped_positions = positions.take(order, 1)
        for depth, level in enumerate(self._levels):
            active = slice(depths.searchsorted(depth, "right"), None)
            children = codes[active] >> (self._height - depth - 1)
            level_offsets = mapped_positions[:, active] - level.start
            ones = level.bits.rank(level_offsets)
            shifts = level.child_shifts[children - level.first_child]
            mapped_positions[:, active] = (
                np.where(children & 1, ones, level_offsets - ones) + shifts
            )
        result = np.empty_like(mapped_positions)
        result[:, order] = mapped_positions
        return result


class FMIndex:
    """An index of ``phrases`` (words joined by single spaces) that finds matches of up to ``depth`` words.

    Each phrase has an owner id. The phrases and their suffix array are not retained. The index stores only the wavelet
    tree of the Burrows-Wheeler transform, the LCP intervals, and the minimum owner id of each ``depth``-word sequence.
    """

    def __init__(self, phrases: pa.Array, owner_ids: np.ndarray, depth: int):
        self.depth = depth
        # Append a space so that each phrase ends with an empty word, which acts as its terminator.
        tokenized = pc.split_pattern(
            pc.binary_join_element_wise(phrases, b"", b" "), b" "
        )
        encoded = tokenized.flatten().dictionary_encode()
        frequency_order = np.argsort(
            -np.bincount(to_numpy(encoded.indices)), kind="stable"
        )
        self._alphabet = encoded.dictionary.take(frequency_order)
        text = np.argsort(frequency_order)[to_numpy(encoded.indices)]
        lengths = to_numpy(tokenized.value_lengths())
        words_remaining = np.repeat(lengths, lengths) - ranges(1, lengths)

        suffix_array = _build_suffix_array(text, words_remaining)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._lcp = _build_lcp_array(text, suffix_array, words_remaining, depth)
        self._enclosing = _enclosing_intervals(self._lcp)
        is_sequence_start = self._lcp[:-1] < depth
        self._sequences = BitVector(is_sequence_start)
        self._holders = np.minimum.reduceat(
            np.repeat(owner_ids, lengths)[suffix_array],
            np.flatnonzero(is_sequence_start),
        )

    def matching_statistics(
        self, phrases: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute matching statistics by backward search, vectorized across all phrases.

        Returns the word count of each phrase and, for every word, the length of the longest match starting there
        (capped at ``depth``) and the minimum owner id of that match, which is valid only if the length is ``depth``.
        """
        tokenized = pc.split_pattern(phrases, b" ")
        symbols = to_numpy(
            pc.index_in(tokenized.flatten(), self._alphabet).fill_null(-1)
        )
        lengths = to_numpy(tokenized.value_lengths())
        longest_first = np.argsort(-lengths)
        ends = lengths_to_offsets(lengths)[1:][longest_first]
        intervals = np.tile([[0], [self._size]], len(lengths))
        match_lengths = np.zeros(len(lengths), np.int64)
        statistics, rows = np.zeros((2, len(symbols)), np.int64)
        for step in range(lengths.max(initial=0)):
            n_active = np.count_nonzero(lengths > step)
            positions = ends[:n_active] - step - 1
            self._prepend(
                symbols[positions], intervals[:, :n_active], match_lengths[:n_active]
            )
            statistics[positions], rows[positions] = (
                match_lengths[:n_active],
                intervals[0, :n_active],
            )
        return lengths, statistics, self._holders[self._sequences.rank(rows + 1) - 1]

    def _prepend(
        self, symbols: np.ndarray, intervals: np.ndarray, match_lengths: np.ndarray
    ) -> None:
        """Extend each match left by one symbol, in place, trimming words from the right until it occurs in the index."""
        is_unknown = symbols < 0
        intervals[:, is_unknown], match_lengths[is_unknown] = [[0], [self._size]], 0
        at_max_depth = np.flatnonzero(match_lengths == self.depth)
        parent_intervals, parent_lcp = self._parents(intervals[:, at_max_depth])
        match_lengths[at_max_depth] -= 1
        intervals[:, at_max_depth] = np.where(
            parent_lcp == match_lengths[at_max_depth],
            parent_intervals,
            intervals[:, at_max_depth],
        )

        pending = np.flatnonzero(~is_unknown)
        while pending.size:
            next_intervals = self._transform.leaf_positions(
                symbols[pending], intervals[:, pending]
            )
            has_match = next_intervals[0] < next_intervals[1]
            intervals[:, pending[has_match]] = next_intervals[:, has_match]
            match_lengths[pending[has_match]] += 1
            pending = pending[~has_match]
            intervals[:, pending], match_lengths[pending] = self._parents(
                intervals[:, pending]
            )

    def _parents(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each interval's parent LCP interval and the length, in words, of the parent's common prefix."""
        boundary = np.where(
            self._lcp[intervals[0]] >= self._lcp[intervals[1]], *intervals
        )
        return self._enclosing[:, boundary], self._lcp[boundary]


def _build_suffix_array(text: np.ndarray, words_remaining: np.ndarray) -> np.ndarray:
    """Sort the suffixes by prefix doubling. Terminators are ranked by position, so no comparison crosses a phrase end."""
    size = len(text)
    keys = text * size + np.where(words_remaining == 0, np.arange(size), 0)
    width = 1
    while True:
        suffix_array = np.argsort(keys)
        starts, lengths = runs(keys[suffix_array])
        if len(starts) == size:
            return suffix_array
        ranks = np.empty(size, np.int64)
        ranks[suffix_array] = np.repeat(starts, lengths)
        keys = ranks * size
        keys[:-width] += ranks[width:]
        width *= 2


def _build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, words_remaining: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor, in words, capped at ``depth``. Both ends are 0."""
    lcp = np.zeros(len(text) + 1, np.min_scalar_type(depth))
    rows = np.arange(1, len(text))
    previous = suffix_array[:-1]
    current = suffix_array[1:]
    for prefix_length in range(1, depth + 1):
        is_match = (text[previous] == text[current]) & (words_remaining[current] > 0)
        rows = rows[is_match]
        previous = previous[is_match] + 1
        current = current[is_match] + 1
        lcp[rows] = prefix_length
    return lcp


def _enclosing_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return the indices of the previous and next smaller values for each entry, defaulting to the array's ends."""
    enclosing = np.tile(np.array([[0], [len(lcp) - 1]], np.int32), len(lcp))
    for value in range(1, int(lcp.max()) + 1):
        smaller_rows = np.flatnonzero(lcp < value)
        rows = np.flatnonzero(lcp == value)
        next_index = smaller_rows.searchsorted(rows)
        enclosing[:, rows] = smaller_rows[next_index - 1], smaller_rows[next_index]
    return enclosing
