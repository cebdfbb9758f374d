"""Task-local part of the Jaccard join: a block-skipping inverted index and result sharing between similar sets.

Implements the method of Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity
Join" (VLDB 2017). Sets are sorted token arrays, concatenated into one flat array.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np

from colshield.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    portions,
    ranges,
    runs,
)

_PAIR_BATCH_SIZE = 1 << 20
_PREFIX_TOKENS_PER_EXTRA_TOKEN = 8


@dataclass(frozen=True)
class JaccardThreshold:
    """Size, overlap and prefix bounds implied by a Jaccard threshold, computed in exact integer arithmetic."""

    threshold: Fraction

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * self.threshold.denominator // self.threshold.numerator

    def overlap_needed(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-(size + other_size) * numerator // (numerator + denominator))

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix filter length. Two similar sets always share a token within their prefixes."""
        return np.minimum(size, size - self.smallest_partner(size) + 1)

    def spare(self, size: np.ndarray) -> np.ndarray:
        """Return the number of extra tokens indexed beyond the prefix. Each guarantees one more shared token."""
        return (size - self.smallest_partner(size)) // _PREFIX_TOKENS_PER_EXTRA_TOKEN

    def shared_entries(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum number of indexed tokens, including extra ones, that a set shares with any similar set."""
        min_overlap = self.smallest_partner(size)
        return np.minimum(min_overlap, 1 + self.spare(min_overlap))


def find_candidate_blocks(
    token: np.ndarray,
    size: np.ndarray,
    first_position: np.ndarray,
    n_entries: np.ndarray,
    jaccard: JaccardThreshold,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the index blocks that may contain a match, using only block headers sorted by token and size.

    Returns the indices of the blocks that are not pruned, the last position in each at which two similar sets can
    have their first common token, and a group id shared by blocks whose entries may match each other.
    """
    min_position = np.maximum(first_position - jaccard.spare(size), 0)
    max_position = np.where(
        n_entries > 1, size - jaccard.overlap_needed(size, size), -1
    )
    left = np.arange(len(token))
    last_match = np.arange(len(token))
    for step in count(1):
        left = left[left + step < len(token)]
        left = left[
            (token[left] == token[left + step])
            & (size[left + step] <= jaccard.largest_partner(size[left]))
        ]
        if not left.size:
            break
        pairs = np.stack([left, left + step])
        slack = size[pairs] - jaccard.overlap_needed(*size[pairs])
        can_match = (min_position[pairs] <= slack).all(axis=0)
        np.maximum.at(max_position, pairs[:, can_match], slack[:, can_match])
        last_match[left[can_match]] = left[can_match] + step
    candidates = np.flatnonzero(min_position <= max_position)
    prev_group_end = np.maximum.accumulate(np.append(-1, last_match[candidates]))[:-1]
    return candidates, max_position[candidates], np.cumsum(candidates > prev_group_end)


class BlockIndex:
    """Inverted index of prefix tokens. Posting lists are split into blocks by set size, each sorted by position."""

    def __init__(
        self, sizes: np.ndarray, tokens: np.ndarray, jaccard: JaccardThreshold
    ):
        self._sizes, self._rule = sizes, jaccard
        lengths = jaccard.prefix_length(sizes)
        set_ids = lengths_to_segment_ids(lengths)
        positions = ranges(0, lengths)
        self._prefix_offsets = lengths_to_offsets(lengths)
        self._lists = (
            np.unique(
                tokens[ranges(lengths_to_offsets(sizes)[:-1], lengths)],
                return_inverse=True,
            )[1]
            << 32
        )

        block_keys = self._lists + sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        self._block_starts, block_lengths = runs(block_keys[order])
        self._block_keys = block_keys[order[self._block_starts]]
        self._entry_keys = (lengths_to_segment_ids(block_lengths) << 32) + positions[
            order
        ]
        self._entry_sets = set_ids[order]

    def candidates(self, probe: int) -> np.ndarray:
        """Return the sets that pass the prefix, length and position filters for ``probe``, including itself."""
        size = self._sizes[probe]
        list_keys = self._lists[
            self._prefix_offsets[probe] : self._prefix_offsets[probe + 1]
        ]
        first_block = self._block_keys.searchsorted(
            list_keys + self._rule.smallest_partner(size)
        )
        n_blocks = (
            self._block_keys.searchsorted(
                list_keys + self._rule.largest_partner(size), "right"
            )
            - first_block
        )
        blocks = ranges(first_block, n_blocks)
        probe_positions = lengths_to_segment_ids(n_blocks)
        set_sizes = self._block_keys[blocks] & 0xFFFFFFFF
        min_overlap = self._rule.overlap_needed(size, set_sizes)
        # Skip the rest of a block once too few tokens remain to reach the required overlap.
        ends = self._entry_keys.searchsorted(
            (blocks << 32) + set_sizes - min_overlap, "right"
        )
        starts = self._block_starts[blocks]
        return np.unique(
            self._entry_sets[
                ranges(
                    starts, (ends - starts) * (probe_positions <= size - min_overlap)
                )
            ]
        )


class SmallSets:
    """Small sets built from ``(set id, element)`` pairs and indexed for pairwise intersection counts."""

    def __init__(self, n_sets: int, set_ids: np.ndarray, elements: np.ndarray):
        by_element = np.argsort(elements)
        self._holders = set_ids[by_element]
        self.sizes = np.bincount(set_ids, minlength=n_sets)
        starts, lengths = runs(elements[by_element])
        by_set = np.argsort(self._holders)
        self._offsets = lengths_to_offsets(self.sizes)
        self._starts = np.repeat(starts, lengths)[by_set]
        self._lengths = np.repeat(lengths, lengths)[by_set]
        self.cost = np.diff(lengths_to_offsets(self._lengths)[self._offsets])

    def common(self, set_ids: np.ndarray) -> np.ndarray:
        """Return the matrix of intersection sizes between the given sets and all sets."""
        entries = ranges(self._offsets[set_ids], self.sizes[set_ids])
        n_sets = len(self.sizes)
        flat_indices = np.repeat(np.arange(len(set_ids)) * n_sets, self.cost[set_ids])
        flat_indices += self._holders[
            ranges(self._starts[entries], self._lengths[entries])
        ]
        return np.bincount(flat_indices, minlength=len(set_ids) * n_sets).reshape(
            len(set_ids), n_sets
        )


class TagIndex:
    """Index for checking which sets share a tag. Sets with identical tags are grouped, and only groups are compared."""

    def __init__(self, counts: np.ndarray, tags: np.ndarray):
        offsets = lengths_to_offsets(counts)
        signatures = np.diff(lengths_to_offsets(mix64(~tags))[offsets])
        _, first_indices, self._kinds = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        group_tags = tags[ranges(offsets[first_indices], counts[first_indices])]
        self._of_kinds = SmallSets(
            len(first_indices),
            lengths_to_segment_ids(counts[first_indices]),
            group_tags,
        )

    def unshared(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        groups, inverse = np.unique(self._kinds[rows], return_inverse=True)
        return (self._of_kinds.common(groups) == 0)[:, self._kinds[columns]][inverse]


def derive_links(
    set_ids: np.ndarray,
    n_left: int,
    sizes: np.ndarray,
    differences: SmallSets,
    tags: TagIndex,
    jaccard: JaccardThreshold,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches pairing each of the first ``n_left`` sets with later similar sets that share no tag with it.

    ``differences`` holds each set's symmetric difference from a common reference set. Two sets are similar if their
    symmetric difference is at most ``(1 - t) / (1 + t)`` of their combined size. ``slack`` is each set's share of that
    budget minus its difference from the reference set.
    """
    numerator, denominator = jaccard.threshold.as_integer_ratio()
    slack = sizes[set_ids] * (denominator - numerator) - differences.sizes * (
        denominator + numerator
    )
    indices = np.arange(len(set_ids))
    for batch in portions(differences.cost[:n_left] + len(set_ids), _PAIR_BATCH_SIZE):
        rows = indices[batch]
        columns = indices[batch.start :]
        shared_diff = differences.common(rows)[:, batch.start :] * (
            2 * (denominator + numerator)
        )
        is_similar = (shared_diff + slack[columns] >= -slack[rows, None]) & (
            rows[:, None] < columns
        )
        left, right = np.nonzero(
            is_similar & tags.unshared(set_ids[rows], set_ids[columns])
        )
        yield set_ids[rows][left], set_ids[columns][right]


class SetSimilarityJoin:
    """Exact similarity self-join over the sets in one cell.

    Only pivot sets probe the index, using a threshold lowered by ``radius``. Jaccard distance is a metric, so a
    pivot's matches include the matches of every set within ``radius`` of it (its cluster). Cluster members skip both
    the index probe and full set comparisons: the difference between two sets is derived from the few tokens in which
    each differs from the pivot.
    """

    def __init__(
        self, sizes: np.ndarray, tokens: np.ndarray, jaccard: JaccardThreshold
    ):
        radius = min(2 * (1 - jaccard.threshold), jaccard.threshold / 2)
        self._rule = jaccard
        self._lowered = JaccardThreshold(jaccard.threshold - radius)
        self._related = JaccardThreshold(1 - radius)
        self._sizes = sizes
        self._offsets = lengths_to_offsets(sizes)
        self._tokens = tokens
        self._index = BlockIndex(sizes, tokens, self._lowered)
        self.probes = 0

    def links(self, tags: TagIndex) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in bounded batches, each pair of similar sets that have no tag in common."""
        is_pending = np.ones(len(self._sizes), bool)
        for pivot in range(len(is_pending)):
            if not is_pending[pivot]:
                continue
            self.probes += 1
            candidates = self._index.candidates(pivot)
            candidates = candidates[is_pending[candidates]]
            is_pending[pivot] = False
            if len(candidates) == 1:
                continue
            matches, cluster_size = self._verified(pivot, candidates)
            is_pending[matches[:cluster_size]] = False
            if len(matches) > 1:
                differences = self._differences(pivot, matches)
                yield from derive_links(
                    matches, cluster_size, self._sizes, differences, tags, self._rule
                )

    def _against(
        self, pivot: int, set_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pivot's tokens, the given sets' tokens, and each token's clamped insertion index in the pivot."""
        pivot_tokens = self._tokens[self._offsets[pivot] : self._offsets[pivot + 1]]
        tokens = self._tokens[ranges(self._offsets[set_ids], self._sizes[set_ids])]
        return pivot_tokens, tokens, pivot_tokens[:-1].searchsorted(tokens)

    def _verified(self, pivot: int, candidates: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the pivot's matches at the lowered threshold, with cluster members first, and the cluster size."""
        pivot_tokens, tokens, positions = self._against(pivot, candidates)
        sizes = self._sizes[candidates]
        overlaps = np.add.reduceat(
            pivot_tokens[positions] == tokens, lengths_to_offsets(sizes)[:-1]
        )
        is_similar = overlaps >= self._lowered.overlap_needed(len(pivot_tokens), sizes)
        in_cluster = overlaps >= self._related.overlap_needed(len(pivot_tokens), sizes)
        return np.concatenate(
            [candidates[in_cluster], candidates[is_similar & ~in_cluster]]
        ), int(in_cluster.sum())

    def _differences(self, pivot: int, matches: np.ndarray) -> SmallSets:
        """Return the symmetric difference between each match and the pivot."""
        pivot_tokens, tokens, positions = self._against(pivot, matches)
        set_ids = lengths_to_segment_ids(self._sizes[matches])
        is_shared = pivot_tokens[positions] == tokens
        is_missing = np.ones((len(matches), len(pivot_tokens)), bool)
        is_missing[set_ids[is_shared], positions[is_shared]] = False
        missing_set_ids, missing_positions = is_missing.nonzero()
        return SmallSets(
            len(matches),
            np.append(missing_set_ids, set_ids[~is_shared]),
            np.append(pivot_tokens[missing_positions], tokens[~is_shared]),
        )
