"""Exact nearest neighbours of sparse vectors with a block-max inverted index (Ding and Suel, SIGIR 2011)."""

from typing import NamedTuple

import numpy as np

from colshield.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    portions,
    ranges,
    runs,
)

_CELLS_PER_BATCH = 1 << 20
_DIGITS = 12


class SparseRows(NamedTuple):
    """Sparse vectors with positive weights, stored as flattened ragged arrays."""

    lengths: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        entries = ranges(lengths_to_offsets(self.lengths)[rows], self.lengths[rows])
        return SparseRows(
            self.lengths[rows], self.terms[entries], self.weights[entries]
        )


class BlockMaxIndex:
    """Posting lists split into blocks of consecutive rows, with the maximum weight of each term in each block.

    The maxima give an upper bound on the dot product of a query with any row in a block. A query scans blocks in
    descending order of that bound and stops at the first that cannot beat its k-th best score. Only non-empty
    posting lists are stored, so the index size scales with the number of postings rather than terms times blocks.
    """

    def __init__(self, rows: SparseRows, n_terms: int, block_size: int = 128):
        self._block_size = block_size
        self._n_blocks = len(rows.lengths) // block_size + 1
        blocks, row_offsets = np.divmod(
            lengths_to_segment_ids(rows.lengths), block_size
        )
        list_keys = rows.terms * self._n_blocks + blocks
        order = np.argsort(list_keys, kind="stable")
        self._places = row_offsets[order].astype(np.int32)
        self._weights = rows.weights[order]
        starts, lengths = runs(list_keys[order])
        # Append an empty sentinel list so that lookups of missing lists stay in bounds.
        self._lists = np.append(list_keys[order][starts], n_terms * self._n_blocks)
        self._offsets = lengths_to_offsets(np.append(lengths, 0))
        self._maxima = np.maximum.reduceat(self._weights, starts)
        self._first_list = self._lists.searchsorted(
            np.arange(n_terms + 1) * self._n_blocks
        )
        self.blocks_read = 0

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive dot product for each query, along with their scores.

        Scores are rounded to 12 decimals and ties go to the lower row index. Results with fewer than ``k`` matches
        are padded with row -1 and score 0.
        """
        rows = np.full((len(queries.lengths), k), -1)
        scores = np.zeros((len(queries.lengths), k))
        non_empty = np.flatnonzero(queries.lengths)
        for batch in portions(
            queries.lengths[non_empty] * max(self._n_blocks, self._block_size),
            _CELLS_PER_BATCH,
        ):
            rows[non_empty[batch]], scores[non_empty[batch]] = self._search(
                queries.take(non_empty[batch]), k
            )
        return rows, scores

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        bounds = self._bounds(queries)
        rows = np.full((len(bounds), k), -1)
        scores = np.zeros((len(bounds), k))
        active = np.arange(len(bounds))
        for blocks in np.argsort(-bounds, axis=1).T:
            bound = bounds[active, blocks[active]]
            active = active[
                (bound > 0) & (bound + 10.0**-_DIGITS >= scores[active, -1])
            ]
            if not active.size:
                break
            candidates = np.hstack(
                [
                    rows[active],
                    blocks[active, None] * self._block_size
                    + np.arange(self._block_size),
                ]
            )
            candidate_scores = np.hstack(
                [scores[active], self._products(queries.take(active), blocks[active])]
            )
            top_k = np.lexsort((candidates, -candidate_scores))[:, :k]
            rows[active], scores[active] = np.take_along_axis(
                candidates, top_k, 1
            ), np.take_along_axis(candidate_scores, top_k, 1)
        return rows, scores

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        """Return an upper bound on the dot product for each query and block."""
        first_list = self._first_list[queries.terms]
        n_lists = self._first_list[queries.terms + 1] - first_list
        list_idx = ranges(first_list, n_lists)
        flat_idx = (
            np.repeat(lengths_to_segment_ids(queries.lengths) * self._n_blocks, n_lists)
            + self._lists[list_idx] % self._n_blocks
        )
        term_bounds = np.repeat(queries.weights, n_lists) * self._maxima[list_idx]
        return np.bincount(
            flat_idx, term_bounds, len(queries.lengths) * self._n_blocks
        ).reshape(-1, self._n_blocks)

    def _products(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Return the dot products of each query with all rows in its block."""
        self.blocks_read += len(blocks)
        query_ids = lengths_to_segment_ids(queries.lengths)
        list_keys = queries.terms * self._n_blocks + blocks[query_ids]
        list_idx = self._lists.searchsorted(list_keys)
        lengths = (self._offsets[list_idx + 1] - self._offsets[list_idx]) * (
            self._lists[list_idx] == list_keys
        )
        postings = ranges(self._offsets[list_idx], lengths)
        flat_idx = (
            np.repeat(query_ids * self._block_size, lengths) + self._places[postings]
        )
        term_scores = np.repeat(queries.weights, lengths) * self._weights[postings]
        return (
            np.bincount(flat_idx, term_scores, len(blocks) * self._block_size)
            .round(_DIGITS)
            .reshape(len(blocks), -1)
        )
