"""Run-length grammar built by recompression (Jez, JACM 2016), with longest common extension queries (I, CPM 2017).

Two steps alternate until one symbol remains. Block compression replaces each maximal run ``a...a`` with a rule
``X -> a^k``. Pair compression partitions the symbols into left and right sets, and replaces each left symbol followed
by a right symbol with a rule ``X -> ab``. Both depend only on the symbols, so on every level equal substrings are
parsed identically except at their boundaries.
"""

from dataclasses import dataclass

import numpy as np

from colshield.llm.arrays import mix64


@dataclass(frozen=True)
class Level:
    """One level of the derivation: symbol ``k`` of the next level expands to ``symbols[bounds[k]:bounds[k + 1]]``."""

    symbols: np.ndarray
    bounds: np.ndarray
    of_blocks: bool

    def mirrored(self) -> "Level":
        return Level(
            self.symbols[::-1], self.bounds[-1] - self.bounds[::-1], self.of_blocks
        )

    def parents(self, positions: np.ndarray) -> np.ndarray:
        return self.bounds.searchsorted(positions, "right") - 1

    def agree(self, positions: np.ndarray) -> np.ndarray:
        return self.symbols[positions[0]] == self.symbols[positions[1]]

    def stride(self, positions: np.ndarray) -> np.ndarray:
        """Return each pair's match length within its rules: up to the nearer block end, or 1; 0 on a mismatch."""
        length = (
            (self.bounds[self.parents(positions) + 1] - positions).min(axis=0)
            if self.of_blocks
            else np.int32(1)
        )
        return length * self.agree(positions)


@dataclass(frozen=True)
class Grammar:
    """The derivation of one sequence, stored as levels from the terminals up."""

    levels: list[Level]

    @classmethod
    def of(cls, terminals: np.ndarray) -> "Grammar":
        """Build the grammar of a sequence of small non-negative integers. Its first and last values must be unique."""
        levels, symbols = [], terminals.astype(np.int32)
        while len(symbols) > 1:
            is_block_level = len(levels) % 2 == 0
            bounds = _bounds(
                _block_merge_mask(symbols)
                if is_block_level
                else _pair_merge_mask(symbols, seed=len(levels))
            )
            levels.append(Level(symbols, bounds, is_block_level))
            symbols = _assign_next_symbols(levels[-1])
        return cls(levels)

    def mirrored(self) -> "Grammar":
        """Return the grammar of the reversed sequence."""
        return Grammar([level.mirrored() for level in self.levels])

    def extension(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common extension, in terminals, for each pair of distinct positions.

        The bottom-up pass skips the rest of the partial rule a pair starts in, and ascends while the symbols match. The
        top-down pass skips the common prefix of the two mismatching rules. This takes at most two steps per level.
        """
        positions = np.stack([first, second]).astype(np.int32)
        stack = []
        for level in self.levels:
            if not positions.size:
                break
            is_mid_rule = (level.bounds[level.parents(positions)] != positions).any(
                axis=0
            )
            positions += level.stride(positions) * is_mid_rule
            matched = np.flatnonzero(level.agree(positions))
            stack.append((level, positions, matched))
            positions = level.parents(positions[:, matched]).astype(np.int32)
        for level, child_positions, matched in reversed(stack):
            rule_starts = level.bounds[positions]
            child_positions[:, matched] = rule_starts + level.stride(rule_starts)
            positions = child_positions
        return positions[0] - first


def _block_merge_mask(symbols: np.ndarray) -> np.ndarray:
    """Mark adjacent symbols to merge into one rule. Unique symbols never match, so consecutive ones are merged too."""
    is_unique = (np.bincount(symbols) == 1)[symbols]
    return (symbols[:-1] == symbols[1:]) | (is_unique[:-1] & is_unique[1:])


def _pair_merge_mask(symbols: np.ndarray, seed: int) -> np.ndarray:
    """Mark adjacent symbols to merge into one rule. A hash assigns left or right, merging 1/4 of pairs on average."""
    is_left = mix64(symbols + np.int64(seed << 32)) < 0
    return is_left[:-1] & ~is_left[1:]


def _bounds(merge_mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], ~merge_mask, [True]])).astype(
        np.int32
    )


def _assign_next_symbols(level: Level) -> np.ndarray:
    """Return the next level's symbols. Identical rules share a new symbol, and unmerged symbols are unchanged."""
    starts = level.bounds[:-1]
    sizes = np.diff(level.bounds)
    next_symbols = level.symbols[starts]
    rules = np.flatnonzero(sizes > 1)
    key_suffix = sizes[rules] if level.of_blocks else level.symbols[starts[rules] + 1]
    _, rule_ids = np.unique(
        next_symbols[rules].astype(np.int64) << 32 | key_suffix, return_inverse=True
    )
    next_symbols[rules] = level.symbols.max() + 1 + rule_ids
    return next_symbols
