"""Detect and collapse periodic runs in texts: spans in which a sequence of words repeats consecutively.

In a run of period ``q`` and length ``n``, ``n - q`` consecutive words equal the word ``q`` positions later. A grid
with that spacing therefore hits every such run, and the grid sizes over all periods form a harmonic sum. At each grid
point, two longest common extension (LCE) queries on the text's grammar give the exact boundaries of the run. Words are
compared by their bytes, not by hashes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from colshield.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    runs,
    to_list_array,
    to_numpy,
)
from colshield.llm.corpus import with_struct_fields
from colshield.llm.recompression import Grammar
from colshield.llm.words import TokenizedTexts, map_texts_to_struct

_GRID_POINTS_PER_BATCH = 1 << 18
_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, n_dropped long, collapsed_text string"


class _Runs(NamedTuple):
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray

    def take(self, selector: np.ndarray) -> "_Runs":
        return _Runs(*(field[selector] for field in self))

    def primitive(self) -> "_Runs":
        """Deduplicate spans, keeping the smallest period. Its multiples give the same span (Fine and Wilf, 1965)."""
        sorted_runs = self.take(np.lexsort((self.period, self.length, self.start)))
        return sorted_runs.take(runs(sorted_runs.start, sorted_runs.length)[0])


def find_periodic_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Add ``n_words``, ``runs`` (sorted by start and period), ``n_dropped`` and ``collapsed_text`` for each text.

    Words are split on ASCII whitespace and indexed from 0. Each run has a ``start``, a ``length`` of at least
    ``min_words`` words and ``min_repeats`` periods, and its smallest ``period``. Runs are maximal, and may overlap or
    nest. Any word that lies in a run after that run's first period is dropped, along with its preceding whitespace.

    This is a single pass with no shuffle. Each row's result depends only on its full text, so ids may be null or
    duplicated. Texts with no runs, including null and empty ones, are returned unchanged in ``collapsed_text``. A task
    needs about 200 bytes per word of its longest text. Existing columns with the same names are replaced, and empty
    input returns no rows.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats at least twice")

    def process_batch(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        words = TokenizedTexts(texts)
        found = _find_runs(words, min_repeats, min_words)
        text_ids = words.offsets.searchsorted(found.start, "right") - 1
        run_structs = pa.StructArray.from_arrays(
            [found.start - words.offsets[text_ids], *found[1:]], _Runs._fields
        )
        drop_starts, drop_ends = _merge_ranges(
            found.start + found.period, found.start + found.length
        )
        drop_text_ids = words.offsets.searchsorted(drop_starts, "right") - 1
        return {
            "n_words": words.counts,
            "runs": to_list_array(
                np.bincount(text_ids, minlength=len(texts)), run_structs
            ),
            "n_dropped": np.bincount(
                drop_text_ids, drop_ends - drop_starts, len(texts)
            ),
            "collapsed_text": _remove_word_ranges(
                texts, words, drop_text_ids, drop_starts, drop_ends
            ),
        }

    return with_struct_fields(
        docs,
        map_texts_to_struct(process_batch, _RESULT_SCHEMA),
        ["n_words", "runs", "n_dropped", "collapsed_text"],
    )


def _find_runs(words: TokenizedTexts, min_repeats: int, min_words: int) -> _Runs:
    """Find the runs of all texts, indexed as in ``words``. Texts share one grammar, separated by unique sentinels."""
    encoded = pc.dictionary_encode(words.take(np.arange(words.offsets[-1])))
    sentinels = np.arange(len(words.offsets))
    sequence = np.insert(
        to_numpy(encoded.indices), words.offsets, len(encoded.dictionary) + sentinels
    )
    sentinel_positions = words.offsets + sentinels
    forward_grammar = Grammar.of(sequence)
    reverse_grammar = forward_grammar.mirrored()

    def min_run_length(period: np.ndarray) -> np.ndarray:
        return np.maximum(min_words, min_repeats * period)

    n_periods = words.counts // min_repeats
    text_ids = lengths_to_segment_ids(n_periods)
    periods = ranges(1, n_periods)
    spacing = min_run_length(periods) - periods
    run_batches = [_Runs(*np.zeros((3, 0), np.int64))]
    for grid_ids, steps in _iter_grid_points(
        (words.counts[text_ids] - periods) // spacing
    ):
        position, period = (
            sentinel_positions[text_ids[grid_ids]] + (steps + 1) * spacing[grid_ids],
            periods[grid_ids],
        )
        matches = np.flatnonzero(sequence[position] == sequence[position + period])
        position, period = position[matches], period[matches]
        right_lce = forward_grammar.extension(position, position + period)
        left_lce = reverse_grammar.extension(
            len(sequence) - position, len(sequence) - position - period
        )
        candidates = _Runs(position - left_lce, left_lce + right_lce + period, period)
        run_batches.append(
            candidates.take(candidates.length >= min_run_length(period)).primitive()
        )

    distinct_runs = _Runs(*np.hstack(run_batches)).primitive()
    sorted_runs = distinct_runs.take(
        np.lexsort((distinct_runs.period, distinct_runs.start))
    )
    return sorted_runs._replace(
        start=sorted_runs.start - sentinel_positions.searchsorted(sorted_runs.start)
    )


def _iter_grid_points(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the points of grids with the given sizes in bounded batches, as ``(grid id, index within grid)`` arrays."""
    offsets = lengths_to_offsets(sizes)
    for low in range(0, offsets[-1], _GRID_POINTS_PER_BATCH):
        high = min(low + _GRID_POINTS_PER_BATCH, offsets[-1])
        first = offsets.searchsorted(low, "right") - 1
        last = offsets.searchsorted(high)
        grid_ids = first + lengths_to_segment_ids(
            np.diff(offsets[first : last + 1].clip(low, high))
        )
        yield grid_ids, np.arange(low, high) - offsets[grid_ids]


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping half-open ranges and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] > ends[:-1]
    return starts[is_new_range], ends[np.roll(is_new_range, -1)]


def _remove_word_ranges(
    texts: pa.Array,
    words: TokenizedTexts,
    text_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Remove the sorted word ranges ``[starts, ends)`` from the texts. No range may include a text's first word."""
    byte_ranges = np.column_stack([words.ends[starts - 1], words.ends[ends - 1]])
    edited_texts = []
    for offset, n_ranges in zip(*runs(text_ids), strict=True):
        text_start, next_text_start = words.text_starts[
            text_ids[offset] : text_ids[offset] + 2
        ]
        bounds = [
            text_start,
            *byte_ranges[offset : offset + n_ranges].ravel().tolist(),
            next_text_start - 1,
        ]
        edited_texts.append(
            b"".join(
                words.data[low:high]
                for low, high in zip(bounds[::2], bounds[1::2], strict=True)
            )
        )
    is_edited = pa.array(np.bincount(text_ids, minlength=len(texts)) > 0)
    return pc.replace_with_mask(texts, is_edited, pa.array(edited_texts, texts.type))
