"""Numpy helpers for the ragged arrays and 64-bit hashes that tasks work on."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finaliser of SplitMix64."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each piece starts when pieces of these lengths lie end to end, followed by the total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of pieces that lie end to end, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length``, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every stretch over which all keys stay the same."""
    changes = np.zeros(len(keys[0]), bool)
    changes[:1] = True
    for key in keys:
        changes[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def segment_value_counts(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values of each piece in ascending order, as piece number, value and count."""
    values = values.copy()
    offsets = lengths_to_offsets(lengths).tolist()
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()
    owners = lengths_to_segment_ids(lengths)
    firsts, counts = runs(owners, values)
    return owners[firsts], values[firsts], counts


def portions(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh at most ``budget``; a heavier element is a slice of its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_list_array(lists: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """The lengths and the flat values of a list column. A null list is empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return to_numpy(lists.value_lengths().fill_null(0)).astype(np.int64), to_numpy(
        lists.flatten()
    )


def to_numpy(column: ArrowColumn) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


class HashIndex:
    """Finds evenly spread 64-bit hashes in a fixed list, in about one probe each."""

    def __init__(self, hashes: np.ndarray):
        order = np.argsort(hashes)
        self._bits = len(hashes).bit_length() + 2
        self._sorted = np.append(hashes[order], np.iinfo(np.int64).max)
        self._places = np.append(order, -1).astype(np.int32)
        per_slot = np.bincount(self._slots(hashes), minlength=1 << self._bits)
        self._first_of_slot = lengths_to_offsets(per_slot).astype(np.int32)

    def __len__(self) -> int:
        return len(self._places) - 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash in the list, or -1."""
        at = self._first_of_slot[self._slots(hashes)].astype(np.int64)
        behind = np.flatnonzero(self._sorted[at] < hashes)
        while behind.size:
            at[behind] += 1
            behind = behind[self._sorted[at[behind]] < hashes[behind]]
        return np.where(self._sorted[at] == hashes, self._places[at], -1)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self._bits)) + (1 << (self._bits - 1))
