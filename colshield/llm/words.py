"""Vectorized tokenization and word hashing for batches of texts, avoiding a Python loop over every word."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from colshield.llm.arrays import (
    ArrowColumn,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    portions,
    to_list_array,
    to_numpy,
)

# Word separators: ASCII whitespace, or every non-alphanumeric ASCII character.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

CHUNK_BYTES = 1 << 20

_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)
_ODD_MULTIPLIER = 0x2545F4914F6CDD1D


class TokenizedTexts:
    """The words of a batch of texts, stored as byte ranges in a single buffer. A null text has no words.

    ``counts`` and ``offsets`` map each text to its words. ``lower`` lowercases ASCII A-Z only.
    """

    def __init__(
        self, texts: ArrowColumn, separators: bytes = WHITESPACE, lower: bool = False
    ):
        encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join([b"", *encoded_texts, b" " * 8])
        self.data = data.lower() if lower else data
        self.text_starts = (
            lengths_to_offsets(
                np.fromiter(map(len, encoded_texts), np.int64, len(encoded_texts)) + 1
            )
            + 1
        )

        in_word = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))), bool
        )
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def owners(self) -> np.ndarray:
        return lengths_to_segment_ids(self.counts)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes, hashing eight bytes at a time."""
        starts, lengths = self.starts, self.lengths()
        if prefix_bytes:
            lengths = np.minimum(lengths, prefix_bytes)
        int64_view = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))
        hashes = mix64(
            (int64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths * _ODD_MULTIPLIER
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ int64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            pending = pending[remaining > 8]
        for word_index in pending:
            word_bytes = self.data[
                starts[word_index] : starts[word_index] + lengths[word_index]
            ]
            hashes.view(np.uint64)[word_index] = xxhash.xxh3_64_intdigest(word_bytes)
        return hashes

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as a binary array."""
        bounds = np.append(self._edges, len(self.data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        )
        return words_and_gaps.take(2 * indices).cast(pa.binary())

    def phrases(self, indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` into space-separated phrases with the word counts given by ``lengths``."""
        return pc.binary_join(to_list_array(lengths, self.take(indices)), b" ")


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of the n-gram starting at each position, zero-padding past the end of the input."""
    padded = np.append(hashes, np.zeros(n, np.int64))
    combined = hashes.copy()
    for offset in range(1, n):
        combined *= _ODD_MULTIPLIER
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)


def iter_text_slices(
    texts: ArrowColumn, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts that are small enough to keep a task's arrays in the CPU cache."""
    return portions(to_numpy(pc.binary_length(texts).fill_null(0)), chunk_bytes)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches with a ``text`` column into chunks of about ``chunk_bytes`` bytes."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def map_texts_to_struct(
    func: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]], schema_ddl: str
) -> Column:
    """Apply ``func`` to the ``text`` column in chunks and return a struct column with schema ``schema_ddl``."""
    struct_type = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(struct_type))

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(arrow_fields))]
        for row_slice in iter_text_slices(texts):
            result = pa.record_batch(dict(func(texts[row_slice])))
            columns = [result[field.name].cast(field.type) for field in arrow_fields]
            chunks.append(pa.StructArray.from_arrays(columns, fields=arrow_fields))
        return pa.concat_arrays(chunks)

    return F.arrow_udf(apply_in_chunks, struct_type)(F.col("text").cast("string"))
