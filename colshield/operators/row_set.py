"""Apply a row selection from a narrow scan to a wide scan of the same files, without shuffling the wide rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshield.functions.columns import column
from colshield.sources.storage import materialize

# Maximum number of blocks to broadcast. Each block is under 1 KB, and this many cover 268 million rows.
BROADCAST_BLOCKS = 2**16

# One bit per row: a word covers 2**6 rows and a block covers 2**12.
_WORD_SHIFT, _BLOCK_SHIFT = 6, 12


class RowBitmap:
    """A bitmap that marks the rows of ``members_df`` within a set of files, using one bit per row.

    Rows are identified by the ``file`` and ``place`` (row index in the file) columns, so keys may be duplicated or null.
    Bitmaps of up to ``BROADCAST_BLOCKS`` blocks are broadcast. Larger ones use a sort-merge join on file and block.
    """

    def __init__(self, members_df: DataFrame, file: str, place: str):
        self._file = column(file)
        self._block = F.shiftright(column(place), _BLOCK_SHIFT)
        self._word = F.shiftright(column(place) % 2**_BLOCK_SHIFT, _WORD_SHIFT).cast(
            "tinyint"
        )
        self._bit = F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            (column(place) % 2**_WORD_SHIFT).cast("int"),
        )

        by_word = members_df.groupBy(
            self._file.alias("_file"),
            self._block.alias("_block"),
            self._word.alias("word"),
        )
        words_df = by_word.agg(F.bit_or(self._bit).alias("bits"))
        word_map = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
        self._blocks = materialize(
            words_df.groupBy("_file", "_block").agg(word_map.alias("_words"))
        )
        self.is_broadcast = self._blocks.count() <= BROADCAST_BLOCKS

    def flag(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column ``flag_col`` indicating whether each row is in the bitmap."""
        blocks_df = (
            F.broadcast(self._blocks)
            if self.is_broadcast
            else self._blocks.hint("merge")
        )
        joined_df = df.join(
            blocks_df,
            (self._file == blocks_df["_file"]) & (self._block == blocks_df["_block"]),
            "left",
        )
        bits = F.coalesce(F.try_element_at(blocks_df["_words"], self._word), F.lit(0))
        return joined_df.withColumn(flag_col, bits.bitwiseAND(self._bit) != 0).drop(
            *[blocks_df[c] for c in blocks_df.columns]
        )
