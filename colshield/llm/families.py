"""Count similarity links within very large families of near-duplicates, using delta encoding against a consensus.

Shuffling full texts to a cell for every pair of slices of such a family would saturate the network. Instead, each
member is reduced to the few shingles in which it differs from the family's consensus set. The symmetric difference
of two members equals the symmetric difference of their deltas. Members very close to the consensus form the core.
The triangle inequality guarantees that every pair in the core is linked, so those links are counted with a single
aggregation and no pairwise comparison.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshield.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    to_numpy,
)
from colshield.llm.cells import assign_to_cells
from colshield.llm.links import LINK_COUNT_SCHEMA, LinkAccumulator, count_clique_links
from colshield.llm.set_index import JaccardThreshold, SmallSets, TagIndex, derive_links
from colshield.llm.shingles import Shingler
from colshield.llm.words import iter_text_chunks
from colshield.sources.storage import materialize

_CONSENSUS_SAMPLE_SIZE = 16
_MAX_DIFFERENCE_RATIO = 0.25
# Fixed weight per member, added to the size of its difference. Bounds the members per cell, and so the cell's runtime.
_MEMBER_WEIGHT = 100


def find_families(
    texts_df: DataFrame, groups_df: DataFrame, shingler: Shingler, budget: int
) -> DataFrame | None:
    """Return ``item``, ``family``, ``copies``, ``size`` and ``difference`` for items near an oversized group's consensus.

    The consensus is a majority vote over a small sample of members. Any set would produce the same links, but a
    central one reduces the work. Returns None if no group exceeds ``budget``.
    """

    def compute_consensus(sample: pa.Table) -> pa.Table:
        tokens, counts = np.unique(shingler.sets(sample["text"])[1], return_counts=True)
        return pa.table(
            {
                "anchor": sample["anchor"][:1],
                "consensus": _lists([tokens[2 * counts > len(sample)]]),
            }
        )

    def compute_differences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            pairs = zip(
                _split_by_lengths(*shingler.sets(chunk["text"])),
                _split_by_lengths(*from_list_array(chunk["consensus"])),
            )
            differences = _lists(
                [
                    np.setxor1d(shingles, consensus, assume_unique=True)
                    for shingles, consensus in pairs
                ]
            )
            yield chunk.select(["item", "anchor", "copies", "size"]).append_column(
                "difference", differences
            )

    totals_df = groups_df.groupBy("anchor").agg(
        F.sum("size").alias("total"), F.count("*").alias("members")
    )
    totals_df = materialize(totals_df.filter(F.col("total") > budget))
    if totals_df.isEmpty():
        return None
    oversized_df = materialize(
        groups_df.join(totals_df, "anchor").join(texts_df, "item")
    )
    sample_df = oversized_df.filter(
        F.pmod(F.xxhash64("item"), F.col("members")) < _CONSENSUS_SAMPLE_SIZE
    )
    consensus_df = materialize(
        sample_df.groupBy("anchor").applyInArrow(
            compute_consensus, "anchor long, consensus array<long>"
        )
    )

    schema = "item long, anchor long, copies long, size long, difference array<long>"
    differences_df = oversized_df.join(consensus_df, "anchor").mapInArrow(
        compute_differences, schema
    )
    near_consensus_df = differences_df.filter(
        F.size("difference") <= _MAX_DIFFERENCE_RATIO * F.col("size")
    )
    member = F.struct(F.col("anchor").alias("family"), "copies", "size", "difference")
    return materialize(
        near_consensus_df.groupBy("item")
        .agg(F.min_by(member, "anchor").alias("member"))
        .select("item", "member.*")
    )


def count_family_links(
    families_df: DataFrame, jaccard: JaccardThreshold, budget: int
) -> DataFrame:
    """Count all links between members of the same family."""

    def count_cell_links(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("item")
        accumulator = LinkAccumulator(to_numpy(cell["item"]), to_numpy(cell["copies"]))
        sizes = to_numpy(cell["size"])
        lengths, tokens = from_list_array(cell["difference"])
        differences = SmallSets(len(cell), lengths_to_segment_ids(lengths), tokens)
        tags = TagIndex(*from_list_array(cell["tags"]))
        for left, right in derive_links(
            np.arange(len(cell)), len(cell), sizes, differences, tags, jaccard
        ):
            accumulator.add(left, right)
        return accumulator.to_table()

    numerator, denominator = jaccard.threshold.as_integer_ratio()
    in_core = F.size("difference").cast("long") * (denominator + numerator) <= F.col(
        "size"
    ) * (denominator - numerator)
    members_df = families_df.withColumn("settled", F.when(in_core, F.col("family")))
    weight = (F.size("difference") + _MEMBER_WEIGHT).alias("weight")
    groups_df = members_df.select(
        F.col("family").alias("anchor"), "item", weight, "settled"
    )
    # Differences are only comparable within a family, so group by family as well as by cell.
    grouped_cells = assign_to_cells(groups_df, families_df, budget).groupBy(
        "cell", "family"
    )
    return grouped_cells.applyInArrow(count_cell_links, LINK_COUNT_SCHEMA).unionByName(
        count_clique_links(members_df.filter(in_core), ["family"])
    )


def _split_by_lengths(lengths: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, lengths_to_offsets(lengths)[1:-1])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array(arrays, pa.list_(pa.int64()))
