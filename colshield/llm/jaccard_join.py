"""An exact Jaccard self-join on word shingles, using set-relation skipping.

1. Documents with identical shingle sets are deduplicated into one item, so duplicates add no further cost.
2. Each item's prefix (its rarest shingles) is added to an inverted index, and each posting list is split into
   blocks by set size. Block headers are aggregates, so they stay small even for a list that covers a third of
   the corpus. Comparing headers gives the last prefix position to read in each block; most blocks are pruned.
3. Prefixes are slightly longer than the minimum, so an item with a true match retains several entries, while
   one that shares a shingle by chance does not. Only the former are partitioned into cells, each of which runs
   :class:`SetSimilarityJoin`.
4. If a family of near-duplicates is too large for one cell, its internal links are computed separately, using
   only the differences between its members.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshield.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    ranges,
    runs,
    to_list_array,
    to_numpy,
)
from colshield.llm.cells import assign_to_cells
from colshield.llm.corpus import select_keyed_texts
from colshield.llm.families import count_family_links, find_families
from colshield.llm.links import LINK_COUNT_SCHEMA, LinkAccumulator, with_components
from colshield.llm.set_index import (
    JaccardThreshold,
    SetSimilarityJoin,
    TagIndex,
    find_candidate_blocks,
)
from colshield.llm.shingles import Shingler, fit_shingler
from colshield.llm.words import iter_text_chunks
from colshield.sources.storage import materialize

_HEADERS_PER_GROUP = 100_000
_BLOCK_SCHEMA = (
    "token long, size long, anchor long, reach long, spare long, needed long"
)


def jaccard_join(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, cell_shingles: int = 1_000_000
) -> DataFrame:
    """Link documents whose sets of ``n``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per ``doc_id`` with ``n_shingles``, ``n_links`` (the number of other documents directly
    linked to it), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has
    that id). There are no false negatives. Shingles are compared by 56-bit hashes. ``cell_shingles`` limits
    how many shingles a task holds in memory and does not affect the result.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``n`` words forms a single
    shingle. A null or blank text has no shingles and no links. Long texts are never truncated.
    Rows with the same id are treated as one document, represented by the text with the highest hash. Rows
    with a null id are dropped, other columns are ignored, and an empty input produces an empty result.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be positive and threshold must lie in (0, 1]")
    texts = select_keyed_texts(docs)
    jaccard = JaccardThreshold(Fraction(threshold).limit_denominator(10**6))
    shingler = fit_shingler(texts, n)
    profiles = materialize(_build_shingle_profiles(texts, shingler, jaccard))

    selected_profile = F.max(F.struct("text_key", "size", "digest")).alias("chosen")
    members = materialize(
        profiles.groupBy("doc_id").agg(selected_profile).select("doc_id", "chosen.*")
    )
    representative = F.min(F.struct(F.col("doc_id").alias("item"), "text_key")).alias(
        "first"
    )
    distinct_sets = (
        members.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(representative, F.count("*").alias("copies"))
    )
    items = materialize(distinct_sets.select("digest", "copies", "first.*"))

    def join_items(df: DataFrame, selected_items: DataFrame) -> DataFrame:
        return df.withColumnRenamed("doc_id", "item").join(
            selected_items.drop("digest"), ["item", "text_key"]
        )

    n_entries = profiles.agg(F.sum(F.col("size") * (1 - threshold) + 1)).first()[0] or 0
    groups = _find_candidate_groups(
        join_items(profiles, items), int(n_entries), jaccard
    )
    candidates = join_items(
        texts, items.join(groups, "item", "left_semi")
    ).dropDuplicates(["item", "text_key"])
    link_counts = _count_links(
        materialize(candidates.drop("text_key")),
        groups,
        shingler,
        jaccard,
        cell_shingles,
    )
    shingle_counts = members.select(
        "doc_id", F.col("size").alias("n_shingles"), "digest"
    )
    return with_components(shingle_counts, items, link_counts, "doc_id")


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_join` component, preserving all columns.

    Rows with the same id are deduplicated to one row containing the text that represented them in the join.
    Rows with a null id or no words belong to no component and are retained.
    """
    dropped_ids = jaccard_join(docs, n, threshold).filter("NOT kept").select("doc_id")
    id_counts = docs.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.count("doc_id").alias("rows")
    )
    duplicate_ids = materialize(id_counts.filter("rows > 1").select("doc_id"))
    excluded_ids = materialize(dropped_ids.union(duplicate_ids))
    unique_docs = docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
    if duplicate_ids.isEmpty():
        return unique_docs
    retained_ids = duplicate_ids.join(dropped_ids, "doc_id", "left_anti")
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        retained_ids, "doc_id", "left_semi"
    )
    deduped = rows.groupBy("doc_id").agg(
        F.max_by("row", F.xxhash64(F.col("row.text").cast("string"))).alias("row")
    )
    return unique_docs.union(deduped.select("row.*"))


def _build_shingle_profiles(
    texts: DataFrame, shingler: Shingler, jaccard: JaccardThreshold
) -> DataFrame:
    """Compute the size, digest and prefix of each text's shingle set."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sizes, tokens = shingler.sets(chunk["text"])
            offsets, lengths = lengths_to_offsets(sizes), np.minimum(
                sizes, jaccard.prefix_length(sizes) + jaccard.spare(sizes)
            )
            digests = [
                xxhash.xxh3_128_digest(row) if row.size else None
                for row in np.split(tokens, offsets[1:-1])
            ]
            prefixes = to_list_array(lengths, tokens[ranges(offsets[:-1], lengths)])
            columns = [
                chunk["doc_id"],
                chunk["text_key"],
                pa.array(sizes),
                pa.array(digests, pa.binary()),
                prefixes,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "text_key", "size", "digest", "prefix"]
            )

    return texts.mapInArrow(
        profile_batches,
        "doc_id long, text_key long, size long, digest binary, prefix array<long>",
    )


def _find_candidate_groups(
    prefixes: DataFrame, n_entries: int, jaccard: JaccardThreshold
) -> DataFrame:
    """Return ``(anchor, item, size)`` rows such that any two similar items share an anchor (the blocking key)."""

    def prune_blocks(headers: pa.Table) -> pa.Table:
        headers = headers.sort_by([("token", "ascending"), ("size", "ascending")])
        token, size, position, entries, item = (
            to_numpy(headers[name])
            for name in ("token", "size", "position", "entries", "item")
        )
        selected, max_position, chain_ids = find_candidate_blocks(
            token, size, position, entries, jaccard
        )
        starts, lengths = runs(chain_ids)
        anchor = np.repeat(np.minimum.reduceat(item[selected], starts), lengths)
        bounds = {
            "reach": max_position,
            "spare": jaccard.spare(size[selected]),
            "needed": jaccard.shared_entries(size[selected]),
        }
        return pa.table(
            {
                "token": token[selected],
                "size": size[selected],
                "anchor": anchor,
                **bounds,
            }
        )

    entries = prefixes.select(
        "item", "size", F.posexplode("prefix").alias("position", "token")
    )
    headers = entries.groupBy("token", "size").agg(
        F.min("position").alias("position"),
        F.count("*").alias("entries"),
        F.min("item").alias("item"),
    )
    bucket = F.pmod("token", F.lit(n_entries // _HEADERS_PER_GROUP + 1))
    blocks = headers.withColumn("group", bucket).groupBy("group")
    blocks = materialize(blocks.applyInArrow(prune_blocks, _BLOCK_SCHEMA))
    matched = entries.join(blocks, ["token", "size"]).filter(
        F.col("position") <= F.col("reach") + F.col("spare")
    )
    anchors = F.collect_set(
        F.when(F.col("position") <= F.col("reach"), F.col("anchor"))
    )
    per_item = matched.groupBy("item", "size", "needed").agg(
        F.count("*").alias("entries"), anchors.alias("anchors")
    )
    candidates = per_item.filter(F.col("entries") >= F.col("needed"))
    groups = materialize(
        candidates.select(F.explode("anchors").alias("anchor"), "item", "size")
    )

    # The posting lists of one near-duplicate family have different anchors, but those anchors appear in each
    # other's groups, so the groups can be merged.
    min_anchors = materialize(
        groups.groupBy(F.col("item").alias("member")).agg(F.min("anchor").alias("into"))
    )
    joined = groups.join(min_anchors, F.col("anchor") == F.col("member"), "left")
    return materialize(
        joined.select(
            F.least("anchor", "into").alias("anchor"), "item", "size"
        ).distinct()
    )


def _count_links(
    texts: DataFrame,
    groups: DataFrame,
    shingler: Shingler,
    jaccard: JaccardThreshold,
    budget: int,
) -> DataFrame:
    def join_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("item")
        accumulator = LinkAccumulator(to_numpy(cell["item"]), to_numpy(cell["copies"]))
        for left, right in SetSimilarityJoin(
            *shingler.sets(cell["text"]), jaccard
        ).links(TagIndex(*from_list_array(cell["tags"]))):
            accumulator.add(left, right)
        return accumulator.to_table()

    def count_cell_links(weighted: DataFrame) -> DataFrame:
        return (
            assign_to_cells(weighted, texts, budget)
            .groupBy("cell")
            .applyInArrow(join_cell, LINK_COUNT_SCHEMA)
        )

    weighted = groups.withColumnRenamed("size", "weight")
    families = find_families(texts, groups, shingler, budget)
    if families is None:
        return count_cell_links(
            weighted.withColumn("settled", F.lit(None).cast("long"))
        )
    with_family_ids = weighted.join(
        families.select("item", F.col("family").alias("settled")), "item", "left"
    )
    return count_cell_links(materialize(with_family_ids)).unionByName(
        count_family_links(families, jaccard, budget)
    )
