"""Aggregate similarity-join links into link counts and connected components without materializing all pairs.

A group of n near-duplicates has O(n^2) links. Each task therefore emits one row per item, containing the number of
links it found for that item and the smallest item in its task-local connected component.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshield.operators.components import connected_components
from colshield.sources.storage import materialize

LINK_COUNT_SCHEMA = "item long, n_links long, root long"


class LinkAccumulator:
    """Accumulate link counts and a union-find forest over items, each representing a group of exact duplicates."""

    def __init__(self, sorted_ids: np.ndarray, copies: np.ndarray):
        self._ids, self._copies = sorted_ids, copies
        self._links = np.zeros(len(copies), np.int64)
        self._roots = np.arange(len(copies))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the items at the given indices. Each link must be added only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (unmerged := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[unmerged]]
            right = self._roots[right[unmerged]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def to_table(self) -> pa.Table:
        linked = np.flatnonzero(self._links)
        roots = self._ids[self._roots[linked]]
        return pa.table(
            {"item": self._ids[linked], "n_links": self._links[linked], "root": roots}
        )


def count_clique_links(members: DataFrame, clique_cols: Sequence[str]) -> DataFrame:
    """Return link counts for items known to be linked to every other item with the same ``clique_cols`` values."""
    totals = materialize(
        members.groupBy(*clique_cols).agg(
            F.sum("copies").alias("everyone"), F.min("item").alias("root")
        )
    )
    n_links = (F.col("everyone") - F.col("copies")).alias("n_links")
    return (
        members.join(totals, list(clique_cols))
        .select("item", n_links, "root")
        .filter(F.col("n_links") > 0)
    )


def with_components(
    members: DataFrame, items: DataFrame, link_counts: DataFrame, id_column: str
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to ``members``, and drop ``digest``.

    ``items`` is a materialized table that maps each digest to its smallest member id (``item``) and its number of
    ``copies``. Exact duplicates are linked to each other. A member with a null digest has no links.
    Both sides of every join are materialized tables or plain shuffles, so that Spark can split skewed join keys.
    """
    link_counts = materialize(link_counts)
    labels = connected_components(link_counts.select("item", "root")).toDF(
        "item", "label"
    )
    component_ids = materialize(
        labels.groupBy("label").agg(F.min("item").alias("component_id"))
    )
    totals = link_counts.groupBy("item").agg(F.sum("n_links").alias("n_links"))
    digest_links = items.join(
        labels.join(component_ids, "label").join(totals, "item"), "item", "left"
    ).select(
        "digest",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "item").alias("component_id"),
    )
    component_id = F.coalesce("component_id", id_column)
    output_cols = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": component_id,
    }
    joined = members.join(
        materialize(digest_links.filter(F.col("n_links") > 0)), "digest", "left"
    )
    return joined.withColumns(
        {**output_cols, "kept": component_id == F.col(id_column)}
    ).drop("digest")
