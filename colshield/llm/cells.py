"""Partition groups of items into bounded-size cells so that each candidate pair is co-located and counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.sources.storage import materialize

_SHARED_CELLS_PER_BUDGET = 8


def assign_to_cells(groups: DataFrame, payloads: DataFrame, budget: int) -> DataFrame:
    """Replicate each item's ``payloads`` row to every ``cell`` that needs it, with its ``tags`` for that cell.

    ``groups`` has ``anchor``, ``item``, ``weight`` and a nullable ``settled``. Items with the same non-null
    ``settled`` value are compared elsewhere and need not be co-located. A cell must count only the pairs that share
    no tag: the others are compared elsewhere or also appear in an earlier cell.

    Small groups share cells. A large group is split into slices of half the ``budget``, with one cell per pair of
    slices, unless both slices hold the group's most common ``settled`` value.
    """
    settled_modes = groups.groupBy("anchor").agg(
        F.mode("settled", deterministic=True).alias("usual")
    )
    matches_mode = F.coalesce(F.col("settled") == F.col("usual"), F.lit(False))
    members = groups.join(
        materialize(settled_modes.dropna()), "anchor", "left"
    ).withColumn("rests", matches_mode)

    def count_slices(condition: Column) -> Column:
        return F.least(
            F.ceil(2 * F.sum(F.when(condition, F.col("weight"))) / budget),
            F.count_if(condition),
        )

    aggs = {
        "total": F.sum("weight"),
        "active": count_slices(~F.col("rests")),
        "resting": count_slices(F.col("rests")),
    }
    totals = members.groupBy("anchor").agg(
        F.count("*").alias("n"), *[expr.alias(name) for name, expr in aggs.items()]
    )
    totals = materialize(totals.filter((F.col("n") > 1) & (F.col("active") > 0)))
    shared_size = budget // _SHARED_CELLS_PER_BUDGET + 1
    is_small = F.col("total") < shared_size
    n_shared = (
        totals.filter(is_small).agg(F.sum("total")).first()[0] or 0
    ) // shared_size + 1

    cells = F.when(
        is_small, F.array(F.pmod(F.xxhash64("anchor"), F.lit(n_shared)))
    ).otherwise(_tiles())
    assignments = members.join(totals, "anchor").select(
        "item", "settled", F.explode(cells).alias("cell")
    )
    per_item = assignments.groupBy("item").agg(
        F.max("settled").alias("settled"), F.collect_set("cell").alias("cells")
    )
    earlier_cells = F.filter("cells", lambda other: other < F.col("cell"))
    tags = F.when(F.col("settled").isNull(), earlier_cells).otherwise(
        F.array_append(earlier_cells, F.xxhash64("settled"))
    )
    replicated = payloads.join(per_item, "item").withColumn("cell", F.explode("cells"))
    return replicated.select(*payloads.columns, "cell", tags.alias("tags"))


def _tiles() -> Column:
    """Return the ids of the cells that pair an item's slice with other slices. Active slices are numbered first."""
    n_active = F.col("active")
    n_settled = F.col("resting")
    item_hash = F.xxhash64("item")
    slice_id = F.when(
        F.col("rests"), n_active + F.pmod(item_hash, n_settled)
    ).otherwise(F.pmod(item_hash, n_active))
    n_partners = F.when(F.col("rests"), n_active).otherwise(
        F.greatest(n_active + n_settled, F.lit(2))
    )
    partners = F.array_remove(F.sequence(F.lit(0), n_partners - 1), slice_id)
    return F.transform(
        partners,
        lambda other: F.xxhash64(
            "anchor", F.least(slice_id, other), F.greatest(slice_id, other)
        ),
    )
