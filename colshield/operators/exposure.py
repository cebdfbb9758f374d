"""Measure the data that remains readable or inferable during and after column encryption."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colshield.functions.cells import is_blank
from colshield.functions.ciphers import AesEcb
from colshield.functions.columns import any_of, column, text_columns
from colshield.operators.components import connected_components
from colshield.operators.layout import cells, summarise_columns, union_all
from colshield.operators.skew import salted_join
from colshield.sources.storage import materialize
from colshield.spec import TableSpec

# Regexes for plaintext mobile numbers and email addresses, each with a substring that every match contains.
PERSONAL_DATA_PATTERNS = {
    "phone": (r"01[0-9]-[0-9]{4}-[0-9]{4}", "-"),
    "email": (r"[A-Za-z0-9]@[A-Za-z0-9-]+[.][A-Za-z]", "@"),
}

# Below this ratio of distinct values to cells, encrypting duplicates costs more than a shuffle to deduplicate them.
DISTINCT_RATIO_THRESHOLD = 0.6


def count_plaintext_pii(df: DataFrame) -> DataFrame:
    """For every text column, count the non-null cells and the cells that match each PII pattern."""

    def build_metrics(cell: Column) -> dict[str, Column]:
        pii_counts = {
            f"{pii_type}_cells": F.count_if(
                cell.contains(substring) & cell.rlike(pattern)
            )
            for pii_type, (pattern, substring) in PERSONAL_DATA_PATTERNS.items()
        }
        return {"filled_cells": F.count(cell), **pii_counts}

    return summarise_columns(df, text_columns(df), build_metrics)


def compute_target_cardinalities(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per target with exact ``filled_cells`` and approximate ``distinct_cells`` counts."""

    def build_metrics(cell: Column) -> dict[str, Column]:
        return {
            "filled_cells": F.count_if(~is_blank(cell)),
            "distinct_cells": F.approx_count_distinct(cell),
        }

    return summarise_columns(df, spec.targets, build_metrics)


def find_high_cardinality_targets(cardinalities: DataFrame) -> list[str]:
    """Return the targets with mostly distinct values, given the output of :func:`compute_target_cardinalities`."""
    high_cardinality = cardinalities.filter(
        F.col("distinct_cells") > DISTINCT_RATIO_THRESHOLD * F.col("filled_cells")
    )
    return [row["column_name"] for row in high_cardinality.collect()]


def count_tokens(
    df: DataFrame, spec: TableSpec, cipher: AesEcb, high_cardinality: Sequence[str] = ()
) -> DataFrame:
    """Count the cells of each target that will share each ciphertext.

    Values are pre-aggregated so that each is encrypted only once. The extra shuffle is wasted on mostly distinct
    values, so the ``high_cardinality`` targets are encrypted during the scan. Both paths give the same counts.
    """

    def get_non_blank_cells(column_names: Sequence[str]) -> DataFrame:
        return cells(df, column_names).filter(~is_blank(F.col("cell")))

    count_dfs = (
        [get_non_blank_cells(high_cardinality).withColumn("count", F.lit(1))]
        if high_cardinality
        else []
    )
    if low_cardinality := [
        name for name in spec.targets if name not in high_cardinality
    ]:
        count_dfs.append(
            get_non_blank_cells(low_cardinality).groupBy("column_name", "cell").count()
        )
    by_token = union_all(count_dfs).groupBy(
        "column_name", cipher.token(F.col("cell")).alias("token")
    )
    return by_token.agg(F.sum("count").alias("cell_count"))


def get_top_tokens(
    counts: DataFrame,
    group_by: Sequence[str],
    limit: int,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the most frequent tokens in each group, with their share of the group's cells.

    Spark also applies the limit before the window's shuffle, so no task receives a whole column. ``totals`` has one
    row per group with its ``filled_cells``. If it is omitted, ``counts`` is scanned a second time to compute it.
    """
    if totals is None:
        totals = counts.groupBy(*group_by).agg(
            F.sum("cell_count").alias("filled_cells")
        )
    by_frequency = Window.partitionBy(*group_by).orderBy(F.desc("cell_count"), "token")
    ranked = counts.withColumn("token_rank", F.row_number().over(by_frequency)).filter(
        F.col("token_rank") <= limit
    )
    share = (F.col("cell_count") / F.col("filled_cells")).alias("cell_share")
    return ranked.join(totals, list(group_by)).select(
        *group_by, "token_rank", "token", "cell_count", share
    )


def match_by_token(probes: DataFrame, owners: DataFrame, cipher: AesEcb) -> DataFrame:
    """Match probes to owners by deterministic ciphertext, whether or not either side is already encrypted.

    ``probes`` has ``probe_id``, ``owner_id`` and ``cell``; ``owners`` has one ``cell`` per ``owner_id``.
    Each non-blank probe gets its ``token``, the number of ``matches``, the ``first_match``, and whether
    its own owner is among them. Owners are aggregated per token before the join, so a value that is
    frequent on both sides cannot cause a many-to-many join.
    """

    def tokenise(df: DataFrame) -> DataFrame:
        return (
            df.filter(~is_blank(F.col("cell")))
            .withColumn("token", cipher.token(F.col("cell")))
            .drop("cell")
        )

    owners = materialize(tokenise(owners))
    probes = tokenise(probes)
    token_stats = owners.groupBy("token").agg(
        F.count("*").alias("matches"), F.min("owner_id").alias("first_match")
    )

    matched = salted_join(
        probes,
        owners.withColumnRenamed("token", "own_token"),
        ["owner_id"],
        spread_by=["probe_id"],
    )
    matched = salted_join(
        matched, token_stats, ["token"], spread_by=["probe_id"], sample_of=probes
    )
    return matched.select(
        "probe_id",
        "token",
        F.coalesce("matches", F.lit(0)).alias("matches"),
        "first_match",
        F.col("own_token").eqNullSafe(F.col("token")).alias("owner_matches"),
    )


def flag_plaintext_leaks(
    owners: DataFrame,
    df: DataFrame,
    cipher: AesEcb,
    id_column: str,
    search_columns: Mapping[str, str],
) -> DataFrame:
    """Flag the rows that contain the plaintext of their owner's encrypted ``cell``.

    ``owners`` has ``cell`` and a join key that has the same name in ``df``. ``search_columns`` maps
    each flag name to the column to search, and ``leaks`` is true if any flag is set. The cell is
    decrypted only after the join, so no decrypted value is written to a shuffle file.
    """
    (join_key,) = (name for name in owners.columns if name != "cell")
    encrypted_owners = owners.filter(cipher.resembles(F.col("cell")))
    joined = salted_join(
        df, encrypted_owners, [join_key], spread_by=[id_column], how="inner"
    )

    plaintext = F.col("_secret")
    flags = {
        flag: ((plaintext != "") & column(name).contains(plaintext)).eqNullSafe(True)
        for flag, name in search_columns.items()
    }
    flagged = (
        joined.withColumn("_secret", cipher.open(F.col("cell")))
        .withColumns(flags)
        .drop("_secret", "cell")
    )
    return flagged.withColumn("leaks", any_of(map(F.col, flags)))


def find_linkage_groups(
    owners: DataFrame, mentions: DataFrame, cipher: AesEcb
) -> DataFrame:
    """Group owners that are transitively linked by equal ciphertext, returning ``group_id`` and ``group_size``.

    Both inputs have ``owner_id`` and ``cell``; mentions of an unknown owner are ignored. Owners that share
    a value are each linked to the lowest of their ids, which gives the same components as linking all pairs.
    """
    owner_ids = owners.select("owner_id")
    valid_mentions = salted_join(
        mentions.distinct(),
        owner_ids,
        ["owner_id"],
        spread_by=["cell"],
        how="inner",
        sample_of=mentions,
    )
    owner_values = owners.unionByName(valid_mentions).filter(~is_blank(F.col("cell")))
    owner_values = materialize(
        owner_values.select(
            "owner_id", cipher.fingerprint(F.col("cell")).alias("value")
        )
    )

    id_ranges = owner_values.groupBy("value").agg(
        F.min("owner_id").alias("lowest"), F.max("owner_id").alias("highest")
    )
    shared_values = id_ranges.filter(F.col("lowest") < F.col("highest"))
    edges = salted_join(
        owner_values, shared_values, ["value"], spread_by=["owner_id"], how="inner"
    ).select("owner_id", "lowest")

    members = connected_components(edges).toDF("owner_id", "component")
    groups = members.groupBy("component").agg(
        F.min("owner_id").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped = salted_join(
        members, groups, ["component"], spread_by=["owner_id"], how="inner"
    )
    return owner_ids.join(grouped, "owner_id", "left").select(
        "owner_id",
        F.coalesce("group_id", "owner_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
