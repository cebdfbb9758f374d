"""Tests for operators on large and skewed data: correctness, partition balance and query plan efficiency."""

import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from colshield.jobs import exposure, history, profiles, updates
from colshield.operators.changes import merge
from colshield.operators.components import connected_components
from colshield.operators.layout import repartition_for_parallelism
from colshield.operators.ordering import (
    top,
    with_position,
    with_rank,
    with_running_total,
)
from colshield.operators.skew import detect_hot_keys, salted_join
from colshield.sources.storage import create_small_dataframe
from tests.support.compare import assert_rows_equal, get_query_plan, collect_dicts


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which 45% of rows share one hot key and 35% have a null key."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(100))
    key = F.when(bucket < 45, 7).when(bucket >= 80, F.col("id") % 500)
    return spark.range(40_000).select(
        "id", key.alias("key"), F.when(bucket > 9, bucket).alias("rank")
    )


def largest_task_share(df):
    partition_sizes = Counter(
        row["task"]
        for row in collect_dicts(df.withColumn("task", F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_running_total_matches_window_function_with_balanced_partitions(
    as_if_large, skewed, groups
):
    amount = F.col("id") % 5 - 2
    window = Window.partitionBy(*groups)
    actual_df = with_running_total(
        skewed, "so_far", amount, ["rank", "id"], groups, total_as="total"
    )
    expected_df = skewed.select(
        "*",
        F.sum(amount).over(window.orderBy("rank", "id")),
        F.sum(amount).over(window),
    )
    assert_rows_equal(actual_df, collect_dicts(expected_df))
    assert largest_task_share(actual_df) < 0.3


@pytest.mark.parametrize(
    "words",
    [[], [None], ["b", None, "", "B", "가", "😀", "\N{REPLACEMENT CHARACTER}", "a "]],
)
def test_positions_follow_code_point_order_with_nulls_first(spark, words):
    df = create_small_dataframe(
        spark, [{"word": word} for word in words], "word string"
    )
    sorted_words = sorted(words, key=lambda word: (word is not None, word))
    assert_rows_equal(
        with_position(df, "place", ["word"]),
        [(word, position) for position, word in enumerate(sorted_words, 1)],
    )


def test_rank_filter_does_not_duplicate_subqueries_in_plan(spark):
    ranked_df = with_rank(
        spark.range(1_000), "rank", ["id"], pa.table({"id": range(0, 1_000, 2)})
    )
    filtered_df = ranked_df.filter(F.col("rank") == 7)
    assert_rows_equal(filtered_df, [(12, 7), (13, 7)])
    subquery_counts = [
        str(df._jdf.queryExecution().optimizedPlan()).count("scalar-subquery")
        for df in (filtered_df, ranked_df)
    ]
    assert 0 < subquery_counts[0] <= subquery_counts[1]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_and_null_keys(
    spark, as_if_large, skewed, how
):
    lookup_df = spark.range(400).select(
        F.nullif("id", F.lit(3)).alias("key"), (F.col("id") * 2).alias("double")
    )
    unsalted_df = skewed.join(lookup_df, "key", how)
    salted_df = salted_join(skewed, lookup_df, ["key"], spread_by=["id"], how=how)
    assert salted_df.columns == unsalted_df.columns
    assert_rows_equal(salted_df, collect_dicts(unsalted_df))
    assert largest_task_share(salted_df) < 0.3 < largest_task_share(unsalted_df)


@pytest.mark.parametrize("size", [100_000, 3_000_000])
def test_hot_key_count_does_not_grow_with_input_size(spark, size):
    df = spark.range(size).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500)
    )
    assert_rows_equal(detect_hot_keys(df, ["key"]).select("key"), [(-1,)])
    assert detect_hot_keys(df, ["id"]) is None


def test_connected_components_finds_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(1000, 9000), 200)
    edges_by_component = {
        frozenset(chain): list(pairwise(chain)),
        frozenset(range(100, 400)): [(leaf, 399) for leaf in range(100, 399)],
        frozenset([-1, 2, 2**62]): [(-1, 2), (2, 2**62), (2**62, -1), (2, -1), (2, 2)],
    }
    edges = [
        edge
        for component_edges in edges_by_component.values()
        for edge in component_edges
    ] + [(5, 5), (6, None)]

    nodes_by_label = {}
    for node, label in connected_components(spark.createDataFrame(edges)).collect():
        nodes_by_label.setdefault(label, []).append(node)
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(
        map(sorted, edges_by_component)
    )


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_query_plan(
        repartition_for_parallelism(spark.range(99, numPartitions=parallelism))
    )
    assert repartition_for_parallelism(
        spark.range(99, numPartitions=1)
    ).rdd.getNumPartitions() == min(parallelism, 8)


def test_scans_prune_unused_columns(spark, odd_dir):
    plan = get_query_plan(profiles.protection_coverage(spark, odd_dir), "formatted")
    assert (
        "ReadSchema: struct<recipient_name:string,recipient_phone:string,created_at:timestamp_ntz>"
        in plan
    )


def test_patch_table_filter_is_pushed_down_to_scan(spark, odd_dir):
    assert "EqualTo(table_name,tb_order_item)" in get_query_plan(
        updates.audit_patch_conflicts(spark, odd_dir), "formatted"
    )


@pytest.mark.parametrize(
    "job", [history.run_step_history, exposure.ciphertext_frequency]
)
def test_top_n_applies_partial_limit_before_shuffle(spark, odd_dir, job):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_query_plan(job(spark, odd_dir)).splitlines()
    )


def test_run_history_ranks_only_ids_and_limits_before_shuffle(
    spark, odd_dir, monkeypatch
):
    ranking_plans = []

    def top_spy(df, *args):
        ranking_plans.append(get_query_plan(df))
        return top(df, *args)

    monkeypatch.setattr("colshield.operators.history.top", top_spy)
    assert "In(job_execution_id" in get_query_plan(
        history.run_history(spark, odd_dir), "formatted"
    )
    assert "exit_message" not in ranking_plans[0]
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in ranking_plans[0].splitlines()
    )


def test_merge_broadcasts_small_change_feed(warehouse):
    merged_df = merge(
        warehouse.read("tb_order"),
        warehouse.read("order_feed"),
        ["order_id"],
        "updated_at",
        "change_id",
    )
    assert "LeftOuter, BuildRight" in get_query_plan(
        merged_df
    ) and "SortMergeJoin" not in get_query_plan(merged_df)
