"""Test exact deduplication against a brute-force grouping by full text."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from colshield.llm.bloom import BloomFilter
from colshield.llm.exact_dedup import (
    PolynomialHash,
    drop_exact_duplicates,
    fingerprints,
    group_exact_duplicates,
)
from colshield.session import default_setting
from colshield.sources.storage import materialize
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.compare import assert_rows_equal, get_query_plan, collect_dicts

LONG_TEXT = generate_text(1, 30_000)
# Texts that differ only in padding, last byte, chunk order or Unicode normalization form.
NEAR_IDENTICAL_TEXTS = [
    "a",
    "a\x00",
    "\x00",
    "\x00" * 8,
    LONG_TEXT,
    LONG_TEXT[:-1] + "!",
    "12345678abcdefgh",
    "abcdefgh12345678",
    "é",
    "é",
]


@pytest.fixture
def stored_steps(spark, monkeypatch):
    """Capture the intermediate DataFrames that are materialized, with automatic broadcast joins disabled."""
    steps = []

    def spy_materialize(df):
        steps.append(df)
        return materialize(df)

    monkeypatch.setattr("colshield.llm.exact_dedup.materialize", spy_materialize)
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield steps


def brute_force_dedup(rows):
    def get_group_ids(text):
        return [
            doc_id for doc_id, other_text in rows if (other_text or "") == (text or "")
        ]

    keep_ids = [
        max(
            (doc_id for doc_id in get_group_ids(text) if doc_id is not None),
            default=None,
        )
        for _, text in rows
    ]
    return [
        (doc_id, keep_id, len(get_group_ids(text)), doc_id == keep_id)
        for (doc_id, text), keep_id in zip(rows, keep_ids)
    ]


@pytest.mark.parametrize(
    "sizes", [{}, {"chunk_bytes": 8, "huge_bytes": 100}, {"chunk_bytes": 1 << 18}]
)
def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, sizes):
    polynomial = PolynomialHash(**sizes)
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "\U0010ffff" * 70_000]

    def compute_horner_hash(text):
        data, value = (text or "").encode(), 0
        for start in reversed(range(0, len(data), 4)):
            value = (
                value * polynomial.point
                + int.from_bytes(data[start : start + 4], "little")
            ) % polynomial.prime
        return len(data), value

    result_df = fingerprints(documents(spark, [*enumerate(texts)] * 3), polynomial)
    expected = [
        (doc_id, *compute_horner_hash(text), 3) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        result_df.select("identity.doc_id", "n_bytes", "fingerprint", "n_rows"),
        expected,
    )


def test_grouping_matches_brute_force_for_edge_case_texts_and_ids(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *NEAR_IDENTICAL_TEXTS, *EDGE_CASE_TEXTS[:5], LONG_TEXT],
            start=-3,
        )
    ]
    rows += [
        rows[5],
        (None, "one"),
        (None, "no id"),
        (None, "no id"),
        (0, "an id again"),
        (99, "twice"),
        (99, "twice"),
    ]
    docs = documents(
        spark, rows, identity="mine", leader="mine", kept="mine", chunk="mine"
    )
    assert_rows_equal(group_exact_duplicates(docs), brute_force_dedup(rows))

    expected = [
        (*row, *["mine"] * 4)
        for row, result in zip(rows, brute_force_dedup(rows))
        if result[3]
    ]
    assert_rows_equal(drop_exact_duplicates(docs), expected)


def test_distinguishes_texts_with_fingerprint_collision(spark):
    # Evaluated at point 1, the polynomial is a plain sum, so reordered chunks collide.
    weak_hash = PolynomialHash(point=1, chunk_bytes=4)
    rows = list(
        enumerate(
            ["sameAAAABBBBCCCC", "sameBBBBAAAACCCC", "sameAAAACCCCBBBB"] * 2
            + ["sameCCCCBBBBAAAA"]
        )
    )
    docs = documents(spark, rows)
    assert (
        len(
            {row["fingerprint"] for row in collect_dicts(fingerprints(docs, weak_hash))}
        )
        == 1
    )
    assert_rows_equal(
        group_exact_duplicates(docs, polynomial=weak_hash, copies_per_task=2),
        brute_force_dedup(rows),
    )


@pytest.mark.parametrize(
    "polynomial",
    [PolynomialHash(chunk_bytes=8), PolynomialHash(point=0, prime=1, chunk_bytes=8)],
)
def test_distinguishes_texts_with_xxhash64_collision(spark, polynomial):
    # These texts were constructed to collide under xxhash64. With prime=1, their fingerprints collide too.
    colliding_texts = ["the same hashing", "00021607W8s78vYd", "00069332KkoKz2YK"]
    rows = [
        *enumerate([*colliding_texts, *colliding_texts[:2], None, ""]),
        (0, colliding_texts[0]),
        (None, colliding_texts[1]),
    ]
    docs = documents(spark, rows)
    assert docs.filter("text != ''").select(F.xxhash64("text")).distinct().count() == 1
    assert_rows_equal(
        group_exact_duplicates(docs, polynomial=polynomial, copies_per_task=2),
        brute_force_dedup(rows),
    )


def test_duplicate_text_is_shuffled_once_and_not_materialized(spark, stored_steps):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id % 10, 50)) for doc_id in range(30)]
    )
    plans = [
        get_query_plan(step, "formatted")
        for step in (group_exact_duplicates(docs), *stored_steps)
    ]
    shuffle_inputs = [
        columns
        for plan in plans
        for columns in re.findall(r"\) Exchange\nInput .*", plan)
    ]
    # The other shuffle repartitions chunks of huge texts for fingerprinting; these texts are too short to use it.
    assert (
        sum(
            bool(re.search(r"\b(chunk|original|bytes|text)#", columns))
            for columns in shuffle_inputs
        )
        == 2
    )
    assert not any(
        "chunk" in step.columns and "term" not in step.columns for step in stored_steps
    )


def test_text_column_is_scanned_twice(spark, stored_steps):
    docs = materialize(documents(spark, [(1, "one"), (2, "one"), (3, "two")]))
    result_df = group_exact_duplicates(docs, F.sha2("text", 256))
    assert (
        sum(
            "text:string" in get_query_plan(step, "formatted")
            for step in (result_df, *stored_steps)
        )
        == 2
    )


def test_unique_rows_bypass_final_join(spark, stored_steps):
    rows = [(doc_id, str(doc_id % 990)) for doc_id in range(1_000)] + [
        (None, None),
        (5, "5"),
        (6, "an id again"),
    ]
    result_df = group_exact_duplicates(documents(spark, rows))
    join_plan, bypass_plan = re.split(
        r"^ {3}\+- ", get_query_plan(result_df), flags=re.MULTILINE
    )
    assert (
        "Exchange hashpartitioning" in join_plan
        and "Exchange hashpartitioning" not in bypass_plan
    )
    assert_rows_equal(result_df, brute_force_dedup(rows))


def test_preserves_passthrough_columns_per_row(spark):
    rows = [
        (1, "one", "a"),
        (1, "one", "b"),
        (None, None, None),
        (2, "", "c"),
        (3, LONG_TEXT, "d"),
        (4, LONG_TEXT, None),
    ]
    docs = spark.createDataFrame(
        [*rows, (5, "alone", "e")], "doc_id int, text string, identity string"
    )
    passthrough_columns = [F.col("*"), F.length("text"), F.lit(None).alias("chunk")]
    result_df = group_exact_duplicates(
        docs, *passthrough_columns, polynomial=PolynomialHash(huge_bytes=1 << 16)
    )
    assert result_df.dtypes[4:] == docs.select(*passthrough_columns).dtypes

    groups = brute_force_dedup(docs.select("doc_id", "text").collect())
    expected = [
        (*group, *values)
        for group, values in zip(groups, docs.select(*passthrough_columns).collect())
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_handles_skewed_duplicate_group(spark):
    text = F.when(F.col("id") % 3 == 0, "the same notice").otherwise(
        F.col("id").cast("string")
    )
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    result_df = group_exact_duplicates(
        docs, F.length("text").alias("n_chars"), copies_per_task=100
    )
    duplicate_groups = result_df.filter("group_size > 1").groupBy(
        "keep_id", "group_size", "n_chars"
    )
    assert_rows_equal(
        duplicate_groups.agg(F.count("*"), F.count_if("kept")),
        [(29_997, 10_000, 15, 10_000, 1)],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(group_exact_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize(
    ("capacity", "most_passing"), [(10_000, 11_000), (10, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_even_over_capacity(
    spark, capacity, most_passing
):
    key = F.xxhash64("id")
    candidates_df = BloomFilter(spark.range(10_000).select(key), capacity).screen(
        spark.range(100_000), key
    )
    assert (
        candidates_df.filter("id < 10000").count()
        == 10_000
        <= candidates_df.count()
        <= most_passing
    )
    assert "Exchange hashpartitioning" not in get_query_plan(candidates_df)


@pytest.mark.parametrize(
    ("n_keys", "capacity"), [(0, 1_000), (1_000, 1_000), (1_000, 10)]
)
def test_bloom_filter_screen_and_rule_out_are_complementary(spark, n_keys, capacity):
    key, df = F.xxhash64("id"), spark.range(5_000)
    bloom_filter = BloomFilter(spark.range(n_keys).select(key), capacity)
    assert_rows_equal(
        bloom_filter.screen(df, key).union(bloom_filter.rule_out(df, key)),
        [(i,) for i in range(5_000)],
    )
