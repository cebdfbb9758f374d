import re

import pytest

from colshield.llm import bloom, decontamination
from colshield.llm.decontamination import (
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from colshield.session import default_setting
from colshield.sources.storage import materialize
from tests.llm.texts import EDGE_CASE_TEXTS, documents, lowercase_ascii, generate_text
from tests.support.compare import get_query_plan, collect_dicts

BENCHMARK_ITEMS = [
    (2, generate_text(1, 40)),
    (10, generate_text(1, 20)),
    (10, generate_text(1, 20)),
    (3, "Élan, vital!"),
    (4, None),
    (5, "..."),
    (None, "one"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items, words="mine").withColumnRenamed("doc_id", "item_id")


def build_brute_force_matcher(items, n=13):
    """Return a function that maps a text to its word count, matched word positions and matched item IDs."""

    def tokenize(text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        )

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - n + 1, bool(words))):
            ngram_index.setdefault(words[start : start + n], set()).add(item_id)

    def find_matches(text):
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[words[start : start + size]]
        return len(words), sorted(hit_positions), sorted(map(str, item_ids - {None}))

    return find_matches


@pytest.mark.parametrize(
    ("broadcast_windows", "capacity"), [(0, 1_000), (0, 12), (1_000, 12)]
)
def test_hits_match_brute_force_with_broadcast_set_and_bloom_filters(
    spark, monkeypatch, broadcast_windows, capacity
):
    monkeypatch.setattr(bloom, "CAPACITY", capacity)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(2, offset)} {generate_text(1, 13).upper().replace(' ', '_-')}"
            for offset in (0, 247, 248, 499, 500, 511, 512)
        ],
        f"{generate_text(3, 50_000)} {generate_text(1, 40)} and {generate_text(1, 14)}",
        generate_text(1, 12),
        "élan vital Élan VITAL Élan",
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(1, 30)),
        (None, "clean"),
        (3, generate_text(1, 15)),
        (3, generate_text(1, 15)),
    ]
    docs = documents(
        spark, rows, n_hit="mine", hit_spans="mine", phrase="kept", text_key="kept"
    )
    results = collect_dicts(
        find_contamination(docs, benchmark(spark), broadcast_windows=broadcast_windows)
    )
    find_matches = build_brute_force_matcher(BENCHMARK_ITEMS)
    assert sorted(((row["doc_id"], row["text"]) for row in results), key=str) == sorted(
        rows, key=str
    )
    for row in results:
        n_words, hit_positions, item_ids = find_matches(row["text"])
        assert [
            position
            for span in row["hit_spans"]
            for position in range(span["start"], span["end"])
        ] == hit_positions
        assert (row["n_words"], row["n_hit"], row["item_ids"], row["phrase"]) == (
            n_words,
            len(hit_positions),
            item_ids,
            "kept",
        )
        assert row["contaminated"] == (
            bool(hit_positions) and 20 * len(hit_positions) >= n_words
        )


def test_removes_spans_or_documents_and_preserves_other_columns(spark):
    rows = [
        (1, "-- Keep, ONE; this: Élan vital."),
        (2, "clean!"),
        (3, None),
        (4, f"{generate_text(2, 30)} one"),
    ]
    docs = documents(spark, rows, contaminated="mine", pieces="mine")
    cleaned_rows = [
        (1, "-- Keep, this: "),
        (2, "clean!"),
        (3, None),
        (4, f"{generate_text(2, 30)} "),
    ]
    assert sorted(remove_benchmark_spans(docs, benchmark(spark)).collect()) == [
        (*row, "mine", "mine") for row in cleaned_rows
    ]
    assert sorted(drop_contaminated(docs, benchmark(spark)).collect()) == [
        (*row, "mine", "mine") for row in rows[1:]
    ]


def test_plan_uses_broadcast_semi_join_and_no_python_udfs(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    plans.append(
        get_query_plan(
            remove_benchmark_spans(documents(spark, [(1, "one")]), benchmark(spark))
        )
    )
    assert re.search(r"BroadcastHashJoin .*window_hash.*LeftSemi", "".join(plans))
    assert not re.search("Python|Arrow|Pandas", "".join(plans))


def test_large_benchmark_shuffles_hits_but_not_document_text(spark, monkeypatch):
    materialized = []

    def spy_materialize(df):
        materialized.append((get_query_plan(df, "formatted"), materialize(df)))
        return materialized[-1][1]

    monkeypatch.setattr(decontamination, "materialize", spy_materialize)
    benchmark_df = benchmark(spark, [(1, generate_text(1, 20_000))])
    docs = documents(spark, [(1, f"{generate_text(2, 20_000)} {generate_text(1, 20)}")])
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            find_contamination(docs, benchmark_df, broadcast_windows=0).first()["n_hit"]
            == 20
        )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*", "".join(plan for plan, _ in materialized)
    )
    assert shuffle_inputs and not any(
        re.search("piece#|text#", columns) for columns in shuffle_inputs
    )
    assert [df.count() < 200 for _, df in materialized if "start" in df.columns] == [
        True
    ]


def test_removes_new_matches_created_by_span_removal(spark):
    docs = documents(
        spark, [(1, "An Élan Élan vital vital end"), (2, "Élan vital")], n_chars=0
    )
    cleaned_df = remove_benchmark_spans(
        docs, benchmark(spark), percent=50, length_column="n_chars"
    )
    assert cleaned_df.collect() == [(1, "An end", 6)]


def test_handles_empty_inputs(spark):
    assert (
        collect_dicts(find_contamination(documents(spark, []), benchmark(spark))) == []
    )
    assert drop_contaminated(
        documents(spark, [(1, "one")]), benchmark(spark, [])
    ).collect() == [(1, "one")]
