"""Test periodic run detection and the underlying grammar against brute-force scans."""

import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colshield.llm.periodic_runs import find_periodic_runs
from colshield.llm.recompression import Grammar
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support.compare import assert_rows_equal, get_query_plan, collect_dicts

REPEATS_STRATEGY = st.lists(
    st.tuples(st.lists(st.integers(2, 5), min_size=1, max_size=4), st.integers(1, 7)),
    max_size=8,
)


def brute_force_runs(words, min_repeats=4, min_words=6):
    """Return all runs as ``(start, length, period)`` tuples, and the words left after collapsing them."""
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(
            left == right for left, right in zip(words, words[period:])
        ):
            size = len(list(group))
            if is_match and size + period >= max(min_words, min_repeats * period):
                run = words[start : start + size + period]
                if not any(
                    run[shorter_period:] == run[:-shorter_period]
                    for shorter_period in range(1, period)
                ):
                    runs.append((start, len(run), period))
            start += size
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return sorted(runs, key=lambda run: run[::2]), [
        word for pos, word in enumerate(words) if pos not in dropped
    ]


def generate_nested_repeats(rng, depth):
    if not depth:
        return [rng.choice(["a", "b", "A", "é"])]
    parts = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    return (parts * 7)[: rng.randint(1, 7 * len(parts))]


def expand_with_sentinels(repeats):
    return np.array(
        [0, *[symbol for unit, count in repeats for symbol in unit * count], 1]
    )


@given(REPEATS_STRATEGY)
@settings(deadline=None)
def test_longest_common_extensions_match_brute_force_in_both_directions(repeats):
    grammar = Grammar.of(expand_with_sentinels(repeats))
    for oriented_grammar, sequence in (grammar, expand_with_sentinels(repeats)), (
        grammar.mirrored(),
        expand_with_sentinels(repeats)[::-1],
    ):
        match_lengths = np.zeros((len(sequence) + 1,) * 2, int)
        for pos in reversed(range(len(sequence))):
            match_lengths[pos, :-1] = (sequence == sequence[pos]) * (
                match_lengths[pos + 1, 1:] + 1
            )
        first, second = np.nonzero(~np.eye(len(sequence), dtype=bool))
        assert np.array_equal(
            oriented_grammar.extension(first, second), match_lengths[first, second]
        )


@given(REPEATS_STRATEGY)
@settings(deadline=None)
def test_symbols_map_one_to_one_to_rules_at_every_level(repeats):
    for child_level, parent_level in pairwise(
        Grammar.of(expand_with_sentinels(repeats)).levels
    ):
        rule_bodies = [
            tuple(child_level.symbols[start:end])
            for start, end in pairwise(child_level.bounds)
        ]
        assert (
            len(set(zip(parent_level.symbols, rule_bodies, strict=True)))
            == len(set(rule_bodies))
            == len(set(parent_level.symbols))
        )


def test_repetitive_sequence_has_small_shallow_grammar():
    previous, sequence = [2], [2, 3]
    while len(sequence) < 100_000:
        previous, sequence = sequence, sequence + previous
    levels = Grammar.of(expand_with_sentinels([(sequence, 1)])).levels
    assert (
        len(levels) < 150
        and max(len(set(level.symbols.tolist())) for level in levels) < 30
    )


@pytest.mark.parametrize("limits", [(4, 6), (2, 2), (3, 20)])
def test_runs_and_collapsed_text_match_brute_force(spark, limits):
    rng = random.Random(0)
    texts = [
        " ".join(word for _ in range(4) for word in generate_nested_repeats(rng, 3))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a",
        "a a a a a",
        "a a a a a a",
        "a b " * 3 + "a",
        "a b " * 4,
    ]
    result = collect_dicts(
        find_periodic_runs(documents(spark, list(enumerate(texts))), *limits)
    )
    assert sum(len(row["runs"]) > 1 for row in result) > 30
    for row in result:
        expected_runs, expected_words = brute_force_runs(
            split_words(row["text"]), *limits
        )
        assert [tuple(run.values()) for run in row["runs"]] == expected_runs
        assert split_words(row["collapsed_text"]) == expected_words
        assert row["n_words"] - row["n_dropped"] == len(expected_words)


def test_searches_long_texts_without_truncation(spark):
    passage = " ".join(f"v{i}" for i in range(50_000))
    texts = [
        "x " * 300_000,
        f"{generate_text(1, 1_000)} {passage} {passage} {passage} {passage} end",
    ]
    result_df = find_periodic_runs(documents(spark, list(enumerate(texts)))).selectExpr(
        "collapsed_text", "inline(runs)"
    )
    assert_rows_equal(
        result_df,
        [
            ("x ", 0, 300_000, 1),
            (f"{generate_text(1, 1_000)} {passage} end", 1_000, 200_000, 50_000),
        ],
    )


def test_preserves_other_rows_columns_and_whitespace(spark):
    periodic_row = (None, " Say:\n\nno no\tno no no  no\nmore. ")
    docs = documents(
        spark,
        [periodic_row, periodic_row, (1, None), (1, " a\tb ")],
        runs="mine",
        source="web",
    )
    result_df = find_periodic_runs(docs)
    collapsed_row = (None, " Say:\n\nno\nmore. ", 5, "web")
    expected = [
        collapsed_row,
        collapsed_row,
        (1, None, 0, "web"),
        (1, " a\tb ", 0, "web"),
    ]
    assert_rows_equal(
        result_df.select("doc_id", "collapsed_text", "n_dropped", "source"), expected
    )
    assert "Exchange" not in get_query_plan(result_df)
    assert collect_dicts(find_periodic_runs(documents(spark, []))) == []
