import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colshield.llm import substring_dedup
from colshield.llm.fm_index import FMIndex, WaveletTree
from colshield.llm.substring_dedup import (
    dedup_passages_in_place,
    remove_repeated_passages,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)
from tests.support.compare import collect_dicts


def phrases(alphabet):
    return st.lists(
        st.lists(st.sampled_from(alphabet), min_size=1, max_size=15),
        min_size=1,
        max_size=8,
    )


def to_binary_array(word_lists):
    return pa.array([" ".join(words).encode() for words in word_lists])


def brute_force_dedup(rows, window):
    """Map each document ID to its words and the positions of the words to remove."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words = split_words(text)
        ngrams = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        result[doc_id] = words, {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
    return result


def test_wavelet_tree_has_exact_ranks_and_size_near_entropy():
    counts = 3_000 // np.arange(1, 300) ** 2 + 1
    symbols = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(counts)), counts)
    )
    tree = WaveletTree(symbols)
    query_symbols = np.arange(len(counts))
    positions = np.linspace(0, len(symbols), len(counts), dtype=int)
    expected = [
        (symbols < symbol).sum() + (symbols[:pos] == symbol).sum()
        for symbol, pos in zip(query_symbols, positions)
    ]
    assert tree.leaf_positions(query_symbols, positions[None])[0].tolist() == expected
    assert tree.size_in_bits() < (counts * np.log2(len(symbols) / counts)).sum() + len(
        symbols
    )


@settings(deadline=None, max_examples=300)
@given(phrases("abc"), phrases("abcd"), st.integers(1, 6))
def test_matching_statistics_match_brute_force(indexed_phrases, query_phrases, depth):
    def find_matching_ids(ngram):
        return [
            phrase_id
            for phrase_id, words in enumerate(indexed_phrases)
            if "".join(ngram) in "".join(words)
        ]

    index = FMIndex(
        to_binary_array(indexed_phrases), np.arange(len(indexed_phrases)), depth
    )
    _, match_lengths, first_ids = index.matching_statistics(
        to_binary_array(query_phrases)
    )
    ngrams = [
        words[pos : pos + depth] for words in query_phrases for pos in range(len(words))
    ]
    assert match_lengths.tolist() == [
        max(
            length
            for length in range(len(ngram) + 1)
            if find_matching_ids(ngram[:length])
        )
        for ngram in ngrams
    ]
    assert all(
        phrase_id == find_matching_ids(ngram)[0]
        for ngram, length, phrase_id in zip(ngrams, match_lengths, first_ids)
        if length == depth
    )


@pytest.mark.parametrize(
    ("window", "shard_words"), [(13, 600_000), (13, 4_000), (4, 3_000), (50, 600_000)]
)
def test_dedup_matches_brute_force_with_frequent_passages_and_edge_case_texts(
    spark, window, shard_words
):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[generate_text(1, 70)] * 40,
        *[apply_random_edits(generate_text(2, 120), seed, 4) for seed in range(30)],
        *[
            f"{generate_text(seed, 8, 2)}\n\n{generate_text(3, 11)}\t{generate_text(-seed, 8, 2)}"
            for seed in range(100, 220)
        ],
        *[generate_text(seed, 60, vocabulary=3) for seed in range(20)],
        generate_text(1, 70).upper(),
        f"{generate_text(4, 40_000)} {generate_text(5, 55)}",
        generate_text(5, 55),
    ]
    random.Random(0).shuffle(texts)
    rows = [(i * 2**33 - 2**35, text) for i, text in enumerate(texts)]
    rows_by_id = collect_by_id(
        remove_repeated_passages(documents(spark, rows), window, shard_words)
    )
    for doc_id, (words, removed_positions) in brute_force_dedup(rows, window).items():
        row = rows_by_id[doc_id]
        assert [
            pos
            for span in row["removed_spans"]
            for pos in range(span["start"], span["end"])
        ] == sorted(removed_positions)
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert split_words(row["kept_text"]) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert removed_positions or row["kept_text"] == row["text"]


def test_corpus_dominated_by_duplicates_and_periodic_text_does_not_skew_shards(
    spark, monkeypatch
):
    captured_dfs = []
    original_search = substring_dedup._search_shards
    monkeypatch.setattr(
        substring_dedup,
        "_search_shards",
        lambda df, n: captured_dfs.append(df) or original_search(df, n),
    )
    texts = [
        *[generate_text(1, 20)] * 3_000,
        *[f"{generate_text(seed, 5)} {'tick tock ' * 200}" for seed in range(300)],
    ]
    remove_repeated_passages(
        documents(spark, list(enumerate(texts))), 13, shard_words=50_000
    )
    shard_sizes = [
        row["count"] for row in collect_dicts(captured_dfs[0].groupBy("shard").count())
    ]
    assert max(shard_sizes) < 2.5 * np.mean(shard_sizes)


def test_in_place_dedup_preserves_whitespace_other_columns_and_rows_with_null_or_duplicate_ids(
    spark,
):
    rows = [
        (1, "a b c a b c"),
        (1, "a b c"),
        (2, " x\na  b c\n y "),
        (2, "z a b c"),
        (2, "z a b c"),
        (3, "a b c"),
        (None, "a b c"),
        (4, None),
    ]
    docs = documents(
        spark,
        rows,
        size=-1,
        n_words="mine",
        kept_text="mine",
        removed_spans="mine",
        rest="mine",
    )
    deduped_df = dedup_passages_in_place(docs, window=3, length_column="size")
    expected = [
        (1, "a b c a b c", -1),
        (1, "a b c", -1),
        (2, " x\ny ", 5),
        (2, "z ", 2),
        (2, "z ", 2),
        (None, "a b c", -1),
        (4, None, -1),
    ]
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(map(tuple, deduped_df.collect()), key=str) == sorted(
        [(*row, *["mine"] * 4) for row in expected], key=str
    )


def test_overwrites_conflicting_columns_and_handles_empty_input(spark):
    result_df = remove_repeated_passages(
        documents(spark, [], n_words="mine", removed_spans="mine")
    )
    assert (
        collect_dicts(result_df),
        dict(result_df.dtypes)["n_words"],
        len(result_df.columns),
    ) == ([], "bigint", 6)
