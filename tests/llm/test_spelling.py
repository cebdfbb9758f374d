"""Test spelling groups against a brute-force search of every single-character edit of each word."""

import random
from itertools import combinations, permutations

import pyarrow as pa
import pytest

from colshield.llm.spelling import (
    PartEnum,
    count_words,
    group_spellings,
    letter_vectors,
    extract_word_occurrences,
)
from tests.llm.texts import documents
from tests.support.compare import assert_rows_equal, collect_dicts

SCHEMES = [PartEnum(), PartEnum(partitions=2, parts=3), PartEnum(partitions=3, parts=1)]


def generate_single_edits(word, alphabet):
    splits = [(word[:pos], word[pos:]) for pos in range(len(word) + 1)]
    return {
        prefix + char + suffix[skip:]
        for prefix, suffix in splits
        for char in ("", *alphabet)
        for skip in (0, 1)
    } - {word}


def brute_force_groups(counts, ratio=10):
    alphabet = set("".join(counts))
    neighbors = {
        word: generate_single_edits(word, alphabet) & counts.keys() for word in counts
    }
    top_neighbors = {
        word: min(candidates, key=lambda neighbor: (-counts[neighbor], neighbor))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def make_vocabulary_df(spark, rows):
    words = pa.array([row[0] for row in rows], pa.string())
    counts = pa.array([row[1] for row in rows], pa.int64())
    return spark.createDataFrame(pa.table({"word": words, "n": counts}))


@pytest.mark.parametrize("scheme", SCHEMES)
def test_vectors_within_hamming_distance_two_share_a_signature(scheme):
    masks = scheme.masks()
    assert all(
        any(mask & (1 << a | 1 << b) == 0 for mask in masks)
        for a, b in combinations(range(64), 2)
    )
    assert all(masks)


def test_single_edit_flips_at_most_two_bits_and_reordering_flips_none():
    word = "missíssippi😀"
    original, reordered, *variants = letter_vectors(
        pa.array([word, word[::-1], *generate_single_edits(word, "sixí😀")])
    ).to_pylist()
    assert original == reordered
    assert {((original ^ variant) % 2**64).bit_count() for variant in variants} - {
        0
    } == {1, 2}


@pytest.mark.parametrize(("scheme", "block_words"), list(zip(SCHEMES, [1_024, 6, 1])))
def test_dense_vocabulary_groups_match_brute_force(spark, scheme, block_words):
    rng = random.Random(0)
    words = ["".join(rng.choices("aabé😀", k=rng.randrange(9))) for _ in range(3_000)]
    counts = {word: rng.choice([1, 2, 10, 20, 200, 2_000, 20_000]) for word in words}
    expected = brute_force_groups(counts)
    assert any(correction not in (None, root) for _, correction, root, *_ in expected)
    assert_rows_equal(
        group_spellings(
            make_vocabulary_df(spark, counts.items()), 10, scheme, block_words
        ),
        expected,
    )


def test_finds_all_pairs_among_many_anagrams_with_common_prefix(spark):
    anagrams = ["anagram" + "".join(letters) for letters in permutations("abcdefg")]
    counts = dict.fromkeys(anagrams, 30) | {
        word[:9] + word[10:]: 2 for word in anagrams[::7]
    }
    assert_rows_equal(
        group_spellings(make_vocabulary_df(spark, counts.items()), block_words=50),
        brute_force_groups(counts),
    )


def test_handles_long_chains_long_words_ties_and_edge_case_rows(spark):
    chain = [("x" * length, 10**length) for length in range(1, 8)]
    ties = [
        ("tie", 1),
        ("tié", 10),
        ("tiz", 4),
        ("tiz", 6),
        ("tia", 9),
        (None, 5),
        ("tib", None),
        ("tic", 0),
    ]
    long_word = "ab" * 20_000
    longer_word = "ab" * 15_000 + "c" + "ab" * 5_000
    vocabulary_df = make_vocabulary_df(
        spark, [*chain, *ties, (long_word, 2), (longer_word, 20)]
    ).selectExpr("*", "'mine' AS form", "0 AS rank")
    expected = brute_force_groups(
        {**dict(chain), "tie": 1, "tié": 10, "tiz": 10, "tia": 9}
    )
    assert ("tie", "tiz", "tiz", 1, 3, 10) in expected and (
        "x",
        "xx",
        "x" * 7,
        10,
        1,
        100,
    ) in expected
    expected += [
        (long_word, longer_word, longer_word, 2, 1, 20),
        (longer_word, None, longer_word, 20, 1, None),
    ]
    assert_rows_equal(group_spellings(vocabulary_df), expected)


def test_extracts_maximal_letter_sequences_and_lowercases_only_ascii(spark):
    row = (
        None,
        "Élégance, élégance; ELEGANCE-elegance3elegance short short łelegance uniquely",
    )
    docs = documents(
        spark, [row, (1, None), (2, ""), (3, "Élégance"), (3, "Élégance")], word="mine"
    )
    assert_rows_equal(
        count_words(extract_word_occurrences(docs)), [("Élégance", 3), ("elegance", 4)]
    )
    assert (
        collect_dicts(
            group_spellings(count_words(extract_word_occurrences(documents(spark, []))))
        )
        == []
    )
