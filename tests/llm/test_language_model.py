import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from colshield.llm import jobs, language_model
from colshield.llm.hmm import HiddenMarkovModel
from colshield.llm.language_model import score_with_language_model
from colshield.llm.words import TokenizedTexts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lowercase_ascii,
    generate_text,
    split_words,
)
from tests.support.compare import collect_dicts, read_input_rows


def assert_unigram_metrics(results, rows, is_held_out):
    tokens_by_id = {
        doc_id: [*split_words(lowercase_ascii(text)), None] for doc_id, text in rows
    }
    counts = Counter(
        token
        for doc_id, _ in rows
        if not is_held_out(doc_id)
        for token in tokens_by_id[doc_id]
    )
    total = counts.total()
    assert len(results) == len(rows)
    for row in results:
        tokens = tokens_by_id[row["doc_id"]]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (
            is_held_out(row["doc_id"]),
            len(tokens),
            total,
        )
        assert row["n_known"] == sum(token in counts for token in tokens)
        expected = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        assert row["base_score"] == pytest.approx(expected, rel=1e-9)
        assert -math.inf < row["score"] < 0


def test_forward_backward_matches_sum_over_all_state_paths():
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [[0, 1, 2], [3], [1, 1, 0, 3, 2], [2, 0, 0]]
    likelihoods = []
    counts = np.zeros((4 + 3 + 1, 3))
    for sequence in sequences:
        sequence_counts, total = np.zeros_like(counts), 0
        for path in map(np.array, itertools.product(range(3), repeat=len(sequence))):
            prior = (
                model.initial[path[0]] * model.transitions[path[:-1], path[1:]].prod()
            )
            joint = prior * model.emissions[sequence, path].prod()
            np.add.at(
                sequence_counts,
                ([*sequence, -1, *path[:-1] + 4], [*path, *path]),
                joint,
            )
            total += joint
        counts += sequence_counts / total
        likelihoods.append(math.log10(total))

    flattened = np.concatenate(sequences), np.array(list(map(len, sequences)))
    assert model.log10_likelihoods(*flattened) == pytest.approx(likelihoods)
    for span in 1, 2, 3, 256:
        assert model.expected_counts(*flattened, span) == pytest.approx(counts)


def test_expected_counts_of_long_sequences_are_independent_of_chunk_size():
    unigram = np.array([1e-12, *[0.1] * 10])
    model = HiddenMarkovModel.random(unigram, 4, seed=0)
    lengths = np.array([3_000, 1, 257, 256, *[700] * 200])
    symbols = np.random.default_rng(0).integers(0, len(unigram), lengths.sum())
    symbols[:600] = 0
    unchunked_counts = model.expected_counts(symbols, lengths, span=3_000)
    for span in 7, 256:
        assert model.expected_counts(symbols, lengths, span) == pytest.approx(
            unchunked_counts, rel=1e-9
        )


@pytest.mark.parametrize(("n_symbols", "n_fillers"), [(30, 10), (100_000, 70_000)])
def test_score_matches_forward_algorithm_with_per_word_probabilities(
    spark, monkeypatch, n_symbols, n_fillers
):
    captured_args = []
    original_scored = language_model._scored
    monkeypatch.setattr(
        language_model,
        "_scored",
        lambda *args: captured_args.extend(args[2:]) or original_scored(*args),
    )
    texts = [
        " ".join(f"f{i}" for i in range(n_fillers)),
        *[generate_text(seed, 300, 200) for seed in range(9)],
    ]
    held_out = {-1: generate_text(99, 600, 250), -2: None, -3: "f3 f3 unseen"}
    docs = documents(spark, [*enumerate(texts), *held_out.items()])
    results = collect_by_id(
        score_with_language_model(
            docs, F.col("doc_id") < 0, n_states=3, passes=2, n_symbols=n_symbols
        )
    )

    vocabulary, model = captured_args
    counts = Counter(token for text in texts for token in [*split_words(text), None])
    hashes = np.insert(
        TokenizedTexts(pa.array(list(counts))).hashes(), list(counts).index(None), 0
    )
    symbols = dict(zip(counts, vocabulary.frequent.find(hashes) + 1, strict=True))
    rare_total = 0.1 + sum(
        counts[token] + 0.1 for token in counts if not symbols[token]
    )
    assert all(symbols.values()) == (n_symbols > len(counts))
    for doc_id, text in held_out.items():
        log_alpha = np.log(model.initial)
        for token in [*split_words(text), None]:
            word_given_symbol = (
                1 if symbols.get(token) else (counts[token] + 0.1) / rare_total
            )
            log_alpha = log_alpha + np.log(
                word_given_symbol * model.emissions[symbols.get(token, 0)]
            )
            log_alpha = np.logaddexp.reduce(
                log_alpha[:, None] + np.log(model.transitions)
            )
        assert results[doc_id]["score"] == pytest.approx(
            np.logaddexp.reduce(log_alpha) / math.log(10), rel=1e-9
        )


def test_counts_are_exact_for_rare_words_and_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[generate_text(seed, 50, 400) for seed in range(40)],
        generate_text(1, 60_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (100, "twice"), (100, "twice")]
    docs = documents(spark, rows, score="mine", row="mine", held_out="mine")
    results = collect_dicts(
        score_with_language_model(
            docs, F.col("doc_id") % 3 == 0, passes=1, n_symbols=50
        )
    )
    assert_unigram_metrics(
        results, rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0
    )


def test_job_outperforms_unigram_baseline_on_held_out_texts(spark, larger_sample_dir):
    results = collect_dicts(jobs.language_model_scores(spark, larger_sample_dir))
    rows = [
        (row["doc_id"], row["text"])
        for row in read_input_rows(larger_sample_dir, "documents")
    ]
    assert_unigram_metrics(
        results, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    assert (
        np.mean(
            [row["score"] > row["base_score"] for row in results if row["held_out"]]
        )
        > 0.9
    )


def test_hidden_states_learn_word_cooccurrence(spark):
    def make_text(language, seed):
        return generate_text(seed, 60, 20).replace("w", language)

    coherent_words = f"{make_text('a', 1)} {make_text('b', 2)}".split()
    shuffled_words = random.Random(0).sample(coherent_words, len(coherent_words))
    rows = [
        *[(doc_id, make_text("ab"[doc_id % 2], doc_id)) for doc_id in range(60)],
        (-1, " ".join(coherent_words)),
        (-2, " ".join(shuffled_words)),
    ]
    results = collect_by_id(
        score_with_language_model(
            documents(spark, rows), F.col("doc_id") < 0, n_states=4
        )
    )
    assert results[-1]["base_score"] == pytest.approx(results[-2]["base_score"])
    assert results[-1]["score"] > results[-1]["base_score"] > results[-2]["score"]


@pytest.mark.parametrize("rows", [[], [(1, "never seen")]])
def test_all_tokens_are_unknown_without_training_rows(spark, rows):
    results = collect_dicts(
        score_with_language_model(documents(spark, rows), F.lit(True), passes=1)
    )
    assert [
        (row["n_known"], row["train_tokens"], round(row["score"], 9)) for row in results
    ] == [(0, 0, 0)] * len(rows)
