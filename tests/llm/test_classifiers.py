import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from colshield.llm import jobs
from colshield.llm.block_max import BlockMaxIndex, SparseRows
from colshield.llm.quality import (
    fit_ranker,
    build_preference_pairs,
    rank_documents,
    find_best_threshold_quantile,
    extract_text_features,
    threshold_by_quantile,
)
from colshield.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support.compare import get_query_plan, collect_dicts, read_input_rows

# Synthetic words used in place of real insults.
TOXIC_WORDS = ["grumbox", "snarfle", "blorgit"]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 1_000),
    (None, "no id"),
    (2_000, "twice"),
    (2_000, "twice"),
]
EDGE_CASE_LABELS = [(None, 1), (1, None), (3, 7), (99_999, 1)]


def labels(spark, rows):
    return spark.createDataFrame(
        pa.table(
            [pa.array([row[i] for row in rows], pa.int64()) for i in (0, 1)],
            ["doc_id", "label"],
        )
    )


def to_sparse_rows(matrix):
    return SparseRows((matrix > 0).sum(axis=1), matrix.nonzero()[1], matrix[matrix > 0])


def test_block_max_index_is_exact_and_skips_blocks():
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 3, (2_000, 40)) * (rng.random((2_000, 40)) < 0.06)
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    queries = matrix[:200]
    indexed = matrix[np.argsort(matrix.argmax(axis=1))]
    index = BlockMaxIndex(to_sparse_rows(indexed), n_terms=40, block_size=16)
    rows, products = index.nearest(to_sparse_rows(queries), 5)

    all_products = (queries @ indexed.T).round(12)
    top_k = np.argsort(-all_products, axis=1, kind="stable")[:, :5]
    assert np.array_equal(products, np.take_along_axis(all_products, top_k, 1))
    assert np.array_equal(rows, np.where(products > 0, top_k, -1))
    assert index.blocks_read < 0.25 * 200 * 125


def test_flags_toxic_texts_with_evidence_and_scores_edge_case_rows(spark):
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    rows = [
        (doc_id, f"{generate_text(doc_id, 60)} {TOXIC_WORDS[doc_id % 3] * label}")
        for doc_id, label in label_rows
    ]
    unseen_rows = [
        (500, f"{generate_text(500, 80_000)} Snarfle!"),
        (501, "you grumboxes"),
        (502, generate_text(502, 80_000)),
    ]
    docs = documents(
        spark,
        rows + unseen_rows + EDGE_CASE_ROWS,
        score="mine",
        label="mine",
        evidence="mine",
    )
    model = fit_toxicity(
        docs, labels(spark, label_rows + label_rows[:9] + EDGE_CASE_LABELS)
    )

    scored_df = score_toxicity(docs, model)
    toxic_ids = {doc_id for doc_id, label in label_rows if label} | {500, 501}
    assert "Exchange" not in get_query_plan(scored_df)
    assert len(collect_dicts(scored_df)) == docs.count()
    for row in collect_dicts(scored_df):
        assert (
            row["score"] > 0.9
            if row["doc_id"] in toxic_ids
            else 0 < row["score"] < 0.05
        )
        assert {neighbour["label"] for neighbour in row["evidence"]} == (
            {1} if row["doc_id"] in toxic_ids else set()
        )
    assert collect_dicts(drop_toxic(docs, model, 0.3)) == [
        row for row in collect_dicts(docs) if row["doc_id"] not in toxic_ids
    ]


def test_retains_thousands_of_discriminative_terms(spark):
    # Each synthetic toxic word appears in five labelled texts.
    toxic_words = [f"{i:04}grumbox" for i in range(2_500)]
    rows = [
        (doc_id, f"{generate_text(doc_id, 10)} {toxic_words[doc_id % 2_500]}")
        for doc_id in range(12_500)
    ]
    rows += [(doc_id, generate_text(doc_id, 60)) for doc_id in range(12_500, 25_000)]
    model = fit_toxicity(
        documents(spark, rows),
        labels(spark, [(doc_id, int(doc_id < 12_500)) for doc_id, _ in rows]),
    )

    unseen_rows = [
        (doc_id, f"{generate_text(-doc_id - 30_000, 40)} {word}")
        for doc_id, word in enumerate([*toxic_words, *[""] * 500])
    ]
    flagged_df = score_toxicity(documents(spark, unseen_rows), model).filter(
        "score >= 0.3"
    )
    assert sorted(collect_by_id(flagged_df)) == list(range(len(toxic_words)))


def test_neighbours_and_scores_match_reference_implementation(spark):
    def make_text(doc_id):
        toxic_words = (
            word
            for i, word in enumerate(TOXIC_WORDS)
            for _ in range((doc_id >> 2 * i) % 4 * (doc_id % 9 == 0))
        )
        return " ".join([generate_text(doc_id, 60, 300), *toxic_words])

    texts = {doc_id: make_text(doc_id) for doc_id in range(900)}
    label_by_id = {
        doc_id: int(doc_id % 9 == 0 and doc_id % 64 > 0 and doc_id % 7 > 0)
        for doc_id in range(700)
    }
    docs = documents(spark, list(texts.items()))
    model = fit_toxicity(docs, labels(spark, list(label_by_id.items())))

    term_counts = {
        doc_id: Counter(word for word in text.split() if word in TOXIC_WORDS)
        for doc_id, text in texts.items()
    }
    idf = {
        term: 1 + math.log(901 / (1 + sum(term in tf for tf in term_counts.values())))
        for term in TOXIC_WORDS
    }
    weights = np.array(
        [
            [tf[t] and (1 + math.log(tf[t])) * idf[t] for t in TOXIC_WORDS]
            for tf in term_counts.values()
        ]
    )
    vectors = weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)
    for doc_id, row in collect_by_id(score_toxicity(docs, model)).items():
        cosines, neighbour_ids = vectors[:700] @ vectors[doc_id], [
            neighbour["doc_id"] for neighbour in row["evidence"]
        ]
        assert [
            neighbour["similarity"] for neighbour in row["evidence"]
        ] == pytest.approx(cosines[neighbour_ids])
        assert cosines[neighbour_ids] == pytest.approx(
            sorted(cosines[cosines > 0], reverse=True)[:15]
        )
        assert [neighbour["label"] for neighbour in row["evidence"]] == [
            label_by_id[i] for i in neighbour_ids
        ]
        vote = sum(cosines[i] ** 2 * label_by_id[i] for i in neighbour_ids) / (
            1 + sum(cosines[neighbour_ids] ** 2)
        )
        density = (2 * term_counts[doc_id].total() + 0.1) / (
            2 * len(texts[doc_id].split()) + 1
        )
        odds = np.exp(
            model.calibration
            @ [vote, vote * (1 - vote) * math.log(density / model.usual_density), 1]
        )
        assert row["score"] == pytest.approx(odds / (1 + odds))


def test_near_duplicates_of_toxic_text_do_not_make_its_benign_words_toxic(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 80, 2_000)} {TOXIC_WORDS[0] * (doc_id < 30)}")
        for doc_id in range(300)
    ]
    near_duplicates = [
        (doc_id, f"{rows[0][1]} variant{doc_id}") for doc_id in range(300, 450)
    ]
    labels_df = labels(
        spark,
        [
            (doc_id, int(TOXIC_WORDS[0] in text))
            for doc_id, text in rows + near_duplicates
        ],
    )
    model = fit_toxicity(documents(spark, rows + near_duplicates), labels_df)
    assert (
        collect_by_id(
            score_toxicity(documents(spark, [(1, generate_text(0, 80, 2_000))]), model)
        )[1]["score"]
        < 0.05
    )


@pytest.mark.parametrize("rows", [[], [(1, "a text"), (2, None)]])
def test_without_labels_all_rows_pass_toxicity_and_quality_filters(spark, rows):
    docs = documents(spark, rows)
    empty_labels_df = labels(spark, [])
    assert [
        row["score"]
        for row in collect_dicts(
            score_toxicity(docs, fit_toxicity(docs, empty_labels_df))
        )
    ] == [0] * len(rows)
    ranked_df = rank_documents(
        docs, fit_ranker(docs, build_preference_pairs(empty_labels_df))
    )
    scored_df = threshold_by_quantile(
        ranked_df, find_best_threshold_quantile(ranked_df, empty_labels_df), 0.7
    )
    assert [
        (row["kept"], round(row["score"], 9)) for row in collect_dicts(scored_df)
    ] == [(True, 0.7)] * len(rows)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_labels_predict_that_class_for_all_rows(spark, label):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 10 + doc_id)) for doc_id in range(20)]
    )
    labels_df = labels(spark, [(doc_id, label) for doc_id in range(10)])
    ranked_df = rank_documents(
        docs, fit_ranker(docs, build_preference_pairs(labels_df))
    )
    results = collect_dicts(
        threshold_by_quantile(
            ranked_df, find_best_threshold_quantile(ranked_df, labels_df), 0.7
        )
    )
    assert [(row["kept"], row["score"] >= 0.7) for row in results] == [
        (label, label)
    ] * 20


def test_ranker_strengths_match_gradient_descent_reference(spark):
    rng = np.random.default_rng(0)
    texts = [
        f"{generate_text(doc_id, rng.integers(5, 200), 50)} {'$$$ ' * doc_id}"
        for doc_id in range(40)
    ]
    pairs = [
        (a, b)
        for a, b in rng.integers(0, 40, (300, 2)).tolist()
        if a + rng.normal(0, 8) < b
    ]
    docs = documents(spark, list(enumerate(texts)))
    ranker = fit_ranker(docs, labels(spark, pairs).toDF("winner_id", "loser_id"))

    feature_knots = zip(
        extract_text_features(pa.array(texts)).T, ranker.knots.T, strict=True
    )
    inputs = np.transpose(
        [
            np.interp(x, [a, b], [0, 1])
            for x, knots in feature_knots
            for a, b in zip(knots, knots[1:])
            if a < b
        ]
    )
    differences = np.array([inputs[a] - inputs[b] for a, b in pairs])
    weights = np.zeros(inputs.shape[1])
    for _ in range(20_000):
        weights += 0.002 * (
            differences.T @ (1 / (1 + np.exp(differences @ weights))) - weights
        )
    results = collect_by_id(rank_documents(docs, ranker))
    assert [results[doc_id]["strength"] for doc_id in range(40)] == pytest.approx(
        inputs @ weights, abs=1e-4
    )


def test_learns_ranking_from_preferences_and_thresholds_by_quantile(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 200 - doc_id)} {'$$$ ' * doc_id}")
        for doc_id in range(200)
    ]
    pairs = [
        (doc_id, doc_id + step) for doc_id in range(0, 160, 2) for step in (10, 40)
    ] + [(0, 10), (None, 1), (1, 99_999)]
    docs = documents(
        spark,
        [*rows, *EDGE_CASE_ROWS, (3_000, generate_text(1, 80_000))],
        strength="mine",
        quantile="mine",
        step="mine",
    )
    ranked_df = rank_documents(
        docs, fit_ranker(docs, labels(spark, pairs).toDF("winner_id", "loser_id"))
    )
    results = collect_dicts(threshold_by_quantile(ranked_df, 0.25, 0.7))

    strength_by_id = {row["doc_id"]: row["strength"] for row in results}
    assert all(
        strength_by_id[doc_id] > strength_by_id[doc_id + 30]
        for doc_id in range(1, 160, 2)
    )
    assert strength_by_id[1_000] == strength_by_id[1_001]
    assert len(results) == docs.count()
    assert sum(not row["kept"] for row in results) == pytest.approx(
        len(results) / 4, abs=3
    )
    assert all(
        0 <= row["score"] <= 1 and row["kept"] == (row["score"] >= 0.7)
        for row in results
    )


@pytest.mark.parametrize(
    ("job", "label", "threshold", "accuracy"),
    [
        (jobs.quality_ranking, "quality", 0.7, 0.98),
        (jobs.toxicity_neighbours, "toxic", 0.3, 0.94),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, larger_sample_dir, tmp_path, job, label, threshold, accuracy
):
    results = collect_by_id(job(spark, larger_sample_dir))
    for doc_id, row in results.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= threshold)
    held_out = [
        row
        for row in read_input_rows(larger_sample_dir, "labels")
        if results[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean([results[row["doc_id"]]["predicted"] == row[label] for row in held_out])
        >= accuracy
    )

    text_only_df = (
        jobs.read_table(spark, larger_sample_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    text_only_df.write.parquet(str(tmp_path / "documents.parquet"))
    train_labels_df = jobs.read_table(spark, larger_sample_dir, "labels").filter(
        ~F.col("doc_id").isin([row["doc_id"] for row in held_out])
    )
    train_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    rerun_results = collect_by_id(job(spark, str(tmp_path)))
    assert [rerun_results[doc_id]["score"] for doc_id in results] == pytest.approx(
        [row["score"] for row in results.values()]
    )
