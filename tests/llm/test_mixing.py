import numpy as np
import pytest

from colshield.llm import jobs
from colshield.llm.mixing import (
    CONVERGED,
    INFEASIBLE,
    UNFINISHED,
    MarginTarget,
    fit_mixture,
    sample_mixture,
    with_tokens_and_topic,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support.compare import collect_dicts

TARGETS = [
    MarginTarget("source", {"web": 2, "books": 1, None: 1}),
    MarginTarget("lang", exponent=0),
    MarginTarget("topic"),
]


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus skewed toward one source whose language distribution differs from the other sources."""
    return spark.range(20_000).selectExpr(
        "nullif(id, 7) AS doc_id",
        "CASE id % 10 WHEN 0 THEN 'books' WHEN 1 THEN NULL WHEN 2 THEN 'spam' ELSE 'web' END AS source",
        "IF(id % 7 < IF(id % 10 > 2, 5, 2), 'en', 'de') AS lang",
        "id % 3 AS topic",
        "nullif(id % 101, 100) AS n_tokens",
        "'mine' AS probability",
        "'mine' AS sampled",
        "'kept' AS value",
    )


def shares(pdf, group_column, weight_column):
    tokens = (
        (pdf["n_tokens"] * pdf[weight_column])
        .groupby(pdf[group_column].fillna("none"))
        .sum()
    )
    return (tokens / tokens.sum()).to_dict()


def test_sample_meets_all_margin_targets(corpus):
    mixture = fit_mixture(corpus, TARGETS, token_share=0.25)
    pdf = sample_mixture(corpus, mixture).toPandas()
    assert mixture.converged and len(pdf) == 20_000 and set(pdf["value"]) == {"kept"}
    for weight_column, tol in (("probability", 1e-5), ("sampled", 0.025)):
        assert shares(pdf, "source", weight_column) == pytest.approx(
            {"web": 0.5, "books": 0.25, "none": 0.25, "spam": 0}, abs=tol
        )
        assert shares(pdf, "lang", weight_column) == pytest.approx(
            {"en": 0.5, "de": 0.5}, abs=tol
        )
        assert shares(pdf, "topic", weight_column) == pytest.approx(
            shares(pdf.assign(every=1), "topic", "every"), abs=tol
        )
        assert (pdf["n_tokens"] * pdf[weight_column]).sum() / pdf[
            "n_tokens"
        ].sum() == pytest.approx(0.25, abs=tol)

    doubled_pdf = (
        sample_mixture(corpus.union(corpus).repartition(5), mixture)
        .where("sampled")
        .toPandas()
    )
    assert sorted(doubled_pdf["doc_id"].fillna(-1)) == sorted(
        [*pdf["doc_id"][pdf["sampled"]].fillna(-1)] * 2
    )


def test_local_and_distributed_fits_give_same_factors(corpus):
    local, distributed = (
        fit_mixture(corpus, TARGETS, 0.25, max_sweeps=2, fetched_cells=limit)
        for limit in (100, 0)
    )
    for column, margin in local.margins.items():
        assert np.allclose(
            margin["log_factor"], distributed.margins[column]["log_factor"]
        )
    assert local.outcome == distributed.outcome == UNFINISHED


def test_probabilities_match_per_document_raking(corpus):
    targets = [TARGETS[0], MarginTarget("lang", {"en": 45, "de": 55}), TARGETS[2]]
    pdf = sample_mixture(
        corpus, fit_mixture(corpus, targets, token_share=0.38, tolerance=1e-10)
    ).toPandas()
    tokens = pdf["n_tokens"].fillna(0)
    groups = {target.column: pdf[target.column].fillna("none") for target in TARGETS}
    target_shares = {
        "source": groups["source"].map(
            {"web": 0.5, "books": 0.25, "none": 0.25, "spam": 0}
        ),
        "lang": groups["lang"].map({"en": 0.45, "de": 0.55}),
        "topic": tokens.groupby(groups["topic"]).transform("sum") / tokens.sum(),
    }
    weights = np.ones(len(pdf))
    for column in [*groups] * 150:
        expected_tokens = (
            (tokens * np.minimum(weights, 1)).groupby(groups[column]).transform("sum")
        )
        weights = (
            weights
            * 0.38
            * tokens.sum()
            * target_shares[column]
            / expected_tokens.where(expected_tokens > 0, 1)
        )
    assert weights.max() > 1
    assert np.allclose(pdf["probability"], np.minimum(weights, 1))


@pytest.mark.parametrize(
    ("german", "outcome"), [(0.501, CONVERGED), (0.502, CONVERGED), (0.503, INFEASIBLE)]
)
def test_distinguishes_slow_convergence_from_infeasible_targets(spark, german, outcome):
    # Source and language are almost perfectly correlated, so only the two small cells let their margins differ.
    cells = [
        (1, "a", "en", 999),
        (2, "a", "de", 1),
        (3, "b", "en", 1),
        (4, "b", "de", 999),
    ]
    docs = spark.createDataFrame(
        cells, "doc_id long, source string, lang string, n_tokens long"
    )
    targets = [
        MarginTarget("source"),
        MarginTarget("lang", {"de": german, "en": 1 - german}),
    ]
    mixture = fit_mixture(docs, targets, token_share=0.25)
    assert mixture.outcome == outcome
    assert (mixture.worst_miss < 1e-5) == mixture.converged


@pytest.mark.parametrize("fetched_cells", [100, 0])
def test_unreachable_target_samples_all_available_rows_and_logs_shortfall(
    corpus, caplog, fetched_cells
):
    mixture = fit_mixture(
        corpus,
        [MarginTarget("source", {"books": 9, "web": 1})],
        0.5,
        fetched_cells=fetched_cells,
    )
    pdf = sample_mixture(corpus, mixture).toPandas()
    assert not mixture.converged and "cannot meet" in caplog.text
    assert (
        pdf["sampled"][pdf["source"] == "books"].all()
        and pdf["probability"].between(0, 1).all()
    )
    margin_errors = pdf.groupby("source")["margin_miss"].max().to_dict()
    assert margin_errors == pytest.approx(
        {"books": 1 - 0.1 / 0.45, "web": 0, "spam": 0}, abs=1e-3
    )


def test_rejects_column_with_too_many_values_to_broadcast(corpus):
    with pytest.raises(ValueError, match="more than 100 values"):
        fit_mixture(corpus, [MarginTarget("doc_id")], 0.5, max_values=100)


def test_learns_topics_from_full_text_across_languages(spark):
    def make_text(doc_id):
        # The synthetic topic words appear only after a long prefix of language-specific words.
        return f"{generate_text(doc_id, 300, 10).replace('w', 'xy'[doc_id % 2])} {generate_text(doc_id, 40, 20).replace('w', 'abc'[doc_id % 3])}"

    rows = [
        *[(doc_id, make_text(doc_id)) for doc_id in range(240)],
        *[(None, text) for text in EDGE_CASE_TEXTS],
    ]
    docs = documents(spark, rows, slot="mine", vector="mine").selectExpr(
        "*", "doc_id % 2 AS lang"
    )
    result = collect_dicts(with_tokens_and_topic(docs))
    assert [row["n_tokens"] for row in result] == [
        len(split_words(text)) for _, text in rows
    ]
    assert {row["topic"] for row in result} <= set(range(8))
    assert len({(row["topic"], row["doc_id"] % 3) for row in result[:240]}) == len(
        {row["topic"] for row in result[:240]}
    )

    three_topic_rows = collect_dicts(
        with_tokens_and_topic(docs.where("doc_id IS NOT NULL"), n_topics=3)
    )
    assert (
        len({(row["topic"], row["doc_id"] % 3) for row in three_topic_rows})
        == len({row["topic"] for row in three_topic_rows})
        == 3
    )


def test_preserves_existing_topic_column(spark):
    result = collect_dicts(
        with_tokens_and_topic(documents(spark, [(1, "two words")], topic="mine"))
    )
    assert [(row["topic"], row["n_tokens"]) for row in result] == [("mine", 2)]


def test_source_mixing_job_halves_tokens_and_rebalances_sources(
    spark, larger_sample_dir
):
    pdf = jobs.source_mixing(spark, larger_sample_dir).toPandas()
    tempered = pdf.groupby("source")["n_tokens"].sum() ** 0.3
    assert shares(pdf, "source", "probability") == pytest.approx(
        (tempered / tempered.sum()).to_dict(), rel=1e-4
    )
    assert (pdf["n_tokens"] * pdf["probability"]).sum() == pytest.approx(
        pdf["n_tokens"].sum() / 2, rel=1e-4
    )
    assert (
        pdf["margin_miss"].max() < 1e-5
        and pdf["topic"].value_counts(normalize=True).max() < 0.5
    )


def test_empty_input_returns_no_rows(corpus):
    assert (
        collect_dicts(
            sample_mixture(corpus.limit(0), fit_mixture(corpus.limit(0), TARGETS, 0.5))
        )
        == []
    )
