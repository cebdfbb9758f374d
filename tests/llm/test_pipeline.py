from pathlib import Path

import pytest

import corpus_pipeline
from colshield.llm.decontamination import find_contamination
from colshield.llm.jobs import read_table
from colshield.sources.storage import materialize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support.compare import collect_dicts, read_input_rows


def test_each_stage_removes_only_injected_bad_data(spark, larger_sample_dir):
    passage, (leak, minor_leak) = generate_text(1, 60), (
        row["text"] for row in read_input_rows(larger_sample_dir, "benchmark")[:2]
    )
    clean_rows = [
        *enumerate(
            [
                None,
                "",
                " \n",
                generate_text(2, 300),
                f"{generate_text(3, 100)} {passage}",
                generate_text(4, 30_000),
            ]
        ),
        (None, "no id"),
    ]
    # The insults are synthetic test data, built from words in the labelled examples.
    toxic_row = (10, f"{generate_text(5, 50)} you stupid idiot {generate_text(6, 50)}")
    duplicate_rows = [
        (11, generate_text(2, 300)),
        (12, apply_random_edits(generate_text(2, 300), 0, 3)),
        clean_rows[4],
    ]
    repeated_passage_row = (13, f"{generate_text(7, 200)} {passage}")
    contaminated_rows = [
        (14, f"{generate_text(8, 40)} {leak}"),
        (15, f"{generate_text(9, 3_000)} {minor_leak} end"),
    ]
    extra_columns = {
        "lang": "en",
        "source": "web",
        "n_chars": 0,
        "score": "mine",
        "n_words": "mine",
        "kept": "mine",
    }
    docs = documents(
        spark,
        [
            *clean_rows,
            toxic_row,
            *duplicate_rows,
            repeated_passage_row,
            *contaminated_rows,
        ],
        **extra_columns,
    )

    trimmed_rows = [
        (13, f"{generate_text(7, 200)} "),
        (15, f"{generate_text(9, 3_000)} end"),
    ]
    remaining_by_stage = [
        [*duplicate_rows, repeated_passage_row, *contaminated_rows],
        [repeated_passage_row, *contaminated_rows],
        [trimmed_rows[0], *contaminated_rows],
        trimmed_rows,
    ]
    for (_, stage), remaining_rows in zip(corpus_pipeline.STAGES, remaining_by_stage):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, larger_sample_dir))
        expected = [
            {"doc_id": doc_id, "text": text, **extra_columns}
            | ({"n_chars": len(text)} if (doc_id, text) in trimmed_rows else {})
            for doc_id, text in clean_rows + remaining_rows
        ]
        assert docs.dtypes == input_dtypes
        assert sorted(collect_dicts(docs), key=str) == sorted(expected, key=str)


def test_mixing_handles_null_sources_and_edge_case_texts(spark, sample_dir):
    docs = documents(
        spark, list(enumerate(EDGE_CASE_TEXTS * 20)), lang="en", sampled="mine"
    )
    docs = docs.selectExpr("*", "nullif(string(doc_id % 3), '0') AS source")
    sampled_rows = collect_dicts(corpus_pipeline.mixing(spark, docs, sample_dir))
    assert {(row["source"], row["sampled"]) for row in sampled_rows} == {
        (None, "mine"),
        ("1", "mine"),
        ("2", "mine"),
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, sample_dir, name, stage):
    assert (
        collect_dicts(
            stage(
                spark,
                documents(spark, [], lang="en", source="web", n_chars=0),
                sample_dir,
            )
        )
        == []
    )


def test_end_to_end_run_keeps_about_half_of_clean_documents(spark, larger_sample_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*"))
    result_df = corpus_pipeline.run(spark, larger_sample_dir)
    assert len(set(checkpoint_dir.glob("*")) - existing_checkpoints) == len(
        corpus_pipeline.STAGES
    )
    assert (
        find_contamination(result_df, read_table(spark, larger_sample_dir, "benchmark"))
        .filter("n_hit > 0")
        .isEmpty()
    )

    sampled_rows = collect_dicts(result_df)
    assert 250 < len({row["doc_id"] for row in sampled_rows}) == len(sampled_rows) < 500
    assert all(
        row["n_chars"] == len(row["text"]) and 0 < row["probability"] <= 1
        for row in sampled_rows
    )
