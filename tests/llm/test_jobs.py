"""Test the built-in corpus jobs against their reference SQL queries, and test the CLI."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from colshield.llm import jobs
from colshield.llm.__main__ import main
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support.compare import assert_matches_sql, read_input_rows

JOBS_WITH_SQL = [
    name.removesuffix("_SQL").lower() for name in vars(jobs) if name.endswith("_SQL")
]


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    """Return a directory of sample tables extended with synthetic edge cases and near-duplicates."""
    first, second = (
        row["embedding"] for row in read_input_rows(sample_dir, "embeddings")[:2]
    )
    interpolated = [
        [(8 - step) * a + step * b for a, b in zip(first, second)] for step in range(8)
    ]
    extra_values = {
        "documents": [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " two \t\n words "],
        "benchmark": [None, "", "Two, words"],
        "embeddings": [
            None,
            [0.0] * len(first),
            [math.nan, *first[1:]],
            [None, *first[1:]],
            first,
            *interpolated,
        ],
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, values in extra_values.items():
        table = pq.read_table(Path(sample_dir) / f"{name}.parquet")
        rows = [dict(zip(table.column_names, row)) for row in enumerate(values, 10_000)]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, corpus_dir, name):
    assert_matches_sql(
        getattr(jobs, name)(spark, corpus_dir),
        corpus_dir,
        getattr(jobs, f"{name.upper()}_SQL"),
    )


def test_cli_writes_job_output(spark, sample_dir, tmp_path):
    main(
        [
            "formatted_chats",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "chats.parquet"),
        ],
        spark,
    )
    conv_ids = {row["conv_id"] for row in read_input_rows(sample_dir, "conversations")}
    assert sorted(
        row["conv_id"] for row in read_input_rows(tmp_path, "chats")
    ) == sorted(conv_ids)
