"""Tests that ciphertext frequency counts are exact for edge cases and avoid unnecessary shuffles."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from colshield.functions.ciphers import AesEcb
from colshield.jobs.exposure import ciphertext_frequency
from colshield.jobs.shop import NEXT_SAMPLE_KEY, SAMPLE_KEY, TABLES
from colshield.operators.exposure import (
    get_top_tokens,
    compute_target_cardinalities,
    count_tokens,
)
from colshield.sources.storage import create_small_dataframe
from colshield.spec import TableSpec
from tests.support import model
from tests.support.compare import assert_rows_equal, get_query_plan

SPEC = TableSpec("people", ("id",), ("first", "second", "unused"))

# Synthetic data: blanks, plus one value as plaintext, padded, encrypted, double-encrypted and encrypted with another key.
SEALED = model.seal("kim")
FOREIGN = model.seal("kim", NEXT_SAMPLE_KEY)
EDGE_CASE_CELLS = [
    None,
    "",
    " \t",
    "\u3000",
    "kim",
    "kim ",
    SEALED,
    FOREIGN,
    *map(model.seal, ["", SEALED, FOREIGN]),
]


def people(spark, pairs):
    rows = [{"id": 1, "first": first, "second": second} for first, second in pairs]
    return create_small_dataframe(
        spark, rows, "id long, first string, second string, unused string"
    )


def commonest(column_name, cells, limit):
    token_counts = Counter(model.token(cell) for cell in cells if not model.blank(cell))
    top_tokens = sorted(token_counts.items(), key=lambda item: (-item[1], item[0]))[
        :limit
    ]
    return [
        (column_name, rank, token, count, count / token_counts.total())
        for rank, (token, count) in enumerate(top_tokens, 1)
    ]


@pytest.mark.parametrize("in_scan", [(), ("second",), SPEC.targets])
@pytest.mark.parametrize("cells", [EDGE_CASE_CELLS * 2, [None, " "], []])
def test_token_counts_are_exact_for_edge_cases_and_duplicate_rows(
    spark, cells, in_scan
):
    df = people(spark, zip(cells, reversed(cells)))
    counts_df = count_tokens(df, SPEC, AesEcb(SAMPLE_KEY), in_scan)
    expected = commonest("first", cells, 5) + commonest("second", cells, 5)
    assert_rows_equal(
        get_top_tokens(
            counts_df, ["column_name"], 5, compute_target_cardinalities(df, SPEC)
        ),
        expected,
    )
    assert_rows_equal(get_top_tokens(counts_df, ["column_name"], 5), expected)


def test_token_counts_are_aggregated_once_per_table(spark, odd_dir):
    assert get_query_plan(ciphertext_frequency(spark, odd_dir)).count(
        "functions=[sum("
    ) == len(TABLES)


@pytest.mark.parametrize(
    ("n_values", "shuffles_of_cells"), [(90, 0), (10, len(TABLES))]
)
def test_only_low_cardinality_columns_are_shuffled_before_encryption(
    spark, tmp_path, n_values, shuffles_of_cells
):
    for spec in TABLES:
        target_exprs = dict.fromkeys(
            spec.targets, (F.col("id") % n_values).cast("string")
        )
        spark.range(100).withColumns(target_exprs).write.parquet(
            str(tmp_path / f"{spec.name}.parquet")
        )
    result_df = ciphertext_frequency(spark, str(tmp_path))
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(column_name#\d+, cell#",
                get_query_plan(result_df),
            )
        )
        == shuffles_of_cells
    )

    cells = [str(row_id % n_values) for row_id in range(100)]
    expected = [
        (spec.name, *row)
        for spec in TABLES
        for name in spec.targets
        for row in commonest(name, cells, 20)
    ]
    assert_rows_equal(result_df, expected)
