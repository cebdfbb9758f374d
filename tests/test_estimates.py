"""Tests that sketches, samples, synthetic data and trained models stay within their documented bounds."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, timedelta
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F

from colshield.jobs import keys, models, profiles, samples
from colshield.jobs.shop import ORDERS, TABLES
from colshield.operators import learning
from colshield.operators.keys import approximate_boundaries
from colshield.sources.samples import ORDER_STATUSES, sample_orders
from colshield.sources.storage import create_small_dataframe
from tests.support import model
from tests.support.compare import assert_rows_equal, collect_dicts, read_input_rows


def compute_auc(rows):
    negative_scores, positive_scores = (
        np.array([row["score"] for row in rows if row["label"] == label])
        for label in (0, 1)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_column_profile(spark, data_dir):
    profile = collect_dicts(profiles.approx_column_profile(spark, data_dir))
    assert len(profile) == sum(len(spec.targets) for spec in TABLES)
    for row in profile:
        name = row["column_name"]
        cells = [
            record[name]
            for record in read_input_rows(data_dir, row["table_name"])
            if record[name] is not None
        ]
        sizes = sorted(len(cell.encode()) for cell in cells)
        assert (row["filled_cells"], row["max_bytes"]) == (
            len(cells),
            max(sizes, default=None),
        )
        assert row["distinct_values"] == pytest.approx(len(set(cells)), rel=0.05, abs=2)
        for quantile, estimate in (
            (0.5, row["median_bytes"]),
            (0.99, row["p99_bytes"]),
        ):
            ranks = [rank for rank, size in enumerate(sizes, 1) if size == estimate]
            within_tolerance = any(
                abs(rank - quantile * len(sizes)) <= 0.005 * len(sizes) + 1
                for rank in ranks
            )
            assert within_tolerance if cells else estimate is None


def assert_even_boundaries(boundaries, ids):
    ids = sorted(ids)
    assert sorted(boundary_number for boundary_number, _, _ in boundaries) == (
        list(range(1, 32)) if ids else []
    )
    for boundary_number, upper_bound, total in boundaries:
        assert total == len(ids)
        assert ids[bisect_left(ids, upper_bound)] == upper_bound
        assert (
            abs(bisect_right(ids, upper_bound) - boundary_number * total / 32)
            <= 0.002 * total + 1
        )


def test_key_boundaries(spark, data_dir):
    ids = [row["order_id"] for row in read_input_rows(data_dir, "tb_order")]
    assert_even_boundaries(keys.approx_key_boundaries(spark, data_dir).collect(), ids)


@pytest.mark.parametrize(
    ("first", "count"),
    [(0, 50_000), (2**62, 5000), (-(2**62), 3), (5, 1), (5, 2), (5, 33)],
)
def test_key_boundaries_with_varied_row_counts_and_extreme_ids(spark, first, count):
    boundaries = approximate_boundaries(
        spark.range(first, first + count), "id", 32
    ).collect()
    assert_even_boundaries(boundaries, range(first, first + count))


def test_pending_estimate(spark, larger_sample_dir, empty_dir):
    estimates = {
        row.table_name: row
        for row in profiles.sampled_pending_estimate(spark, larger_sample_dir).collect()
    }
    for spec in TABLES:
        pending_flags = [
            any(model.pending(row[t]) for t in spec.targets)
            for row in read_input_rows(larger_sample_dir, spec.name)
        ]
        _, total, sample_size, sampled_pending, pending_fraction = estimates[spec.name]
        assert total == len(pending_flags)
        assert abs(sample_size - 0.05 * total) <= 5 * (0.05 * total) ** 0.5 + 1
        assert (
            pending_fraction
            == sampled_pending / sample_size
            == pytest.approx(np.mean(pending_flags), abs=3 / sample_size**0.5)
        )
    assert {
        row[1:] for row in profiles.sampled_pending_estimate(spark, empty_dir).collect()
    } == {(0, 0, 0, None)}


def test_sample_customers(spark, data_dir):
    rows = sorted(
        collect_dicts(samples.generate_customers(spark, data_dir)),
        key=lambda row: row["customer_id"],
    )
    assert len(rows) == len(read_input_rows(data_dir, "tb_customer"))
    for n, row in enumerate(rows, 1):
        assert re.fullmatch(r"010-\d{4}-\d{4}", row.pop("phone"))
        assert list(row.values()) == [
            n,
            f"고객{n}",
            f"customer{n}@example.com",
            f"주소 {n}번지",
            *[datetime(2025, 1, 1)] * 2,
        ]


def test_sample_orders_have_null_customer_id_without_customers(spark):
    orders_df = samples.sample_orders(spark, 3, 0, samples.DEFAULT_RUN_TIME)
    assert [row["customer_id"] for row in collect_dicts(orders_df)] == [None] * 3


def test_sample_orders(spark, data_dir):
    rows = sorted(
        collect_dicts(samples.generate_orders(spark, data_dir)),
        key=lambda row: row["order_id"],
    )
    assert len(rows) == len(read_input_rows(data_dir, "tb_order"))
    customer_count = len(read_input_rows(data_dir, "tb_customer"))
    for n, row in enumerate(rows, 1):
        assert (row["order_id"], row["recipient_name"], row["delivery_address"]) == (
            n,
            f"수령인{n}",
            f"배송주소 {n}번지",
        )
        assert 1 <= row["customer_id"] <= customer_count
        assert 10_000 <= row["total_amount"] <= 110_000
        assert None not in row.values()


def test_sample_values_are_uniformly_distributed(spark):
    rows = collect_dicts(sample_orders(spark, 40_000, 7, datetime(2025, 1, 1)))
    cases = [
        (lambda row: row["customer_id"], range(1, 8)),
        (
            lambda row: row["order_date"],
            [date(2025, 1, 1) - timedelta(days) for days in range(91)],
        ),
        (lambda row: row["total_amount"] // 10_000, range(1, 11)),
        (
            lambda row: int(row["recipient_phone"][4] + row["recipient_phone"][9]),
            range(100),
        ),
        (lambda row: row["status"], ORDER_STATUSES),
    ]
    for get_value, expected in cases:
        assert Counter(map(get_value, rows)) == pytest.approx(
            dict.fromkeys(expected, len(rows) / len(expected)), rel=0.2
        )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_step_duration_fit_matches_numpy_lstsq(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    steps = [
        [1, row["read_count"], row["write_count"], row["commit_count"], seconds]
        for row in read_input_rows(data_dir, "batch_step_execution")
        if row["status"] == "COMPLETED"
        and row["step_name"].startswith("encryptionStep_")
        and row["end_time"]
        if (seconds := (row["end_time"] - row["start_time"]).total_seconds()) > 0
    ]
    steps = np.array([step for step in steps if None not in step], dtype=float)
    coefficients, (squared_error,), *_ = np.linalg.lstsq(steps[:, :-1], steps[:, -1])
    expected = [len(steps), *coefficients, (squared_error / len(steps)) ** 0.5]
    assert list(models.fit_step_duration(spark, data_dir).first()) == pytest.approx(
        expected, rel=1e-5
    )


def test_forecast_applies_fitted_coefficients_to_pending_workload(
    spark, sample_dir, empty_dir
):
    _, *coefficients, _ = models.fit_step_duration(spark, sample_dir).first()
    expected = []
    for spec in TABLES:
        pending_flags = [
            any(model.pending(row[t]) for t in spec.targets)
            for row in read_input_rows(sample_dir, spec.name)
        ]
        features = (
            len(pending_flags),
            sum(pending_flags),
            ceil(len(pending_flags) / 1000),
        )
        expected.append(
            (spec.name, *features, float(np.dot(coefficients, [1, *features])))
        )
    assert_rows_equal(models.forecast_migration(spark, sample_dir), expected)
    assert_rows_equal(
        models.forecast_migration(spark, empty_dir),
        [(spec.name, 0, 0, 0, None) for spec in TABLES],
    )


def test_least_squares_is_exact_unless_input_is_collinear_or_empty(spark, empty_dir):
    x = F.col("id") + 10**12
    df = spark.range(50).select(
        x.alias("x"), (3 * x + 1).alias("tied"), (x + F.col("id") % 2).alias("nearly")
    )
    df = df.withColumn("y", 5 + 2 * F.col("x") - 7 * F.col("nearly"))
    assert learning.fit_least_squares(df, ["x", "nearly"], "y") == (50, [5, 2, -7], 0)
    assert learning.fit_least_squares(df, ["x", "tied"], "y") == (50, None, None)
    assert list(models.fit_step_duration(spark, empty_dir).first()) == [0] + [None] * 5


def test_detects_sensitive_columns_in_unseen_tables(spark, sample_dir):
    rows = collect_dicts(models.learn_sensitive_columns(spark, sample_dir))
    assert {row["label"] for row in rows} == {0, 1, None}
    assert compute_auc(rows) >= 0.9


def test_detects_ciphertext_in_unseen_orders(spark, larger_sample_dir):
    orders_by_id = {
        row["order_id"]: row for row in read_input_rows(larger_sample_dir, "tb_order")
    }
    correct_by_group = {0: [], 1: [], "without a digit": []}
    for row in collect_dicts(
        models.learn_ciphertext_detector(spark, larger_sample_dir)
    ):
        correct_by_group[row["label"]].append(row["predicted"] == row["label"])
        if row["label"] and not re.search(
            "[0-9]", orders_by_id[row["order_id"]][row["column_name"]]
        ):
            correct_by_group["without a digit"].append(row["predicted"] == 1)
    assert all(
        len(correct) >= 20 and np.mean(correct) >= 0.97
        for correct in correct_by_group.values()
    )


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_scores_every_row_with_limited_training_data(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored_cells = collect_dicts(models.learn_ciphertext_detector(spark, data_dir))
    scored_columns = collect_dicts(models.learn_sensitive_columns(spark, data_dir))

    assert all(0 <= row["score"] <= 1 for row in scored_cells + scored_columns)
    assert sorted(
        (row["order_id"], row["column_name"], row["label"]) for row in scored_cells
    ) == sorted(
        (row["order_id"], target, model.sealed(row[target]))
        for row in read_input_rows(data_dir, "tb_order")
        for target in ORDERS.targets
        if row[target] is not None
    )
    public_columns = [
        row
        for row in read_input_rows(data_dir, "column_catalog")
        if row["table_schema"] == "public"
    ]
    assert len(scored_columns) == sum(
        row["data_type"] in ("text", "character varying") for row in public_columns
    )


def test_group_labels_do_not_leak_into_own_scores(spark):
    def compute_scores(held_out_label):
        cells = [
            {"owner": n, "cell": "Ab1=" if n % 2 else "x-y", "label": n % 2}
            for n in range(1, 40)
        ]
        cells += [{"owner": 0, "cell": "Ab1=", "label": held_out_label}] * 50
        scored_df = learning.score_cells(
            create_small_dataframe(spark, cells, "owner int, cell string, label int"),
            "owner",
        )
        return {row["owner"]: row["score"] for row in collect_dicts(scored_df)}

    baseline_scores = compute_scores(1)
    flipped_label_scores = compute_scores(0)
    assert baseline_scores[0] == pytest.approx(flipped_label_scores[0])
    assert baseline_scores != pytest.approx(flipped_label_scores)
