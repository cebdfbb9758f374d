"""Tests for which files a partial migration reads, rewrites and reuses. All data is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from colshield.errors import (
    ConcurrentWriteError,
    VerificationError,
    WrongEncryptionKeyError,
)
from colshield.functions.ciphers import PLACEHOLDER_CIPHER, AesEcb, AesGcm, MarkerCipher
from colshield.operators.guard import KeyGuard
from colshield.operators.keys import KeyRanges, with_part_number
from colshield.plans import partial, rewrite
from colshield.plans.partial import lay_out, compute_part_stats, migrate_ranges
from colshield.plans.parts import migrate_in_parts
from colshield.plans.quarantine import (
    migrate_what_fits,
    quarantine_table_name,
    reprocess_quarantined,
)
from colshield.plans.rewrite import read_run_record
from colshield.plans.table import ProtectionConfig
from colshield.sources.storage import create_small_dataframe
from colshield.sources.table import Table
from colshield.sources.warehouse import Warehouse
from colshield.spec import TableSpec
from tests.support import model
from tests.support.compare import assert_rows_equal, get_query_plan, collect_dicts
from tests.support.model import KEY, MARKER, OTHER_KEY
from tests.support.notes import (
    NOTES_SPEC,
    get_input_files,
    make_ten_row_batches,
    ranges,
    store,
)

PLACEHOLDER_PROTECTION = ProtectionConfig(PLACEHOLDER_CIPHER)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "in put", tmp_path / "work 100%")


def test_range_migration_reads_and_rewrites_only_overlapping_files(spark, warehouse):
    paths = store(warehouse, make_ten_row_batches(100))
    table = warehouse.table("notes")
    first = migrate_ranges(
        warehouse, NOTES_SPEC, PLACEHOLDER_PROTECTION, ranges(spark, (415, 424))
    )
    assert get_input_files(first.rows) & set(paths) == set(paths) - set(paths[41:43])
    assert len(list(Path(table.location().path).rglob("*.parquet"))) == 2
    assert (
        first.counts["read_count"],
        first.counts["write_count"],
        first.counts["filter_count"],
    ) == (20, 10, 10)
    assert table.superseded() == list(map(str, paths[41:43]))

    # Temporarily corrupt the files outside the range so that reading any of them fails the run.
    contents = {
        path: path.read_bytes() for path in get_input_files(first.rows) - {paths[7]}
    }
    for path in contents:
        path.write_bytes(b"not to be read")
    second = migrate_ranges(
        warehouse,
        NOTES_SPEC,
        ProtectionConfig(PLACEHOLDER_CIPHER, verify=True),
        ranges(spark, (70, 71)),
    )
    for path, content in contents.items():
        path.write_bytes(content)

    run_by_key = dict.fromkeys(range(415, 425), 1) | {70: 2, 71: 2}
    expected = [
        (key, MARKER * (key in run_by_key) + f"n{key}", run_by_key.get(key))
        for key in range(1_000)
    ]
    assert_rows_equal(table.read(notes=True), expected)
    assert table.read().columns == ["id", "note"]
    assert (
        table.read_version(first.number)
        .filter(F.col("note").startswith(MARKER))
        .count()
        == 10
    )
    unread_parts = [(part, "UNREAD", 0, 0) for part in range(1, 101) if part != 8]
    assert_rows_equal(
        read_run_record(table, second.number), [(8, "REWRITTEN", 10, 2), *unread_parts]
    )


def test_unchanged_file_is_read_but_not_rewritten(spark, warehouse):
    files = [
        [(1, MARKER), (2, None)],
        [(3, "skip"), (9, "beyond")],
        [(4, "a"), (None, "no key")],
        [(None, "x")],
        [],
    ]
    paths = store(warehouse, files)
    table = warehouse.table("notes")
    for action, write_count in ("REWRITTEN", 1), ("REUSED", 0):
        version = migrate_ranges(
            warehouse,
            NOTES_SPEC,
            PLACEHOLDER_PROTECTION,
            ranges(spark, (0, 5)),
            F.col("note") != "skip",
        )
        expected = [
            (1, "UNREAD", 0, 0),
            (2, "REUSED", 2, 0),
            (3, "REUSED", 2, 0),
            (4, action, 2, write_count),
        ]
        assert_rows_equal(read_run_record(table, version.number), expected)
    assert_rows_equal(
        table.read(),
        [
            (key, MARKER + note if key == 4 else note)
            for file in files
            for key, note in file
        ],
    )
    assert table.superseded() == [str(paths[2]), str(paths[4])]
    assert table.size() == sum(
        path.stat().st_size for path in get_input_files(table.read())
    )


def test_full_migration_after_partial_run_reuses_no_files(spark, warehouse):
    store(warehouse, make_ten_row_batches(3))
    table = warehouse.table("notes")
    protection = ProtectionConfig(PLACEHOLDER_CIPHER, backup=True)
    migrate_ranges(warehouse, NOTES_SPEC, protection, ranges(spark, (0, 4)))
    assert_rows_equal(
        table.read().filter("note_bak IS NOT NULL").select("id"),
        [(key,) for key in range(5)],
    )

    version = migrate_in_parts(
        warehouse, NOTES_SPEC, protection, bytes_per_part=table.size() // 2 + 1
    )
    assert version.counts["write_count"] == 25
    assert_rows_equal(
        table.read(), [(key, f"{MARKER}n{key}", f"n{key}") for key in range(30)]
    )
    assert table.superseded() == [
        warehouse.origin("notes").path,
        table.location(1).path,
    ]


def test_failed_validation_or_write_conflict_leaves_table_unchanged(spark, warehouse):
    class LossyCipher(MarkerCipher):
        def encrypt(self, cell):
            return super().encrypt(F.upper(cell))

    store(warehouse, [*make_ten_row_batches(1), [(50, model.seal_gcm("x", OTHER_KEY))]])
    table = warehouse.table("notes")
    guarded_config = ProtectionConfig(AesGcm(KEY), guard=KeyGuard([AesGcm(KEY)]))
    with pytest.raises(VerificationError):
        migrate_ranges(
            warehouse,
            NOTES_SPEC,
            ProtectionConfig(LossyCipher(), verify=True),
            ranges(spark, (0, 4)),
        )
    with pytest.raises(WrongEncryptionKeyError):
        migrate_ranges(warehouse, NOTES_SPEC, guarded_config, ranges(spark, (0, 50)))
    assert table.version() == 0

    stale_run = partial.PartialRun(
        table, NOTES_SPEC, PLACEHOLDER_PROTECTION, ranges(spark, (0, 4))
    )
    assert (
        migrate_ranges(
            warehouse, NOTES_SPEC, guarded_config, ranges(spark, (9, 9))
        ).counts["note cells_unopened"]
        == 0
    )
    with pytest.raises(ConcurrentWriteError):
        stale_run.publish(stale_run.inside, {}, {"read_count": F.count("*")})
    assert table.read().filter(F.col("note").startswith(MARKER)).isEmpty()


@pytest.mark.parametrize("searched_ranges", [0, 100])
def test_composite_key_range_migration_preserves_partitioning(
    spark, warehouse, monkeypatch, searched_ranges
):
    monkeypatch.setattr(
        rewrite,
        "KeyRanges",
        lambda ranges_df, key_schema: KeyRanges(ranges_df, key_schema, searched_ranges),
    )
    shops = ["a/b [1]*", "서울 %", "z"]
    df = spark.range(30, numPartitions=1).withColumns(
        {"note": F.lit("x"), "shop": F.explode(F.lit(shops))}
    )
    df.write.parquet(warehouse.origin("notes").path, partitionBy="shop")
    range_rows = [
        {"first_shop": "z", "first_id": 28, "last_shop": "서울 %", "last_id": 1}
    ]
    ranges_df = create_small_dataframe(
        spark,
        range_rows,
        "first_shop string, first_id int, last_shop string, last_id int",
    )

    spec = TableSpec("notes", ("shop", "id"), ("note",))
    table = warehouse.table("notes")
    version = migrate_ranges(
        warehouse, spec, ProtectionConfig(AesEcb(KEY), verify=True), ranges_df
    )
    keys_in_range = {("z", 28), ("z", 29), ("서울 %", 0), ("서울 %", 1)}
    expected = [
        (key, model.seal("x") if (shop, key) in keys_in_range else "x", shop)
        for shop in shops
        for key in range(30)
    ]
    assert_rows_equal(table.read(), expected)
    assert (
        version.counts["read_count"],
        table.partition_columns(),
        len(get_input_files(table.read())),
    ) == (60, ["shop"], 3)


@pytest.mark.parametrize("broadcast", [True, False])
def test_ranges_above_search_limit_avoid_row_shuffle_when_bitmap_is_broadcast(
    spark, warehouse, monkeypatch, broadcast
):
    publish_files = Table.publish_files
    shuffle_flags = []

    def spy_publish_files(table, df, *args, **kwargs):
        shuffle_flags.append(
            kwargs["shuffled"] or "Exchange hashpartitioning" in get_query_plan(df)
        )
        return publish_files(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "publish_files", spy_publish_files)
    monkeypatch.setattr(
        rewrite,
        "KeyRanges",
        lambda ranges_df, key_schema: KeyRanges(ranges_df, key_schema, 0),
    )
    if not broadcast:
        monkeypatch.setattr("colshield.operators.row_set.BROADCAST_BLOCKS", 0)
    files = [
        [(key * 7 % 9_000, "a") for key in range(9_000)],
        [(0, "b"), (None, "c"), (0, "d"), (3, "e")],
        [(-1, "f")],
    ]
    paths = store(warehouse, files)

    version = migrate_ranges(
        warehouse,
        NOTES_SPEC,
        PLACEHOLDER_PROTECTION,
        ranges(spark, *[(key, key + 1) for key in range(0, 9_000, 5)]),
    )
    run_by_key = {key: 1 for key in range(9_000) if key % 5 < 2}
    expected = [
        (key, MARKER * (key in run_by_key) + note, run_by_key.get(key))
        for file in files
        for key, note in file
    ]
    assert_rows_equal(version.rows, expected)
    assert (
        len(get_input_files(version.rows)),
        get_input_files(version.rows) & set(paths),
    ) == (3, {paths[2]})
    assert shuffle_flags == [not broadcast]


@pytest.mark.parametrize("searched_ranges", [0, 100])
def test_flag_overlaps_matches_brute_force(spark, searched_ranges):
    rng = random.Random(0)
    bounds = [
        (start, start + rng.randrange(-1, 4)) for start in rng.choices(range(100), k=15)
    ]
    intervals = [
        (start, start + length) for start in range(100) for length in (0, 1, 7)
    ]
    key_ranges = KeyRanges(
        ranges(spark, *bounds, bounds[0], (None, 99)),
        spark.range(0).schema,
        searched_ranges,
    )
    expected = [
        (a, b, any(max(a, low) <= min(b, high) for low, high in bounds))
        for a, b in intervals
    ]
    assert_rows_equal(
        key_ranges.flag_overlaps(ranges(spark, *intervals, (None, None)), "met"),
        [*expected, (None, None, False)],
    )


@pytest.mark.parametrize(("n_rows", "parts"), [(1_000, 7), (3, 10), (5, 1)])
def test_parts_are_evenly_sized_regardless_of_key_gaps(spark, n_rows, parts):
    df = spark.range(n_rows).selectExpr("id * id * id - 50 AS key")
    expected = [(index**3 - 50, parts * index // n_rows + 1) for index in range(n_rows)]
    assert_rows_equal(with_part_number(df, "part", ["key"], parts), expected)


def test_clustering_unsorted_table_by_key_limits_rewrite_to_one_part(spark, warehouse):
    store(
        warehouse,
        [[(key, "x") for key in range(119 - start, -1, -4)] for start in range(4)],
    )
    table = warehouse.table("notes")
    clustered = lay_out(table, ["ID"], 6)
    assert sorted(
        pq.read_table(path)["id"].to_pylist()
        for path in get_input_files(clustered.rows)
    ) == [list(range(start, start + 20)) for start in range(0, 120, 20)]

    version = migrate_ranges(
        warehouse, NOTES_SPEC, PLACEHOLDER_PROTECTION, ranges(spark, (45, 46))
    )
    assert len(get_input_files(version.rows) - get_input_files(clustered.rows)) == 1
    expected = [
        (part + 1, 20 * part, 20 * part + 19, 20, 20 + 2 * len(MARKER) * (part == 2))
        for part in range(6)
    ]
    assert_rows_equal(compute_part_stats(table, version.number, NOTES_SPEC), expected)


@pytest.mark.parametrize(("moved_since", "rows_read"), [(False, 2), (True, 20)])
def test_reprocessing_reads_and_rewrites_only_files_with_quarantined_rows(
    warehouse, moved_since, rows_read
):
    files = make_ten_row_batches(8)
    files[2][3], files[6][0] = (23, "x" * 20), (60, "x" * 40)
    store(warehouse, files)
    before = migrate_what_fits(
        warehouse, NOTES_SPEC, PLACEHOLDER_PROTECTION, {"note": 20}
    )
    table = warehouse.table("notes")
    assert before.counts == {"written": 78, "filtered": 0, "quarantined": 2}
    before = lay_out(table, NOTES_SPEC.keys, 8) if moved_since else before

    after = reprocess_quarantined(
        warehouse, NOTES_SPEC, PLACEHOLDER_PROTECTION, {"note": 40}
    )
    added_files = get_input_files(after.rows) - get_input_files(before.rows)
    assert (
        sum(
            row["read_count"]
            for row in collect_dicts(read_run_record(table, after.number))
        )
        == rows_read
    )
    assert 0 < sum(len(pq.read_table(path)) for path in added_files) <= rows_read
    assert after.counts == {"rows_reprocessed": 1, "rows_left": 1}
    assert_rows_equal(
        table.read(),
        [(key, MARKER * (key != 60) + note) for file in files for key, note in file],
    )
    outcomes_df = after.rows.filter("outcome <> 'WRITTEN'").select(
        "id", "outcome", "overflow_columns"
    )
    assert_rows_equal(
        outcomes_df, [(23, "REPROCESSED", []), (60, "QUARANTINED", ["note"])]
    )
    assert_rows_equal(
        warehouse.read(quarantine_table_name("notes")), [(60, "note", 40, 51)]
    )
