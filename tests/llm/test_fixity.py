"""All pages and archive corruption in these tests are synthetic."""

import gzip
import random
import re
import shutil
import tracemalloc
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest

from colshield.llm import fixity
from colshield.llm.fixity import (
    audit_replicas,
    build_merkle_trees,
    find_suspect_records,
    iter_tree_nodes,
)
from colshield.llm.warc import ArchiveFile, scan_archive, write_archives
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.compare import get_query_plan, collect_dicts

DATE = "2025-01-01T00:00:00Z"
PAGES = [
    *[generate_text(seed, 150) for seed in range(200)],
    *EDGE_CASE_TEXTS * 2,
    "WARC/1.1\r\n\r\n",
    generate_text(0, 100_000),
]
ARCHIVE_NAME = "000000-00000.warc.gz"


def make_pages_df(spark, texts=PAGES):
    docs = documents(spark, list(enumerate(texts)), archive="mine")
    return docs.selectExpr(
        "concat('https://example.org/\r\n', nullif(doc_id, 3)) AS url",
        "text AS html",
        "archive",
    )


def plain_record(record_id, block, note=""):
    header = f"WARC/1.0\r\nNote: {note}\r\nWARC-Record-ID: {record_id}\r\nContent-Length: {len(block)}\r\n\r\n"
    return f"{header}{block}\r\n\r\n".encode()


def foreign_record(record_id, block, note=""):
    return gzip.compress(plain_record(record_id, block, note), compresslevel=0, mtime=0)


def read_archive_records(data, compressed=True):
    return list(
        scan_archive(
            ArchiveFile(pa.BufferReader(data), window_bytes=10_000), compressed
        )
    )


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "original"
    write_archives(make_pages_df(spark).coalesce(1), str(archive_dir), DATE)
    return archive_dir


@pytest.fixture
def replicas(original, tmp_path):
    return {
        name: shutil.copytree(original, tmp_path / f"replica {name}") for name in "abc"
    }


def run_audit(spark, replicas):
    return collect_dicts(
        audit_replicas(
            spark, {name: str(path) for name, path in replicas.items()}, 2_048, fanout=4
        )
    )


def get_audit_findings(report, *columns):
    return sorted(
        tuple(row[name] for name in ("replica", "status", *columns))
        for row in report
        if row["status"] != "intact"
    )


def corrupt_bytes(path, *offsets):
    data = bytearray(path.read_bytes())
    for offset in offsets:
        data[offset] ^= 0xFF
    path.write_bytes(data)


def test_archives_contain_all_pages_and_are_valid_gzip(spark, tmp_path):
    manifest = collect_dicts(
        write_archives(
            make_pages_df(spark), str(tmp_path / "out"), DATE, archive_bytes=8_000
        )
    )
    assert sorted(row["archive"] for row in manifest) == sorted(
        path.name for path in (tmp_path / "out").iterdir()
    )
    remaining = b"".join(
        gzip.decompress(path.read_bytes())
        for path in sorted((tmp_path / "out").iterdir())
    )
    blocks = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        length = int(header.rpartition(b"Content-Length: ")[2])
        blocks.append(remaining[:length].decode())
        remaining = remaining[length + 4 :]
    assert blocks == [text or "" for text in PAGES]
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark), str(tmp_path / "out"), DATE)


def test_identical_replicas_have_same_merkle_root_and_no_findings(spark, replicas):
    report = run_audit(spark, replicas)
    assert [(row["status"], row["n_records"]) for row in report] == [
        ("intact", len(PAGES))
    ] * 3
    assert len({row["root"] for row in report}) == 1


def test_locates_corrupt_records_and_reports_repair_source(spark, replicas):
    data = (replicas["a"] / ARCHIVE_NAME).read_bytes()
    members = read_archive_records(data)
    corrupt_bytes(
        replicas["a"] / ARCHIVE_NAME, members[0].offset, members[50].offset + 200
    )
    # No checksum covers a gzip member's timestamp, so this change is only detectable by comparing replicas.
    corrupt_bytes(replicas["b"] / ARCHIVE_NAME, members[120].offset + 5)
    (replicas["c"] / ARCHIVE_NAME).write_bytes(data[: members[-2].offset + 30])
    expected = [
        ("a", "corrupt", 0, "b"),
        ("a", "corrupt", 50, "b"),
        ("b", "altered", 120, "a"),
        ("c", "corrupt", -2, "a"),
        ("c", "missing", -1, "a"),
    ]
    assert get_audit_findings(
        run_audit(spark, replicas), "offset", "record_id", "repair_from"
    ) == [
        (replica, status, members[i].offset, members[i].record_id, source)
        for replica, status, i, source in expected
    ]


def test_traverses_only_mismatched_merkle_branch(spark, replicas):
    members = read_archive_records((replicas["a"] / ARCHIVE_NAME).read_bytes())
    corrupt_bytes(replicas["b"] / ARCHIVE_NAME, members[77].offset + 100)
    trees_df = build_merkle_trees(
        spark, {name: str(path) for name, path in replicas.items()}, 2_048, fanout=4
    )
    assert {
        row["parent"] for row in collect_dicts(find_suspect_records(trees_df, 3))
    } == {members[77].offset // 2_048}


def test_findings_are_never_partitioned_by_archive_alone(spark, original):
    suspects_df = build_merkle_trees(
        spark, {"a": str(original)}, 2_048, fanout=4
    ).filter("level = 0")
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)",
        get_query_plan(fixity._findings(suspects_df, ["a", "b"])),
    )
    assert shuffle_keys and all(
        re.search("record_id|offset|name", keys) for keys in shuffle_keys
    )


def test_handles_missing_files_dropped_records_duplicate_ids_and_shared_corruption(
    spark, replicas
):
    first = foreign_record("<1>", "x")
    second = foreign_record("<2>", "y")
    third = foreign_record("<1>", "z")
    for name, replica_dir in replicas.items():
        corrupt_bytes(replica_dir / ARCHIVE_NAME, 100)
        (replica_dir / "deep").mkdir()
        if name != "c":
            (replica_dir / "deep" / "other.warc.gz").write_bytes(
                first + second * (name == "a") + third
            )
    expected = [(name, "corrupt", ARCHIVE_NAME, "") for name in "abc"]
    expected += [
        (name, status, "deep/other.warc.gz", "a")
        for name, status in [("b", "missing"), ("b", "moved"), *[("c", "missing")] * 3]
    ]
    report = [
        row | {"repair_from": row["repair_from"] or ""}
        for row in run_audit(spark, replicas)
    ]
    assert get_audit_findings(report, "archive", "repair_from") == sorted(expected)


def test_findings_match_byte_by_byte_comparison(spark, tmp_path):
    rng = random.Random(0)
    replica_dirs = {name: tmp_path / name for name in "abc"}
    expected = []
    for archive, encode in ("x.warc", plain_record), ("x.warc.gz", foreign_record):
        members = [
            encode(f"<{i}>", generate_text(i, rng.randrange(3_000))) for i in range(80)
        ]
        original, spans = b"".join(members), list(
            pairwise(accumulate(map(len, members), initial=0))
        )
        for replica_index, (name, replica_dir) in enumerate(replica_dirs.items()):
            replica_dir.mkdir(exist_ok=True)
            (replica_dir / archive).write_bytes(original)
            corrupt_bytes(
                replica_dir / archive,
                *[
                    rng.randrange(start + 80, end)
                    for start, end in spans[2 * replica_index :: 9]
                ],
            )
            corrupted = (replica_dir / archive).read_bytes()
            expected += [
                (name, archive, start, end - start)
                for start, end in spans
                if corrupted[start:end] != original[start:end]
            ]
    findings = get_audit_findings(
        run_audit(spark, replica_dirs), "archive", "offset", "length"
    )
    assert sorted((replica, *location) for replica, _, *location in findings) == sorted(
        expected
    )


def test_reports_empty_and_unknown_files(spark, tmp_path):
    replica_dirs = {name: tmp_path / name for name in "ab"}
    member = foreign_record("<1>", "x")
    for name, replica_dir in replica_dirs.items():
        replica_dir.mkdir()
        (replica_dir / "cut 100%.warc.gz").write_bytes(b"")
        (replica_dir / "half 50%.warc.gz").write_bytes(member * (name == "a"))
        (replica_dir / "index.cdx").write_bytes(bytes(5_000) + name.encode())
    assert get_audit_findings(
        run_audit(spark, replica_dirs), "archive", "offset", "length"
    ) == [
        ("a", "empty", "cut 100%.warc.gz", 0, 0),
        ("a", "unknown", "index.cdx", 0, 5_001),
        ("b", "altered", "index.cdx", 4_096, 905),
        ("b", "empty", "cut 100%.warc.gz", 0, 0),
        ("b", "empty", "half 50%.warc.gz", 0, 0),
        ("b", "missing", "half 50%.warc.gz", 0, len(member)),
    ]


@pytest.mark.parametrize("encode", [plain_record, foreign_record])
def test_scan_handles_long_headers_and_nested_records(encode):
    members = [
        encode("<1>", "x", note="n" * 3_000_000),
        b"junk",
        encode("<2>", plain_record("<3>", "y").decode()),
    ]
    records = read_archive_records(
        b"".join(members), compressed=encode is foreign_record
    )
    assert [record[1:4] for record in records] == list(
        zip(map(len, members), [True, False, True], ["<1>", None, "<2>"])
    )


@pytest.mark.parametrize(
    ("name", "encode"), [("big.warc", plain_record), ("big.warc.gz", foreign_record)]
)
def test_memory_usage_is_bounded_for_large_files_and_records(tmp_path, name, encode):
    (tmp_path / name).write_bytes(
        encode("<1>", "x" * 40_000_000) + encode("<2>", "y" * 10_000) * 2_000
    )
    tracemalloc.start()
    with pa.OSFile(str(tmp_path / name)) as file:
        (root,) = (
            node
            for node in iter_tree_nodes(ArchiveFile(file), name, [1 << 16, 64, 64])
            if "parent" not in node
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (root["n_records"], root["intact"]) == (
        2_001,
        True,
    ) and peak_bytes < 10_000_000


def test_empty_input_produces_empty_directory_and_no_rows(spark, tmp_path):
    assert (
        collect_dicts(
            write_archives(make_pages_df(spark, []), str(tmp_path / "out"), DATE)
        )
        == []
    )
    assert run_audit(spark, {"only": tmp_path / "out"}) == []
