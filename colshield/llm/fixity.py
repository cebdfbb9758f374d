"""Audit the fixity of WARC archive replicas using Merkle trees.

Every stored record is hashed. A leaf hashes, in order, the records that start within a fixed offset range,
and a parent hashes its children in order, up to one root per archive and replica. The tree shape depends only
on offsets, so corruption changes only the ancestors of the affected records. Replicas are compared from the
roots down, descending only into mismatched nodes. Archives are streamed and never shuffled.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from colshield.functions.columns import any_of
from colshield.llm.warc import (
    PLAIN_SUFFIX,
    SUFFIX,
    ArchiveFile,
    StoredRecord,
    scan_archive,
)
from colshield.operators.layout import union_all
from colshield.sources.storage import Location, materialize

_NODES_PER_BATCH = 4_096
_NODE_SCHEMA = (
    "replica string, archive string, level int, node long, parent long, digest binary, intact boolean,"
    " length long, n_records long, record_id string, target_uri string"
)


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: int = 1 << 16,
    fanout: int = 16,
) -> DataFrame:
    """Compare the files in the named replica directories and report where each is damaged.

    Returns ``archive``, ``replica``, ``status``, ``offset``, ``length``, ``n_records``, ``record_id``, ``target_uri``,
    ``repair_from`` and ``root``, the replica's root hash. An undamaged copy of an archive has one ``intact`` row. A
    damaged copy has one row per finding: ``corrupt`` bytes, a ``missing`` record, a valid but ``altered`` record, or
    a record that has ``moved`` to another offset. Conflicts between valid versions of a record are resolved by
    majority vote, with ties going to the first replica listed; ``repair_from`` names a replica with that version.

    If an archive is absent from a replica, all its records are reported missing. The same applies to an ``empty``
    file, which also gets its own row. Corruption shared by all replicas is detected too, with a null ``repair_from``.
    Records with duplicate or missing ids are distinguished by their order. Files that do not end in ``.warc.gz`` or
    ``.warc`` are compared by byte range, and a copy without findings is ``unknown``. Only names that Spark treats as
    hidden (starting with ``_`` or ``.``) are skipped. Empty directories return no rows. Tasks read files with PyArrow
    and buffer a few megabytes of one file at a time.
    """
    trees_df = materialize(build_merkle_trees(spark, replicas, range_bytes, fanout))
    roots_df = trees_df.where(F.col("parent").isNull())
    findings_df = materialize(
        _findings(find_suspect_records(trees_df, len(replicas)), list(replicas))
    )

    join_keys = ["archive", "replica"]
    is_empty = F.col("length") == 0
    is_archive = any_of(map(F.col("archive").endswith, (SUFFIX, PLAIN_SUFFIX)))
    status = (
        F.when(is_empty, "empty")
        .when(is_archive, "intact")
        .otherwise("unknown")
        .alias("status")
    )
    clean_or_empty_df = (
        roots_df.where(~is_empty)
        .join(findings_df, join_keys, "left_anti")
        .unionByName(roots_df.where(is_empty))
    )
    file_status_df = clean_or_empty_df.select(
        *join_keys, status, F.lit(0).cast("long").alias("offset"), "length", "n_records"
    )
    root_hashes_df = roots_df.select(*join_keys, F.lower(F.hex("digest")).alias("root"))
    return file_status_df.unionByName(findings_df, allowMissingColumns=True).join(
        root_hashes_df, join_keys, "left"
    )


def build_merkle_trees(
    spark: SparkSession, replicas: Mapping[str, str], range_bytes: int, fanout: int
) -> DataFrame:
    """Return the nodes of every file's tree. All trees have the same height; records are level 0, numbered by offset."""
    if not replicas or range_bytes < 1 or fanout < 2:
        raise ValueError(
            "an audit needs a replica, a positive range_bytes and a fanout of 2 or more"
        )
    files_df = union_all(
        _list_files(spark, name, directory) for name, directory in replicas.items()
    )
    max_file_bytes = files_df.agg(F.max("length")).first()[0] or 0
    widths = [range_bytes]
    while range_bytes * fanout ** (len(widths) - 1) < max_file_bytes:
        widths.append(fanout)
    schema = to_arrow_schema(StructType.fromDDL(_NODE_SCHEMA))
    replica_uris = {
        name: Location(spark, directory).uri() for name, directory in replicas.items()
    }

    def build_node_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file_row in (row for batch in batches for row in batch.to_pylist()):
            filesystem, directory = FileSystem.from_uri(
                replica_uris[file_row["replica"]]
            )
            with filesystem.open_input_file(
                f"{directory}/{file_row['archive']}"
            ) as input_file:
                nodes = iter_tree_nodes(
                    ArchiveFile(input_file), file_row["archive"], widths
                )
                for node_batch in batched(nodes, _NODES_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(
                        [file_row | node for node in node_batch], schema
                    )

    return files_df.select("replica", "archive").mapInArrow(
        build_node_batches, _NODE_SCHEMA
    )


def iter_tree_nodes(
    file: ArchiveFile, name: str, widths: Sequence[int]
) -> Iterator[dict]:
    """Iterate over a file's nodes, children first. ``widths`` gives how many node numbers share a parent at each level."""
    if not file.size:
        return iter([_ParentNodeBuilder(len(widths), 0).node()])
    if name.endswith((SUFFIX, PLAIN_SUFFIX)):
        records = scan_archive(file, compressed=name.endswith(SUFFIX))
    else:
        offsets = range(0, file.size, widths[0])
        records = (
            StoredRecord(
                offset, min(widths[0], file.size - offset), True, f"bytes from {offset}"
            )
            for offset in offsets
        )
    nodes = (_record_node(file, record) for record in records)
    for level, width in enumerate(widths, 1):
        nodes = _with_parents(nodes, level, width)
    return nodes


def find_suspect_records(trees_df: DataFrame, n_replicas: int) -> DataFrame:
    """Traverse the trees top-down and return the records of leaves that differ, are missing from a replica, or are corrupt."""
    height = trees_df.agg(F.max("level")).first()[0] or 0
    is_suspect = (
        (F.min("digest") != F.max("digest"))
        | (F.count("*") < n_replicas)
        | ~F.bool_and("intact")
    )
    frontier_df = trees_df.where(F.col("level") == height)
    for level in reversed(range(height)):
        compared_df = frontier_df.groupBy("archive", F.col("node").alias("parent")).agg(
            is_suspect.alias("disagree")
        )
        # Materialize so Spark knows the size and can broadcast a small result instead of shuffling the trees.
        suspect_parents_df = materialize(compared_df.where("disagree"))
        frontier_df = trees_df.where(F.col("level") == level).join(
            suspect_parents_df, ["archive", "parent"], "left_semi"
        )
    return frontier_df


def _list_files(spark: SparkSession, replica: str, directory: str) -> DataFrame:
    """Recursively list the files in a directory by relative path. Spark assigns them to partitions by file size."""
    location = Location(spark, directory)
    scan_df = spark.read.load(directory, "binaryFile", recursiveFileLookup=True)
    depth = len([segment for segment in location.uri().split("/") if segment])
    relative_segments = F.filter(
        F.split("path", "/+"), lambda _, number: number >= depth
    )
    non_empty_df = scan_df.select(
        F.array_join(relative_segments, "/").alias("archive"), "length"
    )
    # The scan skips zero-byte files, so recover them from the file listing.
    listing_df = spark.createDataFrame(
        pa.table({"archive": pa.array(location.data_files(), pa.string())})
    )
    empty_files_df = listing_df.join(non_empty_df, "archive", "left_anti").withColumn(
        "length", F.lit(0)
    )
    return non_empty_df.union(empty_files_df).withColumn("replica", F.lit(replica))


def _record_node(file: ArchiveFile, record: StoredRecord) -> dict:
    digest = hashlib.sha256()
    for chunk in file.pieces(record.offset, record.offset + record.length):
        digest.update(chunk)
    return record._asdict() | {
        "level": 0,
        "node": record.offset,
        "digest": digest.digest(),
        "n_records": 1,
    }


class _ParentNodeBuilder:
    """Build a parent node incrementally from its children."""

    def __init__(self, level: int, number: int):
        self.number = number
        self._digest = hashlib.sha256(bytes([level]))
        self._fields = {
            "level": level,
            "node": number,
            "intact": True,
            "length": 0,
            "n_records": 0,
        }

    def add(self, child: dict) -> None:
        self._digest.update(child["node"].to_bytes(8) + child["digest"])
        self._fields["intact"] &= child["intact"]
        self._fields["length"] += child["length"]
        self._fields["n_records"] += child["n_records"]

    def node(self) -> dict:
        return self._fields | {"digest": self._digest.digest()}


def _with_parents(nodes: Iterable[dict], level: int, width: int) -> Iterator[dict]:
    """Yield the input nodes plus their parents at ``level``, emitting each parent once all its children are seen."""
    parent = None
    for node in nodes:
        if node["level"] == level - 1:
            node["parent"] = node["node"] // width
            if parent and parent.number != node["parent"]:
                yield parent.node()
                parent = None
            parent = parent or _ParentNodeBuilder(level, node["parent"])
            parent.add(node)
        yield node
    yield parent.node()


def _with_record_name(records_df: DataFrame) -> DataFrame:
    """Add a ``name`` key that matches a record across replicas: its id and that id's occurrence number in the archive."""
    corrupt_offset = F.when(~F.col("intact"), F.col("offset"))
    same_id_window = Window.partitionBy(
        "archive", "replica", "record_id", corrupt_offset
    ).orderBy("offset")
    record_key = F.struct(
        "record_id", F.row_number().over(same_id_window).cast("long").alias("repeat")
    )
    # Corrupt bytes inherit the key of the record at the same offset in another replica.
    inherited_key = F.min("name").over(Window.partitionBy("archive", "offset"))
    fallback_key = F.struct(
        F.lit(None).cast("string").alias("record_id"),
        (-F.col("offset")).alias("repeat"),
    )
    keyed_df = records_df.withColumn("name", F.when(F.col("intact"), record_key))
    return keyed_df.withColumn("name", F.coalesce("name", inherited_key, fallback_key))


def _findings(suspects_df: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Group the copies of each suspect record, at most one per replica, and compare each with the best-ranked copy."""

    def count_votes(*match_columns: str) -> Column:
        return F.count("*").over(Window.partitionBy("archive", "name", *match_columns))

    # Repartition by record so that even a completely missing archive is spread across many tasks.
    keyed_df = _with_record_name(
        suspects_df.withColumnRenamed("node", "offset")
    ).repartition("archive", "name")
    precedence = F.array_position(F.lit(replicas), F.col("replica"))
    sort_key = F.struct(
        ~F.col("intact"),
        -count_votes("digest"),
        -count_votes("digest", "offset"),
        precedence,
    ).alias("demerit")
    record_copy = F.struct(
        sort_key,
        "replica",
        "intact",
        "digest",
        "offset",
        "length",
        "record_id",
        "target_uri",
    )
    records_df = (
        keyed_df.withColumn("copy", record_copy)
        .groupBy("archive", "name")
        .agg(F.collect_list("copy").alias("copies"))
    )
    per_replica_df = records_df.withColumn("best", F.array_min("copies")).withColumn(
        "replica", F.explode(F.lit(replicas))
    )
    per_replica_df = per_replica_df.withColumn(
        "own", F.get(F.filter("copies", lambda x: x["replica"] == F.col("replica")), 0)
    )
    return per_replica_df.select(
        "archive",
        "replica",
        _replica_status(F.col("own"), F.col("best")).alias("status"),
        *[
            F.coalesce(f"own.{name}", f"best.{name}").alias(name)
            for name in ("offset", "length")
        ],
        F.lit(1).cast("long").alias("n_records"),
        "best.record_id",
        "best.target_uri",
        F.when(F.col("best.intact"), F.col("best.replica")).alias("repair_from"),
    ).where(F.col("status").isNotNull())


def _replica_status(actual: Column, expected: Column) -> Column:
    return (
        F.when(actual.isNull(), "missing")
        .when(~actual["intact"], "corrupt")
        .when(actual["digest"] != expected["digest"], "altered")
        .when(actual["offset"] != expected["offset"], "moved")
    )
