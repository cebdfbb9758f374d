"""Versioned Parquet tables with atomic commits.

Parquet cannot be updated in place, and overwriting a directory while it is being read destroys the data. Each
job therefore writes to a new directory, then writes a small commit record that switches readers to it::

    v000003/            data files of a version
    after000001.json    commit record of the version that follows version 1: its number, files, schema and counts
    v000003.appended/   rows appended since the version was committed
    v000004.manifest/   full file list of a version that reuses files from earlier versions or from the input

An interrupted write leaves no commit record, so readers stay on the previous version. Concurrent writers with
the same base version race to create the same commit record, so exactly one succeeds. This module never
deletes files; ``Table.superseded`` lists the paths that an operator may remove.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from itertools import count
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colshield.errors import ConcurrentWriteError, TableNotFoundError
from colshield.functions.columns import column
from colshield.operators.layout import union_all
from colshield.sources.manifest import (
    FILE_COLUMN,
    GROUP,
    INPUT_HOME,
    Manifest,
    assign_part_numbers,
    key_bound_column_names,
    build_file_manifest,
    file_info_column,
    read_paths,
)
from colshield.sources.storage import Location

log = logging.getLogger(__name__)

_METADATA_COLUMN_PREFIX = "_colshield_"
_COMMIT_RECORD_GLOB = "after*.json"
_VERSION_DIR_GLOB = "v??????{,.appended}"
_PARTITION_GLOB = "*=*"


@dataclass(frozen=True)
class Version:
    """A written table version and the counts collected during the write."""

    number: int
    read: Callable[[], DataFrame]
    counts: dict[str, int]

    @cached_property
    def rows(self) -> DataFrame:
        """The stored rows, including metadata columns. File listing is deferred until first access."""
        return expose_metadata_columns(self.read())


PreCommitHook = Callable[[Version], None]


@dataclass(frozen=True)
class _CommitRecord:
    number: int
    folders: list[str]
    partition_by: list[str]
    counts: dict[str, int]
    schema: dict
    snapshot: bool = False
    # Schema of the version's manifest, if any. With a manifest, the version directory holds only the added files.
    manifest: dict | None = None

    @property
    def home(self) -> str:
        """The version directory that holds the data files. After a restore, this is the snapshot's directory."""
        return self.folders[0].partition("/")[0]


class Table:
    """A versioned Parquet table. ``origin`` is the Parquet file or directory that serves as version 0."""

    def __init__(self, folder: Location, origin: Location | None = None):
        self.spark = folder.spark
        self.folder = folder
        self._origin = origin
        self._version_read: int | None = None

    def versions(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        return sorted(commit.number for commit in self._receipts())

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been committed."""
        return current.number if (current := self._current()) else 0

    def exists(self) -> bool:
        return self.version() > 0 or (
            self._origin is not None and self._origin.exists()
        )

    def require(self) -> "Table":
        """Return this table, or raise ``TableNotFoundError`` if it does not exist."""
        if not self.exists():
            raise TableNotFoundError(f"there is no data for {self.folder.name}")
        return self

    def location(self, number: int | None = None) -> Location:
        """Return the data location of the current version, or the write location of version ``number``."""
        if number:
            return self._entry(number)
        return (
            self.folder / current.home
            if (current := self._current())
            else self.require()._origin
        )

    def size(self) -> int:
        """Return the total size of the current version's files in bytes."""
        if self.has_manifest():
            return (
                self._manifest_of(self._current())
                .entries.agg(F.sum("n_bytes"))
                .first()[0]
                or 0
            )
        return self.location().size()

    def counts(self) -> dict[str, int]:
        """Return the counts recorded with the current version."""
        return current.counts if (current := self._current()) else {}

    def notes(self) -> list[str]:
        """Return the names of the current version's metadata columns, without the storage prefix."""
        names = self._schema(current).names if (current := self._current()) else []
        return [
            name.removeprefix(_METADATA_COLUMN_PREFIX)
            for name in names
            if name.startswith(_METADATA_COLUMN_PREFIX)
        ]

    def has_manifest(self) -> bool:
        """Return whether the current version is defined by a manifest rather than by the files in its ``location``."""
        return bool((current := self._current()) and current.manifest)

    def partition_columns(self) -> list[str]:
        """Return the partition columns of the current version."""
        if current := self._current():
            return current.partition_by
        names, folder = [], self._origin
        while folder and (partition_dir := folder.last_name(_PARTITION_GLOB)):
            names.append(unquote(partition_dir.partition("=")[0]))
            folder /= partition_dir
        return names

    def read(self, notes: bool = False, files: Column | None = None) -> DataFrame:
        """Read the current version, including the writer's metadata columns if ``notes`` is true.

        ``files`` is a predicate on Spark's ``_metadata`` column; only matching files are opened.
        """
        current = self._current()
        self._version_read = current.number if current else 0
        if current and current.manifest:
            stored_df = self._manifest_of(current).scan(files).drop(FILE_COLUMN)
        else:
            scans = (
                self._scans(current)
                if current
                else [self.spark.read.parquet(self.require()._origin.path)]
            )
            stored_df = union_all(
                scan if files is None else scan.filter(files) for scan in scans
            )
        return (
            expose_metadata_columns(stored_df)
            if notes
            else _drop_metadata_columns(stored_df)
        )

    def blank(self) -> DataFrame:
        """Return an empty DataFrame with the current schema. Committed versions need no file listing."""
        schema = self._schema(self._current())
        return _drop_metadata_columns(
            self.spark.range(0).select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
            )
        )

    def manifest(self, keys: Sequence[str], number: int | None = None) -> Manifest:
        """Return the manifest of a version (default: current), with the bounds of ``keys`` for each file.

        If the bounds were not stored with the version, they are computed by scanning the key columns.
        """
        commit = self._receipt(number) if number else self._current()
        if not number:
            self._version_read = commit.number if commit else 0
        if commit and commit.manifest:
            manifest = self._manifest_of(commit)
            if [
                name
                for name in manifest.entries.columns
                if name.startswith(("first_", "last_"))
            ] == key_bound_column_names(keys):
                return manifest
            return manifest.only(
                assign_part_numbers(build_file_manifest(manifest.scan(), keys), keys)
            )
        schema = self._schema(commit)
        depth = len(commit.partition_by if commit else self.partition_columns())
        reader = self.spark.read.schema(schema)
        data_dirs = commit.folders if commit else [INPUT_HOME]
        df = union_all(
            reader.parquet(self._home(name).path).select(
                "*", file_info_column(name, depth)
            )
            for name in data_dirs
        )
        return Manifest(
            assign_part_numbers(build_file_manifest(df, keys), keys), schema, self._home
        )

    def read_version(self, number: int) -> DataFrame:
        """Read the rows written by a committed version, without metadata columns."""
        return _drop_metadata_columns(union_all(self._scans_of(self._receipt(number))))

    def publish(
        self,
        rows: DataFrame,
        *,
        counts: Mapping[str, Column] | None = None,
        notes: Sequence[str] = (),
        omit: Sequence[str] = (),
        partition_by: Sequence[str] | None = None,
        shuffled: bool = False,
        snapshot: bool = False,
        before_commit: PreCommitHook | None = None,
    ) -> Version:
        """Atomically commit ``rows`` as the next version. Fails if a concurrent writer commits first.

        :param counts: aggregates over ``rows``, observed during the write to avoid a second scan
        :param notes: row-level metadata columns; they are stored but hidden from default
            reads so that the table schema is unchanged
        :param omit: columns needed only for ``counts``, dropped before the write
        :param partition_by: partition columns; defaults to those of the current version
        :param shuffled: whether the rows come from a shuffle and must be rebalanced before a partitioned
            write, so that each task does not add a small file to every partition
        :param snapshot: whether to retain this version as a restore point, regardless of later commits
        :param before_commit: hook called before the version becomes visible; it can add counts or abort the commit
        """
        base_version = (
            self.version() if self._version_read is None else self._version_read
        )
        partition_by = (
            self.partition_columns() if partition_by is None else list(partition_by)
        )
        if partition_by and shuffled:
            rows = rows.hint("rebalance", *partition_by)
        observation = Observation()
        if counts:
            rows = rows.observe(
                observation, *[value.alias(name) for name, value in counts.items()]
            )
        output_df = _to_storage_schema(rows, notes, omit)

        number = self.reserve()
        version_dir = self._entry(number)
        output_df.write.parquet(version_dir.path, partitionBy=partition_by or None)
        metrics = observation.get if counts else {}
        commit = _CommitRecord(
            number,
            [version_dir.name],
            partition_by,
            metrics,
            output_df.schema.jsonValue(),
            snapshot,
        )
        return self._commit(base_version, commit, before_commit)

    def publish_files(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        parts: DataFrame | None = None,
        reused_entries: DataFrame | None = None,
        *,
        counts: Mapping[str, int] | None = None,
        notes: Sequence[str] = (),
        tallies: Sequence[str] = (),
        omit: Sequence[str] = (),
        partition_by: Sequence[str] | None = None,
        shuffled: bool = False,
        before_commit: PreCommitHook | None = None,
    ) -> Version:
        """Like ``publish``, but commit ``rows`` together with ``reused_entries`` from the current manifest.

        Each ``GROUP`` is written to its own files, sorted by ``keys``. The group value becomes the ``part_no``
        unless ``parts`` provides one. Reused files are neither read nor copied, and ``before_commit`` receives only
        the newly written rows, including their ``GROUP`` column. ``tallies`` are metadata columns used only by
        that hook to compute counts; they are excluded from the version's schema.
        """
        base_version = (
            self.version() if self._version_read is None else self._version_read
        )
        partition_by = (
            self.partition_columns() if partition_by is None else list(partition_by)
        )
        partition_cols = [GROUP, *partition_by]
        df = rows.hint("rebalance", *partition_cols) if shuffled else rows
        output_df = _to_storage_schema(
            df.sortWithinPartitions(*map(column, (*partition_cols, *keys))),
            [*notes, *tallies],
            omit,
        )

        number = self.reserve()
        version_dir = self._entry(number)
        output_df.write.parquet(version_dir.path, partitionBy=partition_cols)
        written_df = read_paths(version_dir, output_df.schema, [version_dir.path])
        new_files = build_file_manifest(
            written_df.select(
                "*", file_info_column(version_dir.name, len(partition_cols))
            ),
            keys,
            GROUP,
        )
        numbered_files = (
            new_files.withColumnRenamed(GROUP, "part_no")
            if parts is None
            else new_files.join(parts, GROUP)
        )
        entries = numbered_files.select(
            F.col("part_no").cast("int"), *map(column, new_files.drop(GROUP).columns)
        )
        entries = (
            entries if reused_entries is None else entries.unionByName(reused_entries)
        )
        entries.repartition(1).write.parquet(self._entry(number, ".manifest").path)

        table_df = output_df.drop(
            GROUP, *[_METADATA_COLUMN_PREFIX + name for name in tallies]
        )
        schema = table_df.schema.jsonValue()
        counts = dict(counts or {})
        if before_commit:
            before_commit(Version(number, lambda: written_df, counts))
        manifest_schema = entries.schema.jsonValue()
        return self._commit(
            base_version,
            _CommitRecord(
                number,
                [version_dir.name],
                partition_by,
                counts,
                schema,
                manifest=manifest_schema,
            ),
        )

    def snapshots(self) -> list[int]:
        """Return the version numbers of the retained snapshots, oldest first."""
        snapshot_versions = sorted(
            commit.number for commit in self._receipts() if commit.snapshot
        )
        return [
            number
            for number in snapshot_versions
            if not self._entry(number, ".released").exists()
        ]

    def restore(
        self, snapshot: int | None = None, before_commit: PreCommitHook | None = None
    ) -> Version:
        """Restore the table to a snapshot (default: latest) without copying data."""
        target = self._receipt(self._kept(snapshot))
        current = self._current()
        if current.folders == target.folders and not self.has_appended():
            return self._version(current)
        return self._commit(
            current.number,
            replace(target, number=self.reserve(), snapshot=False),
            before_commit,
        )

    def release(self, snapshot: int | None = None) -> None:
        """Release a snapshot (default: latest) so that ``superseded`` can list its plaintext files for removal."""
        self._entry(self._kept(snapshot), ".released").claim()

    def reserve(self) -> int:
        """Reserve a version number that is unique across concurrent writers."""
        return next(
            number
            for number in count(self.version() + 1)
            if self._entry(number, ".claim").claim()
        )

    def unfinished(self) -> list[int]:
        """Return the uncommitted versions started after the current one, newest first."""
        current = self.version()
        return sorted(
            {number for number, _ in self._folders() if number > current}, reverse=True
        )

    def publish_parts(self, number: int, parts: Sequence["Table"]) -> Version:
        """Commit the tables written under a reserved version's directory as that version, summing their counts."""
        commits = [part._current() for part in parts]
        folders = [
            part.location().path.removeprefix(f"{self.folder.path}/") for part in parts
        ]
        counts = {
            name: sum(commit.counts.get(name, 0) for commit in commits)
            for name in commits[0].counts
        }
        return self._commit(
            self._version_read,
            replace(commits[0], number=number, folders=folders, counts=counts),
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows alongside the current version. The writer of the next version must merge them in."""
        rows.write.parquet(self.appendix().path, mode="append")

    def appendix(self) -> Location:
        """Return the location of the rows appended to the current version."""
        return self._entry(self.version(), ".appended")

    def has_appended(self) -> bool:
        return self.appendix().last_name("*.parquet") is not None

    def appended(self, schema: str | None = None) -> DataFrame | None:
        """Read the rows appended since the last commit, if any. Pass ``schema`` to skip schema inference."""
        return (
            self.spark.read.load(self.appendix().path, "parquet", schema)
            if self.has_appended()
            else None
        )

    def superseded(self) -> list[str]:
        """Return the paths of older and abandoned versions, excluding retained snapshots. They may contain plaintext.

        If the current version reuses files from a directory, only its unreferenced files are listed.
        """
        current = self._current()
        if not current:
            return []
        retained_dirs = {
            current.home,
            *[self._entry(number).name for number in self.snapshots()],
        }
        older_dirs = [
            folder.name for number, folder in self._folders() if number < current.number
        ]
        if self._origin is not None and self._origin.exists():
            older_dirs.insert(0, INPUT_HOME)
        referenced_files = defaultdict(set)
        for data_dir, file in (
            self._manifest_of(current).paths() if current.manifest else []
        ):
            root_dir, _, relative_path = f"{data_dir}/{file}".partition("/")
            referenced_files[root_dir].add(relative_path)

        def list_unreferenced(name: str) -> list[Location]:
            folder = self._home(name)
            if name not in referenced_files:
                return [folder]
            return [
                folder / file
                for file in folder.data_files()
                if file and file not in referenced_files[name]
            ]

        return [
            location.path
            for name in older_dirs
            if name not in retained_dirs
            for location in list_unreferenced(name)
        ]

    def _commit(
        self,
        base_version: int,
        commit: _CommitRecord,
        before_commit: PreCommitHook | None = None,
    ) -> Version:
        version = self._version(commit)
        if before_commit:
            before_commit(version)
        try:
            (self.folder / f"after{base_version:06d}.json").write_text(
                json.dumps(asdict(commit))
            )
        except FileExistsError:
            raise ConcurrentWriteError(
                f"{self.folder.name} was published by another writer meanwhile"
            ) from None
        self._version_read = None
        log.info("published %s %s", self._entry(commit.number).path, version.counts)
        return version

    def _version(self, commit: _CommitRecord) -> Version:
        return Version(
            commit.number, lambda: union_all(self._scans_of(commit)), commit.counts
        )

    def _kept(self, snapshot: int | None) -> int:
        matching = [number for number in self.snapshots() if snapshot in (None, number)]
        if not matching:
            raise TableNotFoundError(f"{self.folder.name} has no such snapshot")
        return matching[-1]

    def _entry(self, number: int, suffix: str = "") -> Location:
        return self.folder / f"v{number:06d}{suffix}"

    def _home(self, name: str) -> Location:
        if name == INPUT_HOME and self._origin is None:
            raise TableNotFoundError(f"{self.folder.name} needs the files of its input")
        return self._origin if name == INPUT_HOME else self.folder / name

    def _schema(self, commit: _CommitRecord | None) -> StructType:
        if commit:
            return StructType.fromJson(commit.schema)
        return self.spark.read.parquet(self.require()._origin.path).schema

    def _manifest_of(self, commit: _CommitRecord) -> Manifest:
        reader = self.spark.read.schema(StructType.fromJson(commit.manifest))
        return Manifest(
            reader.parquet(f"{self._home(commit.home).path}.manifest"),
            self._schema(commit),
            self._home,
        )

    def _folders(self) -> list[tuple[int, Location]]:
        return [
            (_parse_version_number(name), self.folder / name)
            for name in self.folder.names(_VERSION_DIR_GLOB)
        ]

    def _current(self) -> _CommitRecord | None:
        name = self.folder.last_name(_COMMIT_RECORD_GLOB)
        return self._load(name) if name else None

    def _receipts(self) -> Iterator[_CommitRecord]:
        """Iterate over all commit records, newest first."""
        return map(self._load, reversed(self.folder.names(_COMMIT_RECORD_GLOB)))

    def _receipt(self, number: int) -> _CommitRecord:
        for commit in self._receipts():
            if commit.number == number:
                return commit
        raise TableNotFoundError(f"{self.folder.name} has no version {number}")

    def _load(self, name: str) -> _CommitRecord:
        return _CommitRecord(**json.loads((self.folder / name).read_text()))

    def _reader(self, commit: _CommitRecord) -> DataFrameReader:
        return self.spark.read.schema(self._schema(commit))

    def _scans(self, current: _CommitRecord) -> list[DataFrame]:
        return self._scans_of(current)

    def _scans_of(self, commit: _CommitRecord) -> list[DataFrame]:
        if commit.manifest:
            return [self._manifest_of(commit).scan().drop(FILE_COLUMN)]
        return [
            self._reader(commit).parquet((self.folder / name).path)
            for name in commit.folders
        ]


class PartitionedTable(Table):
    """A table with dynamic partition overwrite semantics: a version replaces only the partitions it contains."""

    def superseded(self) -> list[str]:
        return sorted(
            path
            for _, _, superseded_paths in self._partitions()
            for path in superseded_paths
        )

    def _scans(self, current: _CommitRecord) -> list[DataFrame]:
        scans = [
            self._reader(current)
            .option("basePath", version_dir.path)
            .parquet(*active_paths)
            for version_dir, active_paths, _ in self._partitions()
            if active_paths
        ]
        return scans or self._scans_of(current)

    def _partitions(self) -> Iterator[tuple[Location, list[str], list[str]]]:
        """Yield each version's directory with its active and superseded partition paths, newest first."""
        seen: set[str] = set()
        for number in reversed(self.versions()):
            folder = self._entry(number)
            names = set(folder.names(_PARTITION_GLOB))
            yield folder, [(folder / name).path for name in names - seen], [
                (folder / name).path for name in names & seen
            ]
            seen |= names


def _parse_version_number(dir_name: str) -> int:
    return int(dir_name.removeprefix("v").partition(".")[0])


def expose_metadata_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[name.removeprefix(_METADATA_COLUMN_PREFIX) for name in df.columns])


def _to_storage_schema(
    rows: DataFrame, notes: Sequence[str], omit: Sequence[str]
) -> DataFrame:
    return rows.drop(*omit).withColumnsRenamed(
        {name: _METADATA_COLUMN_PREFIX + name for name in notes}
    )


def _drop_metadata_columns(df: DataFrame) -> DataFrame:
    return df.drop(
        *[name for name in df.columns if name.startswith(_METADATA_COLUMN_PREFIX)]
    )
