"""Helpers for Hadoop-compatible file systems and the shared scratch directory."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import closing
from contextvars import ContextVar
from functools import cache
from typing import Any
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from colshield.session import default_setting

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Locations of the intermediate tables written by the current step.
_step_scratch_locations: ContextVar[list["Location"]] = ContextVar("made_by_step")


class Location:
    """A file or directory accessed through the Hadoop FileSystem API. It only deletes its own temporary files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme that Spark would use."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def size(self) -> int:
        """Return the total size in bytes of this file or directory, or 0 if it does not exist."""
        file_system, path = self._resolve()
        return (
            file_system.getContentSummary(path).getLength()
            if file_system.exists(path)
            else 0
        )

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds. For a directory, this is when its listing changed."""
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).getModificationTime()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob, or an empty list if the directory does not exist."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names(pattern)``, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def data_files(self) -> list[str]:
        """List files recursively as relative paths, excluding the hidden files that Spark's readers ignore."""
        file_uris = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        ).inputFiles()
        base_path, *paths = (
            unquote(urlparse(uri).path) for uri in (self.uri(), *file_uris)
        )
        return sorted(path.removeprefix(base_path).lstrip("/") for path in paths)

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def claim(self) -> bool:
        """Create an empty file at this path. Return False if it already exists."""
        file_system, path = self._resolve()
        return file_system.createNewFile(path)

    def read_text(self) -> str:
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def download(self, local_path: str) -> None:
        """Copy this file to the local file system, for programs that can only read local files."""
        file_system, path = self._resolve()
        _, target_path = Location(
            self.spark, f"file://{os.path.abspath(local_path)}"
        )._resolve()
        file_system.copyToLocalFile(False, path, target_path, True)

    def write_text(self, text: str) -> None:
        """Atomically create a small text file. If two writers race, one gets ``FileExistsError``."""
        file_system, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}")
        with closing(file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        try:
            if file_system.getUri().getScheme() == "file":
                # A POSIX rename would overwrite another writer's file; a hard link fails if the target exists.
                os.link(
                    *[
                        file_system.makeQualified(p).toUri().getPath()
                        for p in (temp_path, path)
                    ]
                )
            elif file_system.exists(path) or not file_system.rename(temp_path, path):
                raise FileExistsError(self.path)
        finally:
            file_system.delete(temp_path, False)

    def _matches(self, pattern: str) -> Sequence[Any]:
        file_system, path = (self / pattern)._resolve()
        return file_system.globStatus(path) or []

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def new_scratch_location(spark: SparkSession) -> Location:
    """Name an unused folder inside the shared one that ``spark.checkpoint.dir`` points to.

    A cluster must have the setting, because a folder on one machine is neither visible to the others
    nor outlives a lost executor. Only a single-process session may do without; it is not altered.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return (
        Location(spark, checkpoint_dir or _get_local_temp_dir())
        / f"colshield-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to the scratch directory and reading it back.

    The upstream shuffle files are no longer needed after the write, so Spark is told to clean them up immediately.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_location(spark)
    with default_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        df.write.parquet(scratch_dir.path)
    _step_scratch_locations.get([]).append(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir.path)


def materialize_step(step: Callable[..., DataFrame], *args: Any) -> DataFrame:
    """Materialize the result of a step, then delete the intermediate tables that the step materialized.

    Only the result may be used afterwards. If the step fails, its intermediate tables are not cleaned up.
    """
    scratch_dirs: list[Location] = []
    token = _step_scratch_locations.set(scratch_dirs)
    try:
        result_df = step(*args)
    finally:
        _step_scratch_locations.reset(token)
    materialized_df = materialize(result_df)
    for scratch_dir in scratch_dirs:
        file_system, path = scratch_dir._resolve()
        file_system.delete(path, True)
    return materialized_df


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="colshield-")


def materialize_on_driver(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once and keep the result on the driver. Use only when the row count is bounded."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema.toNullable())


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata records, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )
