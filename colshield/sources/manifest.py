"""Manifests of a table's data files and their key ranges, which let a version reuse files from earlier versions.

A manifest is a small table with one row per file: ``part_no``, ``home`` (the base directory it was written to),
``file`` (its relative path), ``n_bytes``, ``row_count``, and ``first_<key>`` and ``last_<key>`` for every key column.
It is about the size of the file listing that the driver holds for any scan, so it is safe to collect.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colshield.functions.columns import column
from colshield.operators.layout import union_all
from colshield.session import default_setting
from colshield.sources.storage import Location

# The ``home`` value for the table's original input files.
INPUT_HOME = ""
# FILE_COLUMN identifies each row's source file; GROUP partitions rows into separate files on write.
FILE_COLUMN = "_colshield_file"
GROUP = "colshield_group"
# Column holding the zero-based row index within each file.
ROW_COLUMN = "colshield_row"

_FILE_INFO_SCHEMA = "struct<home: string, file: string, n_bytes: bigint>"
_GLOB_METACHARACTERS = re.compile(r"([*?\[\]{}\\])")


@dataclass(frozen=True)
class Manifest:
    """Some or all of the files in a table version. ``locate`` resolves a ``home`` value to its base directory."""

    entries: DataFrame
    schema: StructType
    locate: Callable[[str], Location]

    def only(self, entries: DataFrame) -> "Manifest":
        return replace(self, entries=entries)

    def paths(self) -> list[tuple[str, str]]:
        """Return a sorted list of ``(home, relative path)`` pairs, one per file."""
        return sorted(
            (home, unquote(file))
            for home, file in self.entries.select("home", "file").collect()
        )

    def scan(
        self, condition: Column | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read the listed files and add ``FILE_COLUMN``. Columns missing from a file are read as null.

        ``condition`` prunes the files further using Spark's ``_metadata`` column. ``numbered`` adds ``ROW_COLUMN``.
        """
        spark = self.entries.sparkSession
        files_by_home = defaultdict(list)
        for home, file in self.paths():
            files_by_home[home].append(file)

        def scan_files(home: str, files: Sequence[str]) -> DataFrame:
            if (location := self.locate(home)).is_file():
                df = spark.read.schema(self.schema).parquet(location.path)
            else:
                df = read_paths(
                    location,
                    self.schema,
                    [
                        (location / _GLOB_METACHARACTERS.sub(r"\\\1", path)).path
                        for path in files
                    ],
                )
            df = df if condition is None else df.filter(condition)
            row_index_cols = (
                [F.col("_metadata.row_index").alias(ROW_COLUMN)] if numbered else []
            )
            return df.select(
                *map(column, self.schema.names),
                *row_index_cols,
                file_info_column(home, files[0].count("/")),
            )

        if files_by_home:
            return union_all(
                scan_files(home, files) for home, files in files_by_home.items()
            )
        placeholder_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        placeholder_cols += [F.col("id").alias(ROW_COLUMN)] if numbered else []
        return spark.range(0).select(
            *placeholder_cols, F.lit(None).cast(_FILE_INFO_SCHEMA).alias(FILE_COLUMN)
        )


def read_paths(
    base_dir: Location, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet paths under ``base_dir`` with partition columns. Listing uses one task per core, not per path."""
    parallelism = str(base_dir.spark.sparkContext.defaultParallelism)
    with default_setting(
        base_dir.spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        parallelism,
    ):
        return (
            base_dir.spark.read.schema(schema)
            .option("basePath", base_dir.path)
            .parquet(*paths)
        )


def file_info_column(home: str, depth: int) -> Column:
    """Build the ``FILE_COLUMN`` struct for a scan of files nested ``depth`` directories below ``home``."""
    relative_path = F.substring_index("_metadata.file_path", "/", -depth - 1)
    return (
        F.struct(F.lit(home), relative_path, "_metadata.file_size")
        .cast(_FILE_INFO_SCHEMA)
        .alias(FILE_COLUMN)
    )


def key_bound_column_names(keys: Sequence[str]) -> list[str]:
    return [f"{prefix}_{key}" for prefix in ("first", "last") for key in keys]


def build_file_manifest(
    df: DataFrame, keys: Sequence[str], *extra_group_cols: str
) -> DataFrame:
    """Aggregate ``df`` by ``FILE_COLUMN`` into manifest entries without part numbers. Only key columns are read."""
    if len(keys) == 1:
        bounds = [agg_func(column(keys[0])) for agg_func in (F.min, F.max)]
    else:
        bounds = [
            agg_func(F.struct(*map(column, keys)))[key]
            for agg_func in (F.min, F.max)
            for key in keys
        ]
    bound_cols = [
        bound.alias(name)
        for bound, name in zip(bounds, key_bound_column_names(keys), strict=True)
    ]
    file_cols = [
        F.col(FILE_COLUMN)[name].alias(name) for name in ("home", "file", "n_bytes")
    ]
    return df.groupBy(*file_cols, *extra_group_cols).agg(
        F.count("*").alias("row_count"), *bound_cols
    )


def assign_part_numbers(manifest_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a sequential ``part_no`` to each manifest entry, ordered by key range."""
    window = Window.orderBy(*map(column, key_bound_column_names(keys)), "home", "file")
    return manifest_df.select(F.row_number().over(window).alias("part_no"), "*")
