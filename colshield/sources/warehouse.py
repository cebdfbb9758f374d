"""Table lookup by name: inputs at ``<data_dir>/<name>.parquet``, later versions in ``<work_dir>/<name>``."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from colshield.errors import TableNotFoundError
from colshield.sources.storage import Location, new_scratch_location
from colshield.sources.table import Table
from colshield.spec import TableSpec

_TABLE_NAME_PATTERN = re.compile(r"\w[\w$. -]*")


class Warehouse:
    """A catalog of read-only input tables, overlaid with the versions that jobs have committed.

    Jobs that share a ``work_dir`` build on each other's results. Without one, results are written to a new
    directory under ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None, work_dir: str | None = None
    ):
        self.spark = spark
        self.work = (
            Location(spark, work_dir) if work_dir else new_scratch_location(spark)
        )
        self._data = Location(spark, data_dir) if data_dir else None

    def origin(self, name: str) -> Location | None:
        """Return the input location of a table, whether or not its files have arrived yet."""
        return self._data / f"{name}.parquet" if self._data else None

    def table(self, name: str) -> Table:
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise TableNotFoundError(f"{name!r} cannot be the name of a stored table")
        return Table(self.work / name, self.origin(name))

    def table_names(self) -> list[str]:
        """Return the names of the tables that have input data or a committed version."""
        inputs = (
            [name.removesuffix(".parquet") for name in self._data.names("*.parquet")]
            if self._data
            else []
        )
        published = [
            name for name in self.work.names() if Table(self.work / name).exists()
        ]
        return sorted({*inputs, *published})

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_each(self, specs: Iterable[TableSpec]) -> dict[TableSpec, DataFrame]:
        return {spec: self.read(spec.name) for spec in specs}

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint directory of the named stream."""
        return (self.work / "_checkpoints" / stream_name).path
