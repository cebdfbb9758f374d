"""Helpers for a synthetic notes table whose file layout is specified by each test."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq

from colshield.sources.storage import create_small_dataframe
from colshield.spec import TableSpec

NOTES_SPEC = TableSpec("notes", ("id",), ("note",))


def store(warehouse, batches):
    """Write each batch of ``(id, note)`` rows to its own Parquet input file and return the paths."""
    table_dir = Path(warehouse.origin("notes").path)
    table_dir.mkdir(parents=True)
    paths = [table_dir / f"file [{i:03}].parquet" for i in range(len(batches))]
    for path, rows in zip(paths, batches, strict=True):
        columns = pa.array([row[0] for row in rows], pa.int64()), pa.array(
            [row[1] for row in rows], pa.string()
        )
        pq.write_table(pa.table(columns, ["id", "note"]), path)
    return paths


def make_ten_row_batches(n_files):
    return [
        [(key, f"n{key}") for key in range(10 * i, 10 * i + 10)] for i in range(n_files)
    ]


def ranges(spark, *bounds):
    return create_small_dataframe(
        spark,
        [{"first_id": first, "last_id": last} for first, last in bounds],
        "first_id bigint, last_id bigint",
    )


def get_input_files(df):
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}
