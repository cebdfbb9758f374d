"""Helpers for reading tables without Spark and comparing results regardless of row order."""

import contextlib
import io
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def read_input_rows(data_dir, table):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_rows_equal(df, expected):
    """Assert that the DataFrame contains exactly the expected tuples or dictionaries, including duplicates."""
    assert _to_multiset(collect_dicts(df)) == _to_multiset(expected)


def assert_matches_sql(df, data_dir, query):
    expected = run_sql(data_dir, query)
    assert df.columns == expected.column_names
    assert_rows_equal(df, expected.to_pylist())


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def _to_multiset(rows):
    values = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(
        repr([float(f"{v:.9g}") if isinstance(v, float) else v for v in row])
        for row in values
    )
