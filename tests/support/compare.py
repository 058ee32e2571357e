"""Helpers for comparing results, ignoring row order."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_rows(actual, expected, label=""):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    missing = list(expected - actual)
    unexpected = list(actual - expected)
    assert (
        actual == expected
    ), f"{label} missing {missing[:5]}, unexpected {unexpected[:5]}"


def query(sql, data_dir):
    """Run a DuckDB query against the source tables in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection.execute(sql)


def assert_matches_sql(actual_df, sql, data_dir):
    """Assert that a DataFrame's columns and rows match a DuckDB query on the same sources."""
    expected = query(sql, data_dir)
    assert actual_df.columns == [name for name, *_ in expected.description]
    assert_rows(actual_df, expected.fetchall())


def stored(warehouse, table, *columns):
    """Read the given columns of a warehouse table, defaulting to its declared columns."""
    return warehouse.read(table).selectExpr(*(columns or table.columns))


def list_data_files(warehouse, table):
    """Return Parquet paths relative to the table directory. Rewritten files get new names."""
    table_dir = Path(warehouse.folder.root, table.layer, table.name)
    return {str(file.relative_to(table_dir)) for file in table_dir.glob("*/*.parquet")}
