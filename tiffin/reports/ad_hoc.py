"""Run ad hoc SQL queries against the stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from threading import Lock

from pyspark.sql import DataFrame

from tiffin.catalog import ALL_TABLES
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

# Temp views are session-scoped, so another warehouse must not replace one before it is resolved.
_TEMP_VIEW_LOCK = Lock()


def run_sql(
    warehouse: Warehouse,
    statement: str,
    parameters: Mapping[str, object] | None = None,
    tables: Iterable[Table] = ALL_TABLES,
) -> DataFrame:
    """Run a Spark SQL statement with each of ``tables`` registered as a temp view under its name.

    ``:name`` markers are bound from ``parameters``. Spark binds them as literals, which prevents
    SQL injection even if they contain quotes.
    """
    with _TEMP_VIEW_LOCK:
        for table in tables:
            warehouse.read(table).createOrReplaceTempView(table.name)
        return warehouse.spark.sql(statement, args=dict(parameters or {}))
