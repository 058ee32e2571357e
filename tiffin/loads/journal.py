"""Audit log of how many rows each load inserted, updated and withheld in each run."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tiffin.functions.times import TIME
from tiffin.storage.cursors import Cursor
from tiffin.storage.table import Table
from tiffin.storage.warehouse import LoadCounts, Warehouse

_LAYER, _NAME = "log", "load_runs"
_LAST_RUN_CURSOR = Cursor("run_no", "last_run_no", 0)


def record_run(
    warehouse: Warehouse, counts: Mapping[Table, LoadCounts], run_time: datetime
) -> None:
    """Append a run to the log, as a file with one JSON line per load."""
    cursors = warehouse.cursors(_LAYER)
    # Reserve the run number first, so a crash can leave a gap but never a duplicate.
    run_no = _LAST_RUN_CURSOR.position(cursors.load(_NAME) or {}) + 1
    cursors.save(_NAME, _LAST_RUN_CURSOR.at(run_no))
    metadata = {"run_no": run_no, "run_ts": run_time.isoformat()}
    rows = (
        {**metadata, "table_name": table.name, **result._asdict()}
        for table, result in counts.items()
    )
    lines = "".join(f"{json.dumps(row)}\n" for row in rows)
    warehouse.folder.write_text(f"{_LAYER}/{_NAME}/{run_no:010d}.json", lines)


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per completed run and load: ``run_no``, ``run_ts``, ``table_name`` and counts."""
    count_fields = ", ".join(
        f"{name} bigint" for name in LoadCounts._fields if name != "idle"
    )
    schema = (
        f"run_no int, run_ts {TIME}, table_name string, {count_fields}, idle boolean"
    )
    paths = map(warehouse.folder.path, warehouse.folder.find(f"{_LAYER}/{_NAME}"))
    return warehouse.spark.read.schema(schema).json(list(paths))
