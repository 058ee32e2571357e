"""Incremental loads for user-defined transforms."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tiffin.loads.detail import STAGED_CURSOR
from tiffin.loads.run import LoadRun
from tiffin.operators.rules import IS_LOADED, IS_NOT_LOADED, Rule, check
from tiffin.operators.versions import latest_per_key
from tiffin.storage.cursors import Cursor
from tiffin.storage.table import Table
from tiffin.storage.warehouse import LoadCounts, Warehouse


@dataclass(frozen=True)
class CustomLoad:
    """A user-defined transform from a stored source table into a keyed target table.

    Attributes:
        transform: Maps the ``source`` rows after the cursor to ``target`` rows.
        cursor: The monotonically increasing ``source`` column to track.
        update_columns: Columns to update when a key already exists. Defaults to all columns.
        version: Ordering used to deduplicate by key within a run; the highest version is kept.
        rules: Validation rules. Rows that fail one, or have a null key column, are quarantined.
    """

    workflow: str
    source: Table
    target: Table
    transform: Callable[[DataFrame], DataFrame]
    cursor: Cursor = STAGED_CURSOR
    update_columns: Sequence[str] | None = None
    version: Sequence[str] = ()
    rules: Sequence[Rule] = ()

    def run(self, warehouse: Warehouse) -> LoadCounts:
        """Transform new source rows and upsert them into the target."""
        key_columns = self.target.key
        with LoadRun(warehouse, self.target, self.workflow) as run:
            changed = run.take(run.changes(self.source), self.cursor)
            if run.idle:
                return run.finish()
            null_key_rule = Rule(
                "key_missing",
                " or ".join(f"{column} is null" for column in key_columns),
            )
            validated = run.scratch.keep(
                check(self.transform(changed), [null_key_rule, *self.rules])
            )
            # The row hash is a deterministic tiebreaker for equal versions.
            version = [*self.version, f"xxhash64({', '.join(validated.columns)})"]
            latest_rows = latest_per_key(
                validated.filter(IS_LOADED), key_columns, version
            )
            batch = latest_rows.unionByName(validated.filter(IS_NOT_LOADED))
            return run.commit(batch, unique=False, update_columns=self.update_columns)
