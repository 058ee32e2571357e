"""Lifecycle of a load run: read new rows, write the table, and only then save the cursors."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame

from tiffin.operators.batches import (
    CursorPosition,
    find_batch_end,
    filter_after_cursor,
    filter_up_to,
)
from tiffin.operators.lookups import ALL_KEYS, KeyScope, SomeKeys
from tiffin.operators.rules import has_failed_rule
from tiffin.runtime.scratch import Scratch
from tiffin.runtime.session import parallel_map
from tiffin.storage.cursors import Cursor
from tiffin.storage.table import LOAD_NO, Table
from tiffin.storage.warehouse import LoadCounts, Warehouse

log = logging.getLogger(__name__)

# An increment is large if it reaches both this key count and this fraction of its table.
_MANY_KEYS, _LARGE_SHARE = 10_000, 0.25


class LoadRun:
    """Provides a load's new input rows and tracks the cursor positions to save afterwards.

    A run that fails before saving its cursors is safe to retry: it reads the same rows again,
    and the upsert is idempotent. Use it as a context manager if the load needs
    ``scratch`` space.

    Attributes:
        settings: The cursor state to save when the run finishes.
        incremental: False if the run must process all keys, as in an initial load.
    """

    def __init__(
        self, warehouse: Warehouse, table: Table, workflow: str | None = None
    ) -> None:
        self.warehouse = warehouse
        self.table = table
        self.workflow = workflow or table.name
        self.scratch = Scratch(warehouse.spark)
        warehouse.recover(table)
        # Cursors describe the table's contents, so ignore them if the table no longer exists.
        table_exists = warehouse.exists(table)
        self._saved = (
            warehouse.cursors(table.layer).load(self.workflow) if table_exists else None
        )
        self.settings = dict(self._saved or {})
        self.incremental = self._saved is not None

    def __enter__(self) -> LoadRun:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.scratch.remove()

    @property
    def idle(self) -> bool:
        """Whether all inputs read so far are unchanged since the last run."""
        return self.settings == self._saved

    def position(self, cursor: Cursor) -> CursorPosition | None:
        """Return a cursor's position at the start of the run."""
        return cursor.position(self._saved or {})

    def move(self, cursor: Cursor, position: CursorPosition | None) -> None:
        """Advance a cursor to ``position`` in the state to be saved, never moving it backwards."""
        positions = (
            pos for pos in (cursor.position(self.settings), position) if pos is not None
        )
        self.settings |= cursor.at(max(positions, default=None))

    def take(self, df: DataFrame, cursor: Cursor, cap: int | None = None) -> DataFrame:
        """Return the rows after a cursor, optionally limited to the oldest ``cap`` rows plus ties.

        The batch's upper bound is fixed before any row is read, so a growing source cannot advance
        the cursor past the loaded data. If there are no new rows, the cursor is unchanged.
        """
        new_rows = filter_after_cursor(df, cursor.column, self.position(cursor))
        batch_end = find_batch_end(new_rows, cursor.column, cap)
        self.move(cursor, batch_end)
        return filter_up_to(new_rows, cursor.column, batch_end)

    def take_stored(self, table: Table, cursor: Cursor) -> DataFrame:
        """Return a stored table's rows after a cursor, plus any late-arriving rows."""
        changed = filter_after_cursor(self.changes(table), cursor.column, cursor.start)
        self.move(
            cursor,
            find_batch_end(changed, cursor.column) if self.follow(table) else None,
        )
        return changed

    def follow(self, *tables: Table) -> bool:
        """Record the load number of each table's latest change, and return whether any table changed."""
        load_numbers = {
            table: self.warehouse.statistics(table).last_change for table in tables
        }
        self.settings |= {
            _last_load_setting_key(table): load_no
            for table, load_no in load_numbers.items()
        }
        return any(
            load_no != self._last_seen(table) for table, load_no in load_numbers.items()
        )

    def changes(self, table: Table) -> DataFrame:
        """Return the rows of a table that were inserted or updated since the last run."""
        self.follow(table)
        # A load number lower than the last one processed means the table was rebuilt.
        was_rebuilt = self.settings[_last_load_setting_key(table)] < self._last_seen(
            table
        )
        last_load_no = 0 if was_rebuilt else self._last_seen(table)
        return self.warehouse.changed_since(table, last_load_no).drop(LOAD_NO)

    def released(self, parents: Mapping[str, Table]) -> DataFrame:
        """Return the pending rows whose missing parent has arrived since the last run.

        ``parents`` maps each rule name to the parent table it depends on.
        """
        pending = self.warehouse.pending(self.table)
        link_columns = self.table.link_columns
        new_keys = {
            rule: self.changes(parent).select(parent.key[0])
            for rule, parent in parents.items()
            if self.follow(parent) and self.incremental
        }

        def get_retry_rows(rule: str) -> DataFrame:
            return SomeKeys(new_keys[rule]).pick(
                pending.filter(has_failed_rule(rule)), link_columns[parents[rule]]
            )

        retry_dfs = parallel_map(self.warehouse.spark, get_retry_rows, new_keys)
        return reduce(DataFrame.union, retry_dfs or [pending.limit(0)])

    def keys(self, *columns: DataFrame) -> KeyScope:
        """Materialize the distinct keys of single-column DataFrames; a full load uses all keys."""
        if not self.incremental:
            return ALL_KEYS
        return SomeKeys(self.scratch.keep(reduce(DataFrame.union, columns).distinct()))

    def parent_keys(self, affected_keys: KeyScope, foreign_keys: DataFrame) -> KeyScope:
        """Return a key scope for a parent table that covers the affected rows' ``foreign_keys``.

        A large increment uses all keys, since filtering the parent costs more than it saves.
        """
        stats = self.warehouse.statistics(self.table)
        threshold = max(
            _MANY_KEYS, _LARGE_SHARE * (stats.stored_rows + stats.held_rows)
        )
        return ALL_KEYS if affected_keys.count >= threshold else self.keys(foreign_keys)

    def commit(
        self, df: DataFrame, unique: bool = True, **upsert_options: Any
    ) -> LoadCounts:
        """Upsert ``df``, by default assumed to have one row per key, and then save the cursors."""
        return self.finish(
            self.warehouse.upsert(self.table, df, unique=unique, **upsert_options)
        )

    def finish(self, counts: LoadCounts | None = None) -> LoadCounts:
        """Save the cursors and log the run after its write. Omit ``counts`` if nothing was written."""
        if counts is None:
            stats = self.warehouse.statistics(self.table)
            counts = LoadCounts(
                stored_rows=stats.stored_rows, held_rows=stats.held_rows, idle=True
            )
        if not self.idle:
            self.warehouse.save_cursors(self.table, self.workflow, self.settings)
        log.info(
            "%s: %s; %s stands at %s", self.table, counts, self.workflow, self.settings
        )
        return counts

    def _last_seen(self, table: Table) -> int:
        return (self._saved or {}).get(_last_load_setting_key(table), 0)


def _last_load_setting_key(table: Table) -> str:
    return f"last_load_of_{table.name}"
