"""Keyed tables stored as plain partitioned Parquet, compatible with any Parquet reader::

    <root>/<layer>/<table>/filed_month=2024-03/part-*.parquet     current rows, one per key
    <root>/<layer>/<table>_quarantined/...                        rows that failed validation
    <root>/<layer>/<table>_pending/...                            rows waiting for other data

An upsert merges its batch into the affected month partitions, stages the changed ones in a work
table, and swaps them in. After a crash, recovery finishes the swap from the complete work table.
Each table must have one writer at a time, and replacing partitions is not atomic for readers.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from itertools import product
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.keys import DEFAULT_PARTITION
from tiffin.operators.groups import observe_metrics
from tiffin.operators.lookups import ALL_KEYS, KeyScope
from tiffin.operators.rules import (
    IS_LOADED,
    IS_NOT_LOADED,
    LOADED,
    PENDING,
    QUARANTINED,
    VALIDATION_COLUMNS,
    require_no_rejects,
)
from tiffin.runtime.files import Folder
from tiffin.runtime.scratch import Scratch
from tiffin.runtime.session import configure_session
from tiffin.storage.cursors import CursorTable, Settings
from tiffin.storage.merge import MergeStrategy
from tiffin.storage.table import LOAD_NO, MONTH, Table

_STATISTICS_FILE = "_statistics.json"
_BUCKETS_PER_MONTH = 8
_LOAD_METRICS = {
    "inserted_rows": f"count_if({IS_LOADED} and row_change = 'inserted')",
    "changed_rows": f"count_if({IS_LOADED} and row_change = 'updated')",
    "removed_rows": f"count_if({IS_LOADED} and row_change = 'deleted')",
    "quarantined_rows": f"count_if(outcome = '{QUARANTINED}' and row_change = 'inserted')",
    "pending_rows": f"count_if(outcome = '{PENDING}' and row_change = 'inserted')",
    "released_rows": f"count_if({IS_NOT_LOADED} and row_change = 'deleted')",
    "partitions": f"collect_set(if(row_change = 'existing', null, array(outcome, {MONTH})))",
}


class LoadCounts(NamedTuple):
    """Row counts for a load's changes, and the table's stored and held totals afterwards.

    Held rows are quarantined or pending. A load is ``idle`` if none of its inputs had new data.
    """

    inserted_rows: int = 0
    changed_rows: int = 0
    removed_rows: int = 0
    quarantined_rows: int = 0
    pending_rows: int = 0
    stored_rows: int = 0
    held_rows: int = 0
    idle: bool = False

    def then(self, later: LoadCounts) -> LoadCounts:
        """Combine these counts with those of a later load of the same table."""
        change_fields = self._fields[: self._fields.index("stored_rows")]
        sums = {
            name: getattr(self, name) + getattr(later, name) for name in change_fields
        }
        return later._replace(**sums, idle=self.idle and later.idle)


class TableStatistics(NamedTuple):
    """A table's row counts, number of loads that changed it, and last such load per partition."""

    loads: int = 0
    stored_rows: int = 0
    held_rows: int = 0
    months: Mapping[str, int] = {}

    @property
    def last_change(self) -> int:
        return max(self.months.values(), default=0)


class UnfinishedWrite(RuntimeError):
    """Only some of a table's partitions have been replaced. Its next load completes the write."""


class Warehouse:
    """Manages the tables and cursors under one root folder.

    In ``strict`` mode, an invalid row fails the whole batch instead of being quarantined.
    """

    def __init__(self, spark: SparkSession, root: str, strict: bool = False) -> None:
        self.spark = configure_session(spark)
        self.folder = Folder(spark, root)
        self.strict = strict

    def cursors(self, layer: str) -> CursorTable:
        """Return a layer's cursor table."""
        return CursorTable(self.spark, self.folder, layer)

    def save_cursors(self, table: Table, workflow: str, settings: Settings) -> None:
        """Save a workflow's cursor positions in the table's layer."""
        self.cursors(table.layer).save(workflow, settings)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return self.folder.path(f"checkpoints/{stream_name}")

    def exists(self, table: Table) -> bool:
        """Return whether a table has been created."""
        self._require_whole(table)
        return self.folder.exists(f"{_home(table)}/{_STATISTICS_FILE}")

    def statistics(self, table: Table) -> TableStatistics:
        """Return a table's statistics without scanning its data."""
        if not self.exists(table):
            return TableStatistics()
        return TableStatistics(
            **json.loads(self.folder.read_text(f"{_home(table)}/{_STATISTICS_FILE}"))
        )

    def read(
        self, table: Table, keys: KeyScope = ALL_KEYS, by: str | None = None
    ) -> DataFrame:
        """Read a table, filtered to ``keys`` on column ``by`` (default: the first key column).

        The result references the current files, so consume it before the table's next load.
        """
        column = by or table.key[0]
        months = keys.months if column in table.filing else None
        return keys.pick(self.read_months(table, months, column), column)

    def read_months(
        self, table: Table, months: Collection[str] | None, by: str
    ) -> DataFrame:
        """Read the given ``months`` (all if ``None``) of the partition source column ``by``."""
        if months is not None:
            index = table.filing.index(by)
            partitions = self.statistics(table).months
            months = [name for name in partitions if name.split(".")[index] in months]
        return self._scan(table, LOADED, months).selectExpr(
            *table.columns, *table.surrogates
        )

    def changed_since(self, table: Table, load_no: int = 0) -> DataFrame:
        """Return rows inserted or updated after the given load, each with its ``load_no``."""
        months = [
            month
            for month, last_load in self.statistics(table).months.items()
            if last_load > load_no
        ]
        changed_df = self._scan(table, LOADED, months).filter(f"{LOAD_NO} > {load_no}")
        return changed_df.selectExpr(*table.columns, LOAD_NO)

    def quarantine(self, table: Table) -> DataFrame:
        """Return quarantined rows, with their diagnostic columns and ``failed_rules``."""
        return self._scan(table, QUARANTINED).selectExpr(*table.types, "failed_rules")

    def pending(self, table: Table) -> DataFrame:
        """Return rows waiting for other data, with their diagnostic columns and ``failed_rules``."""
        return self._scan(table, PENDING).selectExpr(*table.types, "failed_rules")

    def create(self, table: Table) -> None:
        """Create an empty table with the declared schema, unless the table exists."""
        self.recover(table)
        if not self.exists(table):
            self.upsert(table, self.read(table), unique=True)

    def vet(self, table: Table, validated_df: DataFrame) -> None:
        """In strict mode, raise ``RejectedBatch`` if any row would be quarantined."""
        if self.strict:
            require_no_rejects(validated_df, table.name)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        update_columns: Sequence[str] | None = None,
        version: Sequence[str] = (),
        scope: DataFrame | None = None,
        withdraws: bool = False,
        unique: bool = False,
    ) -> LoadCounts:
        """Upsert rows according to ``MergeStrategy``, creating the table if it does not exist.

        Rows whose outcome is not ``loaded`` are held separately and never update a stored row, and
        rows identical to the stored ones are skipped. The input is deduplicated by key. Set
        ``unique`` to skip that shuffle if the keys are guaranteed to be unique.
        """
        self.recover(table)
        strategy = MergeStrategy(table, update_columns, version, scope, withdraws)
        df = strategy.fitted(df)
        stats = self.statistics(table)
        self.vet(table, df)
        df = df if unique else strategy.thinned(df)
        load_no = stats.loads + 1
        staging_dir = f"{_work_table(table)}-draft-{uuid4().hex}"
        if not (stats.stored_rows or stats.held_rows):
            metadata_exprs = (f"{load_no} as {LOAD_NO}", "'inserted' as row_change")
            new_df, metrics = observe_metrics(
                _repartition_for_write(table, df.selectExpr("*", *metadata_exprs)),
                _LOAD_METRICS,
            )
            self._write(table, new_df, staging_dir)
            return self._publish(table, staging_dir, metrics.get)
        unchanged_counts = LoadCounts(
            stored_rows=stats.stored_rows, held_rows=stats.held_rows
        )
        with Scratch(self.spark) as scratch, self.folder.temporary() as temp_dir:
            batch_df, months = observe_metrics(strategy.with_scope(df), strategy.months)
            batch_df = scratch.keep(batch_df)
            if not any(months.get.values()):
                return unchanged_counts
            stored_df = self._partitions(table, product([LOADED], months.get["stored"]))
            held_df = self._partitions(
                table, product([QUARANTINED, PENDING], months.get["held"])
            )
            merged_df, metrics = observe_metrics(
                strategy.applied(batch_df, stored_df, held_df, load_no), _LOAD_METRICS
            )
            self._write(table, merged_df.filter("row_change != 'deleted'"), temp_dir)
            for partition in metrics.get["partitions"]:
                if self.folder.exists(_partition_path(temp_dir, *partition)):
                    self.folder.move(
                        _partition_path(temp_dir, *partition),
                        _partition_path(staging_dir, *partition),
                    )
        return (
            self._publish(table, staging_dir, metrics.get)
            if metrics.get["partitions"]
            else unchanged_counts
        )

    def recover(self, table: Table) -> None:
        """Swap in anything left in a complete work table. Only the table's writer may call this."""
        work_dir = _work_table(table)
        if not self.folder.exists(work_dir):
            return
        for source_path in self.folder.find(f"{work_dir}/outcome=*/{MONTH}=*"):
            outcome, month = source_path.split("/")[-2:]
            target_path = f"{_home(table, outcome.removeprefix('outcome='))}/{month}"
            self.replace_partition(table, target_path, source_path)
        if self.folder.exists(f"{work_dir}/{_STATISTICS_FILE}"):
            self.folder.replace(
                f"{_home(table)}/{_STATISTICS_FILE}", f"{work_dir}/{_STATISTICS_FILE}"
            )
        self.folder.archive(work_dir)

    def replace_partition(
        self, table: Table, target_path: str, source_path: str
    ) -> None:
        """Replace one partition. All table data goes through here to allow fault injection."""
        self.folder.replace(target_path, source_path)

    def _require_whole(self, table: Table) -> None:
        if self.folder.exists(_work_table(table)):
            raise UnfinishedWrite(
                f"{table} is being written, or its load must be run again"
            )

    def _scan(
        self, table: Table, outcome: str, months: Collection[str] | None = None
    ) -> DataFrame:
        self._require_whole(table)
        types = table.types | dict.fromkeys(table.surrogates, "binary")
        types |= {"failed_rules": "string", LOAD_NO: "int", MONTH: "string"}
        reader = self.spark.read.schema(
            ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())
        )
        table_dir = _home(table, outcome)
        paths = [
            self.folder.path(partition)
            for partition in self.folder.find(f"{table_dir}/{MONTH}=*")
            if months is None or partition.rpartition("=")[2] in months
        ]
        if paths:
            df = reader.option("basePath", self.folder.path(table_dir)).parquet(*paths)
        else:
            df = reader.parquet().limit(0)
        return df.selectExpr("*", f"'{outcome}' as outcome")

    def _partitions(
        self, table: Table, partitions: Iterable[Sequence[str]]
    ) -> DataFrame:
        """Read the given ``(outcome, month)`` partitions, excluding surrogate id columns."""
        months_by_outcome = defaultdict(set)
        for outcome, month in partitions:
            months_by_outcome[outcome].add(month)
        scans = [
            self._scan(table, *selection)
            for selection in months_by_outcome.items() or [(LOADED, ())]
        ]
        return reduce(DataFrame.union, scans).drop(*table.surrogates)

    def _write(self, table: Table, df: DataFrame, staging_dir: str) -> None:
        """Write full partitions, sorted by key, to a new directory that is not visible to readers."""
        id_exprs = (
            f"{expression} as {name}" for name, expression in table.surrogates.items()
        )
        sorted_df = df.sortWithinPartitions("outcome", MONTH, *table.key)
        output_df = sorted_df.selectExpr(
            *table.columns,
            *id_exprs,
            LOAD_NO,
            *table.evidence,
            *VALIDATION_COLUMNS,
            MONTH,
        )
        # Ids have high cardinality, so Parquet would build a dictionary and then discard it.
        write_options = {
            f"parquet.enable.dictionary#{name}": "false" for name in table.surrogates
        }
        output_df.write.options(**write_options).partitionBy("outcome", MONTH).parquet(
            self.folder.path(staging_dir)
        )
        if not (
            self.exists(table) or self.folder.exists(f"{staging_dir}/outcome={LOADED}")
        ):
            schema_only_df = self._scan(table, LOADED, ()).drop("outcome", MONTH)
            schema_only_df.write.parquet(
                self.folder.path(
                    _partition_path(staging_dir, LOADED, DEFAULT_PARTITION)
                )
            )

    def _publish(
        self, table: Table, staging_dir: str, metrics: Mapping[str, Any]
    ) -> LoadCounts:
        """Promote a staging directory to the work table and swap in its partitions.

        Partitions whose rows were all deleted are staged as empty directories.
        """
        old_stats = self.statistics(table)
        load_no = old_stats.loads + bool(metrics["partitions"])
        last_load_by_month = dict(old_stats.months)
        for outcome, month in metrics["partitions"]:
            self.folder.make_folder(_partition_path(staging_dir, outcome, month))
            last_load_by_month |= {month: load_no} if outcome == LOADED else {}
        stored_count = (
            old_stats.stored_rows + metrics["inserted_rows"] - metrics["removed_rows"]
        )
        held_count = (
            old_stats.held_rows + metrics["quarantined_rows"] + metrics["pending_rows"]
        )
        new_stats = TableStatistics(
            load_no,
            stored_count,
            held_count - metrics["released_rows"],
            last_load_by_month,
        )._asdict()
        self.folder.write_text(
            f"{staging_dir}/{_STATISTICS_FILE}", json.dumps(new_stats, sort_keys=True)
        )
        self.folder.move(staging_dir, _work_table(table))
        self.recover(table)
        counts = {**metrics, **new_stats}
        return LoadCounts(
            **{name: counts[name] for name in LoadCounts._fields if name in counts}
        )


def _home(table: Table, outcome: str = LOADED) -> str:
    return f"{table.layer}/{table.name}" + ("" if outcome == LOADED else f"_{outcome}")


def _work_table(table: Table) -> str:
    return f"_work/{table}"


def _partition_path(base_dir: str, outcome: str, month: str) -> str:
    return f"{base_dir}/outcome={outcome}/{MONTH}={month}"


def _repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Hash each month into buckets so that tables with few months are still written in parallel.

    Spark coalesces a small table's buckets into one file per month and splits oversized buckets.
    """
    bucket_expr = f"if({IS_LOADED}, pmod(xxhash64({table.key[0]}), {_BUCKETS_PER_MONTH}), 0) as row_hash"
    return df.selectExpr("*", bucket_expr).hint(
        "rebalance", "outcome", MONTH, "row_hash"
    )
