"""Merge a batch into a keyed table and its held (quarantined or pending) rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiffin.operators.lookups import splittable
from tiffin.operators.rules import (
    IS_LOADED,
    IS_NOT_LOADED,
    VALIDATION_COLUMNS,
    with_validation_result,
)
from tiffin.operators.versions import latest_per_key
from tiffin.storage.table import LOAD_NO, MONTH, Table

# Outcome of the marker rows that carry a batch's scope values. These rows are never stored.
_IN_SCOPE = "in_scope"
_MARK_EXISTING = "'existing' as row_change"
# Rows per task: fewer do not justify a separate task and file, and more make the sort spill.
_FEWEST_ROWS, _MOST_ROWS = 2_000, 250_000


@dataclass(frozen=True)
class MergeStrategy:
    """Defines how a batch is merged into a table.

    Attributes:
        update_columns: Columns to overwrite when a key matches, even with nulls. Defaults to all.
        version: Columns that order a key's stored and incoming rows. The highest version is kept.
        scope: Values, for a subset of the table's columns, that the batch supersedes. Matching held
            rows are deleted unless they reappear in the batch. Defaults to the batch's keys.
        withdraws: Whether stored rows in scope are also deleted when missing from the batch.
    """

    table: Table
    update_columns: Sequence[str] | None = None
    version: Sequence[str] = ()
    scope: DataFrame | None = None
    withdraws: bool = False

    def __post_init__(self) -> None:
        if unknown := {*(self.update_columns or ()), *self.version} - set(
            self.table.columns
        ):
            raise ValueError(f"{self.table} has no column {', '.join(sorted(unknown))}")

    def fitted(self, df: DataFrame) -> DataFrame:
        """Conform rows to the table schema, with their validation result and partition column."""
        table = self.table
        diagnostic_columns = (*table.evidence, "failed_rules")
        return table.conform(
            with_validation_result(df), *VALIDATION_COLUMNS
        ).selectExpr(
            *table.columns,
            *(
                f"if({IS_LOADED}, null, {name}) as {name}"
                for name in diagnostic_columns
            ),
            "outcome",
            f"if({IS_LOADED}, {table.month()}, {table.month(held=True)}) as {MONTH}",
        )

    def thinned(self, df: DataFrame) -> DataFrame:
        """Deduplicate valid rows by key and held rows by all columns.

        The latest version is kept, with ties broken by column values.
        """
        return latest_per_key(df, [self._slot], [*self.version, *self.table.columns])

    def with_scope(self, df: DataFrame) -> DataFrame:
        """Append one marker row per scope value to a conformed batch."""
        if self.scope is None:
            return df
        markers_df = self.scope.selectExpr(
            "*", f"'{_IN_SCOPE}' as outcome", "'' as failed_rules"
        )
        return df.unionByName(self.fitted(markers_df))

    @property
    def months(self) -> dict[str, str]:
        """SQL aggregates that collect the ``stored`` and ``held`` partitions a batch affects."""
        stored_month = held_month = MONTH
        if self.table.held_by:
            stored_month = f"if({IS_LOADED}, {MONTH}, {self.table.month()})"
            held_month = f"if({IS_LOADED}, {self.table.month(held=True)}, {MONTH})"
        return {
            "stored": f"collect_set(if({self._meets_stored}, {stored_month}, null))",
            "held": f"collect_set(if({self._meets_held}, {held_month}, null))",
        }

    def applied(
        self,
        batch_df: DataFrame,
        stored_df: DataFrame,
        held_df: DataFrame,
        load_no: int,
    ) -> DataFrame:
        """Return all merged rows, with ``row_change`` set to inserted, updated, deleted or existing.

        A single shuffle matches existing and incoming rows and also leaves them sorted for writing.
        """
        table = self.table
        incoming_df = batch_df.filter(f"outcome != '{_IN_SCOPE}'").selectExpr(
            "*", f"{load_no} as {LOAD_NO}", "'inserted' as row_change"
        )
        merge_keys = ("outcome", MONTH, *table.key)
        value_columns = [
            name for name in (*table.types, "failed_rules") if name not in table.key
        ]
        combined_df = self._known(batch_df, stored_df, held_df).unionByName(incoming_df)
        # Pack the values into one struct to avoid decoding them in the shuffle and the window.
        packed_df = combined_df.selectExpr(
            *merge_keys,
            "row_change",
            f"{_struct([*value_columns, LOAD_NO])} as row_values",
            f"if({IS_NOT_LOADED}, {self._whole}, null) as row_slot",
        )
        # Include row_slot to avoid skew from held rows with duplicate or null keys.
        balanced_df = _repartition_balanced(
            packed_df,
            [*table.key, "row_slot"],
            _partition_sizes(incoming_df, stored_df, held_df),
        )
        paired_df = _pair_with_existing(balanced_df, merge_keys).selectExpr(
            "*", "row_values.*"
        )

        updatable_columns = (
            value_columns if self.update_columns is None else self.update_columns
        )
        update_columns = [name for name in value_columns if name in updatable_columns]
        has_changes = (
            " or ".join(f"not {name} <=> row_before.{name}" for name in update_columns)
            or "false"
        )
        version_columns = [name for name in self.version if name in value_columns]
        existing_version = _struct(f"row_before.{name}" for name in version_columns)
        is_same_or_newer = (
            f"{_struct(version_columns)} >= {existing_version}"
            if version_columns
            else "true"
        )
        change_expr = f"""case when row_before is null then row_change
                          when ({has_changes}) and {is_same_or_newer} then 'updated' else 'existing' end"""

        def build_value_expr(name: str) -> str:
            should_update = (
                "row_change = 'updated'"
                if name in (*update_columns, LOAD_NO)
                else "false"
            )
            return f"if(row_before is null or {should_update}, {name}, row_before.{name}) as {name}"

        classified_df = paired_df.withColumn("row_change", expr(change_expr))
        return classified_df.selectExpr(
            *merge_keys, *map(build_value_expr, [*value_columns, LOAD_NO]), "row_change"
        )

    def _known(
        self, batch_df: DataFrame, stored_df: DataFrame, held_df: DataFrame
    ) -> DataFrame:
        """Union stored and held rows, with the ``row_change`` to use if no incoming row matches."""
        scope_columns = self.table.key if self.scope is None else self.scope.columns
        if self.withdraws:
            stored_df = _mark_deleted_if_matched(
                stored_df, batch_df, _struct(scope_columns)
            )
        else:
            stored_df = stored_df.selectExpr("*", _MARK_EXISTING)
        if self.table.keeps_rejects:
            held_df = held_df.selectExpr("*", _MARK_EXISTING)
        else:
            join_key = self._identity(
                scope_columns, " or ".join(f"{name} is null" for name in scope_columns)
            )
            held_df = _mark_deleted_if_matched(
                held_df, batch_df.filter(self._meets_held), join_key
            )
        return stored_df.unionByName(held_df)

    @property
    def _meets_stored(self) -> str:
        return "true" if self.withdraws else IS_LOADED

    @property
    def _meets_held(self) -> str:
        return (
            "true"
            if self.scope is None and not self.table.keeps_rejects
            else IS_NOT_LOADED
        )

    @property
    def _slot(self) -> str:
        """The deduplication key: the natural key for loaded rows, all columns for held rows."""
        return self._identity(self.table.key, IS_NOT_LOADED)

    @property
    def _whole(self) -> str:
        return _struct([*self.table.types, *VALIDATION_COLUMNS])

    def _identity(self, columns: Sequence[str], full_row_condition: str) -> str:
        return _struct([*columns, f"if({full_row_condition}, {self._whole}, null)"])


def _struct(fields: Iterable[str]) -> str:
    """Build a SQL struct expression. Struct comparison is null-safe for its fields."""
    return f"struct({', '.join(fields)})"


def _partition_sizes(*dfs: DataFrame) -> dict[str, int]:
    """Count rows per outcome and month, largest first, without reading stored data columns."""
    name_dfs = (df.selectExpr(f"outcome || {MONTH} as name") for df in dfs)
    sizes = reduce(DataFrame.union, name_dfs).groupBy("name").count().collect()
    return dict(sorted(sizes, key=lambda row: -row[1]))


def _repartition_balanced(
    df: DataFrame, hash_columns: Sequence[str], sizes: Mapping[str, int]
) -> DataFrame:
    """Distribute rows evenly across tasks, using as few as possible for each table partition.

    Each table partition gets a contiguous range of offsets, and rows are hashed into that range.
    Range partitioning would also work, but Spark would recompute all rows to sample the bounds.
    """
    range_entries, total_rows = [], 0
    for name, size in sizes.items():
        range_entries.append(f"'{name}', array({total_rows}L, {size}L)")
        total_rows += size
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        1,
        min(
            total_rows // _FEWEST_ROWS, cores * ceil(total_rows / (cores * _MOST_ROWS))
        ),
    )
    range_expr = f"map({', '.join(range_entries)})[outcome || {MONTH}]"
    offset_expr = (
        f"{range_expr}[0] + pmod(xxhash64({', '.join(hash_columns)}), {range_expr}[1])"
    )
    task_id_expr = (
        f"int(({offset_expr}) * {num_tasks} div {total_rows})" if num_tasks > 1 else "0"
    )
    return df.selectExpr("*", f"{task_id_expr} as row_hash").repartitionById(
        num_tasks, "row_hash"
    )


def _pair_with_existing(df: DataFrame, merge_keys: Sequence[str]) -> DataFrame:
    """Move each matched existing row into the ``row_before`` column of its incoming row."""
    # 'deleted' and 'existing' sort before 'inserted', so existing rows precede incoming ones.
    window = f"over (partition by {', '.join(merge_keys)}, row_hash, row_slot order by row_change)"
    paired_df = df.selectExpr(
        "*",
        f"if(lag(row_change) {window} != 'inserted', lag(row_values) {window}, null) as row_before",
        f"lead(row_change) {window} <=> 'inserted' as row_replaced",
    )
    return paired_df.filter("row_change = 'inserted' or not row_replaced")


def _mark_deleted_if_matched(
    df: DataFrame, batch_df: DataFrame, join_key: str
) -> DataFrame:
    keys_df = splittable(batch_df.selectExpr(f"{join_key} as row_slot").distinct())
    return df.join(keys_df, expr(f"{join_key} = row_slot"), "left").selectExpr(
        *df.columns, "if(row_slot is null, 'existing', 'deleted') as row_change"
    )
