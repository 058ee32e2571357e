"""Load status metrics and control totals for a persisted warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tiffin.catalog import (
    DETAIL_TABLES,
    DM_COURIER_LEDGER,
    DM_DELIVERIES,
    DM_SETTLEMENT_REPORT,
    FCT_PRODUCT_SALES,
    PUBLISHED_TABLES,
    STAGING_TABLES,
)
from tiffin.loads.staging import OUTBOX_CURSOR, POLL_CURSOR
from tiffin.operators.groups import summarize
from tiffin.operators.lookups import flag_missing
from tiffin.operators.rules import PENDING, QUARANTINED
from tiffin.operators.versions import latest_per_key
from tiffin.runtime.session import parallel_map
from tiffin.storage.cursors import with_settings
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

CONTROL_COLUMNS = {
    DM_DELIVERIES: "tip_sum",
    FCT_PRODUCT_SALES: "total_sum",
    DM_SETTLEMENT_REPORT: "restaurant_reward_sum",
    DM_COURIER_LEDGER: "courier_reward_sum",
}


def _measure_tables(
    warehouse: Warehouse,
    tables: Sequence[Table],
    metrics_fn: Callable[[Table], DataFrame],
) -> DataFrame:
    def get_labeled_metrics(table: Table) -> DataFrame:
        return metrics_fn(table).selectExpr(f"'{table.name}' as table_name", "*")

    return reduce(
        DataFrame.unionByName,
        parallel_map(warehouse.spark, get_labeled_metrics, tables),
    )


def staging_status(warehouse: Warehouse) -> DataFrame:
    """Return each staging table's row count and its cursor, if any."""
    counts_df = _measure_tables(
        warehouse,
        STAGING_TABLES,
        lambda table: warehouse.read(table).selectExpr("count(*) as row_count"),
    )
    cursors_df = with_settings(warehouse.cursors("stg").rows()).selectExpr(
        "workflow_key as table_name",
        f"{POLL_CURSOR.saved} as cursor_ts",
        f"{OUTBOX_CURSOR.saved} as cursor_id",
    )
    return counts_df.join(cursors_df, "table_name", "left")


def detail_status(warehouse: Warehouse) -> DataFrame:
    """Count each detail table's rows, distinct surrogate keys and rows with orphaned foreign keys."""

    def compute_metrics(table: Table) -> DataFrame:
        df = warehouse.read(table)
        for link in table.links:
            parent_ids_df = warehouse.read(link.parent).selectExpr("id")
            df = flag_missing(df, link.name, parent_ids_df, f"broken_{link.name}")
        orphan_condition = (
            " or ".join(f"broken_{link.name}" for link in table.links) or "false"
        )
        return df.selectExpr(
            f"{DETAIL_TABLES.index(table) + 1} as load_order",
            "count(*) as row_count",
            "count(distinct id) as id_count",
            f"count_if({orphan_condition}) as broken_links",
        )

    return _measure_tables(warehouse, DETAIL_TABLES, compute_metrics)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count and, for monetary tables, an exact total for reconciliation."""

    def compute_metrics(table: Table) -> DataFrame:
        total_expr = (
            f"sum({CONTROL_COLUMNS[table]})" if table in CONTROL_COLUMNS else "null"
        )
        return warehouse.read(table).selectExpr(
            f"'{table.layer}' as layer",
            "count(*) as row_count",
            f"cast({total_expr} as decimal(29,5)) as control_sum",
        )

    totals_df = _measure_tables(warehouse, PUBLISHED_TABLES, compute_metrics)
    return totals_df.selectExpr("layer", "table_name", "row_count", "control_sum")


def _unresolved_rejects(rejects_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return each object's latest rejected record, unless a version at least as recent is staged."""
    dedup_keys = ["object_id", "if(object_id is null, object_value, null)"]
    latest_df = latest_per_key(rejects_df, dedup_keys, ["update_ts", "failed_rules"])
    staged_versions_df = staged_df.selectExpr("object_id", "update_ts as staged_ts")
    return latest_df.join(staged_versions_df, "object_id", "left").filter(
        "nvl(staged_ts < update_ts, true)"
    )


def held_rows(warehouse: Warehouse) -> DataFrame:
    """Count quarantined and pending rows per table and rule.

    Rows received multiple times are counted once, and corrected rows are excluded.
    """

    def get_unloaded_rows(table: Table) -> DataFrame:
        rejects_df = warehouse.quarantine(table)
        if table.keeps_rejects:
            rejects_df = _unresolved_rejects(rejects_df, warehouse.read(table))
        quarantined_df = rejects_df.selectExpr(
            f"'{QUARANTINED}' as outcome", "failed_rules"
        )
        return quarantined_df.union(
            warehouse.pending(table).selectExpr(f"'{PENDING}'", "failed_rules")
        )

    unloaded_df = _measure_tables(warehouse, PUBLISHED_TABLES, get_unloaded_rows)
    violations_df = unloaded_df.selectExpr(
        "*", "explode(split(failed_rules, ',')) as rule_name"
    )
    return summarize(
        violations_df, ["table_name", "outcome", "rule_name"], "count(*) as row_count"
    )
