"""Historical replays of incremental loads: load the sources as of a cutoff, then load the rest.

These jobs show how late-arriving and updated rows affect tables that are already loaded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tiffin import catalog
from tiffin.catalog import HISTORY_START
from tiffin.functions.numbers import CENTS
from tiffin.functions.times import TIME, to_sql_literal
from tiffin.jobs.workspace import create_scratch_warehouse
from tiffin.loads.custom import CustomLoad
from tiffin.loads.detail import (
    DELIVERIES_CURSOR,
    ORDERS_CURSOR,
    load_order_records,
    load_timestamps,
)
from tiffin.loads.journal import read_run_log
from tiffin.loads.staging import load_staging
from tiffin.loads.warehouse import load_warehouse
from tiffin.operators.groups import summarize
from tiffin.operators.parsing import with_payload
from tiffin.plans.staging import latest_feed_records
from tiffin.reports.drift import (
    AUDITED_TABLES,
    detect_drift_from_rebuild,
    rebuild_tables,
)
from tiffin.reports.payouts import restatements
from tiffin.runtime.scratch import keep
from tiffin.runtime.session import run_in_parallel
from tiffin.sources.tables import Sources
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

DEFAULT_CUTOFF = datetime(2024, 2, 1)

PROMO_ORDERS = Table(
    "dds",
    "promo_orders",
    {
        "order_key": "string",
        "promo_code": "string",
        "order_status": "string",
        "first_update_ts": TIME,
    },
    ("order_key",),
    filed_by="order_key",
)
DELIVERY_FEEDBACK = Table(
    "dds",
    "delivery_feedback",
    {
        "delivery_id": "string",
        "courier_id": "string",
        "address": "string",
        "rate": "int",
        "tip_sum": CENTS,
    },
    ("delivery_id",),
    filed_by="delivery_id",
)
DELIVERY_KEYS = replace(
    DELIVERY_FEEDBACK,
    name="delivery_keys",
    columns={"delivery_id": "string"},
    has_id=True,
)


def _load_in_two_runs(
    spark: SparkSession, data_dir: str, tables: Sequence[Table], cut: datetime
) -> tuple[Warehouse, Sources]:
    """Load up to the cutoff, then load the rest, and return the warehouse and its sources."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.in_folder(spark, data_dir)
    for snapshot in (sources.as_of(cut), sources):
        load_warehouse(warehouse, snapshot, tables)
    return warehouse, sources


def _compute_restatements(
    spark: SparkSession, data_dir: str, mart: Table, cut: datetime, reward_col: str
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.in_folder(spark, data_dir)
    load_warehouse(warehouse, sources.as_of(cut), [mart])
    before_df = keep(warehouse.read(mart))
    load_warehouse(warehouse, sources, [mart])
    return restatements(mart, before_df, warehouse.read(mart), reward_col)


def _split_feed_at_cutoff(
    spark: SparkSession, data_dir: str, cut: datetime
) -> list[DataFrame]:
    """Split delivery records into those fetched before the cutoff and those at or after it."""
    feed_df = Sources.in_folder(spark, data_dir)["delivery_feed"].filter(
        "delivery_id is not null"
    )
    return [
        feed_df.filter(f"fetched_ts {op} {to_sql_literal(cut)}") for op in ("<", ">=")
    ]


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Load the sales fact in two runs. Rows from different runs still join; nothing is deleted."""
    warehouse, _ = _load_in_two_runs(spark, data_dir, [catalog.FCT_PRODUCT_SALES], cut)
    return warehouse.read(catalog.FCT_PRODUCT_SALES).selectExpr(
        *catalog.FCT_PRODUCT_SALES.columns
    )


def load_run_log(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Count each load's inserts, updates and deletes over two runs and a third with no new data.

    ``held_rows`` is populated only for tables where it counts staged keys that cannot load yet.
    """
    warehouse, sources = _load_in_two_runs(
        spark, data_dir, catalog.PUBLISHED_TABLES, cut
    )
    load_warehouse(warehouse, sources)
    keyed_tables = (
        catalog.DM_COURIERS,
        catalog.DM_DELIVERIES,
        catalog.DM_ORDERS,
        catalog.FCT_PRODUCT_SALES,
    )

    def build_table_filter(tables: Sequence[Table]) -> str:
        return f"table_name in ({', '.join(repr(table.name) for table in tables)})"

    return (
        read_run_log(warehouse)
        .filter(build_table_filter(catalog.PUBLISHED_TABLES))
        .selectExpr(
            "run_no",
            "table_name",
            "inserted_rows",
            "changed_rows",
            "removed_rows",
            "stored_rows",
            f"if({build_table_filter(keyed_tables)}, held_rows, null) as held_rows",
        )
    )


def warehouse_drift_audit(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Find rows and payouts that differ between a two-run incremental load and a full rebuild."""
    (warehouse, _), rebuilt_tables = run_in_parallel(
        spark,
        lambda: _load_in_two_runs(spark, data_dir, AUDITED_TABLES, cut),
        lambda: rebuild_tables(Sources.in_folder(spark, data_dir)),
    )
    return detect_drift_from_rebuild(warehouse, rebuilt_tables)


def settlement_refresh(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the daily restaurant settlements added, restated or removed by the second run."""
    return _compute_restatements(
        spark, data_dir, catalog.DM_SETTLEMENT_REPORT, cut, "restaurant_reward_sum"
    )


def ledger_refresh(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the monthly courier payouts added, restated or removed by the second run."""
    return _compute_restatements(
        spark, data_dir, catalog.DM_COURIER_LEDGER, cut, "courier_reward_sum"
    )


def timestamps_two_cursor_load(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (datetime(2024, 1, 27, 6), datetime(2024, 1, 28)),
) -> DataFrame:
    """Load the time dimension incrementally, reporting both cursors and the row count per run."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.in_folder(spark, data_dir)
    table, run_states = catalog.DM_TIMESTAMPS, []
    for run_no, snapshot in enumerate([*map(sources.as_of, cutoffs), sources], start=1):
        load_staging(warehouse, snapshot, [catalog.STG_ORDERS, catalog.STG_DELIVERIES])
        load_order_records(warehouse)
        counts = load_timestamps(warehouse, since=HISTORY_START)
        cursor_state = warehouse.cursors(table.layer).load(table.name)
        run_states.append(
            spark.range(1).selectExpr(
                f"{run_no} as run_no",
                f"{to_sql_literal(ORDERS_CURSOR.position(cursor_state))} as orders_cursor",
                f"{to_sql_literal(DELIVERIES_CURSOR.position(cursor_state))} as deliveries_cursor",
                f"{to_sql_literal(counts.stored_rows)} as row_count",
            )
        )
    return reduce(DataFrame.unionByName, run_states)


def promo_codes(staged_orders: DataFrame) -> DataFrame:
    """Return the staged orders with a promo code, a field that no built-in load reads."""
    payload_schema = "struct<final_status string, promo struct<code string>>"
    return (
        with_payload(staged_orders, "object_value", payload_schema)
        .selectExpr(
            "object_id as order_key",
            "payload.promo.code as promo_code",
            "payload.final_status as order_status",
            "update_ts as first_update_ts",
        )
        .filter("promo_code is not null")
    )


def custom_incremental_load(
    spark: SparkSession, data_dir: str, cut: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Upsert promo orders with a ``CustomLoad``, preserving each order's first-seen timestamp."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.in_folder(spark, data_dir)
    load = CustomLoad(
        workflow="promo_orders",
        source=catalog.STG_ORDERS,
        target=PROMO_ORDERS,
        transform=promo_codes,
        update_columns=["promo_code", "order_status"],
    )
    for snapshot in (sources.as_of(cut), sources):
        load_staging(warehouse, snapshot, [load.source])
        load.run(warehouse)
    return warehouse.read(load.target)


def upsert_listed_columns(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Upsert post-cutoff delivery records, updating only the rating and tip of existing rows."""
    warehouse = create_scratch_warehouse(spark)
    table = DELIVERY_FEEDBACK
    initial_df, incremental_df = _split_feed_at_cutoff(spark, data_dir, cut)
    warehouse.upsert(table, latest_feed_records(initial_df), unique=True)
    warehouse.upsert(
        table, latest_feed_records(incremental_df), ["rate", "tip_sum"], unique=True
    )
    in_batch = f"fetched_ts >= {to_sql_literal(cut)}"
    actions_df = summarize(
        initial_df.union(incremental_df),
        table.key,
        f"if(every({in_batch}), 'inserted', if(any({in_batch}), 'updated', 'kept')) as action",
    )
    return warehouse.read(table).join(actions_df, list(table.key))


def stable_surrogate_ids(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each delivery's stored surrogate key after the first and second loads."""
    warehouse = create_scratch_warehouse(spark)
    snapshots = []
    for feed_df, alias in zip(
        _split_feed_at_cutoff(spark, data_dir, cut), ("first_id", "final_id")
    ):
        warehouse.upsert(DELIVERY_KEYS, feed_df)
        ids_df = warehouse.read(DELIVERY_KEYS).selectExpr(
            "delivery_id", f"hex(id) as {alias}"
        )
        snapshots.append(keep(ids_df))
    first_df, final_df = snapshots
    return final_df.join(first_df, "delivery_id", "left").selectExpr(
        "delivery_id", "first_id is not null as in_first_run", "first_id", "final_id"
    )
