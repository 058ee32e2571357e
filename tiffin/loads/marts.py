"""Load the marts from the detail layer, recomputing only the periods that changed."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tiffin.catalog import (
    DM_DELIVERIES,
    DM_ORDERS,
    FCT_PRODUCT_SALES,
    MART_TABLES,
    ORDER_DELIVERIES,
    ORDER_TOTALS,
)
from tiffin.loads.run import LoadRun
from tiffin.operators.groups import observe_metrics
from tiffin.operators.lookups import ALL_KEYS, KeyScope, SomeKeys
from tiffin.operators.versions import latest_per_key
from tiffin.plans.marts import (
    MARTS,
    STANDARD_TERMS,
    Mart,
    PayoutTerms,
    order_totals,
    with_lines,
)
from tiffin.runtime.session import parallel_map
from tiffin.storage.cursors import Cursor
from tiffin.storage.table import Table
from tiffin.storage.warehouse import LoadCounts, Warehouse

RUN_TIME_CURSOR = Cursor("run_ts", "last_loaded_ts")


def load_order_totals(warehouse: Warehouse) -> LoadCounts:
    """Recompute the totals of each order whose dimension row, facts or delivery changed."""
    with LoadRun(warehouse, ORDER_TOTALS) as run:
        orders, sales, deliveries = map(
            run.changes, (DM_ORDERS, FCT_PRODUCT_SALES, DM_DELIVERIES)
        )
        if run.idle:
            return run.finish()
        changed_delivery_keys = (
            SomeKeys(deliveries.select("delivery_id")) if run.incremental else ALL_KEYS
        )
        input_changes = (
            orders,
            sales,
            warehouse.read(ORDER_DELIVERIES, changed_delivery_keys, by="delivery_id"),
        )
        affected_keys = run.keys(*(df.select("order_key") for df in input_changes))
        orders = warehouse.read(DM_ORDERS, affected_keys)
        delivery_keys = run.parent_keys(affected_keys, orders.select("delivery_id"))
        deliveries = warehouse.read(DM_DELIVERIES, delivery_keys)
        totals = order_totals(
            warehouse.read(FCT_PRODUCT_SALES, affected_keys), orders, deliveries
        )
        return commit_totals(run, totals, affected_keys)


def commit_totals(
    run: LoadRun, totals: DataFrame, affected_keys: KeyScope
) -> LoadCounts:
    """Upsert the affected orders' totals, and set ``line_count`` to 0 on their obsolete rows."""
    table = run.table
    if run.warehouse.exists(table):
        tombstones = run.warehouse.read(table, affected_keys).selectExpr(
            *table.key, "0 as line_count"
        )
        combined = table.conform(totals).union(table.conform(tombstones))
        totals = latest_per_key(combined, table.key, ["line_count"])
    return run.commit(totals)


def publish_mart(
    warehouse: Warehouse, mart: Table, df: DataFrame, run_time: datetime
) -> LoadCounts:
    """Overwrite a mart with the validated rows in ``df``, and record the run time."""
    run = LoadRun(warehouse, mart)
    run.settings = RUN_TIME_CURSOR.at(run_time)
    return _overwrite_table(run, df)


def refresh(
    warehouse: Warehouse,
    mart: Mart,
    run_time: datetime,
    terms: PayoutTerms = STANDARD_TERMS,
) -> LoadCounts:
    """Refresh a mart from its stored order totals and payees, and record the run time.

    A period is fully recomputed if one of its orders was added, removed or updated, or if its payee
    was renamed. A period's row is deleted if it has no orders or now fails validation. Changing
    the payout terms triggers a full refresh.
    """
    with LoadRun(warehouse, mart.table) as run:
        run.follow(mart.totals, mart.payees)
        run.incremental &= run.settings.get("terms") == terms.fingerprint
        is_current = run.incremental and run.idle
        run.settings |= {"terms": terms.fingerprint, **RUN_TIME_CURSOR.at(run_time)}
        if is_current:
            return run.finish()
        payees = warehouse.read(mart.payees)
        join_keys = list(mart.table.key)
        if not run.incremental:
            totals = with_lines(warehouse.read(mart.totals))
            return _overwrite_table(run, mart.build(totals, payees, terms))
        metrics = {"months": f"collect_set({mart.table.month()})"}
        stale_periods, observation = observe_metrics(
            _find_stale_periods(run, mart), metrics
        )
        stale_periods = run.scratch.keep(stale_periods)
        totals = with_lines(
            warehouse.read_months(mart.totals, observation.get["months"], "order_ts")
        )
        updates = mart.build(totals, payees, terms).join(
            stale_periods, join_keys, "left_semi"
        )
        return run.commit(updates, scope=stale_periods, withdraws=True)


def _overwrite_table(run: LoadRun, df: DataFrame) -> LoadCounts:
    stored = run.warehouse.read(run.table)
    quarantined = run.warehouse.quarantine(run.table)
    existing_keys = stored.select(*run.table.key).union(
        quarantined.select(*run.table.key)
    )
    return run.commit(df, scope=existing_keys, withdraws=True)


def _find_stale_periods(run: LoadRun, mart: Mart) -> DataFrame:
    """Return the keys of mart rows whose totals changed or whose payee was renamed."""
    periods = run.changes(mart.totals).selectExpr(*mart.period)
    if run.follow(mart.payees):
        id_column, name_column = list(mart.table.columns)[:2]
        changed_payees = run.changes(mart.payees).selectExpr(
            id_column, f"{name_column} as current_name"
        )
        stored = run.warehouse.read(
            mart.table, SomeKeys(changed_payees.select(id_column))
        )
        renamed = stored.join(changed_payees, id_column).filter(
            f"not {name_column} <=> current_name"
        )
        periods = periods.union(renamed.select(*mart.table.key))
    return periods.distinct()


def load_marts(
    warehouse: Warehouse,
    run_time: datetime,
    tables: Collection[Table] = MART_TABLES,
    terms: PayoutTerms = STANDARD_TERMS,
) -> dict[Table, LoadCounts]:
    """Refresh the marts in ``tables`` and, if there are any, all other existing marts."""
    if not any(mart.table in tables for mart in MARTS):
        return {}
    counts = {ORDER_TOTALS: load_order_totals(warehouse)}
    for mart in MARTS:
        warehouse.recover(mart.table)
    marts = [
        mart for mart in MARTS if mart.table in tables or warehouse.exists(mart.table)
    ]
    refresh_mart = partial(refresh, warehouse, run_time=run_time, terms=terms)
    results = parallel_map(warehouse.spark, refresh_mart, marts)
    return counts | {mart.table: result for mart, result in zip(marts, results)}
