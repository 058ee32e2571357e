"""Streaming marts in which a record's latest version replaces its previous contribution.

Each micro-batch updates the latest version of its records, the totals of the affected orders, and
the mart periods that those orders moved into or out of. Every step is idempotent, because Spark
replays incomplete micro-batches.
"""

from __future__ import annotations

import secrets
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiffin.catalog import (
    DM_COURIERS,
    DM_DELIVERIES,
    DM_PRODUCTS,
    DM_RESTAURANTS,
    DM_USERS,
    HISTORY_START,
    ORDER_DELIVERIES,
    STG_BONUS_EVENTS,
    STG_DELIVERIES,
    STG_ORDERS,
)
from tiffin.functions.keys import derive_partition_month
from tiffin.functions.times import TIME, to_sql_literal
from tiffin.loads.marts import commit_totals, refresh
from tiffin.loads.run import LoadRun
from tiffin.loads.warehouse import now
from tiffin.operators.batches import filter_after_cursor
from tiffin.operators.lookups import (
    ALL_KEYS,
    KeyScope,
    SomeKeys,
    find_duplicate_keys,
    splittable,
)
from tiffin.operators.rules import filter_valid_rows, append_rejects
from tiffin.operators.versions import latest_per_key
from tiffin.plans import detail, records, staging
from tiffin.plans.marts import LEDGER, SETTLEMENT, Mart, order_totals
from tiffin.runtime.scratch import keep
from tiffin.runtime.session import parallel_map
from tiffin.storage.table import MONTH, Table
from tiffin.streaming.base import LAYER, StreamJob

# Static tables that grow with order volume, mapped to the order key column each batch filters on.
_ORDER_COLUMNS = {
    STG_ORDERS: "order_key",
    STG_DELIVERIES: "order_id",
    STG_BONUS_EVENTS: "order_key",
}


def _make_live_mart(mart: Mart, name: str) -> Mart:
    """Return a copy of the mart in the live layer, with its own totals and payees tables."""
    return replace(
        mart,
        table=replace(mart.table, layer=LAYER),
        totals=replace(mart.totals, layer=LAYER, name=f"{name}_totals"),
        payees=replace(mart.payees, layer=LAYER, name=f"{name}_payees"),
    )


class _LiveMartJob(StreamJob):
    mart: Mart
    static_half: Table
    static_payees: Table

    @cached_property
    def _inputs(self) -> dict[Table, DataFrame]:
        """Snapshot the static tables so their JSON is parsed once rather than per batch."""
        dimensions = (DM_USERS, DM_RESTAURANTS, DM_COURIERS, DM_PRODUCTS)
        tables = (self.static_half, STG_BONUS_EVENTS, *dimensions)
        inputs = dict(
            zip(tables, parallel_map(self.warehouse.spark, self._copy, tables))
        )
        self.warehouse.upsert(self.mart.payees, inputs[self.static_payees], unique=True)
        return inputs

    def _copy(self, table: Table) -> DataFrame:
        """Materialize a static table, clustering large tables by order key for file skipping."""
        if table not in _ORDER_COLUMNS:
            return self.static.kept(table)
        order_key_col = _ORDER_COLUMNS[table]
        df = self.static.table(table).selectExpr(
            "*", f"{derive_partition_month(order_key_col, 'string')} as {MONTH}"
        )
        return keep(
            df.hint("rebalance", MONTH).sortWithinPartitions(order_key_col).drop(MONTH)
        )

    def _restate(
        self,
        run: LoadRun,
        affected_keys: KeyScope,
        orders: DataFrame,
        delivery_records: DataFrame,
        timestamps: DataFrame,
    ) -> None:
        """Recompute the totals of the affected orders, then refresh their mart periods."""
        static_tables = self._inputs
        deliveries = filter_valid_rows(
            detail.deliveries(delivery_records, static_tables[DM_COURIERS])
        )
        enriched_orders = detail.orders(
            orders,
            delivery_records,
            static_tables[DM_RESTAURANTS],
            static_tables[DM_USERS],
            splittable(timestamps),
            deliveries,
        )
        enriched_orders = run.scratch.keep(
            filter_valid_rows(enriched_orders).drop("items")
        )
        payments = affected_keys.pick(static_tables[STG_BONUS_EVENTS], "order_key")
        sales = filter_valid_rows(
            detail.sales(orders, payments, enriched_orders, static_tables[DM_PRODUCTS])
        )
        commit_totals(
            run, order_totals(sales, enriched_orders, deliveries), affected_keys
        )
        refresh(self.warehouse, self.mart, now())


class SettlementReport(_LiveMartJob):
    """Daily restaurant settlements, updated as orders arrive, change or are cancelled."""

    sources = ("order_docs",)
    mart = _make_live_mart(SETTLEMENT, "settlement")
    table = mart.table
    static_half, static_payees = STG_DELIVERIES, DM_RESTAURANTS
    documents = replace(
        STG_ORDERS,
        layer=LAYER,
        name="order_documents",
        columns={"object_id": "string", "update_ts": TIME, "document": "string"},
    )
    working_tables = (documents, mart.totals, mart.payees)

    def apply(self, batch: DataFrame) -> None:
        validated_docs = staging.validate_documents(
            filter_after_cursor(batch, "update_ts", HISTORY_START)
        )
        latest_docs = staging.latest_valid_with_rejects(validated_docs)
        self.warehouse.upsert(
            self.documents, latest_docs, version=staging.DOCUMENT_VERSION, unique=True
        )

        with LoadRun(self.warehouse, self.mart.totals) as run:
            affected_keys = run.keys(run.changes(self.documents).select("object_id"))
            staged_docs = staging.with_canonical_text(
                self.warehouse.read(self.documents, affected_keys)
            )
            closed_orders = run.scratch.keep(
                records.orders(staged_docs).filter(detail.IS_CLOSED)
            )
            delivery_records = affected_keys.pick(
                self._inputs[STG_DELIVERIES], "order_id"
            )
            # A closed order contributes its own timestamp to the time dimension.
            timestamps = closed_orders.selectExpr("order_ts as ts").distinct()
            self._restate(
                run, affected_keys, closed_orders, delivery_records, timestamps
            )


class CourierLedger(_LiveMartJob):
    """Monthly courier payouts, updated as deliveries arrive, are reassigned or are re-rated."""

    sources = ("delivery_feed",)
    mart = _make_live_mart(LEDGER, "ledger")
    table = mart.table
    static_half, static_payees = STG_ORDERS, DM_COURIERS
    deliveries = Table(
        LAYER,
        "delivery_records",
        {**DM_DELIVERIES.types, "inputs_id": "bigint"},
        DM_DELIVERIES.key,
        filed_by="delivery_id",
        held_by="update_ts",
        keeps_rejects=True,
    )
    by_order = replace(ORDER_DELIVERIES, layer=LAYER)
    working_tables = (deliveries, by_order, mart.totals, mart.payees)

    @cached_property
    def _inputs_id(self) -> int:
        """Random ID that tags records processed against this job's static table snapshot."""
        return secrets.randbits(63)

    def apply(self, batch: DataFrame) -> None:
        """Update the ledger, upserting the records last so a replay still sees prior versions."""
        warehouse = self.warehouse
        all_orders = self._inputs[STG_ORDERS]
        with LoadRun(warehouse, self.mart.totals) as run:
            updates = run.scratch.keep(self._news(batch))
            changed = updates.filter("is_edit")
            key_pairs = changed.selectExpr(
                "order_id as order_key", "delivery_id"
            ).dropna()
            warehouse.upsert(self.by_order, key_pairs, unique=True)

            affected_keys = (
                self._touched_orders(run, updates) if run.incremental else ALL_KEYS
            )
            orders = affected_keys.pick(all_orders, "order_key")
            order_deliveries = warehouse.read(self.by_order, affected_keys)
            delivery_keys, order_ts_keys = parallel_map(
                warehouse.spark,
                run.keys,
                [order_deliveries.select("delivery_id"), orders.select("order_ts")],
            )
            same_ts_deliveries = self._newest(changed, order_ts_keys, "delivery_ts")
            timestamps = detail.timestamps(
                order_ts_keys.pick(all_orders, "order_ts"), same_ts_deliveries
            )
            latest_deliveries = self._newest(
                delivery_keys.pick(updates, "delivery_id"), delivery_keys, "delivery_id"
            )
            self._restate(
                run,
                affected_keys,
                orders,
                run.scratch.keep(latest_deliveries),
                filter_valid_rows(timestamps),
            )

            null_id_rows = records.parse_delivery_feed(
                batch.filter("delivery_id is null")
            ).distinct()
            upsert_rows = append_rejects(
                updates.select(*self.deliveries.columns), id_missing=null_id_rows
            )
            warehouse.upsert(
                self.deliveries,
                upsert_rows,
                version=records.DELIVERY_VERSION,
                unique=True,
            )

    def _news(self, batch: DataFrame) -> DataFrame:
        """Return each delivery's latest non-stale record, with any replaced order ID or timestamp.

        Polls overlap, so most records match the stored values. ``is_edit`` is true for the rest.
        """
        table = self.deliveries
        version_cols = records.DELIVERY_VERSION
        months = SomeKeys(batch.select("delivery_id")).months
        stored = self.warehouse.read_months(table, months, "delivery_id").alias("old")
        latest_deliveries = records.parse_delivery_feed(
            staging.latest_feed_records(batch)
        )
        incoming = latest_deliveries.selectExpr(
            "*", f"{to_sql_literal(self._inputs_id)} as inputs_id"
        ).alias("new")
        old_version, new_version = (
            ", ".join(f"{alias}.{name}" for name in version_cols)
            for alias in ("old", "new")
        )
        equality_exprs = (
            f"old.{name} <=> new.{name}"
            for name in table.columns
            if name not in version_cols
        )
        return (
            incoming.join(stored, expr("new.delivery_id = old.delivery_id"), "left")
            .filter(f"struct({new_version}) >= struct({old_version})")
            .selectExpr(
                "new.*",
                f"not ({' and '.join(equality_exprs)}) as is_edit",
                "nullif(old.order_id, new.order_id) as former_order_id",
                "nullif(old.delivery_ts, new.delivery_ts) as former_ts",
            )
        )

    def _newest(self, updates: DataFrame, keys: KeyScope, key_col: str) -> DataFrame:
        """Return each delivery's latest record among updates and stored rows matching ``keys``."""
        stored = self.warehouse.read(self.deliveries, keys, key_col)
        updates = updates.select(stored.columns)
        if not self.warehouse.statistics(self.deliveries).stored_rows:
            return updates
        return latest_per_key(
            updates.union(stored), self.deliveries.key, records.DELIVERY_VERSION
        )

    def _touched_orders(self, run: LoadRun, updates: DataFrame) -> KeyScope:
        """Return keys of orders matching a changed delivery's old or new order ID or timestamp.

        An unfinished order counts only while a delivery or a finished order shares its timestamp.
        Unchanged records affect only orders with multiple deliveries, which use the last polled.
        """
        changed = updates.filter("is_edit")
        unchanged = updates.filter("not is_edit")
        delivery_ts_keys = SomeKeys(
            changed.selectExpr("explode(array(delivery_ts, former_ts)) as ts")
        )
        unfinished_orders = self._inputs[STG_ORDERS].filter(
            f"({detail.IS_FINISHED}) is not true"
        )
        order_deliveries = self.warehouse.read(
            self.by_order, SomeKeys(unchanged.select("order_id"))
        )
        return run.keys(
            changed.selectExpr(
                "explode(array(order_id, former_order_id)) as order_key"
            ),
            delivery_ts_keys.pick(unfinished_orders, "order_ts").select("order_key"),
            find_duplicate_keys(order_deliveries, ["order_key"]).select("order_key"),
        )
