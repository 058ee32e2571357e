"""Backfill deliveries into an order dimension that predates the courier service."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiffin.catalog import DM_COURIERS, DM_DELIVERIES, DM_TIMESTAMPS, STG_DELIVERIES
from tiffin.loads.warehouse import load_warehouse
from tiffin.operators.lookups import find_orphan_keys
from tiffin.plans.detail import latest_delivery_per_order
from tiffin.sources.tables import Sources
from tiffin.storage.table import ForeignKey, Table
from tiffin.storage.warehouse import Warehouse

DELIVERY_FOREIGN_KEY = ForeignKey("delivery_ref", "delivery_id", DM_DELIVERIES)


def link_deliveries(warehouse: Warehouse, sources: Sources, orders: Table) -> Table:
    """Load deliveries, backfill each order's delivery foreign key, and return the extended table.

    The backfill uses no cursor, so it covers all stored orders. Orders without a valid delivery
    keep a null foreign key. IDs and all other values are preserved, and the operation is idempotent.
    """
    load_warehouse(warehouse, sources, [DM_DELIVERIES])
    table = orders.with_link(DELIVERY_FOREIGN_KEY)
    warehouse.recover(table)
    staged = warehouse.read(STG_DELIVERIES).withColumnRenamed(
        "object_id", "delivery_id"
    )
    latest_deliveries = latest_delivery_per_order(staged, warehouse.read(DM_DELIVERIES))
    updates = (
        warehouse.read(table)
        .drop(DELIVERY_FOREIGN_KEY.column)
        .join(latest_deliveries, "order_key")
    )
    warehouse.upsert(table, updates, [DELIVERY_FOREIGN_KEY.column], unique=True)
    foreign_keys = warehouse.read(table).select(DELIVERY_FOREIGN_KEY.name)
    if orphan_count := find_orphan_keys(
        foreign_keys, warehouse.read(DM_DELIVERIES).select("id")
    ).count():
        raise LookupError(
            f"{orphan_count} delivery links of {table} find no stored delivery"
        )
    return table


def linked_deliveries(warehouse: Warehouse, orders: Table) -> DataFrame:
    """Join each stored order to its delivery, delivery timestamp and courier by surrogate key."""
    deliveries = warehouse.read(DM_DELIVERIES).selectExpr(
        "id as delivery_ref", "delivery_id", "timestamp_ref", "courier_ref"
    )
    timestamps = warehouse.read(DM_TIMESTAMPS).selectExpr(
        "id as timestamp_ref", "ts as delivery_ts"
    )
    couriers = warehouse.read(DM_COURIERS).withColumnRenamed("id", "courier_ref")
    enriched_deliveries = deliveries.join(timestamps, "timestamp_ref").join(
        couriers, "courier_ref"
    )
    order_columns = ("order_key", "order_status", "order_ts")
    return (
        warehouse.read(orders)
        .select(*order_columns, "delivery_ref")
        .join(enriched_deliveries, "delivery_ref", "left")
        .select(
            *order_columns, "delivery_id", "delivery_ts", "courier_id", "courier_name"
        )
    )
