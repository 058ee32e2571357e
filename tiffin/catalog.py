"""Warehouse table definitions: staging (stg), detail (dds) and marts (cdm).

A column named like ``courier_id`` always holds the source's natural key. Detail rows also store a
surrogate ``id`` and, in ``*_ref`` columns, foreign keys to their parents. Denormalizing natural
keys and timestamps lets the marts skip joining the time dimension, which is as large as the fact.

Tables that grow with orders or users are partitioned by a month that is immutable for each key,
usually the id's creation month. An incremental load then reads and rewrites only the partitions
that contain its keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from tiffin.functions.numbers import CENTS, MONEY
from tiffin.functions.times import TIME
from tiffin.storage.table import ForeignKey, Table

# Exclusive lower bound on the timestamps of documents and bonus events.
HISTORY_START = datetime(2022, 1, 1)
# Exclusive lower bound for rows that are read by id.
ID_START = -1
# End-of-validity sentinel for rows that are still current.
OPEN_END = datetime(2099, 12, 31)


def _define_json_staging_table(
    name: str,
    partition_by: str | None = None,
    more: Mapping[str, str] | None = None,
    evidence: Mapping[str, str] | None = None,
) -> Table:
    """Define a staging table of JSON records that retains its rejected source rows."""
    return Table(
        "stg",
        name,
        {
            "object_id": "string",
            "object_value": "string",
            "update_ts": TIME,
            **(more or {}),
        },
        ("object_id",),
        evidence=evidence or {},
        filed_by=partition_by,
        held_by="update_ts",
        keeps_rejects=True,
    )


STG_USERS = _define_json_staging_table("stg_users", "object_id")
STG_RESTAURANTS = _define_json_staging_table("stg_restaurants")
STG_ORDERS = _define_json_staging_table("stg_orders", "object_id")
STG_COURIERS = _define_json_staging_table(
    "stg_couriers", evidence={"page_id": "bigint"}
)
# order_id has its own column so that a delivery's order can be looked up without parsing JSON.
STG_DELIVERIES = _define_json_staging_table(
    "stg_deliveries", "object_id", more={"order_id": "string", "record_no": "bigint"}
)
STG_RANKS = Table(
    "stg",
    "stg_ranks_snapshot",
    {
        "id": "bigint",
        "name": "string",
        "bonus_percent": MONEY,
        "min_payment_threshold": MONEY,
    },
    ("id",),
    defaults={"bonus_percent": "0", "min_payment_threshold": "0"},
)
STG_BONUS_USERS = Table(
    "stg", "stg_bonus_users", {"id": "bigint", "order_user_id": "string"}, ("id",)
)
STG_BONUS_EVENTS = Table(
    "stg",
    "stg_bonus_events",
    {"id": "bigint", "event_ts": TIME, "event_type": "string", "event_value": "string"},
    ("id",),
    filed_by="event_ts",
)
# Courier API pages for which a live poll got no usable response.
LOST_PAGES = Table(
    "stg",
    "lost_pages",
    {
        "list_name": "string",
        "fetched_ts": TIME,
        "page_offset": "int",
        "attempts": "bigint",
    },
    ("list_name", "fetched_ts", "page_offset"),
    filed_by="fetched_ts",
)

DM_USERS = Table(
    "dds",
    "dm_users",
    {"user_id": "string", "user_name": "string", "user_login": "string"},
    ("user_id",),
    has_id=True,
    filed_by="user_id",
)
DM_RESTAURANTS = Table(
    "dds",
    "dm_restaurants",
    {
        "restaurant_id": "string",
        "restaurant_name": "string",
        "active_from": TIME,
        "active_to": TIME,
    },
    ("restaurant_id",),
    has_id=True,
)
DM_TIMESTAMPS = Table(
    "dds",
    "dm_timestamps",
    {
        "ts": TIME,
        "year": "smallint",
        "month": "smallint",
        "day": "smallint",
        "date": "date",
        "time": "string",
    },
    ("ts",),
    has_id=True,
    evidence={"source": "string", "source_id": "string", "time_text": "string"},
    filed_by="ts",
    held_by="source_id",
)
DM_COURIERS = Table(
    "dds",
    "dm_couriers",
    {"courier_id": "string", "courier_name": "string"},
    ("courier_id",),
    has_id=True,
)
DM_DELIVERIES = Table(
    "dds",
    "dm_deliveries",
    {
        "delivery_id": "string",
        "courier_id": "string",
        "address": "string",
        "delivery_ts": TIME,
        "rate": "int",
        "tip_sum": CENTS,
    },
    ("delivery_id",),
    has_id=True,
    links=(
        ForeignKey("courier_ref", "courier_id", DM_COURIERS),
        ForeignKey("timestamp_ref", "delivery_ts", DM_TIMESTAMPS),
    ),
    evidence={
        "record_no": "bigint",
        "update_ts": TIME,
        "order_id": "string",
        "time_text": "string",
    },
    filed_by="delivery_id",
)
DM_PRODUCTS = Table(
    "dds",
    "dm_products",
    {
        "product_id": "string",
        "product_name": "string",
        "product_price": CENTS,
        "active_from": TIME,
        "active_to": TIME,
        "restaurant_id": "string",
    },
    ("product_id",),
    has_id=True,
    links=(ForeignKey("restaurant_ref", "restaurant_id", DM_RESTAURANTS),),
    evidence={"position": "int"},
)
DM_ORDERS = Table(
    "dds",
    "dm_orders",
    {
        "order_key": "string",
        "order_status": "string",
        "restaurant_id": "string",
        "order_ts": TIME,
        "user_id": "string",
        "delivery_id": "string",
    },
    ("order_key",),
    has_id=True,
    links=(
        ForeignKey("restaurant_ref", "restaurant_id", DM_RESTAURANTS),
        ForeignKey("timestamp_ref", "order_ts", DM_TIMESTAMPS),
        ForeignKey("user_ref", "user_id", DM_USERS),
        ForeignKey("delivery_ref", "delivery_id", DM_DELIVERIES),
    ),
    filed_by="order_key",
)
FCT_PRODUCT_SALES = Table(
    "dds",
    "fct_product_sales",
    {
        "order_key": "string",
        "product_id": "string",
        "count": "int",
        "price": MONEY,
        "total_sum": MONEY,
        "bonus_payment": MONEY,
        "bonus_grant": MONEY,
    },
    ("order_key", "product_id"),
    has_id=True,
    links=(
        ForeignKey("order_ref", "order_key", DM_ORDERS),
        ForeignKey("product_ref", "product_id", DM_PRODUCTS),
    ),
    filed_by="order_key",
)

DM_SETTLEMENT_REPORT = Table(
    "cdm",
    "dm_settlement_report",
    {
        "restaurant_id": "string",
        "restaurant_name": "string",
        "settlement_date": "date",
        "orders_count": "bigint",
        "orders_total_sum": CENTS,
        "orders_bonus_payment_sum": CENTS,
        "orders_bonus_granted_sum": CENTS,
        "order_processing_fee": CENTS,
        "restaurant_reward_sum": CENTS,
    },
    ("restaurant_id", "settlement_date"),
    has_id=True,
    filed_by="settlement_date",
)
DM_COURIER_LEDGER = Table(
    "cdm",
    "dm_courier_ledger",
    {
        "courier_id": "string",
        "courier_name": "string",
        "settlement_year": "smallint",
        "settlement_month": "smallint",
        "orders_count": "bigint",
        "orders_total_sum": CENTS,
        "rate_avg": "decimal(4,2)",
        "order_processing_fee": CENTS,
        "courier_order_sum": CENTS,
        "courier_tips_sum": CENTS,
        "courier_reward_sum": CENTS,
    },
    ("courier_id", "settlement_year", "settlement_month"),
    has_id=True,
    filed_by="make_date(settlement_year, settlement_month, 1)",
)
DM_COURIER_LEDGER_PER_ORDER = replace(
    DM_COURIER_LEDGER, name="dm_courier_ledger_per_order"
)

# Working tables keep incremental runs small. The first three avoid re-parsing staged JSON.
ORDER_RECORDS = Table(
    "dds",
    "order_records",
    {
        "order_key": "string",
        "update_ts": TIME,
        "order_status": "string",
        "time_text": "string",
        "order_ts": TIME,
        "restaurant_id": "string",
        "user_id": "string",
        "items": f"array<struct<product_id: string, quantity: int, price: {MONEY}>>",
    },
    ("order_key",),
    filed_by="order_key",
)
MENU_LISTINGS = Table(
    "dds",
    "menu_listings",
    {
        "restaurant_id": "string",
        "position": "int",
        "update_ts": TIME,
        "product_id": "string",
        "product_name": "string",
        "product_price": CENTS,
    },
    ("restaurant_id", "position"),
)
BONUS_PAYMENTS = Table(
    "dds",
    "bonus_payments",
    {
        "order_key": "string",
        "event_id": "bigint",
        "position": "int",
        "event_ts": TIME,
        "product_id": "string",
        "bonus_payment": MONEY,
        "bonus_grant": MONEY,
    },
    ("order_key", "event_id", "position"),
    filed_by="order_key",
)
# Maps each order to every delivery that has ever referenced it.
ORDER_DELIVERIES = Table(
    "dds",
    "order_deliveries",
    {"order_key": "string", "delivery_id": "string"},
    ("order_key", "delivery_id"),
    filed_by="order_key",
    also_by="delivery_id",
)
# Per-order aggregates for the marts, likewise partitioned by order date. When an order's date or
# payee changes, its old row remains as a tombstone with no lines, marking what must be recomputed.
ORDER_TOTALS = Table(
    "cdm",
    "order_totals",
    {
        "order_key": "string",
        "order_status": "string",
        "order_ts": TIME,
        "restaurant_id": "string",
        "courier_id": "string",
        "rate": "int",
        "tip_sum": CENTS,
        "line_count": "bigint",
        "total_sum": "decimal(29,5)",
        "bonus_payment": "decimal(29,5)",
        "bonus_grant": "decimal(29,5)",
    },
    ("order_key", "order_ts", "restaurant_id", "courier_id"),
    filed_by="order_ts",
    also_by="order_key",
)

STAGING_TABLES = (
    STG_USERS,
    STG_RESTAURANTS,
    STG_ORDERS,
    STG_COURIERS,
    STG_DELIVERIES,
    STG_RANKS,
    STG_BONUS_USERS,
    STG_BONUS_EVENTS,
)
# In dependency order: parents come before the tables that reference them.
DETAIL_TABLES = (
    DM_USERS,
    DM_RESTAURANTS,
    DM_TIMESTAMPS,
    DM_COURIERS,
    DM_DELIVERIES,
    DM_PRODUCTS,
    DM_ORDERS,
    FCT_PRODUCT_SALES,
)
MART_TABLES = (DM_SETTLEMENT_REPORT, DM_COURIER_LEDGER)
PUBLISHED_TABLES = (*STAGING_TABLES, *DETAIL_TABLES, *MART_TABLES)
WORKING_TABLES = (
    ORDER_RECORDS,
    MENU_LISTINGS,
    BONUS_PAYMENTS,
    ORDER_DELIVERIES,
    ORDER_TOTALS,
)
ALL_TABLES = (
    *PUBLISHED_TABLES,
    DM_COURIER_LEDGER_PER_ORDER,
    LOST_PAGES,
    *WORKING_TABLES,
)
