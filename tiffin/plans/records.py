"""Parse staged JSON into typed records, without lookups or validation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json

from tiffin.catalog import HISTORY_START
from tiffin.functions.numbers import CENTS, MONEY, parse_integer, parse_money
from tiffin.functions.times import to_sql_literal, parse_timestamp
from tiffin.operators.parsing import with_column_evaluated_once, unnest, with_payload
from tiffin.operators.versions import latest_per_key

# Fields read from each payload. Timestamps and numbers are read as strings and converted later.
USER_SCHEMA = "struct<name string, login string, device_id string>"
COURIER_SCHEMA = "struct<_id string, name string>"
RESTAURANT_SCHEMA = (
    "struct<name string, menu array<struct<_id string, name string, price string>>>"
)
ORDER_HEADER_FIELDS = "date string, final_status string, restaurant struct<id string>, user struct<id string>"
ORDER_ITEMS_FIELD = (
    "order_items array<struct<id string, quantity string, price string>>"
)
TRANSACTION_SCHEMA = (
    "struct<user_id string, order_id string, product_payments "
    "array<struct<product_id string, bonus_payment string, bonus_grant string>>>"
)
DELIVERY_SCHEMA = (
    "struct<delivery_id string, order_id string, courier_id string, address string, "
    "delivery_ts string, rate string, tip_sum string>"
)
FEED_RECORD_SCHEMA = (
    "address string, courier_id string, delivery_id string, delivery_ts string, order_id string, "
    f"rate int, tip_sum {CENTS}"
)

HEADER_COLUMNS = (
    "payload.final_status as order_status",
    "payload.date as time_text",
    f"{parse_timestamp('payload.date')} as order_ts",
    "payload.restaurant.id as restaurant_id",
    "payload.user.id as user_id",
)
ITEMS_COLUMN = f"""
    transform(payload.order_items, item -> struct(
        item.id as product_id,
        {parse_integer("item.quantity")} as quantity,
        {parse_money("item.price")} as price)) as items"""

LINE_KEY = ("order_key", "product_id")
DELIVERY_VERSION = ("update_ts", "record_no")
PAYMENT_VERSION = ("event_ts", "event_id", "position")


def users(staged: DataFrame) -> DataFrame:
    """Parse staged users into one row each."""
    return with_payload(staged, "object_value", USER_SCHEMA).selectExpr(
        "object_id as user_id",
        "payload.name as user_name",
        "payload.login as user_login",
        "payload.device_id",
    )


def restaurants(staged: DataFrame, *carried: str) -> DataFrame:
    """Parse staged restaurants into one row each, with a nested ``menu`` priced to the cent."""
    return with_payload(staged, "object_value", RESTAURANT_SCHEMA).selectExpr(
        "object_id as restaurant_id",
        "update_ts",
        *carried,
        "payload.name as restaurant_name",
        f"""transform(payload.menu, listing -> struct(
                listing._id as product_id,
                listing.name as product_name,
                {parse_money("listing.price", CENTS)} as product_price)) as menu""",
    )


def orders(staged: DataFrame, *carried: str) -> DataFrame:
    """Parse staged orders into one row each, with a nested ``items`` array."""
    schema = f"struct<{ORDER_HEADER_FIELDS}, {ORDER_ITEMS_FIELD}>"
    return with_payload(staged, "object_value", schema).selectExpr(
        "object_id as order_key", "update_ts", *carried, *HEADER_COLUMNS, ITEMS_COLUMN
    )


def couriers(staged: DataFrame) -> DataFrame:
    """Parse staged couriers into one row each."""
    return with_payload(staged, "object_value", COURIER_SCHEMA).selectExpr(
        "object_id as courier_id", "payload.name as courier_name"
    )


def parse_delivery_feed(feed: DataFrame) -> DataFrame:
    """Parse delivery feed records, keeping both the raw and the parsed delivery timestamp."""
    return feed.selectExpr(
        "delivery_id",
        "fetched_ts as update_ts",
        "record_no",
        "order_id",
        "courier_id",
        "address",
        "delivery_ts as time_text",
        f"{parse_timestamp('delivery_ts')} as delivery_ts",
        "rate",
        "tip_sum",
    )


def to_delivery_feed(df: DataFrame, record_column: str) -> DataFrame:
    """Build feed rows from ``record_no``, ``fetched_ts`` and a ``DELIVERY_SCHEMA`` column."""
    return df.selectExpr("record_no", "fetched_ts", f"{record_column}.*").selectExpr(
        "* except (rate, tip_sum)",
        f"{parse_integer('rate')} as rate",
        f"{parse_money('tip_sum', CENTS)} as tip_sum",
    )


def deliveries(staged: DataFrame) -> DataFrame:
    """Parse staged deliveries with ``from_json``, as Spark wrote their JSON from typed columns."""
    record = from_json(
        "object_value", FEED_RECORD_SCHEMA, {"maxStringLen": str(2**31 - 1)}
    )
    parsed = with_column_evaluated_once(staged, "record", record)
    return parse_delivery_feed(
        parsed.selectExpr("record_no", "update_ts as fetched_ts", "record.*")
    )


def explode_menus(restaurant_records: DataFrame) -> DataFrame:
    """Explode restaurant menus into one row per menu item."""
    return unnest(restaurant_records, "menu")


def order_lines(order_records: DataFrame) -> DataFrame:
    """Explode order items. ``total_sum`` uses the price on the order and is null on overflow."""
    return unnest(order_records, "items").selectExpr(
        "*", f"try_cast(quantity * price as {MONEY}) as total_sum"
    )


def payment_lines(events: DataFrame, since: datetime = HISTORY_START) -> DataFrame:
    """Explode well-formed bonus transactions after ``since`` into one row per product payment."""
    transactions = events.filter(
        f"event_type = 'bonus_transaction' and event_ts > {to_sql_literal(since)}"
    )
    parsed = with_payload(transactions, "event_value", TRANSACTION_SCHEMA).selectExpr(
        "id as event_id",
        "event_ts",
        f"{parse_integer('payload.user_id', 'bigint')} as account_id",
        "payload.order_id as order_key",
        "payload.product_payments",
    )
    return unnest(parsed, "product_payments").selectExpr(
        "event_id",
        "position",
        "event_ts",
        "account_id",
        "order_key",
        "product_id",
        f"{parse_money('bonus_payment')} as bonus_payment",
        f"{parse_money('bonus_grant')} as bonus_grant",
    )


def current_payments(payments: DataFrame) -> DataFrame:
    """Return the latest payment per order and product. Corrections supersede earlier payments."""
    keyed_payments = payments.filter("order_key is not null and product_id is not null")
    return latest_per_key(keyed_payments, LINE_KEY, PAYMENT_VERSION)
