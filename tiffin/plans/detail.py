"""Build the seven dimensions and the sales fact table from typed records and parent tables.

For tables with validation rules, the output includes every candidate row and its validation result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiffin.catalog import OPEN_END
from tiffin.functions.times import to_sql_literal, time_of_day
from tiffin.operators.lookups import flag_missing
from tiffin.operators.rules import Rule, check
from tiffin.operators.versions import latest_per_key_keep_null_keys, latest_per_key
from tiffin.plans import records

IS_CLOSED = "order_status = 'CLOSED'"
IS_FINISHED = "order_status in ('CLOSED', 'CANCELLED')"

COURIER_RULES = (Rule("name_missing", "courier_name is null"),)
DELIVERY_RULES = (
    Rule("address_missing", "address is null"),
    Rule("courier_unknown", "no_courier", waits=True),
    Rule("rate_missing", "rate is null"),
    Rule("rate_range", "rate not between 1 and 5"),
    Rule("time_unreadable", "delivery_ts is null"),
    Rule("tip_missing", "tip_sum is null"),
    Rule("tip_negative", "tip_sum < 0"),
)
ORDER_RULES = (
    Rule("restaurant_unknown", "no_restaurant", waits=True),
    Rule("user_unknown", "no_user", waits=True),
    Rule("time_unknown", "no_timestamp", waits=True),
    Rule("not_delivered", "delivery_id is null", waits=True),
)
SALE_RULES = (
    Rule("order_not_loaded", "no_order", waits=True),
    Rule("unknown_product", "no_product", waits=True),
    Rule("no_payment", "event_id is null", waits=True),
    Rule("bad_line_amount", "total_sum is null"),
    Rule(
        "bad_bonus_amount",
        "event_id is not null and bonus_payment + bonus_grant is null",
    ),
)

# Rows are overwritten in place (SCD type 1), so each is valid from its latest update onward.
VALIDITY_COLUMNS = (
    "update_ts as active_from",
    f"{to_sql_literal(OPEN_END)} as active_to",
)


def users(user_records: DataFrame) -> DataFrame:
    """Return one row per user, including users with no name or login."""
    return user_records.drop("device_id")


def restaurants(restaurant_records: DataFrame) -> DataFrame:
    """Return one row per restaurant with its current name."""
    return restaurant_records.selectExpr(
        "restaurant_id", "restaurant_name", *VALIDITY_COLUMNS
    )


def timestamps(order_records: DataFrame, delivery_records: DataFrame) -> DataFrame:
    """Return one row per distinct timestamp at which a finished order was placed or a delivery made."""
    order_times_df = order_records.filter(IS_FINISHED).selectExpr(
        "'order' as source", "order_key as source_id", "time_text", "order_ts as ts"
    )
    delivery_times_df = delivery_records.selectExpr(
        "'delivery'", "delivery_id", "time_text", "delivery_ts"
    )
    # Keep the source of unparseable timestamps so one pass yields both valid rows and rejects.
    timestamps_df = order_times_df.union(delivery_times_df).selectExpr(
        "ts", "if(ts is null, struct(source, source_id, time_text), null) as origin"
    )
    date_parts_df = timestamps_df.distinct().selectExpr(
        "ts",
        "smallint(year(ts)) as year",
        "smallint(month(ts)) as month",
        "smallint(day(ts)) as day",
        "date(ts) as date",
        f"{time_of_day('ts')} as time",
        "origin.*",
    )
    return check(date_parts_df, [Rule("time_unreadable", "ts is null")])


def couriers(courier_records: DataFrame) -> DataFrame:
    """Return one row per courier. Couriers without a name cannot be paid and are rejected."""
    return check(courier_records, COURIER_RULES)


def deliveries(delivery_records: DataFrame, dm_couriers: DataFrame) -> DataFrame:
    """Return one row per delivery record, validated against ``DELIVERY_RULES``.

    No timestamp lookup is needed because the time dimension covers every staged delivery.
    """
    courier_keys_df = dm_couriers.selectExpr("courier_id")
    return check(
        flag_missing(delivery_records, "courier_id", courier_keys_df, "no_courier"),
        DELIVERY_RULES,
    )


def products(restaurant_records: DataFrame) -> DataFrame:
    """Return one row per product on the restaurants' menus."""
    return latest_product_listings(records.explode_menus(restaurant_records))


def latest_product_listings(listings_df: DataFrame) -> DataFrame:
    """Deduplicate listings by product, keeping the one from the most recently updated menu."""
    listings_df = listings_df.selectExpr("*", *VALIDITY_COLUMNS)
    latest_df = latest_per_key_keep_null_keys(
        listings_df, "product_id", ["update_ts", "restaurant_id", "position"]
    )
    return check(latest_df, [Rule("id_missing", "product_id is null")])


def latest_delivery_per_order(
    delivery_records: DataFrame, dm_deliveries: DataFrame
) -> DataFrame:
    """Return each order's most recently staged delivery, considering only loaded deliveries."""
    loaded_deliveries_df = (
        delivery_records.filter("order_id is not null")
        .selectExpr("order_id as order_key", "delivery_id", "update_ts")
        .join(dm_deliveries.selectExpr("delivery_id"), "delivery_id", "left_semi")
    )
    return latest_per_key(
        loaded_deliveries_df, ["order_key"], ["update_ts", "delivery_id"]
    ).drop("update_ts")


def orders(
    order_records: DataFrame,
    delivery_records: DataFrame,
    dm_restaurants: DataFrame,
    dm_users: DataFrame,
    dm_timestamps: DataFrame,
    dm_deliveries: DataFrame,
) -> DataFrame:
    """Return one row per order, pending until its restaurant, user, timestamp and delivery are loaded.

    Orders are not filtered by status, so an open order loads if its timestamp happens to be in the
    time dimension.
    """
    latest_delivery_df = latest_delivery_per_order(delivery_records, dm_deliveries)
    joined_df = order_records.join(latest_delivery_df, "order_key", "left")
    for column, parent_keys_df, flag_column in (
        ("restaurant_id", dm_restaurants.selectExpr("restaurant_id"), "no_restaurant"),
        ("user_id", dm_users.selectExpr("user_id"), "no_user"),
        ("order_ts", dm_timestamps.selectExpr("ts"), "no_timestamp"),
    ):
        joined_df = flag_missing(joined_df, column, parent_keys_df, flag_column)
    return check(joined_df, ORDER_RULES)


def sales(
    order_records: DataFrame,
    payments: DataFrame,
    dm_orders: DataFrame,
    dm_products: DataFrame,
) -> DataFrame:
    """Return one row per order and product, pending until the bonus system records its payment.

    If a product repeats within an order, only the last line is kept; amounts are not summed.
    """
    flagged_orders_df = flag_missing(
        order_records, "order_key", dm_orders.selectExpr("order_key"), "no_order"
    )
    lines_df = records.order_lines(flagged_orders_df).filter("product_id is not null")
    line_payments_df = latest_per_key(lines_df, records.LINE_KEY, ["position"]).join(
        records.current_payments(payments).drop("position"),
        list(records.LINE_KEY),
        "left",
    )
    sales_df = flag_missing(
        line_payments_df,
        "product_id",
        dm_products.selectExpr("product_id"),
        "no_product",
    )
    return check(sales_df.withColumnRenamed("quantity", "count"), SALE_RULES)
