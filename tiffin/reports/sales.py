"""Sales and delivery reports for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiffin.catalog import (
    DM_COURIERS,
    DM_DELIVERIES,
    DM_ORDERS,
    DM_PRODUCTS,
    DM_RESTAURANTS,
    DM_USERS,
    FCT_PRODUCT_SALES,
    STG_ORDERS,
)
from tiffin.functions.times import month_start, seconds_between
from tiffin.operators.groups import summarize
from tiffin.plans import marts, records
from tiffin.plans.detail import IS_CLOSED
from tiffin.plans.views import View

# 2**13 registers use at most 8 KB and give a standard error of about 1.2%.
SKETCH_PRECISION = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def order_lines(view: View) -> DataFrame:
    """Return one typed row per staged order item, including items not loaded into the fact table."""
    return records.order_lines(view.table(STG_ORDERS)).selectExpr(
        "order_key",
        "position",
        "order_status",
        "order_ts",
        "restaurant_id",
        "user_id",
        "product_id",
        "quantity",
        "price",
        "total_sum",
    )


def sales_wide(view: View) -> DataFrame:
    """Denormalize the sales fact table with the current attributes of all its dimensions."""
    (
        sales_df,
        orders_df,
        deliveries_df,
        couriers_df,
        restaurants_df,
        users_df,
        products_df,
    ) = view.tables(
        FCT_PRODUCT_SALES,
        DM_ORDERS,
        DM_DELIVERIES,
        DM_COURIERS,
        DM_RESTAURANTS,
        DM_USERS,
        DM_PRODUCTS,
    )
    # Join the dimensions at order grain first, since there are several times more lines than orders.
    enriched_orders_df = (
        marts.orders_with_deliveries(orders_df, deliveries_df)
        .join(couriers_df, "courier_id")
        .join(restaurants_df, "restaurant_id")
        .join(users_df, "user_id")
    )
    enriched_sales_df = sales_df.join(
        products_df.selectExpr("product_id", "product_name"), "product_id"
    )
    return enriched_sales_df.join(enriched_orders_df, "order_key").selectExpr(
        "order_key",
        "product_id",
        "product_name",
        "order_status",
        "order_ts",
        "restaurant_id",
        "restaurant_name",
        "user_login",
        "courier_name",
        "delivery_ts",
        "rate",
        "count",
        "total_sum",
        "bonus_payment",
    )


def top_products(view: View, places: int = 5) -> DataFrame:
    """Return the top ``places`` products per restaurant and month, ranked by closed-order revenue."""
    sales_df, orders_df, products_df = view.tables(
        FCT_PRODUCT_SALES, DM_ORDERS, DM_PRODUCTS
    )
    revenue_df = summarize(
        sales_df.join(orders_df.filter(IS_CLOSED), "order_key"),
        ["restaurant_id", f"{month_start('order_ts')} as order_month", "product_id"],
        "sum(count) as units",
        "sum(total_sum) as revenue",
    )
    window_spec = (
        "partition by restaurant_id, order_month order by revenue desc, product_id"
    )
    ranked_df = revenue_df.selectExpr(
        "*", f"row_number() over ({window_spec}) as place"
    )
    return (
        ranked_df.filter(f"place <= {places:d}")
        .join(products_df.selectExpr("product_id", "product_name"), "product_id")
        .selectExpr(
            "restaurant_id",
            "order_month",
            "place",
            "product_id",
            "product_name",
            "units",
            "revenue",
        )
    )


def customer_sketches(view: View) -> DataFrame:
    """Count closed orders and build a HyperLogLog sketch of their users, per restaurant and month."""
    orders_df = view.table(STG_ORDERS).filter(IS_CLOSED)
    # Hash user IDs first, because the sketch ignores empty strings.
    return summarize(
        orders_df.dropna(subset=["restaurant_id", "user_id", "order_ts"]),
        ["restaurant_id", "left(string(order_ts), 7) as period"],
        "count(*) as orders_count",
        f"hll_sketch_agg(xxhash64(user_id), {SKETCH_PRECISION}) as sketch",
    )


def customer_estimates(sketches_df: DataFrame) -> DataFrame:
    """Estimate each restaurant's distinct customers from sketches, by month and for ``all`` months."""
    overall_df = summarize(
        sketches_df,
        ["restaurant_id", "'all' as period"],
        "sum(orders_count) as orders_count",
        "hll_union_agg(sketch) as sketch",
    )
    return sketches_df.unionByName(overall_df).selectExpr(
        "restaurant_id",
        "period",
        "orders_count",
        "hll_sketch_estimate(sketch) as customers",
    )


def delivery_time_quantiles(view: View) -> DataFrame:
    """Estimate the p50, p90 and p99 order-to-delivery time per restaurant, in seconds."""
    durations_df = marts.orders_with_deliveries(
        *view.tables(DM_ORDERS, DM_DELIVERIES)
    ).selectExpr(
        "restaurant_id",
        f"bigint(floor({seconds_between('order_ts', 'delivery_ts')})) as seconds",
    )
    quantiles_df = summarize(
        durations_df.filter("seconds >= 0"),
        ["restaurant_id"],
        "count(*) as orders_count",
        f"approx_percentile(seconds, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) as quantiles",
    )
    return quantiles_df.selectExpr(
        "restaurant_id",
        "orders_count",
        "quantiles[0] as p50_seconds",
        "quantiles[1] as p90_seconds",
        "quantiles[2] as p99_seconds",
    )
