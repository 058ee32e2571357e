"""Reconciliation reports on records missing from the marts and mismatches between source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiffin.catalog import (
    DM_ORDERS,
    DM_PRODUCTS,
    FCT_PRODUCT_SALES,
    STG_BONUS_EVENTS,
    STG_ORDERS,
)
from tiffin.functions.times import month_start
from tiffin.operators.groups import summarize, with_group_aggregate
from tiffin.operators.lookups import splittable
from tiffin.operators.rules import IS_NOT_LOADED, has_failed_rule
from tiffin.plans import records
from tiffin.plans.detail import IS_CLOSED
from tiffin.plans.views import View
from tiffin.runtime.scratch import keep

_ORDERED, _PAID, _BOTH = 1, 2, 3


def unloaded_orders(view: View) -> DataFrame:
    """Return staged orders that fail a lookup for the order dimension, with a flag per lookup."""
    unloaded_df = view.candidates(DM_ORDERS).filter(IS_NOT_LOADED)
    return unloaded_df.selectExpr(
        "order_key",
        "order_status",
        "no_restaurant",
        "no_user",
        "no_timestamp",
        "delivery_id is null as no_delivery",
    )


def unmatched_lines_and_payments(view: View) -> DataFrame:
    """Find (order, product) pairs that exist in only one of the order and bonus systems."""
    lines_df = records.order_lines(view.table(STG_ORDERS))
    tagged_keys_df = (
        lines_df.selectExpr(*records.LINE_KEY, f"{_ORDERED} as side")
        .union(
            view.table(STG_BONUS_EVENTS).selectExpr(
                *records.LINE_KEY, f"{_PAID} as side"
            )
        )
        .filter("order_key is not null and product_id is not null")
    )
    pairs_df = keep(
        summarize(tagged_keys_df, records.LINE_KEY, "bit_or(side) as sides")
    )
    pairs_df = with_group_aggregate(
        pairs_df, ["order_key"], "bit_or", "sides", "order_sides", ["product_id"]
    )
    return pairs_df.filter(f"sides != {_BOTH}").selectExpr(
        *records.LINE_KEY,
        f"""if(sides = {_ORDERED},
               if(order_sides = {_BOTH}, 'product_not_paid', 'order_not_paid'),
               if(order_sides = {_BOTH}, 'product_not_ordered', 'order_without_lines'))
            as problem""",
    )


def settlement_coverage(view: View) -> DataFrame:
    """Aggregate closed-order revenue by month and outcome: settled, or the first exclusion reason."""
    join_keys = ["order_key", "product_id", "position"]
    rule_results_df = view.candidates(FCT_PRODUCT_SALES).selectExpr(
        *join_keys, "failed_rules"
    )
    closed_orders_df = view.table(STG_ORDERS).filter(
        f"{IS_CLOSED} and order_ts is not null"
    )
    outcome_expr = f"""
        case when product_id is null then 'no_product_id'
             when failed_rules is null then 'repeated_line'
             when {has_failed_rule('order_not_loaded')} then 'order_not_loaded'
             when {has_failed_rule('unknown_product')} then 'unknown_product'
             when {has_failed_rule('no_payment')} then 'no_payment'
             when failed_rules != '' then 'bad_amount'
             else 'settled'
        end as outcome"""
    return summarize(
        records.order_lines(closed_orders_df).join(rule_results_df, join_keys, "left"),
        [f"{month_start('order_ts')} as order_month", outcome_expr],
        "count(*) as line_count",
        "coalesce(sum(total_sum), 0) as total_sum",
    )


def menu_price_gaps(view: View) -> DataFrame:
    """Find products whose price on closed orders differs from the current menu price."""
    lines_df = records.order_lines(view.table(STG_ORDERS).filter(IS_CLOSED))
    # Pre-aggregate before the join: products have few prices, so a hot key reduces to a few rows.
    prices_df = summarize(
        lines_df.filter("quantity is not null and price is not null"),
        ["product_id", "price"],
        "count(*) as lines",
        "cast(sum(quantity) as decimal(17,0)) as units",
    )
    menu_df = view.table(DM_PRODUCTS).filter("product_price is not null")
    price_diffs_df = summarize(
        prices_df.join(splittable(menu_df), "product_id"),
        ["product_id", "restaurant_id", "product_price as menu_price"],
        "sum(lines) as line_count",
        "sum(if(price != product_price, lines, 0)) as differing_lines",
        "min(price) as min_price",
        "max(price) as max_price",
        "try_cast(try_sum(units * (price - product_price)) as decimal(29,5)) as gap_sum",
    )
    return price_diffs_df.filter("differing_lines > 0")
