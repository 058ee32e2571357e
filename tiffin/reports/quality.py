"""Data quality reports on warehouse constraint violations."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from tiffin.catalog import (
    DM_COURIER_LEDGER,
    DM_COURIERS,
    DM_DELIVERIES,
    DM_PRODUCTS,
    DM_RESTAURANTS,
    DM_USERS,
    STG_BONUS_EVENTS,
    STG_BONUS_USERS,
    STG_DELIVERIES,
    STG_ORDERS,
    STG_RESTAURANTS,
)
from tiffin.functions.exact_json import get_field_types
from tiffin.operators.groups import summarize
from tiffin.operators.lookups import find_orphan_keys, find_duplicate_keys
from tiffin.operators.parsing import with_column_evaluated_once
from tiffin.operators.rules import IS_NOT_LOADED, has_failed_rule, count_violations
from tiffin.plans import records
from tiffin.plans.detail import DELIVERY_RULES
from tiffin.plans.views import View
from tiffin.sources.tables import Sources

PAYLOAD_COLUMNS = {
    "order_docs": "document",
    "user_docs": "document",
    "restaurant_docs": "document",
    "bonus_outbox": "event_value",
}


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def delivery_rule_counts(view: View) -> DataFrame:
    """Count the staged deliveries that violate each rule. A delivery counts once per violated rule."""
    return count_violations(view.candidates(DM_DELIVERIES), DELIVERY_RULES)


def rejected_ledger_rows(view: View) -> DataFrame:
    """Return rejected ledger rows with failed-rule flags, so missed courier payouts are visible."""
    rejected_df = view.candidates(DM_COURIER_LEDGER).filter(IS_NOT_LOADED)
    flags = (
        f"{has_failed_rule(rule)} as {rule}"
        for rule in ("bad_year", "negative_amount", "too_large")
    )
    return rejected_df.selectExpr(*DM_COURIER_LEDGER.key, "orders_count", *flags)


def duplicate_keys(view: View) -> DataFrame:
    """Find keys that violate uniqueness in staged data. The loads deduplicate on these keys."""
    checks = {
        "deliveries_per_order": (view.table(STG_DELIVERIES), ["order_id"]),
        "listings_per_product": (
            records.explode_menus(view.table(STG_RESTAURANTS)),
            ["product_id"],
        ),
        "lines_per_product": (
            records.order_lines(view.table(STG_ORDERS)),
            records.LINE_KEY,
        ),
        "payments_per_line": (view.table(STG_BONUS_EVENTS), records.LINE_KEY),
    }
    return _union_all(
        find_duplicate_keys(df, key_columns).selectExpr(
            f"'{name}' as check_name",
            f"{key_columns[0]} as key_1",
            f"{key_columns[1] if key_columns[1:] else repr('')} as key_2",
            "row_count",
        )
        for name, (df, key_columns) in checks.items()
    )


def orphan_references(view: View) -> DataFrame:
    """Find foreign key values with no matching parent, and count the rows that reference each."""
    (
        orders_df,
        deliveries_df,
        accounts_df,
        couriers_df,
        users_df,
        restaurants_df,
        products_df,
    ) = view.tables(
        STG_ORDERS,
        STG_DELIVERIES,
        STG_BONUS_USERS,
        DM_COURIERS,
        DM_USERS,
        DM_RESTAURANTS,
        DM_PRODUCTS,
    )
    relations = {
        "delivery_courier": (deliveries_df, "courier_id", couriers_df, "courier_id"),
        "delivery_order": (deliveries_df, "order_id", orders_df, "order_key"),
        "order_user": (orders_df, "user_id", users_df, "user_id"),
        "order_restaurant": (
            orders_df,
            "restaurant_id",
            restaurants_df,
            "restaurant_id",
        ),
        "line_product": (
            records.order_lines(orders_df),
            "product_id",
            products_df,
            "product_id",
        ),
        "account_user": (accounts_df, "order_user_id", users_df, "user_id"),
    }
    return _union_all(
        find_orphan_keys(
            child_df.selectExpr(foreign_key), parent_df.selectExpr(parent_key)
        ).selectExpr(f"'{name}' as relation", "*")
        for name, (child_df, foreign_key, parent_df, parent_key) in relations.items()
    )


def payload_profile(sources: Sources) -> DataFrame:
    """Count raw payloads by source table, top-level field and JSON type to detect schema drift.

    Malformed payloads are counted under an empty field name and the type ``malformed``.
    """
    payloads_df = _union_all(
        sources[name].selectExpr(f"'{name}' as source_table", f"{column} as text")
        for name, column in PAYLOAD_COLUMNS.items()
    )
    malformed_expr = "array(struct('' as field_name, 'malformed' as json_type))"
    fields_df = with_column_evaluated_once(
        payloads_df, "fields", get_field_types("text")
    ).selectExpr("source_table", f"inline(coalesce(fields, {malformed_expr}))")
    return summarize(fields_df, fields_df.columns, "count(*) as row_count")
