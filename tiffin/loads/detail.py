"""Load the dimensions and the sales fact table from staging.

Each load is equivalent to applying its rules to all staged rows and upserting the result, but
processes only the keys that a change may have affected. Rows are never deleted.
A row with a missing parent is kept as pending and is loaded in the run after the parent arrives.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tiffin.catalog import (
    BONUS_PAYMENTS,
    DETAIL_TABLES,
    DM_COURIERS,
    DM_DELIVERIES,
    DM_ORDERS,
    DM_PRODUCTS,
    DM_RESTAURANTS,
    DM_TIMESTAMPS,
    DM_USERS,
    FCT_PRODUCT_SALES,
    ID_START,
    MENU_LISTINGS,
    ORDER_DELIVERIES,
    ORDER_RECORDS,
    STG_BONUS_EVENTS,
    STG_COURIERS,
    STG_DELIVERIES,
    STG_ORDERS,
    STG_RESTAURANTS,
    STG_USERS,
)
from tiffin.loads.run import LoadRun
from tiffin.operators.batches import find_batch_end, filter_after_cursor
from tiffin.operators.lookups import ALL_KEYS, KeyScope, SomeKeys
from tiffin.plans import detail, records
from tiffin.runtime.session import parallel_map, run_in_parallel
from tiffin.storage.cursors import Cursor
from tiffin.storage.table import Table
from tiffin.storage.warehouse import LoadCounts, Warehouse

STAGED_CURSOR = Cursor("update_ts", "last_loaded_ts")
ORDERS_CURSOR = Cursor("update_ts", "last_loaded_order_ts")
DELIVERIES_CURSOR = Cursor("update_ts", "last_loaded_delivery_ts")
# Track events by ID, because late-arriving events have old timestamps.
EVENTS_CURSOR = Cursor("id", "last_loaded_event_id", ID_START)


def _load_from_staging(
    warehouse: Warehouse,
    source: Table,
    target: Table,
    transform: Callable[[DataFrame], DataFrame],
    cursor: Cursor = STAGED_CURSOR,
) -> LoadCounts:
    """Load a table whose rows each depend on one staged row."""
    run = LoadRun(warehouse, target)
    changed = run.take_stored(source, cursor)
    return run.finish() if run.idle else run.commit(transform(changed))


def load_users(warehouse: Warehouse) -> LoadCounts:
    """Upsert the users staged since the last run."""
    return _load_from_staging(
        warehouse, STG_USERS, DM_USERS, lambda df: detail.users(records.users(df))
    )


def load_restaurants(warehouse: Warehouse) -> LoadCounts:
    """Upsert the restaurants staged since the last run, keeping no history (SCD Type 1)."""

    def transform(staged: DataFrame) -> DataFrame:
        return detail.restaurants(records.restaurants(staged))

    return _load_from_staging(warehouse, STG_RESTAURANTS, DM_RESTAURANTS, transform)


def load_couriers(warehouse: Warehouse) -> LoadCounts:
    """Upsert the couriers staged since the last run, quarantining those without a name."""

    def transform(staged: DataFrame) -> DataFrame:
        return detail.couriers(records.couriers(staged))

    return _load_from_staging(warehouse, STG_COURIERS, DM_COURIERS, transform)


def load_order_records(warehouse: Warehouse) -> LoadCounts:
    """Parse the orders staged since the last run, once for all downstream loads."""
    return _load_from_staging(warehouse, STG_ORDERS, ORDER_RECORDS, records.orders)


def load_order_deliveries(warehouse: Warehouse) -> LoadCounts:
    """Add the deliveries staged since the last run to the order-to-delivery mapping."""

    def transform(staged: DataFrame) -> DataFrame:
        return staged.selectExpr(
            "order_id as order_key", "object_id as delivery_id"
        ).dropna()

    return _load_from_staging(warehouse, STG_DELIVERIES, ORDER_DELIVERIES, transform)


def load_payments(warehouse: Warehouse) -> LoadCounts:
    """Flatten the bonus transactions staged since the last run into payments by order."""

    def transform(events: DataFrame) -> DataFrame:
        return records.payment_lines(events).filter("order_key is not null")

    return _load_from_staging(
        warehouse, STG_BONUS_EVENTS, BONUS_PAYMENTS, transform, EVENTS_CURSOR
    )


def load_listings(warehouse: Warehouse) -> LoadCounts:
    """Replace the listings of the menus staged since the last run."""
    run = LoadRun(warehouse, MENU_LISTINGS)
    changed = run.take_stored(STG_RESTAURANTS, STAGED_CURSOR)
    if run.idle:
        return run.finish()
    restaurant_ids = changed.selectExpr("object_id as restaurant_id")
    return run.commit(
        records.explode_menus(records.restaurants(changed)),
        scope=restaurant_ids,
        withdraws=True,
    )


def load_timestamps(warehouse: Warehouse, since: datetime | None = None) -> LoadCounts:
    """Add the timestamps of new finished orders and new deliveries.

    Each input has its own cursor, which starts at ``since`` and advances only on new data.
    """
    run = LoadRun(warehouse, DM_TIMESTAMPS)
    orders_cursor = replace(ORDERS_CURSOR, start=since)
    orders = filter_after_cursor(
        run.changes(ORDER_RECORDS), orders_cursor.column, since
    )
    deliveries = run.take_stored(
        STG_DELIVERIES, replace(DELIVERIES_CURSOR, start=since)
    )
    if run.idle:
        return run.finish()
    run.move(
        orders_cursor,
        find_batch_end(orders.filter(detail.IS_FINISHED), orders_cursor.column),
    )
    source_keys = orders.selectExpr(
        "'order' as source", "order_key as source_id"
    ).union(deliveries.selectExpr("'delivery'", "object_id"))
    return run.commit(
        detail.timestamps(orders, records.deliveries(deliveries)), scope=source_keys
    )


def load_deliveries(warehouse: Warehouse) -> LoadCounts:
    """Validate and upsert new deliveries, and pending ones whose courier has since been loaded."""
    run = LoadRun(warehouse, DM_DELIVERIES)
    changed = run.take_stored(STG_DELIVERIES, STAGED_CURSOR)
    # Pending deliveries retain their full record, so there is no need to reread staging.
    retry_rows = run.released({"courier_unknown": DM_COURIERS}).drop("failed_rules")
    if run.idle:
        return run.finish()
    retry_rows = retry_rows.join(
        changed, retry_rows.delivery_id == changed.object_id, "left_anti"
    )
    deliveries = records.deliveries(changed).unionByName(retry_rows)
    return run.commit(detail.deliveries(deliveries, warehouse.read(DM_COURIERS)))


def load_products(warehouse: Warehouse) -> LoadCounts:
    """Upsert the current and former products of changed menus; other menus may also list them."""
    with LoadRun(warehouse, DM_PRODUCTS) as run:
        changed = run.take_stored(STG_RESTAURANTS, STAGED_CURSOR)
        if run.idle:
            return run.finish()
        restaurant_ids = changed.selectExpr("object_id as restaurant_id")
        listings = warehouse.read(MENU_LISTINGS)
        if run.incremental:
            restaurant_keys = SomeKeys(restaurant_ids)
            changed_listings = restaurant_keys.pick(listings, "restaurant_id")
            stored_products = warehouse.read(
                DM_PRODUCTS, restaurant_keys, by="restaurant_id"
            )
            affected_keys = run.keys(
                changed_listings.select("product_id"),
                stored_products.select("product_id"),
            )
            null_key_listings = changed_listings.filter("product_id is null")
            listings = affected_keys.pick(listings, "product_id").union(
                null_key_listings
            )
        return run.commit(
            detail.latest_product_listings(listings), scope=restaurant_ids
        )


def load_orders(warehouse: Warehouse) -> LoadCounts:
    """Upsert new orders, pending ones whose parents have arrived, and those with changed deliveries.

    A changed delivery affects every order that it references or previously referenced.
    """
    parents = {
        "restaurant_unknown": DM_RESTAURANTS,
        "user_unknown": DM_USERS,
        "time_unknown": DM_TIMESTAMPS,
    }
    with LoadRun(warehouse, DM_ORDERS) as run:
        changed = run.take_stored(ORDER_RECORDS, ORDERS_CURSOR)
        staged_delivery_ids = run.changes(STG_DELIVERIES).select("object_id")
        loaded_delivery_ids = run.changes(DM_DELIVERIES).select("delivery_id")
        run.follow(*parents.values())
        if run.idle:
            return run.finish()
        affected_keys = ALL_KEYS
        if run.incremental:
            delivery_keys, retry_rows = run_in_parallel(
                warehouse.spark,
                lambda: SomeKeys(staged_delivery_ids.union(loaded_delivery_ids)),
                lambda: run.released(parents),
            )
            affected_keys = run.keys(
                changed.select("order_key"),
                retry_rows.select("order_key"),
                warehouse.read(
                    ORDER_DELIVERIES, delivery_keys, by="delivery_id"
                ).select("order_key"),
            )
        return run.commit(_linked_orders(run, affected_keys))


def _linked_orders(run: LoadRun, affected_keys: KeyScope) -> DataFrame:
    warehouse = run.warehouse
    orders = warehouse.read(ORDER_RECORDS, affected_keys).drop("items")
    # Three parent tables grow with order volume, so a small increment joins only referenced rows.
    foreign_keys = [
        orders.select("user_id"),
        orders.select("order_ts"),
        warehouse.read(ORDER_DELIVERIES, affected_keys).select("delivery_id"),
    ]
    get_parent_keys = partial(run.parent_keys, affected_keys)
    user_keys, timestamp_keys, delivery_keys = parallel_map(
        warehouse.spark, get_parent_keys, foreign_keys
    )
    return detail.orders(
        orders,
        warehouse.read(STG_DELIVERIES, delivery_keys).withColumnRenamed(
            "object_id", "delivery_id"
        ),
        warehouse.read(DM_RESTAURANTS),
        warehouse.read(DM_USERS, user_keys),
        warehouse.read(DM_TIMESTAMPS, timestamp_keys),
        warehouse.read(DM_DELIVERIES, delivery_keys),
    )


def load_sales(warehouse: Warehouse) -> LoadCounts:
    """Rejoin order lines and payments for each order that has a new version, event or parent.

    New rows on either side are joined to the other side's full history, so arrival order is irrelevant.
    """
    with LoadRun(warehouse, FCT_PRODUCT_SALES) as run:
        input_changes = [
            run.take_stored(ORDER_RECORDS, ORDERS_CURSOR),
            run.take_stored(BONUS_PAYMENTS, replace(EVENTS_CURSOR, column="event_id")),
            run.changes(DM_ORDERS),
            run.released({"unknown_product": DM_PRODUCTS}),
        ]
        if run.idle:
            return run.finish()
        affected_keys = run.keys(*(df.select("order_key") for df in input_changes))
        orders = warehouse.read(ORDER_RECORDS, affected_keys)
        sales = detail.sales(
            orders,
            warehouse.read(BONUS_PAYMENTS, affected_keys),
            warehouse.read(DM_ORDERS, affected_keys),
            warehouse.read(DM_PRODUCTS),
        )
        # Scope by order so that removed lines do not remain pending or quarantined.
        return run.commit(sales, scope=orders.select("order_key"))


# Loads within a stage run in parallel, after the stages that load their inputs and parents.
_LOAD_STAGES = (
    {
        ORDER_RECORDS: load_order_records,
        DM_USERS: load_users,
        DM_RESTAURANTS: load_restaurants,
        DM_COURIERS: load_couriers,
    },
    {DM_TIMESTAMPS: load_timestamps, MENU_LISTINGS: load_listings},
    {DM_DELIVERIES: load_deliveries, ORDER_DELIVERIES: load_order_deliveries},
    # The orders load runs many short jobs. Loads needed only by the fact table use the idle cores.
    {DM_ORDERS: load_orders, DM_PRODUCTS: load_products, BONUS_PAYMENTS: load_payments},
    {FCT_PRODUCT_SALES: load_sales},
)
_WORKING_TABLES = {
    DM_TIMESTAMPS: (ORDER_RECORDS,),
    DM_PRODUCTS: (MENU_LISTINGS,),
    DM_ORDERS: (ORDER_RECORDS, ORDER_DELIVERIES),
    FCT_PRODUCT_SALES: (ORDER_RECORDS, BONUS_PAYMENTS),
}


def load_detail(
    warehouse: Warehouse, tables: Collection[Table] = DETAIL_TABLES
) -> dict[Table, LoadCounts]:
    """Load the detail layer, or a subset of its tables, from staging."""
    required_tables = set(tables).union(
        *(_WORKING_TABLES.get(table, ()) for table in tables)
    )
    counts = {}
    for stage in _LOAD_STAGES:
        stage_tables = [table for table in stage if table in required_tables]
        stage_counts = parallel_map(
            warehouse.spark, lambda load: load(warehouse), map(stage.get, stage_tables)
        )
        counts.update(zip(stage_tables, stage_counts))
    return counts
