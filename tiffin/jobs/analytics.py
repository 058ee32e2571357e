"""Tables and metrics for analysts and the loyalty programme."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.catalog import DM_ORDERS, DM_RESTAURANTS
from tiffin.jobs.workspace import create_scratch_warehouse
from tiffin.plans.views import Preview
from tiffin.reports import loyalty, sales
from tiffin.reports.ad_hoc import run_sql
from tiffin.runtime.session import parallel_map
from tiffin.storage.table import Table

CUSTOMER_SKETCHES = Table(
    "cdm",
    "customer_sketches",
    {
        "restaurant_id": "string",
        "period": "string",
        "orders_count": "bigint",
        "sketch": "binary",
    },
    ("restaurant_id", "period"),
)

MONTHLY_ORDERS_BY_STATUS_SQL = """
    select r.restaurant_id, r.restaurant_name,
           o.order_month, o.status_orders, o.status_users, o.all_orders
    from (
        select restaurant_ref,
               trunc(date(order_ts), 'month') as order_month,
               count_if(order_status = :status) as status_orders,
               count(distinct if(order_status = :status, user_ref, null)) as status_users,
               count(*) as all_orders
        from dm_orders
        group by all
    ) o
    join dm_restaurants r on r.id = o.restaurant_ref
    where o.status_orders > 0
"""


def warehouse_sql_query(
    spark: SparkSession, data_dir: str, status: str = "CANCELLED"
) -> DataFrame:
    """Count orders in ``status`` per restaurant and month with parameterised warehouse SQL."""
    warehouse = create_scratch_warehouse(spark)
    preview = Preview.of_folder(spark, data_dir)
    tables = (DM_ORDERS, DM_RESTAURANTS)
    parallel_map(
        spark, lambda table: warehouse.upsert(table, preview.table(table)), tables
    )
    return run_sql(warehouse, MONTHLY_ORDERS_BY_STATUS_SQL, {"status": status}, tables)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the items of every order into typed order lines."""
    return sales.order_lines(Preview.of_folder(spark, data_dir))


def sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the sales fact and all its dimensions into one wide table."""
    return sales.sales_wide(Preview.of_folder(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five best-selling products per restaurant and month."""
    return sales.top_products(Preview.of_folder(spark, data_dir))


def approx_restaurant_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly customer sketches per restaurant, and estimate distinct counts from them."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.upsert(
        CUSTOMER_SKETCHES, sales.customer_sketches(Preview.of_folder(spark, data_dir))
    )
    return sales.customer_estimates(warehouse.read(CUSTOMER_SKETCHES))


def approx_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order-to-delivery time per restaurant."""
    return sales.delivery_time_quantiles(Preview.of_folder(spark, data_dir))


def bonus_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten bonus transactions into product payments, flagging the effective ones."""
    return loyalty.bonus_payment_lines(Preview.of_folder(spark, data_dir))


def bonus_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points earned and spent per account and day, with a running balance."""
    return loyalty.bonus_daily_balance(Preview.of_folder(spark, data_dir))


def user_bonus_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each bonus account a loyalty rank based on its user's spending."""
    return loyalty.user_bonus_ranks(Preview.of_folder(spark, data_dir))


def linked_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users who share logins or devices, to identify customers with multiple accounts."""
    return loyalty.linked_user_accounts(Preview.of_folder(spark, data_dir))
