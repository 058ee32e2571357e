"""Initial loads of the dimension and fact tables. Results show natural keys, not surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin import catalog
from tiffin.jobs.workspace import run_initial_load, create_scratch_warehouse
from tiffin.loads.warehouse import load_warehouse
from tiffin.reports.status import detail_status
from tiffin.sources.tables import Sources


def dm_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user dimension: each user's current name and login."""
    return run_initial_load(spark, data_dir, catalog.DM_USERS)


def dm_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the restaurant dimension: each restaurant's current name, valid from its last update."""
    return run_initial_load(spark, data_dir, catalog.DM_RESTAURANTS)


def dm_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the time dimension: timestamps of finished orders and deliveries, with date parts."""
    return run_initial_load(spark, data_dir, catalog.DM_TIMESTAMPS)


def dm_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the courier dimension, quarantining couriers without a name."""
    return run_initial_load(spark, data_dir, catalog.DM_COURIERS)


def dm_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries that have a known courier and a valid address, time, rating and tip."""
    return run_initial_load(spark, data_dir, catalog.DM_DELIVERIES)


def dm_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension from the restaurants' current menus."""
    return run_initial_load(spark, data_dir, catalog.DM_PRODUCTS)


def dm_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders whose restaurant, user, timestamp and delivery foreign keys all resolve."""
    return run_initial_load(spark, data_dir, catalog.DM_ORDERS)


def fct_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales fact table: order lines joined to their bonus payments."""
    return run_initial_load(spark, data_dir, catalog.FCT_PRODUCT_SALES)


def detail_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole detail layer, and check its row counts, surrogate keys and foreign keys."""
    warehouse = create_scratch_warehouse(spark)
    load_warehouse(warehouse, Sources.in_folder(spark, data_dir), catalog.DETAIL_TABLES)
    return detail_status(warehouse)
