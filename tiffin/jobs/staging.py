"""Initial loads of the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin import catalog
from tiffin.jobs.workspace import run_initial_load, create_scratch_warehouse
from tiffin.loads.staging import load_ranks_incrementally, load_ranks, load_staging
from tiffin.operators.versions import diff_snapshots
from tiffin.reports.status import staging_status
from tiffin.sources.tables import Sources
from tiffin.storage.table import LOAD_NO


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each user's latest well-formed document as canonical JSON."""
    return run_initial_load(spark, data_dir, catalog.STG_USERS)


def stg_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each restaurant's latest well-formed document, menu included, as canonical JSON."""
    return run_initial_load(spark, data_dir, catalog.STG_RESTAURANTS)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each order's latest well-formed document as canonical JSON, regardless of status."""
    return run_initial_load(spark, data_dir, catalog.STG_ORDERS)


def stg_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each courier's record from the latest poll that returned it."""
    return run_initial_load(spark, data_dir, catalog.STG_COURIERS)


def stg_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each delivery's latest record from the overlapping polls, even if it is invalid."""
    return run_initial_load(spark, data_dir, catalog.STG_DELIVERIES).drop(
        "order_id", "record_no"
    )


def stg_ranks_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all loyalty ranks that have a name and non-negative settings."""
    return run_initial_load(spark, data_dir, catalog.STG_RANKS)


def stg_ranks_incremental(
    spark: SparkSession, data_dir: str, batch_limit: int = 1
) -> DataFrame:
    """Stage ranks incrementally by ID in size-limited batches and report which run loaded each."""
    warehouse = create_scratch_warehouse(spark)
    load_ranks_incrementally(
        warehouse, Sources.in_folder(spark, data_dir)["bonus_ranks"], batch_limit
    )
    # The load number is the run number: each run loads the table once and no rank is read twice.
    return warehouse.changed_since(catalog.STG_RANKS).withColumnRenamed(
        LOAD_NO, "run_no"
    )


def missed_rank_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff incremental and full loads of two rank snapshots to find what the ID cursor misses."""
    sources = Sources.in_folder(spark, data_dir)
    table = catalog.STG_RANKS
    incremental_warehouse = create_scratch_warehouse(spark)
    full_warehouse = create_scratch_warehouse(spark)
    for snapshot_df in (sources["bonus_ranks"], sources["bonus_ranks_later"]):
        load_ranks_incrementally(incremental_warehouse, snapshot_df)
        load_ranks(full_warehouse, table, snapshot_df)
    value_exprs = (
        f"{side}.{column} as {prefix}_{column}"
        for column in list(table.columns)[1:]
        for side, prefix in (("before", "stale"), ("after", "current"))
    )
    diff_df = diff_snapshots(
        incremental_warehouse.read(table), full_warehouse.read(table), table.key
    )
    return diff_df.filter("change != 'unchanged'").selectExpr(
        "id", "change as missed", *value_exprs
    )


def stg_bonus_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the mapping from bonus accounts to users of the order system."""
    return run_initial_load(spark, data_dir, catalog.STG_BONUS_USERS)


def stg_bonus_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every event from the bonus system's outbox unmodified."""
    return run_initial_load(spark, data_dir, catalog.STG_BONUS_EVENTS)


def staging_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all three source systems, rerun the load, and report stored row counts and cursors."""
    warehouse = create_scratch_warehouse(spark)
    sources = Sources.in_folder(spark, data_dir)
    load_staging(warehouse, sources)
    load_staging(warehouse, sources)
    return staging_status(warehouse)
