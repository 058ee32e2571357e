"""Helpers for running a job in its own scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.loads.warehouse import load_warehouse
from tiffin.runtime.scratch import Scratch
from tiffin.sources.tables import Sources
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared checkpoint directory."""
    return Warehouse(spark, Scratch(spark).root)


def run_initial_load(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Load a table and its upstream tables into a new warehouse and return its stored columns."""
    warehouse = create_scratch_warehouse(spark)
    load_warehouse(warehouse, Sources.in_folder(spark, data_dir), [table])
    return warehouse.read(table).selectExpr(*table.columns)
