"""Load failure simulations: mid-run crashes, and invalid rows in strict mode."""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tiffin import catalog
from tiffin.jobs.workspace import create_scratch_warehouse
from tiffin.loads.detail import load_detail
from tiffin.loads.staging import load_staging
from tiffin.loads.warehouse import load_warehouse
from tiffin.operators.rules import RejectedBatch
from tiffin.plans.views import TABLE_PLANS
from tiffin.runtime.scratch import Scratch
from tiffin.runtime.session import parallel_map
from tiffin.sources.tables import Sources
from tiffin.storage.cursors import Settings
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse


class SimulatedCrash(RuntimeError):
    """Raised to simulate a process crash at a chosen point in a load."""


class CrashBeforeCursor(Warehouse):
    """Warehouse that crashes after writing a table's rows but before saving its cursor."""

    def __init__(self, spark: SparkSession, root: str, table: Table) -> None:
        super().__init__(spark, root)
        self._table = table

    def save_cursors(self, table: Table, workflow: str, settings: Settings) -> None:
        if table is self._table:
            raise SimulatedCrash(f"before saving the cursor of {table}")
        super().save_cursors(table, workflow, settings)


class CrashDuringWrite(Warehouse):
    """Warehouse that crashes mid-write, after replacing only the first partition of a table."""

    def __init__(self, spark: SparkSession, root: str, table: Table) -> None:
        super().__init__(spark, root)
        self._table = table

    def replace_partition(self, table: Table, target: str, partition: str) -> None:
        super().replace_partition(table, target, partition)
        if table is self._table:
            raise SimulatedCrash(f"while writing {table}")


def warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash a load twice, resume it from persisted state, and return the settlement report."""
    root = Scratch(spark).root
    sources = Sources.in_folder(spark, data_dir)
    mart = catalog.DM_SETTLEMENT_REPORT
    for crashing_warehouse in (
        CrashBeforeCursor(spark, root, catalog.STG_ORDERS),
        CrashDuringWrite(spark, root, catalog.FCT_PRODUCT_SALES),
    ):
        with suppress(SimulatedCrash):
            load_warehouse(crashing_warehouse, sources, [mart])
            raise RuntimeError(f"the load survived {type(crashing_warehouse).__name__}")
    warehouse = Warehouse(spark, root)
    load_warehouse(warehouse, sources, [mart])
    return warehouse.read(mart).selectExpr(*mart.columns)


STRICT_TABLES = (
    catalog.STG_USERS,
    catalog.STG_RESTAURANTS,
    catalog.STG_ORDERS,
    catalog.STG_RANKS,
    catalog.STG_BONUS_USERS,
    catalog.DM_COURIERS,
    catalog.DM_DELIVERIES,
)


def strict_load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an isolated strict load per table on leniently loaded inputs, and report which commit."""
    sources = Sources.in_folder(spark, data_dir)

    def try_strict_load(table: Table) -> DataFrame:
        lenient_warehouse = create_scratch_warehouse(spark)
        load_warehouse(
            lenient_warehouse,
            sources,
            TABLE_PLANS[table].inputs if table in TABLE_PLANS else [],
        )
        strict_warehouse = Warehouse(spark, lenient_warehouse.folder.root, strict=True)
        bad_row_count = 0
        try:
            load_staging(strict_warehouse, sources, [table])
            load_detail(strict_warehouse, [table])
        except RejectedBatch as error:
            bad_row_count = error.bad_rows
        return strict_warehouse.read(table).selectExpr(
            f"'{table.name}' as table_name",
            f"{bad_row_count}L as bad_rows",
            f"{strict_warehouse.cursors(table.layer).load(table.name) is not None} as committed",
            "count(*) as stored_rows",
        )

    return reduce(
        DataFrame.unionByName, parallel_map(spark, try_strict_load, STRICT_TABLES)
    )
