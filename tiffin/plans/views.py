"""Views of the warehouse tables, either as stored or as an initial load would produce them.

Reports take a ``View``, so the same report runs on a loaded warehouse and on raw sources.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tiffin.catalog import (
    ALL_TABLES,
    DM_COURIERS,
    DM_DELIVERIES,
    DM_ORDERS,
    DM_PRODUCTS,
    DM_RESTAURANTS,
    DM_TIMESTAMPS,
    DM_USERS,
    FCT_PRODUCT_SALES,
    HISTORY_START,
    ID_START,
    ORDER_TOTALS,
    STG_BONUS_EVENTS,
    STG_BONUS_USERS,
    STG_COURIERS,
    STG_DELIVERIES,
    STG_ORDERS,
    STG_RANKS,
    STG_RESTAURANTS,
    STG_USERS,
)
from tiffin.operators.batches import filter_after_cursor
from tiffin.operators.rules import filter_valid_rows
from tiffin.plans import detail, marts, pages, records, staging
from tiffin.runtime.scratch import Scratch
from tiffin.runtime.session import parallel_map
from tiffin.sources.tables import Sources
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse


class TablePlan(NamedTuple):
    """A table's build function and its input tables, in argument order."""

    build: Callable[..., DataFrame]
    inputs: tuple[Table, ...]


TABLE_PLANS = {
    DM_USERS: TablePlan(detail.users, (STG_USERS,)),
    DM_RESTAURANTS: TablePlan(detail.restaurants, (STG_RESTAURANTS,)),
    DM_TIMESTAMPS: TablePlan(detail.timestamps, (STG_ORDERS, STG_DELIVERIES)),
    DM_COURIERS: TablePlan(detail.couriers, (STG_COURIERS,)),
    DM_DELIVERIES: TablePlan(detail.deliveries, (STG_DELIVERIES, DM_COURIERS)),
    DM_PRODUCTS: TablePlan(detail.products, (STG_RESTAURANTS,)),
    DM_ORDERS: TablePlan(
        detail.orders,
        (
            STG_ORDERS,
            STG_DELIVERIES,
            DM_RESTAURANTS,
            DM_USERS,
            DM_TIMESTAMPS,
            DM_DELIVERIES,
        ),
    ),
    FCT_PRODUCT_SALES: TablePlan(
        detail.sales, (STG_ORDERS, STG_BONUS_EVENTS, DM_ORDERS, DM_PRODUCTS)
    ),
    ORDER_TOTALS: TablePlan(
        marts.order_totals, (FCT_PRODUCT_SALES, DM_ORDERS, DM_DELIVERIES)
    ),
    **{
        mart.table: TablePlan(mart.build, (mart.totals, mart.payees))
        for mart in marts.MARTS
    },
}


class View(ABC):
    """Read-only access to the warehouse tables.

    Detail tables and marts expose their declared columns. Staging tables are exposed as typed
    ``records``, and bonus events as payment lines.
    """

    # Tables to materialize because they are expensive and reused for several scans or key lookups.
    _WORTH_KEEPING: tuple[Table, ...] = ()

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._scratch = Scratch(spark)
        self._kept: dict[Table, DataFrame] = {}
        self._locks = {table: Lock() for table in ALL_TABLES}

    @abstractmethod
    def _open(self, table: Table) -> DataFrame:
        """Return a DataFrame that reads or computes the table."""

    def table(self, table: Table) -> DataFrame:
        """Return a table for a single scan, reusing its materialized copy if there is one."""
        return self._kept[table] if table in self._kept else self._open(table)

    def tables(self, *tables: Table) -> list[DataFrame]:
        """Prepare tables in parallel for a join, materializing those in ``_WORTH_KEEPING``."""

        def prepare_table(table: Table) -> DataFrame:
            return (
                self.kept(table) if table in self._WORTH_KEEPING else self.table(table)
            )

        return parallel_map(self.spark, prepare_table, tables)

    def kept(self, table: Table) -> DataFrame:
        """Return a table for repeated scans, materializing it to scratch space on first access."""
        with self._locks[table]:
            if table not in self._kept:
                self._kept[table] = self._scratch.keep(self._open(table))
        return self._kept[table]

    def candidates(self, table: Table) -> DataFrame:
        """Build all candidate rows for a detail table or mart, with their validation results."""
        plan = TABLE_PLANS[table]
        return plan.build(*self.tables(*plan.inputs))

    def derived(self, table: Table) -> DataFrame:
        """Compute a detail table or mart from its inputs, keeping only valid rows."""
        return filter_valid_rows(self.candidates(table)).selectExpr(*table.columns)


class StoredView(View):
    """A view of a loaded warehouse. Missing tables are derived from the stored ones."""

    _SHOWN_AS = {
        STG_USERS: records.users,
        STG_RESTAURANTS: records.restaurants,
        STG_ORDERS: records.orders,
        STG_COURIERS: records.couriers,
        STG_DELIVERIES: records.deliveries,
        STG_BONUS_EVENTS: records.payment_lines,
        ORDER_TOTALS: marts.with_lines,
    }

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark)
        self._warehouse = warehouse

    def _open(self, table: Table) -> DataFrame:
        if table in TABLE_PLANS and not self._warehouse.exists(table):
            return self.derived(table)
        df = self._warehouse.read(table).selectExpr(*table.columns)
        return self._SHOWN_AS[table](df) if table in self._SHOWN_AS else df


class Preview(View):
    """The result of an initial full load, computed from the sources without a warehouse.

    Surrogate keys, quarantine tables and cursors are omitted.
    """

    _WORTH_KEEPING = (
        STG_ORDERS,
        STG_BONUS_EVENTS,
        STG_DELIVERIES,
        STG_RESTAURANTS,
        DM_USERS,
        DM_COURIERS,
        DM_TIMESTAMPS,
        DM_PRODUCTS,
        DM_ORDERS,
    )

    def __init__(self, sources: Sources) -> None:
        super().__init__(sources.spark)
        self._staged: dict[Table, Callable[[], DataFrame]] = {
            STG_USERS: lambda: records.users(_staged(sources["user_docs"])),
            STG_RESTAURANTS: lambda: records.restaurants(
                _staged(sources["restaurant_docs"])
            ),
            STG_ORDERS: lambda: records.orders(_staged(sources["order_docs"])),
            STG_COURIERS: lambda: records.couriers(
                filter_valid_rows(
                    staging.couriers(
                        pages.filter_before_poll_end(sources["courier_pages"])
                    )
                )
            ),
            STG_DELIVERIES: lambda: records.parse_delivery_feed(
                staging.latest_feed_records(sources["delivery_feed"])
            ),
            STG_RANKS: lambda: filter_valid_rows(staging.ranks(sources["bonus_ranks"])),
            STG_BONUS_USERS: lambda: sources["bonus_users"],
            STG_BONUS_EVENTS: lambda: records.payment_lines(
                filter_after_cursor(sources["bonus_outbox"], "id", ID_START)
            ),
        }

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str) -> Preview:
        """Create a preview from the source tables in a landing folder."""
        return cls(Sources.in_folder(spark, folder))

    def tables(self, *tables: Table) -> list[DataFrame]:
        # Materialize the order totals only when more than one mart reads them.
        if sum(mart.table in tables for mart in marts.MARTS) > 1:
            self.kept(ORDER_TOTALS)
        return super().tables(*tables)

    def _open(self, table: Table) -> DataFrame:
        if table in self._staged:
            return self._staged[table]()
        return self.derived(table)


def _staged(versions: DataFrame) -> DataFrame:
    return staging.latest_valid_documents(
        filter_after_cursor(versions, "update_ts", HISTORY_START)
    )
