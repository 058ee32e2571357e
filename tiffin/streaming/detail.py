"""Streaming jobs for dimensions and order lines joined to payments. Rows are never deleted."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tiffin.catalog import (
    BONUS_PAYMENTS,
    DM_COURIERS,
    DM_DELIVERIES,
    DM_PRODUCTS,
    FCT_PRODUCT_SALES,
    HISTORY_START,
    ID_START,
)
from tiffin.functions.numbers import MONEY
from tiffin.functions.times import TIME
from tiffin.loads.run import LoadRun
from tiffin.operators.batches import filter_after_cursor
from tiffin.operators.lookups import SomeKeys, find_duplicate_keys
from tiffin.operators.rules import IS_LOADED, VALIDATION_COLUMNS, Rule, check
from tiffin.operators.versions import latest_per_key_keep_null_keys, latest_per_key
from tiffin.plans import detail, records, staging
from tiffin.plans.records import LINE_KEY, PAYMENT_VERSION
from tiffin.runtime.scratch import Scratch
from tiffin.runtime.session import run_in_parallel
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.base import LAYER, StreamJob


def _version_log_table(name: str) -> Table:
    columns = {
        "update_ts": TIME,
        "object_id": "string",
        "digest": "binary",
        "document": "string",
    }
    key = ("update_ts", "object_id", "digest")
    return Table(LAYER, name, columns, key, filed_by="update_ts", keeps_rejects=True)


def _log_and_rank_versions(
    warehouse: Warehouse, scratch: Scratch, log_table: Table, batch_df: DataFrame
) -> DataFrame:
    """Log a batch of documents and return their envelopes, including tied versions logged earlier.

    Ties on ``object_id`` and ``update_ts`` are broken by document text, which is too large to copy
    to every exploded row. Tied versions are therefore always processed together and ordered by
    ``text_rank`` instead. Ties are detected by key, so only tied documents are shuffled for ranking.
    """
    validated_df = staging.validate_documents(
        filter_after_cursor(batch_df, "update_ts", HISTORY_START)
    )
    validated_df = scratch.keep(
        validated_df.selectExpr("*", "unhex(sha2(document, 256)) as digest")
    )
    warehouse.upsert(log_table, validated_df)
    version_key = ["object_id", "update_ts"]
    valid_df = validated_df.filter(IS_LOADED).select(*version_key, "document")
    log_df = warehouse.read_months(
        log_table, SomeKeys(valid_df.select("update_ts")).months, "update_ts"
    )
    tied_keys_df = scratch.keep(
        find_duplicate_keys(log_df, version_key)
        .select(version_key)
        .join(valid_df, version_key, "left_semi")
    )
    rank_expr = f"row_number() over (partition by {', '.join(version_key)} order by document) as text_rank"
    object_ids = SomeKeys(tied_keys_df.select("object_id"))
    tied_df = object_ids.pick(log_df, "object_id").join(
        tied_keys_df, version_key, "left_semi"
    )
    unique_df = valid_df.join(tied_keys_df, version_key, "left_anti").selectExpr(
        "*", "1 as text_rank"
    )
    return staging.with_canonical_text(
        unique_df.unionByName(tied_df.selectExpr(*valid_df.columns, rank_expr))
    )


class Deliveries(StreamJob):
    """Upserts the latest valid record per delivery. Invalid records are only quarantined."""

    sources = ("delivery_feed",)
    table = replace(
        DM_DELIVERIES,
        layer=LAYER,
        columns={**DM_DELIVERIES.columns, "update_ts": TIME, "record_no": "bigint"},
        evidence={"order_id": "string", "time_text": "string"},
        held_by="update_ts",
        keeps_rejects=True,
    )

    # The courier dimension is static here, so failing records are quarantined, not left pending.
    _RULES = (
        Rule("id_missing", "delivery_id is null"),
        *(replace(rule, waits=False) for rule in detail.DELIVERY_RULES),
    )

    def apply(self, batch_df: DataFrame) -> None:
        enriched_df = detail.deliveries(
            records.parse_delivery_feed(batch_df), self.static.kept(DM_COURIERS)
        )
        validated_df = check(enriched_df.drop(*VALIDATION_COLUMNS), self._RULES)
        version_columns = records.DELIVERY_VERSION
        latest_df = latest_per_key_keep_null_keys(
            validated_df, f"if({IS_LOADED}, delivery_id, null)", version_columns
        )
        self.warehouse.upsert(
            self.table, latest_df, version=version_columns, unique=True
        )

    def result(self) -> DataFrame:
        return super().result().drop(*records.DELIVERY_VERSION)


class Products(StreamJob):
    """Upserts each product's latest listing across all menu versions, keeping delisted products."""

    sources = ("restaurant_docs",)
    table = replace(DM_PRODUCTS, layer=LAYER)
    versions = _version_log_table("menu_versions")
    working_tables = (versions,)

    def apply(self, batch_df: DataFrame) -> None:
        with Scratch(self.warehouse.spark) as scratch:
            menus_df = _log_and_rank_versions(
                self.warehouse, scratch, self.versions, batch_df
            )
            listings_df = records.explode_menus(
                records.restaurants(menus_df, "text_rank")
            )
            listings_df = listings_df.filter("product_id is not null").selectExpr(
                "*", *detail.VALIDITY_COLUMNS
            )
            version_columns = ["active_from", "restaurant_id"]
            latest_df = latest_per_key(
                listings_df, self.table.key, [*version_columns, "text_rank", "position"]
            )
            self.warehouse.upsert(
                self.table, latest_df, version=version_columns, unique=True
            )


class LinePayments(StreamJob):
    """Joins order lines to bonus payments. Both sides are kept in state tables with no expiry."""

    sources = ("order_docs", "bonus_outbox")
    table = Table(
        LAYER,
        "line_payments",
        FCT_PRODUCT_SALES.columns,
        LINE_KEY,
        filed_by="order_key",
    )
    versions = _version_log_table("order_versions")
    payments = replace(
        BONUS_PAYMENTS, layer=LAYER, name="current_payments", key=LINE_KEY
    )
    lines = Table(
        LAYER,
        "current_lines",
        {
            "order_key": "string",
            "product_id": "string",
            "update_ts": TIME,
            "quantity": "int",
            "price": MONEY,
            "total_sum": MONEY,
        },
        LINE_KEY,
        filed_by="order_key",
    )
    working_tables = (versions, payments, lines)

    def apply(self, orders_df: DataFrame, events_df: DataFrame) -> None:
        run_in_parallel(
            self.warehouse.spark,
            lambda: self._store_lines(orders_df),
            lambda: self._store_payments(events_df),
        )
        state_tables = (self.lines, self.payments)
        with LoadRun(self.warehouse, self.table) as run:
            changed_keys = run.keys(
                *(run.changes(table).select("order_key") for table in state_tables)
            )
            lines_df, payments_df = (
                self.warehouse.read(table, changed_keys) for table in state_tables
            )
            run.commit(
                lines_df.join(payments_df, list(LINE_KEY)).withColumnRenamed(
                    "quantity", "count"
                )
            )

    def _store_lines(self, batch_df: DataFrame) -> None:
        with Scratch(self.warehouse.spark) as scratch:
            orders_df = _log_and_rank_versions(
                self.warehouse, scratch, self.versions, batch_df
            )
            lines_df = records.order_lines(records.orders(orders_df, "text_rank"))
            version_columns = ["update_ts", "text_rank", "position"]
            latest_df = latest_per_key(
                lines_df.filter("product_id is not null"), LINE_KEY, version_columns
            )
            self.warehouse.upsert(
                self.lines, latest_df, version=["update_ts"], unique=True
            )

    def _store_payments(self, batch_df: DataFrame) -> None:
        latest_df = records.current_payments(
            records.payment_lines(filter_after_cursor(batch_df, "id", ID_START))
        )
        self.warehouse.upsert(
            self.payments, latest_df, version=PAYMENT_VERSION, unique=True
        )
