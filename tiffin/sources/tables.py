"""Raw source tables and their schemas."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.times import to_sql_literal
from tiffin.runtime.session import configure_session

_DOCUMENTS_SCHEMA = "object_id string, update_ts timestamp_ntz, document string"
_PAGES_SCHEMA = "page_id bigint, poll_id bigint, fetched_ts timestamp_ntz, page_offset int, body string"
_RANKS_SCHEMA = "id bigint, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)"

SCHEMAS = {
    "order_docs": _DOCUMENTS_SCHEMA,
    "user_docs": _DOCUMENTS_SCHEMA,
    "restaurant_docs": _DOCUMENTS_SCHEMA,
    "courier_pages": _PAGES_SCHEMA,
    "delivery_pages": _PAGES_SCHEMA,
    "delivery_feed": (
        "record_no bigint, fetched_ts timestamp_ntz, delivery_id string, order_id string, "
        "courier_id string, address string, delivery_ts string, rate int, tip_sum decimal(14,2)"
    ),
    "bonus_outbox": "id bigint, event_ts timestamp_ntz, event_type string, event_value string",
    "bonus_users": "id bigint, order_user_id string",
    "bonus_ranks": _RANKS_SCHEMA,
    "bonus_ranks_later": _RANKS_SCHEMA,
    "wf_settings": "id bigint, workflow_key string, workflow_settings string",
}

_ARRIVAL_COLUMNS = {
    "order_docs": "update_ts",
    "user_docs": "update_ts",
    "restaurant_docs": "update_ts",
    "courier_pages": "fetched_ts",
    "delivery_feed": "fetched_ts",
}


class Sources:
    """Lazy access to source tables by name, e.g. ``sources["order_docs"]``."""

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = configure_session(spark)
        self._open_table = open_table

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Read sources from ``<folder>/<name>.parquet``, which may be a file or a directory."""
        return cls(
            spark,
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                f"{folder}/{name}.parquet"
            ),
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def as_of(self, cutoff: datetime) -> Sources:
        """Return a point-in-time view as of ``cutoff`` (exclusive), for replaying history."""

        def open_table(name: str) -> DataFrame:
            df = self[name]
            if name in _ARRIVAL_COLUMNS:
                return df.filter(f"{_ARRIVAL_COLUMNS[name]} < {to_sql_literal(cutoff)}")
            if name == "bonus_outbox":
                # The outbox is written in id order, but event timestamps may be out of order.
                end_id = (
                    df.filter(f"event_ts >= {to_sql_literal(cutoff)}")
                    .selectExpr("min(id)")
                    .first()[0]
                )
                return (
                    df
                    if end_id is None
                    else df.filter(f"id < {to_sql_literal(end_id)}")
                )
            return df

        return Sources(self.spark, open_table)
