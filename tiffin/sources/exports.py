"""Read document collections exported as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.exact_json import is_valid_json
from tiffin.functions.times import parse_timestamp
from tiffin.operators.parsing import with_payload
from tiffin.plans.records import (
    HEADER_COLUMNS,
    ITEMS_COLUMN,
    ORDER_HEADER_FIELDS,
    ORDER_ITEMS_FIELD,
)

_METADATA_FIELDS = "_id string, update_ts string"
_UPDATE_TS = f"{parse_timestamp('payload.update_ts')} as update_ts"


def _parse_lines(lines_df: DataFrame, *fields: str) -> DataFrame:
    """Return each line's raw text as ``value`` and its unwrapped ``payload`` (null if malformed)."""
    return with_payload(
        lines_df.toDF("value"), "value", f"struct<{', '.join(fields)}>", wrapped=True
    )


def to_documents(lines_df: DataFrame) -> DataFrame:
    """Convert a single column of JSON strings to the document landing table schema.

    Only ``_id`` and ``update_ts`` are extracted, so unknown fields pass through to staging. Both
    are null for a malformed line.
    """
    return _parse_lines(lines_df, _METADATA_FIELDS).selectExpr(
        "payload._id as object_id", _UPDATE_TS, "value as document"
    )


def parse_orders(lines_df: DataFrame) -> DataFrame:
    """Parse each well-formed line into a typed row with nested items and microsecond timestamps."""
    return (
        _parse_lines(lines_df, _METADATA_FIELDS, ORDER_HEADER_FIELDS, ORDER_ITEMS_FIELD)
        .filter("payload is not null")
        .selectExpr(
            "payload._id as order_key", _UPDATE_TS, *HEADER_COLUMNS, ITEMS_COLUMN
        )
    )


def import_orders(
    spark: SparkSession, export_path: str, table_path: str, rejects_path: str
) -> DataFrame:
    """Convert a directory of order exports to a typed Parquet table and return that table.

    Malformed lines are written unchanged to ``rejects_path``. Neither output path may already exist.
    """
    lines_df = spark.read.schema("value string").text(export_path)
    lines_df.filter(~is_valid_json("value")).write.text(rejects_path)
    orders_df = parse_orders(lines_df)
    orders_df.write.parquet(table_path)
    return spark.read.schema(orders_df.schema).parquet(table_path)


def order_summaries(orders_df: DataFrame) -> DataFrame:
    """Summarize each imported order with its item count and the sum of its parseable quantities."""
    return orders_df.selectExpr(
        "order_key",
        "update_ts",
        "order_ts",
        "order_status as final_status",
        "restaurant_id",
        "user_id",
        "nvl(array_size(items), 0) as item_count",
        "nvl(aggregate(items.quantity, 0L, (total, n) -> total + nvl(n, 0)), 0) as quantity_sum",
    )
