"""DataFrame helpers shared by the corpus operators.

Operators process text map-side, shuffle only compact metadata, and join results back on
``row_key``: a struct of ``doc_id`` and a hash of the text. Unlike the id alone, this join key
still matches when the id is null, and distinguishes different texts that share an id.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.llm.texts import BLOCK_BYTES, iter_blocks
from tiffin.operators.groups import summarize
from tiffin.runtime.scratch import keep
from tiffin.runtime.session import configure_session

ROW_KEY_DDL = "row_key struct<doc_id: bigint, text_hash: bigint>"
BROADCAST_BYTES = 32 << 20
_BYTES_PER_ROW = 96
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Sequence[np.ndarray | pa.Array | list]


def lower_ascii(text: Column | str) -> Column:
    """Lower-case A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> Column:
    """Build a document's join key from its ``doc_id`` and text hash."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(_encode_text()).alias("text_hash"),
    )


def encode_documents(documents: DataFrame) -> DataFrame:
    """Return each row's ``row_key`` and ``body`` (its UTF-8 encoded text, empty if null)."""
    configure_session(documents.sparkSession)
    return documents.select(row_key().alias("row_key"), _encode_text().alias("body"))


def _encode_text() -> Column:
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def map_blocks(
    df: DataFrame,
    block_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map size-bounded blocks of rows with a ``body`` to output columns using ``block_fn``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, block_bytes):
            yield pa.record_batch(list(block_fn(block)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def compute_text_metrics(
    documents: DataFrame, metrics_fn: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Return ``doc_id``, the metric columns and ``row_key`` per document, without a shuffle."""
    metrics = map_blocks(
        encode_documents(documents),
        lambda block: [*metrics_fn(block["body"]), block["row_key"]],
        f"{schema}, {ROW_KEY_DDL}",
    )
    return metrics.select("row_key.doc_id", "*")


def broadcast_if_small(table: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size is within the threshold.

    Larger tables fall back to a shuffle join. ``payload_bytes`` is the size of a row's
    variable-length columns.
    """
    estimated_bytes = (
        table.select(F.sum(lit(_BYTES_PER_ROW) + payload_bytes)).first()[0] or 0
    )
    return broadcast(table) if estimated_bytes <= BROADCAST_BYTES else table


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each query ends instead of deferring cleanup."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        # With nested or concurrent callers, only the one that enabled the setting restores it.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_rows(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join documents against ``rejected`` on ``row_key``, preserving all their columns."""
    return _join_on_row_key(documents, keep(rejected.select("row_key")), "left_anti")


def deduplicate_by_group(
    documents: DataFrame, grouped: DataFrame, group_col: str, keep_id_col: str
) -> DataFrame:
    """Keep exactly one document per ``group_col`` value: the one whose id is in ``keep_id_col``.

    ``grouped`` has one row per document. If ids or entire rows are duplicated, the row that sorts
    first is kept; only the texts of duplicate rows are compared to break the tie.
    """
    candidates = grouped.where(col("doc_id").eqNullSafe(col(keep_id_col)))
    kept_keys = candidates.groupBy(group_col).agg(F.min("row_key").alias("row_key"))
    keep_flags = kept_keys.selectExpr("row_key", "true as kept")
    keep_flags = keep_flags.union(grouped.selectExpr("row_key", "false"))
    key_stats = summarize(
        keep_flags, ["row_key"], "any(kept) as kept", "count_if(not kept) as n"
    )
    dropped_or_tied_keys = keep(key_stats.where("not kept or n > 1"))
    unique_docs = _join_on_row_key(documents, dropped_or_tied_keys, "left_anti")
    tied_keys = dropped_or_tied_keys.where("kept")
    if tied_keys.isEmpty():
        return unique_docs
    row_num_col = make_unique_column_name(documents, "place")
    window = Window.partitionBy(row_key()).orderBy(to_json(struct("*")))
    ranked = _join_on_row_key(documents, tied_keys, "left_semi").withColumn(
        row_num_col, row_number().over(window)
    )
    return unique_docs.union(ranked.where(col(row_num_col) == 1).drop(row_num_col))


def _join_on_row_key(documents: DataFrame, table: DataFrame, how: str) -> DataFrame:
    key_col = make_unique_column_name(documents, "row_key")
    keys = broadcast_if_small(table.select(col("row_key").alias(key_col)))
    return documents.join(keys, row_key() == col(key_col), how)


def merge_spans(spans: DataFrame, *key: str) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` intervals within each text."""
    window = Window.partitionBy(*key).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = coalesce(col("start") > prev_max_stop, lit(True))
    return (
        spans.withColumn("opening", when(is_new_span, col("start")))
        .select(*key, F.max("opening").over(window).alias("start"), "stop")
        .groupBy(*key, "start")
        .agg(F.max("stop").alias("stop"))
    )
