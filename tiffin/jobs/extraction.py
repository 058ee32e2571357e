"""Source extraction jobs: pagination, batching, backlogs, late-arriving rows and change logs."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tiffin.catalog import HISTORY_START, STG_ORDERS
from tiffin.functions.exact_json import canonicalize_json
from tiffin.functions.numbers import CENTS
from tiffin.functions.times import TIME, to_sql_literal
from tiffin.jobs.workspace import create_scratch_warehouse
from tiffin.loads.staging import load_documents
from tiffin.operators.batches import find_batch_end, filter_after_cursor, filter_up_to
from tiffin.operators.parsing import with_column_evaluated_once
from tiffin.plans import pages, records
from tiffin.plans.staging import LOOKBACK
from tiffin.reports import feeds
from tiffin.runtime.scratch import Scratch
from tiffin.runtime.session import run_in_parallel
from tiffin.sources.tables import Sources
from tiffin.storage.table import Table

log = logging.getLogger(__name__)

DOCUMENT_BATCH_CAP = 10_000

LOOKBACK_DELIVERIES = Table(
    "stg",
    "lookback_deliveries",
    {
        "delivery_id": "string",
        "courier_id": "string",
        "rate": "int",
        "tip_sum": CENTS,
        "update_ts": TIME,
        "times_read": "bigint",
        "missed_edit": "boolean",
    },
    ("delivery_id",),
)


def scan_courier_pages(
    spark: SparkSession, data_dir: str, report_path: str = ""
) -> DataFrame:
    """Return the records from each poll of the courier list.

    Offsets without a valid response are written as Parquet to the new directory ``report_path``,
    which defaults to a scratch directory. The path is logged.
    """
    responses_df = Sources.in_folder(spark, data_dir)["courier_pages"]
    report_path = report_path or Scratch(spark).path("unanswered_offsets")
    pages.unanswered_offsets(responses_df).write.parquet(report_path)
    log.info("the unanswered offsets are in %s", report_path)
    return pages.extract_poll_records(responses_df, records.COURIER_SCHEMA).selectExpr(
        "poll_id",
        "page_offset",
        "position",
        "record._id as courier_id",
        "record.name as courier_name",
    )


def courier_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failed response count and completeness of each poll of the courier list."""
    return feeds.poll_health(Sources.in_folder(spark, data_dir)["courier_pages"])


def delivery_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failed response count and completeness of each poll of the delivery list."""
    return feeds.poll_health(Sources.in_folder(spark, data_dir)["delivery_pages"])


def unanswered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the courier and delivery page requests that need to be retried."""
    sources = Sources.in_folder(spark, data_dir)
    courier_offsets_df, delivery_offsets_df = (
        pages.unanswered_offsets(sources[name]).selectExpr(
            f"'{name}' as source_table", "*"
        )
        for name in ("courier_pages", "delivery_pages")
    )
    return courier_offsets_df.union(delivery_offsets_df)


def normalize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every well-formed restaurant document version to canonical JSON."""
    versions_df = Sources.in_folder(spark, data_dir)["restaurant_docs"]
    normalized_df = with_column_evaluated_once(
        versions_df, "normal_text", canonicalize_json("document")
    )
    return normalized_df.filter("normal_text is not null").drop("document")


def oldest_orders_batch(
    spark: SparkSession,
    data_dir: str,
    cursor: datetime = HISTORY_START,
    batch_limit: int = DOCUMENT_BATCH_CAP,
) -> DataFrame:
    """Return the next batch of order versions after the cursor, including ties at the boundary."""
    pending_df = filter_after_cursor(
        Sources.in_folder(spark, data_dir)["order_docs"], "update_ts", cursor
    )
    batch_end = find_batch_end(pending_df, "update_ts", batch_limit)
    return filter_up_to(pending_df, "update_ts", batch_end).selectExpr(
        "object_id",
        "update_ts",
        f"{to_sql_literal(batch_end or cursor)} as next_cursor",
    )


def orders_backlog_drain(
    spark: SparkSession, data_dir: str, batch_limit: int = DOCUMENT_BATCH_CAP
) -> DataFrame:
    """Stage the entire order backlog and return a log of its size-limited batches.

    Upserting the batches sequentially produces the same table and cursor as upserting them
    together, so all batches are staged in a single write.
    """
    versions_df = Sources.in_folder(spark, data_dir)["order_docs"]
    _, batch_log_df = run_in_parallel(
        spark,
        lambda: load_documents(
            create_scratch_warehouse(spark), STG_ORDERS, versions_df
        ),
        lambda: feeds.batch_log(versions_df, HISTORY_START, batch_limit),
    )
    return batch_log_df


def cursor_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows still pending after the cursors saved by a previous installation."""
    sources = Sources.in_folder(spark, data_dir)
    return feeds.cursor_backlog(sources, sources["wf_settings"])


def deliveries_lookback_load(
    spark: SparkSession, data_dir: str, window: timedelta = LOOKBACK
) -> DataFrame:
    """Upsert each delivery's latest version within the lookback window and flag missed updates."""
    warehouse = create_scratch_warehouse(spark)
    feed_df = Sources.in_folder(spark, data_dir)["delivery_feed"]
    warehouse.upsert(LOOKBACK_DELIVERIES, feeds.lookback_coverage(feed_df, window))
    return warehouse.read(LOOKBACK_DELIVERIES)


def late_outbox_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox events that were written out of order, with the delay of each."""
    return feeds.late_events(Sources.in_folder(spark, data_dir)["bonus_outbox"])


def delivery_edit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the polls to reconstruct the courier, rating and tip changes that staging overwrites."""
    return feeds.delivery_changes(Sources.in_folder(spark, data_dir)["delivery_feed"])


def order_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct changes to each order's status, date and value to explain restated payouts."""
    return feeds.order_revisions(Sources.in_folder(spark, data_dir)["order_docs"])


def menu_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the price history that the product dimension overwrites."""
    return feeds.menu_price_changes(
        Sources.in_folder(spark, data_dir)["restaurant_docs"]
    )
