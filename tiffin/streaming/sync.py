"""Ingest data from the live source systems into staging, once or at every refresh interval."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiffin.catalog import LOST_PAGES
from tiffin.functions.times import to_sql_literal
from tiffin.loads.journal import record_run
from tiffin.loads.run import LoadRun
from tiffin.loads.staging import WORKFLOWS, load_staging
from tiffin.loads.warehouse import now
from tiffin.plans.pages import PAGE_SIZE, unanswered_offsets
from tiffin.runtime.scratch import Scratch
from tiffin.sources.live import (
    BONUS_TABLES,
    COLLECTIONS,
    LiveSystems,
    responses_to_feed,
)
from tiffin.sources.tables import Sources
from tiffin.storage.cursors import Cursor
from tiffin.storage.table import Table
from tiffin.storage.warehouse import LoadCounts, Warehouse
from tiffin.streaming.base import REFRESH_INTERVAL

log = logging.getLogger(__name__)

WINDOW_WORKFLOW = "delivery_window"
WINDOW_START_CURSOR = Cursor("delivery_ts", "ask_from")


def sync(
    warehouse: Warehouse,
    systems: LiveSystems,
    run_time: datetime | None = None,
    backfill: bool = False,
) -> dict[Table, LoadCounts]:
    """Stage changes from the three source systems since the last run.

    The delivery window starts one lookback period before the last poll with no failed pages, so
    outages and page failures leave no gaps. A ``backfill`` fetches all deliveries. Failed pages
    from the courier and delivery endpoints are recorded in ``lost_pages``.
    """
    spark, run_time = warehouse.spark, run_time or now()
    cursors = warehouse.cursors("stg")
    next_window = WINDOW_START_CURSOR.at(run_time - systems.lookback)
    window = cursors.load(WINDOW_WORKFLOW) or next_window
    since = None if backfill else WINDOW_START_CURSOR.position(window)
    cursors.save(WINDOW_WORKFLOW, WINDOW_START_CURSOR.at(since))
    positions = {
        source: LoadRun(warehouse, table).position(cursor)
        for table, source, cursor in WORKFLOWS.values()
    }
    failed_page_counts = {}

    def poll_endpoint(endpoint: str, start: datetime | None = None) -> DataFrame:
        responses = scratch.keep(systems.answers(spark, endpoint, run_time, start))
        failed_pages = unanswered_offsets(
            responses, systems.courier_service.page_size or PAGE_SIZE
        )
        metadata_exprs = (
            f"'{endpoint}' as list_name",
            f"{to_sql_literal(run_time)} as fetched_ts",
        )
        failed_pages = scratch.keep(failed_pages.selectExpr("*", *metadata_exprs))
        failed_page_counts[endpoint] = failed_pages.count()
        if failed_page_counts[endpoint]:
            log.warning(
                "%d pages of %s went unanswered", failed_page_counts[endpoint], endpoint
            )
            warehouse.upsert(LOST_PAGES, failed_pages, unique=True)
        return responses

    def read_source(source: str) -> DataFrame:
        if source in COLLECTIONS:
            return systems.collections(spark, COLLECTIONS[source], positions[source])
        if source in BONUS_TABLES:
            after_id = positions[source] if source == "bonus_outbox" else None
            return systems.bonus_tables(spark, BONUS_TABLES[source], after_id)
        if source == "courier_pages":
            return poll_endpoint("couriers")
        return scratch.keep(responses_to_feed(poll_endpoint("deliveries", since)))

    with Scratch(spark) as scratch:
        counts = load_staging(warehouse, Sources(spark, read_source))
    if not failed_page_counts["deliveries"]:
        cursors.save(WINDOW_WORKFLOW, next_window)
    record_run(warehouse, counts, run_time)
    return counts


def start_periodic_sync(warehouse: Warehouse, systems: LiveSystems) -> StreamingQuery:
    """Run ``sync`` immediately, then at every refresh interval."""
    return repeat(warehouse, "sync", lambda: sync(warehouse, systems))


def repeat(
    warehouse: Warehouse,
    name: str,
    load: Callable[[], object],
    interval: str = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Call ``load`` at every interval using a processing-time trigger, so runs never overlap."""
    rate_stream = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return (
        rate_stream.writeStream.foreachBatch(lambda batch, batch_id: load())
        .option("checkpointLocation", warehouse.checkpoint(name))
        .trigger(processingTime=interval)
        .start()
    )
