"""Load the eight staging tables from the three source systems."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tiffin.catalog import (
    HISTORY_START,
    ID_START,
    STAGING_TABLES,
    STG_BONUS_EVENTS,
    STG_BONUS_USERS,
    STG_COURIERS,
    STG_DELIVERIES,
    STG_ORDERS,
    STG_RANKS,
    STG_RESTAURANTS,
    STG_USERS,
)
from tiffin.functions.times import to_sql_literal
from tiffin.loads.run import LoadRun
from tiffin.operators.batches import find_batch_end
from tiffin.operators.rules import RejectedBatch
from tiffin.plans import pages, staging
from tiffin.runtime.session import parallel_map
from tiffin.sources.tables import Sources
from tiffin.storage.cursors import Cursor
from tiffin.storage.table import Table
from tiffin.storage.warehouse import LoadCounts, Warehouse

DOCUMENT_CURSOR = Cursor("update_ts", "last_loaded_ts", HISTORY_START)
POLL_CURSOR = Cursor("fetched_ts", "last_loaded_ts")
RANK_CURSOR = Cursor("id", "last_loaded_id", ID_START)
OUTBOX_CURSOR = Cursor("id", "outbox_id", ID_START)

RANKS_BY_ID_WORKFLOW = "stg_ranks"

SYSTEMS = {
    "orders": (STG_USERS, STG_RESTAURANTS, STG_ORDERS),
    "couriers": (STG_COURIERS, STG_DELIVERIES),
    "bonus": (STG_RANKS, STG_BONUS_USERS, STG_BONUS_EVENTS),
}


class Workflow(NamedTuple):
    """A staging table, its source table, and the cursor used to load it incrementally."""

    table: Table
    source: str
    cursor: Cursor


WORKFLOWS = {
    STG_ORDERS.name: Workflow(STG_ORDERS, "order_docs", DOCUMENT_CURSOR),
    STG_USERS.name: Workflow(STG_USERS, "user_docs", DOCUMENT_CURSOR),
    STG_RESTAURANTS.name: Workflow(STG_RESTAURANTS, "restaurant_docs", DOCUMENT_CURSOR),
    STG_BONUS_EVENTS.name: Workflow(STG_BONUS_EVENTS, "bonus_outbox", OUTBOX_CURSOR),
    RANKS_BY_ID_WORKFLOW: Workflow(STG_RANKS, "bonus_ranks", RANK_CURSOR),
}


def stage_versions(run: LoadRun, versions: DataFrame) -> LoadCounts:
    """Upsert each object's latest valid version, unless a newer one is already staged."""
    validated = staging.validate_documents(versions)
    run.warehouse.vet(run.table, validated)
    return run.commit(staging.documents(validated), version=["update_ts"])


def load_documents(
    warehouse: Warehouse,
    table: Table,
    versions: DataFrame,
    cap: int | None = None,
    since: datetime | None = HISTORY_START,
) -> LoadCounts:
    """Stage the documents changed since the last run, or all new records of a stream.

    ``cap`` limits a batch run to that many of the oldest rows. ``since`` is the initial cursor position.
    """
    cursor = replace(DOCUMENT_CURSOR, start=since)
    if versions.isStreaming:
        return _load_stream_batch(warehouse, table, versions, cursor)
    run = LoadRun(warehouse, table)
    changed = run.take(versions, cursor, cap)
    return run.finish() if run.idle else stage_versions(run, changed)


def _load_stream_batch(
    warehouse: Warehouse, table: Table, stream: DataFrame, cursor: Cursor
) -> LoadCounts:
    """Stage all available records of a stream.

    The checkpoint tracks progress, so late rows and rows with null timestamps are validated too.
    """
    batch_counts, errors = [], []
    start_filter = (
        "true"
        if cursor.start is None
        else f"nvl(update_ts > {to_sql_literal(cursor.start)}, true)"
    )

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        with LoadRun(warehouse, table) as run:
            versions = run.scratch.keep(batch.filter(start_filter))
            run.move(cursor, find_batch_end(versions, cursor.column))
            try:
                batch_counts.append(stage_versions(run, versions))
            except RejectedBatch as error:
                errors.append(error)
                raise

    warehouse.create(table)
    writer = stream.writeStream.foreachBatch(stage_batch).trigger(availableNow=True)
    try:
        writer.start(
            checkpointLocation=warehouse.checkpoint(str(table))
        ).awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    return (
        reduce(LoadCounts.then, batch_counts)
        if batch_counts
        else LoadRun(warehouse, table).finish()
    )


def load_couriers(warehouse: Warehouse, table: Table, answers: DataFrame) -> LoadCounts:
    """Stage all couriers from new poll responses. Couriers no longer listed are not deleted."""
    run = LoadRun(warehouse, table)
    new_responses = run.take(answers, POLL_CURSOR)
    if run.idle:
        return run.finish()
    couriers = staging.couriers(
        pages.filter_before_poll_end(new_responses, whole_polls=answers)
    )
    return run.commit(couriers, unique=False)


def load_deliveries(warehouse: Warehouse, table: Table, feed: DataFrame) -> LoadCounts:
    """Stage all deliveries from new polls, fully replacing their previous records."""
    run = LoadRun(warehouse, table)
    new_records = run.take(feed, POLL_CURSOR)
    return run.finish() if run.idle else run.commit(staging.deliveries(new_records))


def load_snapshot(
    warehouse: Warehouse, table: Table, snapshot: DataFrame
) -> LoadCounts:
    """Read a full source snapshot, and upsert the rows that differ from the staged ones."""
    return LoadRun(warehouse, table).commit(snapshot, unique=False)


def load_ranks(warehouse: Warehouse, table: Table, ranks: DataFrame) -> LoadCounts:
    """Stage a snapshot of the loyalty ranks, excluding those that fail validation."""
    return load_snapshot(warehouse, table, staging.ranks(table.conform(ranks)))


def load_ranks_incrementally(
    warehouse: Warehouse, ranks: DataFrame, batch_limit: int | None = None
) -> None:
    """Stage all new ranks by ID, in batches of ``batch_limit``.

    Unlike a snapshot load, this does not capture updates to ranks behind the cursor.
    """
    while True:
        run = LoadRun(warehouse, STG_RANKS, RANKS_BY_ID_WORKFLOW)
        batch = run.take(ranks, RANK_CURSOR, batch_limit)
        if run.idle:
            return
        run.commit(staging.ranks(batch), unique=False)


def load_events(warehouse: Warehouse, table: Table, outbox: DataFrame) -> LoadCounts:
    """Stage new outbox events of every type as is, without parsing them."""
    run = LoadRun(warehouse, table)
    events = run.take(outbox, OUTBOX_CURSOR)
    return run.finish() if run.idle else run.commit(events)


_LOADERS: dict[
    Table, tuple[Callable[[Warehouse, Table, DataFrame], LoadCounts], str]
] = {
    STG_USERS: (load_documents, "user_docs"),
    STG_RESTAURANTS: (load_documents, "restaurant_docs"),
    STG_ORDERS: (load_documents, "order_docs"),
    STG_COURIERS: (load_couriers, "courier_pages"),
    STG_DELIVERIES: (load_deliveries, "delivery_feed"),
    STG_RANKS: (load_ranks, "bonus_ranks"),
    STG_BONUS_USERS: (load_snapshot, "bonus_users"),
    STG_BONUS_EVENTS: (load_events, "bonus_outbox"),
}

# Tables within a sequence load in order, and the sequences run in parallel.
_LOAD_SEQUENCES = (
    (STG_USERS,),
    (STG_RESTAURANTS,),
    (STG_ORDERS,),
    SYSTEMS["couriers"],
    SYSTEMS["bonus"],
)


def load_staging(
    warehouse: Warehouse, sources: Sources, tables: Collection[Table] = STAGING_TABLES
) -> dict[Table, LoadCounts]:
    """Load all staging tables, or a subset such as ``SYSTEMS["bonus"]``."""
    counts = {}

    def load_sequence(sequence: list[Table]) -> None:
        for table in sequence:
            loader, source = _LOADERS[table]
            counts[table] = loader(warehouse, table, sources[source])

    sequences = (
        [table for table in sequence if table in tables] for sequence in _LOAD_SEQUENCES
    )
    parallel_map(warehouse.spark, load_sequence, filter(None, sequences))
    return counts
