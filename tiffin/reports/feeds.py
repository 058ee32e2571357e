"""Source monitoring reports: backlogs, late-arriving events and record changes."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame

from tiffin.catalog import HISTORY_START
from tiffin.functions.times import to_sql_literal
from tiffin.loads.staging import WORKFLOWS
from tiffin.operators.batches import (
    CursorPosition,
    assign_batch_numbers,
    filter_after_cursor,
)
from tiffin.operators.groups import summarize
from tiffin.operators.ordered import with_prior_max
from tiffin.operators.versions import detect_version_changes, latest_per_key
from tiffin.plans import pages, records, staging
from tiffin.plans.staging import FEED_VERSION, LOOKBACK, in_lookback
from tiffin.runtime.scratch import keep
from tiffin.sources.tables import Sources
from tiffin.storage.cursors import read_cursor_positions

# Delivery columns that determine the payee and the payout amount.
_PAYOUT_COLUMNS = ("courier_id", "rate", "tip_sum")
_PAYOUT_STRUCT = f"struct({', '.join(_PAYOUT_COLUMNS)})"


def cursor_backlog(sources: Sources, cursor_table: DataFrame) -> DataFrame:
    """Report each workflow's saved cursor, pending source row count and next cursor position."""
    cursors = {name: workflow.cursor for name, workflow in WORKFLOWS.items()}
    positions = read_cursor_positions(cursor_table, cursors)
    backlogs = []
    for workflow, (_, source, cursor) in WORKFLOWS.items():
        suffix = "id" if cursor.follows_ids else "ts"
        saved_position = to_sql_literal(positions[workflow])
        backlogs.append(
            filter_after_cursor(
                sources[source], cursor.column, positions[workflow]
            ).selectExpr(
                f"'{workflow}' as workflow_key",
                f"{saved_position} as cursor_{suffix}",
                "count(*) as pending_rows",
                f"coalesce(max({cursor.column}), {saved_position}) as next_{suffix}",
            )
        )
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), backlogs
    ).selectExpr(
        "workflow_key", "cursor_ts", "cursor_id", "pending_rows", "next_ts", "next_id"
    )


def batch_log(
    versions: DataFrame, cursor: CursorPosition, batch_size: int
) -> DataFrame:
    """Split a document backlog into capped batches and report their cursor ranges and sizes."""
    pending = filter_after_cursor(versions, "update_ts", cursor).selectExpr(
        "object_id", "update_ts"
    )
    batches = keep(
        summarize(
            assign_batch_numbers(pending, "update_ts", batch_size),
            ["batch_no"],
            "max(update_ts) as cursor_after",
            "count(*) as row_count",
            "count(distinct object_id) as order_count",
        )
    )
    start_cursors = batches.selectExpr(
        "batch_no + 1 as batch_no", "cursor_after as previous"
    )
    return batches.join(start_cursors, "batch_no", "left").selectExpr(
        "batch_no",
        f"coalesce(previous, {to_sql_literal(cursor)}) as cursor_before",
        "cursor_after",
        "row_count",
        "order_count",
    )


def poll_health(responses: DataFrame, page_size: int = pages.PAGE_SIZE) -> DataFrame:
    """Count each poll's pages, failed responses and lost pages, and flag whether it is complete.

    A page is lost if every attempt failed, or if it has no response while a later page does.
    """
    polls = summarize(
        responses,
        ["poll_id"],
        "min(fetched_ts) as fetched_ts",
        f"count_if({pages.IS_EMPTY_PAGE}) > 0 as ended",
    )
    counts = summarize(
        pages.offsets(responses, page_size),
        ["poll_id"],
        "count(*) as pages",
        "sum(attempts - usable) as failed_answers",
        "count_if(usable = 0) as lost_pages",
    )
    health = polls.join(counts, "poll_id", "left").fillna(0, counts.columns[1:])
    return health.selectExpr(
        "* except (ended)", "ended and lost_pages = 0 as is_complete"
    )


def late_events(outbox: DataFrame) -> DataFrame:
    """Return events written after one with a later timestamp, which a time-based cursor skips."""
    events = outbox.filter("event_ts is not null").selectExpr(
        "id", "event_type", "event_ts"
    )
    return (
        with_prior_max(events, ["id"], "event_ts", "prior_max_ts")
        .filter("event_ts < prior_max_ts")
        .selectExpr("*", "bigint(prior_max_ts - event_ts) as late_seconds")
    )


def delivery_changes(feed: DataFrame) -> DataFrame:
    """Return records whose courier, rating or tip differs from the delivery's previous record."""
    versions = feed.filter("delivery_id is not null")
    return detect_version_changes(
        versions, ["delivery_id"], FEED_VERSION, _PAYOUT_COLUMNS
    ).selectExpr("record_no", "* except (record_no)")


def _document_history(versions: DataFrame) -> DataFrame:
    """Return the version of each object that staging held at each update timestamp."""
    in_range = filter_after_cursor(versions, "update_ts", HISTORY_START)
    return staging.latest_valid_documents(in_range, ["object_id", "update_ts"])


def order_revisions(versions: DataFrame) -> DataFrame:
    """Return versions that restated payouts by changing an order's status, date or value."""
    value_expr = """
        aggregate(items, cast(0 as decimal(37,5)), (total, item) ->
            cast(total + nvl(item.quantity * item.price, 0) as decimal(37,5)))"""
    tracked_columns = ("order_status", "order_ts", "order_value")
    orders = records.orders(_document_history(versions)).selectExpr(
        "order_key",
        "update_ts",
        "order_status",
        "order_ts",
        f"nvl({value_expr}, 0) as order_value",
    )
    return detect_version_changes(
        keep(orders), ["order_key"], ["update_ts"], tracked_columns
    )


def menu_price_changes(versions: DataFrame) -> DataFrame:
    """Return menu items whose price changed since the restaurant last listed the product."""
    key = ["restaurant_id", "product_id"]
    menu_items = records.explode_menus(records.restaurants(_document_history(versions)))
    prices = latest_per_key(
        menu_items.filter("product_id is not null"), [*key, "update_ts"], ["position"]
    ).selectExpr(*key, "update_ts", "product_price as price")
    return detect_version_changes(keep(prices), key, ["update_ts"], ["price"])


def lookback_coverage(feed: DataFrame, window: timedelta = LOOKBACK) -> DataFrame:
    """Return each delivery's latest version in the lookback ``window``, flagging missed edits."""
    versions = feed.filter("delivery_id is not null").selectExpr(
        "delivery_id",
        f"struct({', '.join(FEED_VERSION)}, {_PAYOUT_STRUCT} as payout) as record",
        f"{in_lookback(window)} as in_window",
    )
    deliveries = summarize(
        versions,
        ["delivery_id"],
        "max(if(in_window, record, null)) as seen",
        "max(record) as newest",
        "count_if(in_window) as times_read",
    )
    return deliveries.filter("times_read > 0").selectExpr(
        "delivery_id",
        "seen.payout.*",
        "seen.fetched_ts as update_ts",
        "times_read",
        "seen.payout != newest.payout as missed_edit",
    )
