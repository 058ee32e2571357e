"""Staging transformations for each source. Outputs include validation results and rejected rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, coalesce, expr

from tiffin.functions.exact_json import (
    ARRAY,
    canonicalize_json,
    read_json,
    is_valid_json,
)
from tiffin.functions.times import parse_timestamp, seconds_between
from tiffin.operators.parsing import with_column_evaluated_once, unnest
from tiffin.operators.rules import (
    IS_LOADED,
    Rule,
    check,
    filter_valid_rows,
    append_rejects,
)
from tiffin.operators.versions import latest_per_key_keep_null_keys, latest_per_key

# Deduplication keeps the highest version. The document text is only a deterministic tie-breaker.
DOCUMENT_VERSION = ("update_ts", "document")
FEED_VERSION = ("fetched_ts", "record_no")

# Lookback window for each poll of the courier service, to capture late and edited deliveries.
LOOKBACK = timedelta(days=7)

ID_MISSING_RULE = Rule("id_missing", "object_id is null")
DOCUMENT_RULES = (
    Rule("malformed_document", "object_id is null or not is_well_formed"),
    Rule("time_missing", "is_well_formed and update_ts is null"),
)
RANK_RULES = (
    Rule("name_missing", "name is null"),
    Rule("percent_missing", "bonus_percent is null"),
    Rule("percent_negative", "bonus_percent < 0"),
    Rule("threshold_missing", "min_payment_threshold is null"),
    Rule("threshold_negative", "min_payment_threshold < 0"),
)


def validate_documents(versions: DataFrame) -> DataFrame:
    """Add a validation result to every document version."""
    flagged = with_column_evaluated_once(
        versions, "is_well_formed", is_valid_json("document")
    )
    return check(flagged, DOCUMENT_RULES).drop("is_well_formed")


def latest_valid_with_rejects(validated: DataFrame) -> DataFrame:
    """Return each object's latest valid version and all rejected rows in a single pass."""
    valid_id_expr = f"if({IS_LOADED}, object_id, null)"
    return latest_per_key_keep_null_keys(
        validated, valid_id_expr, [*DOCUMENT_VERSION, "object_id"]
    )


def with_canonical_text(df: DataFrame) -> DataFrame:
    """Add ``object_value``, the full document as canonical JSON."""
    return df.withColumn("object_value", canonicalize_json("document"))


def documents(validated: DataFrame) -> DataFrame:
    """Stage each object's latest valid version as canonical JSON. Rejects keep their raw text."""
    canonical = canonicalize_json(expr(f"if({IS_LOADED}, document, null)"))
    return latest_valid_with_rejects(validated).withColumn(
        "object_value", coalesce(canonical, "document")
    )


def latest_valid_documents(
    versions: DataFrame, key: Sequence[str] = ("object_id",)
) -> DataFrame:
    """Build one staging row per key from its latest valid version, dropping rejected rows."""
    valid_versions = filter_valid_rows(validate_documents(versions))
    return with_canonical_text(latest_per_key(valid_versions, key, DOCUMENT_VERSION))


def couriers(pages: DataFrame) -> DataFrame:
    """Build one staging row per courier from its latest record, with the poll's timestamp."""
    # Parse records and ids from the page body. Parsing ids from records needs a second Python worker.
    records_with_ids = arrays_zip(
        read_json("body", "array<binary>"),
        read_json("body", "array<struct<_id string>>"),
    ).cast("array<struct<record binary, payload struct<_id string>>>")
    records = unnest(
        with_column_evaluated_once(pages, "listed", records_with_ids).drop("body"),
        "listed",
    )
    records = records.selectExpr("*", "payload._id as object_id")
    latest = latest_per_key_keep_null_keys(
        records, "object_id", ["fetched_ts", "page_id", "position"]
    )
    metadata_columns = ("fetched_ts as update_ts", "page_id")
    staged = latest.selectExpr(
        "object_id", "string(record) as object_value", *metadata_columns
    )
    malformed_pages = pages.filter(~is_valid_json("body", ARRAY))
    return append_rejects(
        check(staged, [ID_MISSING_RULE]),
        malformed_page=malformed_pages.selectExpr(
            "body as object_value", *metadata_columns
        ),
    )


def latest_feed_records(feed: DataFrame) -> DataFrame:
    """Return the latest record for each delivery, whether or not it is valid."""
    return latest_per_key(
        feed.filter("delivery_id is not null"), ["delivery_id"], FEED_VERSION
    )


def in_lookback(window: timedelta = LOOKBACK) -> str:
    """Build a non-null SQL predicate matching deliveries at most ``window`` old when fetched."""
    age_expr = seconds_between(parse_timestamp("delivery_ts"), "fetched_ts")
    return f"coalesce({age_expr} <= {window.total_seconds():f}, false)"


def deliveries(feed: DataFrame) -> DataFrame:
    """Build one staging row per delivery from its latest record, with the poll's timestamp."""
    record_expr = (
        "struct(address, courier_id, delivery_id, delivery_ts, order_id, rate, tip_sum)"
    )
    staging_columns = (
        "delivery_id as object_id",
        f"to_json({record_expr}, map('ignoreNullFields', 'false')) as object_value",
        "fetched_ts as update_ts",
        "order_id",
        "record_no",
    )
    latest = latest_per_key_keep_null_keys(feed, "delivery_id", FEED_VERSION)
    return check(latest.selectExpr(*staging_columns), [ID_MISSING_RULE])


def ranks(df: DataFrame) -> DataFrame:
    """Validate loyalty ranks. Null settings are rejected rather than filled with defaults."""
    return check(df, RANK_RULES)
