"""Extract records from the raw responses of a paginated API."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiffin.functions.exact_json import ARRAY, is_valid_json
from tiffin.operators.groups import summarize
from tiffin.operators.lookups import splittable
from tiffin.operators.parsing import with_payload
from tiffin.operators.versions import latest_per_key

PAGE_SIZE = 50
_PAGES_PER_SLICE = 1000
IS_EMPTY_PAGE = r"body rlike r'^[ \t\r\n]*+\[[ \t\r\n]*+\][ \t\r\n]*+\z'"


def filter_before_poll_end(
    pages: DataFrame, whole_polls: DataFrame | None = None
) -> DataFrame:
    """Keep pages at offsets before each poll's first empty page, or all pages if none is empty.

    If ``pages`` may contain partial polls, pass ``whole_polls`` to look up the end offsets there.
    """
    return _filter_before_poll_end_by_slice(
        pages, pages if whole_polls is None else whole_polls
    ).drop("slice")


def _filter_before_poll_end_by_slice(
    pages: DataFrame, whole_polls: DataFrame
) -> DataFrame:
    """Filter by end offset, salting the join with ``slice`` because one poll may hold all pages."""
    end_offsets = summarize(
        whole_polls.filter(IS_EMPTY_PAGE), ["poll_id"], "min(page_offset) as end_offset"
    )
    num_slices = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    salted_ends = end_offsets.selectExpr(
        "*", f"explode(sequence(0, {num_slices - 1})) as slice"
    )
    return (
        pages.selectExpr("*", f"pmod(hash(page_offset), {num_slices}) as slice")
        .join(splittable(salted_ends), ["poll_id", "slice"], "left")
        .filter("end_offset is null or page_offset < end_offset")
        .drop("end_offset")
    )


def explode_records(pages: DataFrame, schema: str) -> DataFrame:
    """Explode each well-formed body into one row per ``record``, with its 1-based ``position``."""
    return (
        with_payload(pages, "body", f"array<{schema}>")
        .selectExpr(
            "* except (body, payload)", "posexplode_outer(payload) as (index, record)"
        )
        .filter("index is not null")
        .selectExpr("* except (index)", "index + 1 as position")
    )


def extract_poll_records(pages: DataFrame, schema: str) -> DataFrame:
    """Extract records from the latest valid response for each offset before its poll's end."""
    valid_pages = _filter_before_poll_end_by_slice(
        pages.filter(is_valid_json("body", ARRAY)), pages
    )
    # Each offset maps to one slice. Adding the slice to the key avoids shuffling the bodies again.
    latest_pages = latest_per_key(
        valid_pages, ["poll_id", "slice", "page_offset"], ["page_id"]
    )
    return explode_records(latest_pages.drop("slice"), schema)


def offsets(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Count ``attempts`` and ``usable`` responses for each offset before its poll's end.

    Offsets with no response are included. A poll with no empty page is taken to extend to the
    highest offset that has a response.
    """
    last_offset_expr = f"bigint(nvl(min(page_offset) filter (where {IS_EMPTY_PAGE}), max(page_offset))) - 1 as last"
    step = page_size * _PAGES_PER_SLICE
    expected_offsets = (
        summarize(pages, ["poll_id"], last_offset_expr)
        .filter("last >= 0")
        .selectExpr("*", f"explode(sequence(0, last, {step})) as first")
        .selectExpr(
            "poll_id",
            f"explode(sequence(first, least(last, first + {step - 1}), {page_size}))",
        )
        .selectExpr("poll_id", "int(col)", "null")
    )
    responses = pages.select(
        "poll_id", "page_offset", is_valid_json("body", ARRAY).alias("is_array")
    )
    return summarize(
        filter_before_poll_end(responses, pages).union(expected_offsets),
        ["poll_id", "page_offset"],
        "count(is_array) as attempts",
        "count_if(is_array) as usable",
    )


def unanswered_offsets(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return offsets whose records a poll missed because no attempt returned a valid JSON array."""
    return offsets(pages, page_size).filter("usable = 0").drop("usable")
