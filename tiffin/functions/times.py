"""Expressions for timezone-naive timestamps, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

TIME = "timestamp_ntz"

# Components of the source systems' timestamp format.
DAY_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
CLOCK_PATTERN = r"\d\d:\d\d:\d\d"
FRACTION_PATTERN = r"(?:\.\d{1,6})?"
ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)?"


def to_sql_literal(value: datetime | date | int) -> str:
    """Format a cursor position or cutoff as a typed SQL literal."""
    if isinstance(value, datetime):
        return f"timestamp_ntz'{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"date'{value.isoformat()}'"
    return f"{value:d}L"


def parse_timestamp(text: str) -> str:
    """Parse text as a timestamp; null if invalid. Any UTC offset is dropped, not applied."""
    pattern = rf"^({DAY_PATTERN}[ T]{CLOCK_PATTERN}{FRACTION_PATTERN}){ZONE_PATTERN}\z"
    return f"try_cast(regexp_extract({text}, r'{pattern}', 1) as {TIME})"


def time_of_day(timestamp: str) -> str:
    """Format the time of day as ``HH:mm:ss.SSSSSS``.

    ``date_format`` would convert through the session time zone and shift times in a DST gap.
    """
    return f"overlay('00:00:00.000000' placing substr(cast({timestamp} as string), 12) from 1)"


def month_start(timestamp: str) -> str:
    """Truncate a timestamp or date to the first day of its month."""
    return f"trunc(cast({timestamp} as date), 'month')"


def seconds_between(start: str, end: str) -> str:
    """Return the exact, signed number of seconds from ``start`` to ``end``."""
    return f"cast({end} - {start} as decimal(20,6))"
