"""Parse quoted or unquoted numbers from JSON payloads. Invalid values become null."""

from __future__ import annotations

MONEY = "decimal(19,5)"
CENTS = "decimal(14,2)"

_DECIMAL_PATTERN = r"^[-+]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][-+]?\d{1,4})?\z"
_INTEGER_PATTERN = r"^[-+]?\d++\z"


def parse_money(text: str, sql_type: str = MONEY) -> str:
    """Parse a decimal exactly and round it once, half away from zero, to the type's scale."""
    return (
        f"if({text} rlike r'{_DECIMAL_PATTERN}', try_cast({text} as {sql_type}), null)"
    )


def to_cents(amount: str) -> str:
    """Round an amount half away from zero to two decimal places; null on overflow."""
    return f"try_cast({amount} as {CENTS})"


def parse_integer(text: str, sql_type: str = "int") -> str:
    """Parse an optionally signed integer; null on overflow or for forms like ``2.0`` or ``1e2``."""
    return (
        f"if({text} rlike r'{_INTEGER_PATTERN}', try_cast({text} as {sql_type}), null)"
    )
