"""Expressions for surrogate keys and monthly partition values."""

from __future__ import annotations

from collections.abc import Sequence

from tiffin.functions.times import TIME

DEFAULT_PARTITION = "other"
# An ObjectId: 24 hex digits, of which the first eight are a Unix time between 2012 and 2046.
_OBJECT_ID_PATTERN = r"^[5-8][0-9a-f]{23}\z"


def surrogate_id(natural_key: Sequence[str]) -> str:
    """Hash the natural key into a 16-byte surrogate key; null if any key column is null.

    The hash is deterministic, so ids need no sequence and are stable across updates and
    restarts. 128 bits make collisions negligible at any table size; 64 would not. Each part of a
    composite key is length-prefixed, so that ("ab", "c") and ("a", "bc") differ.
    """
    exprs = [f"cast({column} as string)" for column in natural_key]
    if len(exprs) > 1:
        exprs = [f"cast(octet_length({expr}) as string), ':', {expr}" for expr in exprs]
    return f"unhex(md5(concat({', '.join(exprs)})))"


def derive_partition_month(expr: str, sql_type: str) -> str:
    """Derive the partition month, such as ``2024-03``, from a timestamp, date or ObjectId.

    Source ids start with their creation time, so recent keys fall into a few partitions however
    long the history is. Other values, and those outside 2012-2046, go to ``DEFAULT_PARTITION``.
    """
    if sql_type == "string":
        has_month = f"{expr} rlike r'{_OBJECT_ID_PATTERN}'"
        date_expr = (
            f"date_from_unix_date(int(bigint(conv(left({expr}, 8), 16, 10)) div 86400))"
        )
    elif sql_type in ("date", TIME):
        has_month = f"year({expr}) >= 2012 and year({expr}) <= 2046"
        date_expr = f"date({expr})"
    else:
        return f"'{DEFAULT_PARTITION}'"
    return f"if({has_month}, left(string({date_expr}), 7), '{DEFAULT_PARTITION}')"
