"""Key lookups, uniqueness checks and foreign key checks.

Broadcast hints are used only on inputs whose size has been measured. Spark broadcasts small parent
tables automatically, and otherwise splits a skewed key's child rows across tasks.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tiffin.functions.keys import derive_partition_month
from tiffin.operators.groups import summarize

BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_ENTRY = 48


def splittable(parent: DataFrame) -> DataFrame:
    """Rebalance an aggregated lookup table so a join on its grouping key can handle skew.

    Spark would otherwise reuse the aggregation's partitioning, and skew join optimization needs
    a dedicated shuffle on both sides of the join. Stored tables do not need this.
    """
    return parent.hint("rebalance")


def flag_missing(
    df: DataFrame, column: str, parent_keys_df: DataFrame, flag_column: str
) -> DataFrame:
    """Flag rows whose ``column`` is null or not in ``parent_keys_df``, whose keys must be unique."""
    lookup_df = parent_keys_df.toDF(column).selectExpr(column, "true as found")
    return df.join(lookup_df, column, "left").selectExpr(
        "* except (found)", f"found is null as {flag_column}"
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain a null."""
    non_null_df = df.filter(" and ".join(f"{column} is not null" for column in key))
    return summarize(non_null_df, key, "count(*) as row_count").filter("row_count > 1")


def find_orphan_keys(
    foreign_keys_df: DataFrame, parent_keys_df: DataFrame
) -> DataFrame:
    """Return each non-null orphan foreign key as ``missing_key``, with its ``child_rows`` count."""
    non_null_df = foreign_keys_df.toDF("missing_key").filter("missing_key is not null")
    counts_df = summarize(non_null_df, ["missing_key"], "count(*) as child_rows")
    return counts_df.join(
        parent_keys_df.toDF("missing_key"), "missing_key", "left_anti"
    )


class KeyScope:
    """The keys a step processes. This base class matches all keys, as in an initial load.

    Attributes:
        months: Partitions that may contain the keys, or ``None`` for all partitions.
        count: Number of keys, including duplicates.
    """

    months: Collection[str] | None = None
    count: float = inf

    def pick(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` value is in scope."""
        return df


ALL_KEYS = KeyScope()


class SomeKeys(KeyScope):
    """A single-column key set used to filter large tables during an incremental load.

    Key statistics are collected once. A min/max range per month is pushed down to the scan, so one
    old key does not force a read of all later history. Key sets up to ``BROADCAST_BYTES`` are
    broadcast to avoid shuffling the large table. The keys are re-read on each use, so they should
    come from a materialized table.
    """

    def __init__(self, keys_df: DataFrame) -> None:
        self._keys = keys_df
        [(key, dtype)] = keys_df.dtypes
        monthly_stats = summarize(
            keys_df.filter(f"{key} is not null"),
            [derive_partition_month(key, dtype)],
            f"sum(octet_length(string({key})) + {_BYTES_PER_ENTRY})",
            f"hex(string(min({key})))",
            f"hex(string(max({key})))",
            "count(*)",
        ).collect()
        self.months = {month for month, *_ in monthly_stats}
        self.count = sum(count for *_, count in monthly_stats)
        self._bytes = sum(size for _, size, *_ in monthly_stats)
        # Hex encoding makes keys safe to embed in SQL, whatever characters they contain.
        self._ranges = [
            f"between cast(string(x'{min_hex}') as {dtype}) and cast(string(x'{max_hex}') as {dtype})"
            for _, _, min_hex, max_hex, _ in sorted(monthly_stats)
        ]

    def pick(self, df: DataFrame, column: str) -> DataFrame:
        if not self._ranges:
            return df.limit(0)
        keys_df = self._keys.toDF(column)
        keys_df = (
            broadcast(keys_df)
            if self._bytes <= BROADCAST_BYTES
            else splittable(keys_df.distinct())
        )
        range_predicate = " or ".join(f"{column} {bounds}" for bounds in self._ranges)
        return (
            df.filter(range_predicate)
            .join(keys_df, column, "left_semi")
            .select(df.columns)
        )
