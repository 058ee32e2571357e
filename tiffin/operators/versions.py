"""Deduplication and change detection for versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiffin.operators.ordered import with_prior_max


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_columns``. Nulls sort lowest.

    Spark plans this as a window group limit that also runs before the shuffle, so each task emits
    one row per key regardless of the number of duplicates.
    """
    order_by = ", ".join(f"{column} desc" for column in version_columns)
    row_number_expr = (
        f"row_number() over (partition by {', '.join(key)} order by {order_by})"
    )
    return (
        df.selectExpr("*", f"{row_number_expr} as recency")
        .filter("recency = 1")
        .drop("recency")
    )


def latest_per_key_keep_null_keys(
    df: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Apply ``latest_per_key`` but retain all null-key rows, so rejects need no second pass.

    ``key`` may be an expression. Distinct rows must have distinct versions.
    """
    null_key_discriminator = (
        f"if({key} is null, struct({', '.join(version_columns)}), null)"
    )
    return latest_per_key(df, [key, null_key_discriminator], version_columns)


def diff_snapshots(
    before_df: DataFrame, after_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compare two snapshots, returning the key, ``change``, and ``before`` and ``after`` structs.

    ``change`` is inserted, deleted, updated or unchanged. Value comparison is null-safe.
    """
    values_expr = f"struct({', '.join(column for column in after_df.columns if column not in key)})"
    joined_df = before_df.selectExpr(*key, f"{values_expr} as before").join(
        after_df.selectExpr(*key, f"{values_expr} as after"), list(key), "full"
    )
    return joined_df.selectExpr(
        "*",
        """case when before is null then 'inserted'
                when after is null then 'deleted'
                when before = after then 'unchanged'
                else 'updated' end as change""",
    )


def detect_version_changes(
    df: DataFrame,
    key: Sequence[str],
    version_columns: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Return the versions in which a tracked column differs from the key's previous version.

    The result has the key, the version, and ``old_x`` and ``new_x`` for each tracked column ``x``.
    Value comparison is null-safe. Unlike ``lag`` partitioned by key, this distributes a key's
    versions across many tasks.
    """
    order_by = [*key, *version_columns]
    states_df = df.selectExpr(
        *order_by, f"struct({', '.join(tracked_columns)}) as state"
    )
    lagged_df = with_prior_max(
        states_df, order_by, f"struct({', '.join(order_by)}, state)", "previous"
    )
    same_key = " and ".join(f"previous.{column} = {column}" for column in key)
    value_exprs = (
        f"{state}.{column} as {prefix}_{column}"
        for column in tracked_columns
        for prefix, state in (("old", "previous.state"), ("new", "state"))
    )
    return lagged_df.filter(f"{same_key} and previous.state != state").selectExpr(
        *order_by, *value_exprs
    )
