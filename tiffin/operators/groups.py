"""Skew-resistant aggregations that never shuffle a whole group into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr


def summarize(df: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group and aggregate using SQL expressions, with partial aggregation before the shuffle."""
    return df.groupBy(*map(expr, group_by)).agg(*map(expr, agg_exprs))


def observe_metrics(
    df: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation that collects metrics on write, with no second pass.

    Apply any shuffle first: after executor loss, only a write's final stage counts rows exactly once.
    """
    observation = Observation()
    metric_columns = (expr(agg_expr).alias(name) for name, agg_expr in metrics.items())
    return df.observe(observation, *metric_columns), observation


def with_group_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    agg_func: str,
    value_expr: str,
    output_column: str,
    salt_columns: Sequence[str],
) -> DataFrame:
    """Add ``output_column``, equivalent to ``agg_func(value_expr) over (partition by group_by)``.

    ``agg_func`` must be able to merge its own partial results, like min, max, sum and bit_or, and
    the grouping key must not be null. Groups are salted with a hash of ``salt_columns``, so the
    window sees only one partial result per salt bucket. Totals are joined back on key and salt.
    ``df`` is read twice.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    salted_df = df.selectExpr(
        "*", f"pmod(xxhash64({', '.join(salt_columns)}), {num_buckets}) as salt"
    )
    partial_df = summarize(
        salted_df, [*group_by, "salt"], f"{agg_func}({value_expr}) as partial"
    )
    totals_df = partial_df.selectExpr(
        *group_by,
        "salt",
        f"{agg_func}(partial) over (partition by {', '.join(group_by)}) as {output_column}",
    )
    return salted_df.join(totals_df, [*group_by, "salt"]).drop("salt")
