"""Running aggregates over a globally ordered table.

An unpartitioned window would shuffle every row into one task. Instead, the table is range
partitioned, each range runs its own window, and only one summary row per range is shared between
them. The sort key must be unique, which also lets a skewed key prefix span many ranges.

Results read from a materialized copy of the input. Pass a ``scratch`` folder to clean it up after use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tiffin.runtime.scratch import Scratch

_PRECEDING_ROWS_FRAME = "rows between unbounded preceding and 1 preceding"


def _scan(
    df: DataFrame,
    order_by: Sequence[str],
    agg_func: str,
    value_expr: str,
    result_expr: str,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Run a prefix scan and add ``result_expr`` over the aggregates ``in_range`` and ``before_range``."""
    scratch = scratch or Scratch(df.sparkSession)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled. Materialize the rows so both passes and any retry use the same bounds.
    partitioned_df = df.repartitionByRange(*order_by)
    materialized_df = scratch.keep(
        partitioned_df.selectExpr("*", "spark_partition_id() as range_no")
    )
    summaries_df = materialized_df.groupBy("range_no").agg(
        expr(f"{agg_func}({value_expr}) as summary")
    )
    prefix_df = summaries_df.selectExpr(
        "range_no",
        f"{agg_func}(summary) over (order by range_no {_PRECEDING_ROWS_FRAME}) as before_range",
    )
    window_spec = (
        f"partition by range_no order by {', '.join(order_by)} {_PRECEDING_ROWS_FRAME}"
    )
    running_df = materialized_df.repartitionById(num_partitions, "range_no").selectExpr(
        "*", f"{agg_func}({value_expr}) over ({window_spec}) as in_range"
    )
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    return running_df.join(broadcast(prefix_df), "range_no").selectExpr(
        "* except (range_no, in_range, before_range)", result_expr
    )


def with_prior_max(
    df: DataFrame, order_by: Sequence[str], value_expr: str, output_column: str
) -> DataFrame:
    """Add the maximum non-null ``value_expr`` over all preceding rows.

    For a struct that starts with the ``order_by`` columns, this is the nearest preceding row.
    """
    return _scan(
        df,
        order_by,
        "max",
        value_expr,
        f"greatest(in_range, before_range) as {output_column}",
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[str],
    value_expr: str,
    output_column: str,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``value_expr``, including the current row."""
    total_expr = f"{value_expr} + coalesce(in_range, 0) + coalesce(before_range, 0) as {output_column}"
    return _scan(df, order_by, "sum", value_expr, total_expr, scratch)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1."""
    return with_running_total(df, order_by, "1L", output_column, scratch)
