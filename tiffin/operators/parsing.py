"""Helpers for parsing JSON into nested columns and exploding arrays into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from tiffin.functions.exact_json import read_json


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, using a single-element ``explode`` to prevent re-evaluation.

    With a plain projection, predicate pushdown would copy the expression into each later filter.
    The expression is projected first so it shares a Python worker with any UDF that feeds it.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def with_payload(
    df: DataFrame, column: str, schema: str, wrapped: bool = False
) -> DataFrame:
    """Parse a JSON column with ``read_json`` and add the result as ``payload``."""
    return with_column_evaluated_once(df, "payload", read_json(column, schema, wrapped))


def unnest(df: DataFrame, array_column: str) -> DataFrame:
    """Explode an array of structs into rows with the struct fields and a 1-based ``position``.

    With a plain ``posexplode``, Spark would infer a size filter and evaluate the array three times.
    """
    exploded_df = df.selectExpr(
        f"* except ({array_column})",
        f"posexplode_outer({array_column}) as (index, item)",
    )
    return exploded_df.filter("index is not null").selectExpr(
        "* except (index, item)", "index + 1 as position", "item.*"
    )
