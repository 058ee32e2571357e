"""Helpers for building DataFrames from literal rows."""

import pyarrow as pa
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark, ddl, rows):
    """Create a DataFrame via Arrow so that reading it does not start Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate(spark, expression, inputs, transform=lambda df: df):
    """Evaluate an expression with the inputs as column ``text``, preserving input order."""
    df = transform(create_df(spark, "place int, text string", enumerate(inputs)))
    column = expr(expression) if isinstance(expression, str) else expression
    return [value for _, value in sorted(df.select("place", column).collect())]
