"""Export the courier ledger as CSV files for accounting.

Each export is written in full before it replaces the previous one, so accounting never sees
a partial ledger or duplicate payouts::

    <folder>/payouts/settlement_year=2024/settlement_month=1/part-*.csv

Previous exports are archived in ``<folder>/_replaced``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.numbers import CENTS
from tiffin.operators.ordered import with_row_number
from tiffin.runtime.files import Folder
from tiffin.runtime.scratch import Scratch

EXPORT_NAME = "payouts"
EXPORT_COLUMNS = {
    "line_no": "bigint",
    "settlement_year": "smallint",
    "settlement_month": "smallint",
    "courier_id": "string",
    "courier_name": "string",
    "courier_order_sum": CENTS,
    "courier_tips_sum": CENTS,
    "courier_reward_sum": CENTS,
}
_MONTH_COLUMNS = ("settlement_year", "settlement_month")

# Quoting follows RFC 4180. An explicit line separator preserves line breaks inside names.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_export(ledger_df: DataFrame, base_path: str) -> str:
    """Write the ledger, numbered globally in month and courier order, and return the export path."""
    export_dir = Folder(ledger_df.sparkSession, base_path)
    temp_name = f"_draft-{uuid4().hex}"
    with Scratch(ledger_df.sparkSession) as scratch:
        sort_columns = [*_MONTH_COLUMNS, "courier_id"]
        numbered_df = with_row_number(
            scratch.keep(ledger_df), sort_columns, "line_no", scratch
        )
        writer = (
            numbered_df.selectExpr(*EXPORT_COLUMNS)
            .sortWithinPartitions(*_MONTH_COLUMNS, "line_no")
            .write
        )
        writer.partitionBy(*_MONTH_COLUMNS).options(**_CSV_OPTIONS).csv(
            export_dir.path(temp_name)
        )
    export_dir.replace(EXPORT_NAME, temp_name)
    return export_dir.path(EXPORT_NAME)


def read_export(spark: SparkSession, base_path: str) -> DataFrame:
    """Read a ledger export into a DataFrame."""
    schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in EXPORT_COLUMNS.items()
    )
    df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .csv(f"{base_path}/{EXPORT_NAME}")
    )
    # Spark reads empty fields as null. IDs and names are never null, so restore the empty strings.
    return df.selectExpr(*EXPORT_COLUMNS).fillna("", ["courier_id", "courier_name"])
