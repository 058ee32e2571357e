"""Detect drift between an incrementally loaded warehouse and a full rebuild.

Loads never delete rows, so a removed order line or a delivery that has become invalid stays in the
stored tables and still counts towards payouts.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tiffin.catalog import (
    DETAIL_TABLES,
    DM_COURIER_LEDGER,
    DM_SETTLEMENT_REPORT,
    FCT_PRODUCT_SALES,
    MART_TABLES,
)
from tiffin.functions.numbers import MONEY
from tiffin.functions.times import TIME, time_of_day
from tiffin.operators.versions import diff_snapshots
from tiffin.plans.views import Preview
from tiffin.reports.status import CONTROL_COLUMNS
from tiffin.sources.tables import Sources
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

AUDITED_TABLES = (*DETAIL_TABLES, *MART_TABLES)
_SECONDARY_KEY_EXPRS = {
    FCT_PRODUCT_SALES: "product_id",
    DM_SETTLEMENT_REPORT: "string(settlement_date)",
    DM_COURIER_LEDGER: "left(string(make_date(settlement_year, settlement_month, 1)), 7)",
}


def detect_drift(warehouse: Warehouse, sources: Sources) -> DataFrame:
    """Return the detail table and mart keys whose rows differ between the warehouse and a rebuild.

    ``drift`` is stored_only, rebuilt_only or different; the last also lists ``changed_columns``.
    Tables with monetary values report the amount on each side. The warehouse is not modified.
    """
    return detect_drift_from_rebuild(warehouse, rebuild_tables(sources))


def rebuild_tables(sources: Sources) -> dict[Table, DataFrame]:
    """Compute the audited tables as an initial load would store them, without a warehouse."""
    preview = Preview(sources)
    preview.kept(FCT_PRODUCT_SALES)
    return dict(zip(AUDITED_TABLES, preview.tables(*AUDITED_TABLES)))


def detect_drift_from_rebuild(
    warehouse: Warehouse, rebuilt: Mapping[Table, DataFrame]
) -> DataFrame:
    """Detect drift against an earlier ``rebuild_tables`` result, e.g. one built during a load."""
    mismatches = [
        _find_mismatches(table, warehouse.read(table).select(*table.columns), df)
        for table, df in rebuilt.items()
    ]
    return reduce(DataFrame.union, mismatches)


def _find_mismatches(table: Table, stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    first_key = table.key[0]
    if table.columns[first_key] == TIME:
        first_key = f"concat(date({first_key}), ' ', {time_of_day(first_key)})"
    value_columns = sorted(set(table.columns) - set(table.key))
    change_exprs = ", ".join(
        f"if(before.{name} <=> after.{name}, null, '{name}')" for name in value_columns
    )
    amount_column = CONTROL_COLUMNS.get(table)
    diff = diff_snapshots(
        stored, table.conform(rebuilt).select(*table.columns), table.key
    )
    return diff.filter("change != 'unchanged'").selectExpr(
        f"'{table.name}' as table_name",
        f"{first_key} as key_1",
        f"{_SECONDARY_KEY_EXPRS.get(table, repr(''))} as key_2",
        """case change when 'deleted' then 'stored_only' when 'inserted' then 'rebuilt_only'
                       else 'different' end as drift""",
        f"if(change = 'updated', concat_ws(',', {change_exprs}), null) as changed_columns",
        *(
            f"cast({f'{side}.{amount_column}' if amount_column else 'null'} as {MONEY}) as {name}_amount"
            for side, name in (("before", "stored"), ("after", "rebuilt"))
        ),
    )
