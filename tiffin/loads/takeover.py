"""Migration from a legacy installation without re-extracting its history."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tiffin.catalog import STG_RANKS
from tiffin.functions.times import TIME
from tiffin.loads.run import LoadRun
from tiffin.loads.staging import (
    WORKFLOWS,
    load_ranks_incrementally,
    load_staging,
    stage_versions,
)
from tiffin.operators.groups import summarize
from tiffin.plans import staging
from tiffin.runtime.session import parallel_map
from tiffin.sources.tables import Sources
from tiffin.storage.cursors import read_cursor_positions
from tiffin.storage.table import LOAD_NO
from tiffin.storage.warehouse import Warehouse


def take_over(
    warehouse: Warehouse, dumps: Mapping[str, DataFrame], cursors_df: DataFrame
) -> dict[str, int]:
    """Import each workflow's dump, which has its source's schema, and restore its saved cursor.

    Dumps may contain duplicate keys and stale versions. The import is idempotent: newer rows are
    never overwritten and cursors never move backward. Returns each table's latest load number.
    """
    positions = read_cursor_positions(
        cursors_df, {name: WORKFLOWS[name].cursor for name in dumps}
    )

    def import_dump(name: str) -> int:
        table, _, cursor = WORKFLOWS[name]
        run = LoadRun(warehouse, table, name)
        run.move(cursor, positions[name])
        if cursor.follows_ids:
            df = (
                staging.ranks(table.conform(dumps[name]))
                if table is STG_RANKS
                else dumps[name]
            )
            run.commit(df, unique=False, update_columns=[])
        else:
            stage_versions(run, dumps[name])
        return warehouse.statistics(table).loads

    return dict(zip(dumps, parallel_map(warehouse.spark, import_dump, dumps)))


def resume_workflows(
    warehouse: Warehouse, sources: Sources, workflows: Iterable[str] = WORKFLOWS
) -> None:
    """Stage all source rows after the saved cursors of the given workflows."""

    def resume_workflow(name: str) -> None:
        table, source, _ = WORKFLOWS[name]
        if table is STG_RANKS:
            load_ranks_incrementally(warehouse, sources[source])
        else:
            load_staging(warehouse, sources, [table])

    parallel_map(warehouse.spark, resume_workflow, workflows)


def row_lineage(
    warehouse: Warehouse,
    dumps: Mapping[str, DataFrame],
    import_load_numbers: Mapping[str, int],
) -> DataFrame:
    """Return each stored key's row count in the dump and its origin: imported, replaced or loaded.

    ``import_load_numbers`` is the result of ``take_over``.
    """

    def build_lineage(name: str) -> DataFrame:
        table, _, cursor = WORKFLOWS[name]
        [key] = table.key
        dump_counts_df = summarize(dumps[name], [key], "count(*) as dump_rows")
        return (
            warehouse.changed_since(table)
            .join(dump_counts_df, key, "left")
            .selectExpr(
                f"'{name}' as workflow_key",
                f"string({key}) as row_key",
                "nvl(dump_rows, 0) as dump_rows",
                f"""case when dump_rows is null then 'loaded'
                     when {LOAD_NO} > {import_load_numbers[name]} then 'replaced'
                     else 'imported' end as origin""",
                f"cast({'null' if cursor.follows_ids else 'update_ts'} as {TIME}) as update_ts",
            )
        )

    return reduce(DataFrame.union, map(build_lineage, dumps))
