"""End-to-end warehouse load, from the sources to the marts."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime

from tiffin.catalog import PUBLISHED_TABLES
from tiffin.loads.detail import load_detail
from tiffin.loads.journal import record_run
from tiffin.loads.marts import load_marts
from tiffin.loads.staging import load_staging
from tiffin.plans.marts import STANDARD_TERMS, PayoutTerms
from tiffin.plans.views import TABLE_PLANS
from tiffin.sources.tables import Sources
from tiffin.storage.table import Table
from tiffin.storage.warehouse import LoadCounts, Warehouse


def now() -> datetime:
    """Return the current UTC time as a naive datetime, like all warehouse timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def with_upstream_tables(tables: Iterable[Table]) -> set[Table]:
    """Return the tables and their transitive dependencies: plan inputs and foreign key parents."""
    required_tables = set()
    for table in tables:
        inputs = TABLE_PLANS[table].inputs if table in TABLE_PLANS else ()
        required_tables |= {table} | with_upstream_tables(
            [*inputs, *(link.parent for link in table.links)]
        )
    return required_tables


def load_warehouse(
    warehouse: Warehouse,
    sources: Sources,
    tables: Iterable[Table] = PUBLISHED_TABLES,
    run_time: datetime | None = None,
    terms: PayoutTerms = STANDARD_TERMS,
) -> dict[Table, LoadCounts]:
    """Load ``tables`` and their upstream dependencies, then log and return the per-table counts.

    Handles initial loads, incremental loads and crash recovery. Each layer starts only after
    the previous one completes, so marts never read a partially applied change.
    """
    required_tables = with_upstream_tables(tables)
    run_time = run_time or now()
    counts = load_staging(warehouse, sources, required_tables)
    counts |= load_detail(warehouse, required_tables)
    counts |= load_marts(warehouse, run_time, required_tables, terms)
    record_run(warehouse, counts, run_time)
    return counts
