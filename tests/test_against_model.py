"""Test warehouse loads against the reference model using fuzzed source data."""

from tests.support.chaos import DAYS
from tests.support.compare import assert_rows, stored
from tests.support.model import ReferenceModel
from tiffin.catalog import DETAIL_TABLES
from tiffin.loads.warehouse import load_warehouse
from tiffin.plans.marts import MARTS
from tiffin.plans.views import Preview
from tiffin.sources.tables import Sources

TABLES = (*DETAIL_TABLES, *(mart.table for mart in MARTS))


def test_preview_matches_reference_initial_load(spark, chaos, chaos_dir):
    model = ReferenceModel().run(chaos)
    for table, df in zip(TABLES, Preview.of_folder(spark, chaos_dir).tables(*TABLES)):
        assert model.rows(table.name)
        assert_rows(df, model.rows(table.name), table.name)


def test_incremental_loads_match_reference_model(spark, warehouse, chaos, chaos_dir):
    model = ReferenceModel()
    sources = Sources.in_folder(spark, chaos_dir)
    for cutoff in (DAYS[1], DAYS[3], DAYS[5], None):
        model.run(chaos, cutoff)
        load_warehouse(warehouse, sources.as_of(cutoff) if cutoff else sources, TABLES)
        for table in TABLES:
            assert_rows(
                stored(warehouse, table), model.rows(table.name), f"{table} at {cutoff}"
            )
