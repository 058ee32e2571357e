"""Test table storage, load cursors and scratch space."""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from shutil import copytree
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.compare import assert_rows, to_multiset, list_data_files, stored
from tests.support.frames import create_df
from tests.support.world import make_object_id
from tiffin.catalog import STG_RANKS
from tiffin.loads.run import LoadRun
from tiffin.operators.lookups import SomeKeys
from tiffin.operators.rules import RejectedBatch, Rule, check
from tiffin.runtime.files import Folder
from tiffin.runtime.scratch import Scratch, shared_folder
from tiffin.storage.cursors import Cursor, read_cursor_positions
from tiffin.storage.table import ForeignKey, Table
from tiffin.storage.warehouse import LoadCounts, UnfinishedWrite, Warehouse

STOCK = Table(
    "test",
    "stock",
    {"item": "string", "units": "int"},
    ("item",),
    has_id=True,
    filed_by="item",
)
JANUARY, FEBRUARY, MARCH = (make_object_id(f"2024-0{month}-01") for month in (1, 2, 3))
RULES = [Rule("negative", "units < 0"), Rule("uncounted", "units = 0", waits=True)]


@pytest.fixture
def stock(spark):
    return lambda **units: check(
        create_df(spark, "item string, units int", units.items()), RULES
    )


def test_direct_parquet_read_returns_unique_keys_with_stable_ids(
    spark, warehouse, stock
):
    def read_parquet():
        return spark.read.parquet(warehouse.folder.path("test/stock"))

    warehouse.create(STOCK)
    assert_rows(read_parquet(), [])
    warehouse.upsert(STOCK, stock(a=1, b=1, bad=-1).union(stock(a=5)))
    initial_ids = to_multiset(read_parquet().select("item", "id"))
    warehouse.upsert(STOCK, stock(b=2, **{MARCH: 2}))
    warehouse.upsert(STOCK, stock(**{MARCH: None}))
    warehouse.create(STOCK)
    assert_rows(
        read_parquet().select("item", "units"), [("a", 5), ("b", 2), (MARCH, None)]
    )
    assert initial_ids < to_multiset(read_parquet().select("item", "id"))


def test_upsert_rewrites_only_changed_partitions(warehouse, stock):
    warehouse.upsert(STOCK, stock(**{JANUARY: 1, FEBRUARY: 1, MARCH: 1}))
    files_before = list_data_files(warehouse, STOCK)
    counts = warehouse.upsert(STOCK, stock(**{FEBRUARY: 1, MARCH: 2}, late=0))
    assert counts == LoadCounts(
        changed_rows=1, pending_rows=1, stored_rows=3, held_rows=1
    )
    [rewritten_file] = list_data_files(warehouse, STOCK) - files_before
    assert rewritten_file.startswith("filed_month=2024-03/")
    assert_rows(warehouse.changed_since(STOCK, load_no=1), [(MARCH, 2, 2)])


def test_upsert_updates_only_listed_columns_and_ignores_older_versions(
    spark, warehouse
):
    table = Table(
        "test", "t", {"k": "int", "v": "int", "kept": "string", "new": "string"}, ("k",)
    )
    ddl = "k int, v int, kept string, new string"
    warehouse.upsert(
        table, create_df(spark, ddl, [(k, 5, None, "old") for k in (1, 2, 3)])
    )
    batch = create_df(
        spark, ddl, [(1, 4, "x", "x"), (2, 5, "x", "x"), (3, 6, "x", None), (4, 0, "x")]
    )
    warehouse.upsert(table, batch, ["v", "new"], version=["v"])
    expected = [
        (1, 5, None, "old"),
        (2, 5, None, "x"),
        (3, 6, None, None),
        (4, 0, "x", None),
    ]
    assert_rows(stored(warehouse, table), expected)
    with pytest.raises(ValueError, match="misspelt"):
        warehouse.upsert(table, batch, ["misspelt"])


def test_invalid_rows_are_not_upserted_and_resolved_rows_leave_pending(
    warehouse, stock
):
    warehouse.upsert(STOCK, stock(a=1, b=0, c=0, d=0))
    for _ in range(2):
        warehouse.upsert(STOCK, stock(a=-1, b=5, c=-2, e=0))
        assert_rows(stored(warehouse, STOCK), [("a", 1), ("b", 5)])
        assert_rows(
            warehouse.quarantine(STOCK), [("a", -1, "negative"), ("c", -2, "negative")]
        )
        assert_rows(
            warehouse.pending(STOCK), [("d", 0, "uncounted"), ("e", 0, "uncounted")]
        )


def test_scoped_replace_deletes_keys_without_valid_row(warehouse, stock):
    warehouse.upsert(STOCK, stock(a=1, b=1, d=1, **{MARCH: 1}))
    scope = stock(a=1, b=1, **{MARCH: 1}).select("item")
    assert (
        warehouse.upsert(
            STOCK, stock(a=2, b=-1), scope=scope, withdraws=True
        ).removed_rows
        == 2
    )
    assert_rows(stored(warehouse, STOCK), [("a", 2), ("d", 1)])
    warehouse.upsert(STOCK, stock(**{MARCH: 3}))
    assert_rows(stored(warehouse, STOCK), [("a", 2), (MARCH, 3), ("d", 1)])


def test_lookup_by_non_key_column_matches_only_current_values(warehouse, stock):
    for batch in (stock(a=1, b=1, c=2), stock(a=2, c=1, d=1), stock(d=3)):
        warehouse.upsert(STOCK, batch)
    lookup_keys = SomeKeys(stock(x=1).select("units"))
    assert_rows(
        warehouse.read(STOCK, lookup_keys, by="units").drop("id"), [("b", 1), ("c", 1)]
    )


def test_crash_at_any_rename_causes_no_partial_read_or_data_loss(
    spark, stock, tmp_path
):
    def load(root, units):
        run = LoadRun(Warehouse(spark, root), STOCK)
        df = stock(**dict.fromkeys([JANUARY, MARCH], units))
        batch = run.take(df, Cursor("units", "last_units", 0))
        return run.finish() if run.idle else run.commit(batch)

    def move_or_crash(folder, source, target):
        if next(rename_counter) == crash_at:
            raise InterruptedError
        original_move(folder, source, target)

    load(str(tmp_path / "first"), 1)
    original_move, finished = Folder.move, None
    for crash_at in count():
        root, rename_counter = (
            copytree(tmp_path / "first", str(tmp_path / str(crash_at))),
            count(),
        )
        with pytest.MonkeyPatch.context() as patch, suppress(InterruptedError):
            patch.setattr(Folder, "move", move_or_crash)
            finished = load(root, 2)
        with suppress(UnfinishedWrite):
            assert list(
                to_multiset(stored(Warehouse(spark, root), STOCK, "units")).values()
            ) == [2]
        assert load(root, 2).stored_rows == 2
        assert_rows(stored(Warehouse(spark, root), STOCK), [(JANUARY, 2), (MARCH, 2)])
        if finished:
            break
    assert crash_at > 8


def test_rejected_strict_load_leaves_table_and_cursor_unchanged(
    spark, warehouse, stock
):
    strict = Warehouse(spark, warehouse.folder.root, strict=True)
    cursor = Cursor("units", "n", -9)
    run = LoadRun(strict, STOCK)
    run.commit(run.take(stock(a=1, b=0), cursor))
    run = LoadRun(strict, STOCK)
    with pytest.raises(RejectedBatch, match="negative"):
        run.commit(run.take(stock(a=7), cursor).union(stock(c=-1)))
    assert_rows(stored(strict, STOCK), [("a", 1)])
    assert LoadRun(strict, STOCK).position(cursor) == 1


def test_added_column_is_null_in_existing_rows(spark, warehouse, stock):
    warehouse.upsert(STOCK, stock(a=1, b=1))
    evolved_table = STOCK.with_column("shelf", "string").with_column("shelf", "string")
    warehouse.upsert(
        evolved_table,
        create_df(spark, "shelf int, units string, item string", [(4, "2", "b")]),
    )
    assert_rows(stored(warehouse, evolved_table), [("a", 1, None), ("b", 2, "4")])
    with pytest.raises(ValueError, match="already exists"):
        evolved_table.with_column("shelf", "int")


def test_added_foreign_key_stores_parent_id(warehouse, stock):
    warehouse.upsert(STOCK, stock(a=1, b=1))
    table_with_fk = STOCK.with_link(ForeignKey("substitute_ref", "substitute", STOCK))
    warehouse.upsert(table_with_fk, stock(b=1).selectExpr("*", "'a' as substitute"))
    parent, child = warehouse.read(table_with_fk).orderBy("item").collect()
    assert (parent.substitute_ref, child.substitute_ref) == (None, parent.id)


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    df = create_df(spark, "bonus_percent int, id int", [(None, 1)])
    assert_rows(STG_RANKS.conform(df), [(1, None, None, Decimal(0))])


@pytest.mark.parametrize(
    "change",
    [{"name": "../up"}, {"key": ("absent",)}, {"key": ()}, {"evidence": {"id": "int"}}],
)
def test_invalid_table_definitions_are_rejected(change):
    with pytest.raises(ValueError):
        replace(STOCK, **change)


def test_cursor_table_has_one_row_per_workflow(warehouse):
    ts_cursor = Cursor("ts", "last_loaded_ts")
    id_cursor = Cursor("id", "last_loaded_id", -1)
    timestamp = datetime(2024, 1, 2, 3, 4, 5, 6)
    cursors = warehouse.cursors("test")
    assert cursors.load("times") is None
    assert cursors.rows().count() == 0
    cursors.save("times", ts_cursor.at(timestamp))
    for position in range(12):
        cursors.save("ids", id_cursor.at(position))
    assert ts_cursor.position(cursors.load("times")) == timestamp
    assert cursors.rows().count() == 2
    assert len(list(Path(warehouse.folder.root, "test").glob("*/[!.]*"))) == 2
    positions = read_cursor_positions(
        cursors.rows(), {"times": ts_cursor, "ids": id_cursor, "absent": id_cursor}
    )
    assert positions == {"times": timestamp, "ids": 11, "absent": -1}


def test_unparseable_legacy_cursors_reset_to_initial_position(spark):
    saved = {
        "null": '{"n": null}',
        "text": '{"n": "x"}',
        "cut": '{"n": 5',
        "quoted": '{"n": "5"}',
    }
    settings_df = create_df(
        spark, "workflow_key string, workflow_settings string", saved.items()
    )
    positions = read_cursor_positions(
        settings_df, dict.fromkeys(saved, Cursor("id", "n", -1))
    )
    assert list(positions.values()) == [-1, -1, -1, 5]


def test_scratch_cleanup_removes_only_its_own_folder(spark, stock):
    other_scratch_df = Scratch(spark).keep(stock(a=1))
    with Scratch(spark) as scratch:
        scratch.keep(stock(b=1))
        assert scratch.root.startswith(shared_folder(spark)) and scratch.find("*")
    assert not scratch.find("*")
    assert other_scratch_df.count() == 1


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_upsert_shuffles_stored_rows_once_and_leaves_no_temp_files(
    spark, warehouse, stock, settings, monkeypatch
):
    table = replace(STOCK, keeps_rejects=True)
    warehouse.upsert(table, stock(**{JANUARY: 1, FEBRUARY: 1}))
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def write_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    counts = warehouse.upsert(
        table, stock(**{JANUARY: 1, FEBRUARY: 2, MARCH: 3}), unique=True
    )
    assert counts == LoadCounts(inserted_rows=1, changed_rows=1, stored_rows=3)
    assert_rows(
        warehouse.changed_since(table),
        [(JANUARY, 1, 1), (FEBRUARY, 2, 2), (MARCH, 3, 2)],
    )
    assert [plan.count("Exchange") for plan in plans] == [0, 1]
    assert not warehouse.folder.find("_temporary-*")
