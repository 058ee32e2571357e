"""Tests for incremental loads of late-arriving and updated records."""

from copy import deepcopy
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from shutil import copytree
from types import SimpleNamespace

import pytest

from tests.support.compare import assert_rows, to_multiset, list_data_files, stored
from tests.support.model import ReferenceModel
from tests.support.world import at, make_object_id, make_base_dataset
from tiffin import catalog
from tiffin.loads.custom import CustomLoad
from tiffin.loads.detail import DELIVERIES_CURSOR, ORDERS_CURSOR
from tiffin.loads.marts import load_marts
from tiffin.loads.warehouse import load_warehouse
from tiffin.operators.rules import Rule
from tiffin.plans import records
from tiffin.plans.marts import STANDARD_TERMS
from tiffin.reports.status import held_rows
from tiffin.runtime.scratch import keep
from tiffin.sources.tables import Sources
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

DERIVED_TABLES = (*catalog.DETAIL_TABLES, *catalog.MART_TABLES)
UNDELIVERED = ("dm_orders", "pending", "not_delivered", 1)
EXPECTED_HELD_COUNTS = [
    ("dm_deliveries", "quarantined", "rate_range", 1),
    UNDELIVERED,
    ("fct_product_sales", "pending", "no_payment", 2),
    ("fct_product_sales", "pending", "order_not_loaded", 1),
]


def make_first_day_dataset():
    dataset = make_base_dataset()
    dataset.restaurant("r3", "Old menu", shared=1)
    dataset.restaurant("r4", "New menu", shared=2, dropped=2)
    dataset.sale("steady", "2022-06-01", courier="c3")
    dataset.sale("renamed", "2022-07-01", restaurant="r2", courier="c2")
    dataset.sale("cancelled", "2023-01-01")
    dataset.sale("redated", "2022-08-01")
    dataset.sale("reassigned", "2022-09-01")
    dataset.sale("new-courier", "2023-01-02", courier="c4")
    dataset.order("unpaid", "2023-01-03 12:00", [("p1", 1, 10), ("p2", 1, 10)])
    dataset.delivery("d-unpaid", "unpaid", "2023-01-03 12:30:00")
    dataset.order("shortened", "2023-01-04 12:00", [("p1", 1, 10), ("p2", 1, 10)])
    dataset.payment("paid-early", p1=(1, 1))
    return dataset


def add_second_day(dataset):
    dataset.now = at("2023-03-02")
    dataset.restaurant("r2", "Roti & Co", p3=1000)
    dataset.restaurant("r4", "New menu")
    dataset.couriers(c2="Ivan", c4="Newcomer")
    dataset.order("cancelled", "2023-01-01 12:00", [], "CANCELLED")
    dataset.order("redated", "2022-10-01 12:00", [("p1", 1, 1000)])
    dataset.delivery("d-reassigned", "reassigned", "2022-09-01 12:30:00", "c3", rate=1)
    dataset.payment("unpaid", event_ts="2022-02-02", p1=(0, 0))
    dataset.order("shortened", "2023-01-04 12:00", [("p1", 1, 10)])
    dataset.order("paid-early", "2023-01-05 12:00", [("p1", 1, 10)])
    dataset.delivery("d-paid-early", "paid-early", "2023-01-05 12:30:00")
    dataset.delivery("d-bad", "nowhere", "2023-01-05 12:30:00", rate=6)


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("story")
    dataset = make_first_day_dataset()
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    load_warehouse(warehouse, Sources.in_folder(spark, dataset.write(base_dir)))
    snapshot_tables = (
        catalog.DM_RESTAURANTS,
        catalog.FCT_PRODUCT_SALES,
        catalog.DM_SETTLEMENT_REPORT,
    )
    before = {table: keep(warehouse.read(table)) for table in snapshot_tables}
    add_second_day(dataset)
    sources = Sources.in_folder(spark, dataset.write(base_dir))
    load_warehouse(warehouse, sources, run_time=dataset.now)
    return SimpleNamespace(
        warehouse=warehouse, world=dataset, sources=sources, before=before
    )


@pytest.fixture
def copy(spark, story, tmp_path):
    """Return a copy of the `story` fixture's warehouse for tests that modify it."""
    return Warehouse(
        spark, copytree(story.warehouse.folder.root, str(tmp_path / "copy"))
    )


def collect_distinct_values(df, column):
    return {value for (value,) in to_multiset(df.select(column))}


def test_joins_related_records_that_arrive_in_different_runs(story):
    late_keys = {"new-courier", "unpaid", "paid-early"}
    assert not late_keys & collect_distinct_values(
        story.before[catalog.FCT_PRODUCT_SALES], "order_key"
    )
    assert late_keys <= collect_distinct_values(
        story.warehouse.read(catalog.FCT_PRODUCT_SALES), "order_key"
    )


def test_cancelling_or_redating_order_removes_old_settlement_but_keeps_facts(story):
    before = collect_distinct_values(
        story.before[catalog.DM_SETTLEMENT_REPORT], "settlement_date"
    )
    after = collect_distinct_values(
        story.warehouse.read(catalog.DM_SETTLEMENT_REPORT), "settlement_date"
    )
    assert before - after == {date(2023, 1, 1), date(2022, 8, 1)}
    assert date(2022, 10, 1) in after
    assert "cancelled" in collect_distinct_values(
        story.warehouse.read(catalog.FCT_PRODUCT_SALES), "order_key"
    )


def test_reassigned_delivery_is_paid_to_new_courier_at_new_tier(story):
    september_df = story.warehouse.read(catalog.DM_COURIER_LEDGER).filter(
        "settlement_month = 9"
    )
    assert_rows(september_df.select("courier_id", "courier_order_sum"), [("c3", 100)])


def test_rename_preserves_id_and_updates_historical_periods(story):
    read = story.warehouse.read
    assert collect_distinct_values(
        read(catalog.DM_RESTAURANTS), "id"
    ) == collect_distinct_values(story.before[catalog.DM_RESTAURANTS], "id")
    names = collect_distinct_values(
        read(catalog.DM_SETTLEMENT_REPORT), "restaurant_name"
    )
    assert names == {"Ramen", "Roti & Co"}
    assert "Ivan" in collect_distinct_values(
        read(catalog.DM_COURIER_LEDGER), "courier_name"
    )


def test_product_removed_from_menu_is_retained_or_reassigned(story):
    products_df = stored(
        story.warehouse, catalog.DM_PRODUCTS, "product_id", "restaurant_id"
    )
    assert {("shared", "r3"), ("dropped", "r4")} <= set(to_multiset(products_df))


def test_change_feed_excludes_unchanged_rows_and_periods(story):
    def get_changed_values(table, column):
        return collect_distinct_values(
            story.warehouse.changed_since(table, load_no=1), column
        )

    assert not {"steady", "renamed"} & get_changed_values(
        catalog.FCT_PRODUCT_SALES, "order_key"
    )
    assert date(2022, 6, 1) not in get_changed_values(
        catalog.DM_SETTLEMENT_REPORT, "settlement_date"
    )
    assert 6 not in get_changed_values(catalog.DM_COURIER_LEDGER, "settlement_month")


def test_only_unresolved_rows_remain_pending_or_quarantined(story):
    assert_rows(held_rows(story.warehouse), EXPECTED_HELD_COUNTS)


def test_run_without_new_data_only_updates_load_timestamp(story, copy):
    load_warehouse(copy, story.sources, run_time=at("2023-03-03"))
    for table in DERIVED_TABLES:
        assert list_data_files(copy, table) == list_data_files(story.warehouse, table)
    assert (
        copy.cursors("cdm").load("dm_courier_ledger")["last_loaded_ts"]
        == "2023-03-03 00:00:00"
    )


def test_new_payout_terms_restate_all_periods(story, copy):
    terms = replace(STANDARD_TERMS, processing_fee=Decimal(0))
    load_marts(copy, story.world.now, terms=terms)
    assert collect_distinct_values(
        copy.read(catalog.DM_SETTLEMENT_REPORT), "order_processing_fee"
    ) == {0}


def test_change_staged_by_earlier_run_propagates_to_marts(spark, story, copy, tmp_path):
    dataset = deepcopy(story.world)
    dataset.now = at("2023-03-03")
    dataset.delivery("d-steady", "shortened", "2023-01-04 12:30:00")
    dataset.delivery("d-bad", "nowhere", "2023-01-05 12:30:00", rate=5)
    sources = Sources.in_folder(spark, dataset.write(tmp_path))
    load_warehouse(copy, sources, [catalog.STG_DELIVERIES])
    load_warehouse(copy, sources)
    model = ReferenceModel().run(make_first_day_dataset()).run(story.world).run(dataset)
    for table in DERIVED_TABLES:
        assert_rows(stored(copy, table), model.rows(table.name), table.name)
    assert_rows(
        held_rows(copy),
        [("fct_product_sales", "pending", "no_payment", 2), UNDELIVERED],
    )


def test_identical_poll_updates_staging_without_rewriting_derived_tables(
    spark, story, copy, tmp_path
):
    dataset = deepcopy(story.world)
    dataset.now = at("2023-03-03")
    dataset.delivery("d-steady", "steady", "2022-06-01 12:30:00", "c3")
    dataset.delivery("d-bad", "nowhere", "2023-01-05 12:30:00", rate=6)
    counts = load_warehouse(copy, Sources.in_folder(spark, dataset.write(tmp_path)))
    assert counts[catalog.STG_DELIVERIES].changed_rows == 2
    assert (
        copy.cursors("dds").load("dm_deliveries")["last_loaded_ts"]
        == "2023-03-03 00:00:00"
    )
    for table in DERIVED_TABLES:
        assert list_data_files(copy, table) == list_data_files(story.warehouse, table)
    assert_rows(held_rows(copy), EXPECTED_HELD_COUNTS)


def test_incremental_load_prunes_older_month_partitions(spark, warehouse, tmp_path):
    def add_sale(day):
        order_id = make_object_id(day, 1)
        delivery_id = make_object_id(day, 2)
        dataset.order(order_id, f"{day} 12:00", [("p1", 1, 100)])
        dataset.delivery(delivery_id, order_id, f"{day} 12:30:00")
        dataset.payment(order_id, event_ts=day, p1=(0, 0))

    dataset = make_base_dataset()
    days = ["2022-05-05", "2022-09-09", "2023-02-01", "2023-02-28"]
    for day in days[:-1]:
        add_sale(day)
    load_warehouse(warehouse, Sources.in_folder(spark, dataset.write(tmp_path)))
    old_files = Path(warehouse.folder.root).glob("*/*/filed_month=2022-*/*.parquet")
    original_contents = {file: file.read_bytes() for file in old_files}
    for file in original_contents:
        file.write_bytes(b"made unreadable for this test")

    dataset.now = at("2023-03-02")
    add_sale(days[-1])
    dataset.delivery(
        make_object_id(days[2], 2),
        make_object_id(days[2], 1),
        f"{days[2]} 12:30:00",
        "c2",
        tip="9",
    )
    load_warehouse(warehouse, Sources.in_folder(spark, dataset.write(tmp_path)))
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert len(original_contents) > 20
    for table in catalog.MART_TABLES:
        assert_rows(
            stored(warehouse, table),
            ReferenceModel().run(dataset).rows(table.name),
            table.name,
        )


def test_custom_load_deduplicates_keys_and_quarantines_invalid_rows(copy):
    columns = {"restaurant_id": "string", "order_key": "string"}
    target = Table("dds", "last_orders", columns, ("restaurant_id",))
    load = CustomLoad(
        "last_orders",
        catalog.STG_ORDERS,
        target,
        records.orders,
        version=["order_ts"],
        rules=[Rule("cancelled", "order_status = 'CANCELLED'")],
    )
    first_run = load.run(copy)
    second_run = load.run(copy)
    assert (first_run.inserted_rows, first_run.quarantined_rows, second_run.idle) == (
        2,
        1,
        True,
    )
    assert_rows(stored(copy, target), [("r1", "paid-early"), ("r2", "renamed")])
    assert_rows(copy.quarantine(target), [("r1", "cancelled", "cancelled")])


def test_cursor_does_not_advance_for_source_without_new_rows(
    spark, warehouse, tmp_path
):
    dataset = make_base_dataset()
    table = catalog.DM_TIMESTAMPS
    dataset.sale("o1", "2023-01-01")
    for dataset.now in at("2023-03-02"), at("2023-03-03"):
        dataset.delivery("d2", "o2", str(dataset.now))
        load_warehouse(
            warehouse, Sources.in_folder(spark, dataset.write(tmp_path)), [table]
        )
        cursor_state = warehouse.cursors(table.layer).load(table.name)
        assert ORDERS_CURSOR.position(cursor_state) == at("2023-03-01")
        assert DELIVERIES_CURSOR.position(cursor_state) == dataset.now
    assert warehouse.read(table).count() == 4
