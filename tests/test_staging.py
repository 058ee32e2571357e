"""Test loading source data into the staging layer."""

import json
from decimal import Decimal

from tests.support import model, values
from tests.support.chaos import DAYS
from tests.support.compare import assert_rows, stored
from tests.support.world import SourceDataset, at, make_base_dataset
from tiffin import catalog
from tiffin.jobs import staging as jobs
from tiffin.jobs.extraction import normalize_documents
from tiffin.loads.staging import (
    SYSTEMS,
    load_ranks_incrementally,
    load_documents,
    load_staging,
)
from tiffin.loads.takeover import resume_workflows, row_lineage, take_over
from tiffin.loads.warehouse import load_warehouse
from tiffin.plans.views import Preview, StoredView
from tiffin.reports.sales import order_lines
from tiffin.sources.tables import Sources


def collect_staging_rows(df):
    return model.normalize_staging_rows(df.collect())


def test_initial_load_stages_full_latest_documents_with_sorted_keys(
    spark, chaos, chaos_dir
):
    def assert_keys_sorted(pairs):
        assert [key for key, _ in pairs] == sorted(key for key, _ in pairs)

    for job, expected in {
        jobs.stg_users: model.documents(chaos["user_docs"]),
        jobs.stg_restaurants: model.documents(chaos["restaurant_docs"]),
        jobs.stg_orders: model.documents(chaos["order_docs"]),
        jobs.stg_couriers: model.couriers(chaos["courier_pages"]),
        jobs.stg_deliveries: model.deliveries(chaos["delivery_feed"]),
    }.items():
        staged_df = job(spark, chaos_dir)
        assert collect_staging_rows(staged_df) == expected
        for _, text, _ in staged_df.collect():
            assert "\\u" not in text
            json.loads(text, object_pairs_hook=assert_keys_sorted)


def test_normalization_keeps_every_well_formed_version(spark, chaos, chaos_dir):
    def normalize(document):
        unwrapped = values.unwrap_extended_json(json.loads(document))
        return json.dumps(unwrapped, sort_keys=True, ensure_ascii=False)

    valid_rows = [
        row for row in chaos["restaurant_docs"] if values.parse_json(row.document)
    ]
    expected = [
        (key, update_ts, normalize(document)) for key, update_ts, document in valid_rows
    ]
    assert_rows(normalize_documents(spark, chaos_dir), expected)


def test_incremental_loads_match_full_load_and_rerun_is_noop(
    spark, warehouse, chaos, chaos_dir
):
    sources = Sources.in_folder(spark, chaos_dir)
    tables = (catalog.STG_ORDERS, *SYSTEMS["couriers"], catalog.STG_BONUS_EVENTS)
    for snapshot in (sources.as_of(DAYS[3]), sources, sources):
        load_staging(warehouse, snapshot, tables)
    orders, couriers, deliveries, events = map(warehouse.read, tables)
    assert collect_staging_rows(orders) == model.documents(chaos["order_docs"])
    assert collect_staging_rows(couriers) == model.couriers(chaos["courier_pages"])
    assert collect_staging_rows(deliveries) == model.deliveries(chaos["delivery_feed"])
    assert_rows(events, [event for event in chaos["bonus_outbox"] if event.id > -1])
    assert [warehouse.statistics(table).loads for table in tables] == [2, 2, 2, 2]
    assert not warehouse.exists(catalog.STG_USERS)


def test_rejects_are_quarantined_unchanged_and_advance_cursor(
    spark, warehouse, tmp_path
):
    dataset = make_base_dataset()
    dataset.now = at("2023-04-01")
    # The truncated document and the error page are synthetic test data.
    dataset.add("user_docs", "u1", dataset.now, '{"name": "cut')
    dataset.page(9, 0, "<html>")
    dataset.page(9, 50, [{"name": "No id"}])
    dataset.delivery(None, "o1", "2023-04-01 10:00:00")
    tables = (catalog.STG_USERS, *SYSTEMS["couriers"])
    load_staging(warehouse, Sources.in_folder(spark, dataset.write(tmp_path)), tables)
    users, couriers, deliveries = map(warehouse.quarantine, tables)
    assert_rows(users, [("u1", '{"name": "cut', dataset.now, "malformed_document")])
    assert_rows(
        couriers.select("object_value", "failed_rules"),
        [("<html>", "malformed_page"), ('{"name":"No id"}', "id_missing")],
    )
    assert_rows(deliveries.select("order_id", "failed_rules"), [("o1", "id_missing")])
    assert warehouse.cursors("stg").load("stg_users") == {
        "last_loaded_ts": "2023-04-01 00:00:00"
    }


def test_capped_batches_include_all_ties_and_preserve_microseconds(
    spark, warehouse, tmp_path
):
    dataset = SourceDataset()
    timestamps = [
        "2022-01-01",
        *["2023-01-01 00:00:00.000001"] * 3,
        "2023-01-01 00:00:00.000002",
    ]
    for i, dataset.now in enumerate(map(at, timestamps)):
        dataset.user(f"u{i}")
    versions = Sources.in_folder(spark, dataset.write(tmp_path))["user_docs"]
    while not load_documents(warehouse, catalog.STG_USERS, versions, cap=2).idle:
        pass
    changes_df = warehouse.changed_since(catalog.STG_USERS).select(
        "object_id", "load_no"
    )
    assert_rows(changes_df, [("u1", 1), ("u2", 1), ("u3", 1), ("u4", 2)])


def test_snapshot_load_captures_updates_missed_by_id_cursor(spark, warehouse, tmp_path):
    def make_rank_sources(**rank_ids):
        dataset = SourceDataset()
        for name, rank_id in rank_ids.items():
            dataset.add("bonus_ranks", rank_id, name, Decimal(1), Decimal(0))
        return Sources.in_folder(spark, dataset.write(tmp_path))

    load_ranks_incrementally(
        warehouse,
        make_rank_sources(old=1, same=2, gone=3)["bonus_ranks"],
        batch_limit=5,
    )
    updated_sources = make_rank_sources(new=1, same=2, added=4)
    load_ranks_incrementally(warehouse, updated_sources["bonus_ranks"], batch_limit=5)
    load_staging(warehouse, updated_sources, [catalog.STG_RANKS])
    changes_df = warehouse.changed_since(catalog.STG_RANKS, load_no=1).select(
        "name", "load_no"
    )
    assert_rows(changes_df, [("added", 2), ("new", 3)])
    assert_rows(
        stored(warehouse, catalog.STG_RANKS, "name"),
        zip(["new", "same", "gone", "added"]),
    )


def test_parsing_is_independent_of_document_size_and_formatting(
    spark, warehouse, tmp_path
):
    # Synthetic documents that stress the JSON parser.
    unknown_fields = {
        "long text": f'"x": "{"a" * 21_000_000}"',
        "long key": f'"{"k" * 60_000}": 1',
        "long number": f'"x": {"7" * 1200}',
        "deep": f'"x": {"[" * 1100}{"]" * 1100}',
        "very deep": f'"x": {"[" * 60_000}{"]" * 60_000}',
    }
    couriers = [
        '{"_id":1.0,"name":1.50,"x":[2.0,1e400]}',
        f'{{"_id":1,"name":1e2,"x":{"9" * 43}}}',
    ]
    dataset = SourceDataset()
    for name, field in unknown_fields.items():
        dataset.add("user_docs", name, dataset.now, f'{{{field}, "name": "{name}"}}')
    dataset.page(1, 0, f"[{', '.join(couriers)}]")
    order = """{"user": {"id": {"$oid": 5, "$oid": "u1"}},
        "final_status": {"$date": "2024-02-30T00:00:00Z"},
        "order_items": [{"price": 1.234567890123456789e13}]}"""
    dataset.add("order_docs", "o1", dataset.now, order)
    dataset.restaurant("r1", "Ramen", p1="1.004996")
    sources = Sources.in_folder(spark, dataset.write(tmp_path))
    tables = catalog.DM_USERS, catalog.DM_COURIERS, catalog.DM_PRODUCTS
    load_warehouse(warehouse, sources, [*tables, catalog.STG_ORDERS])

    assert_rows(stored(warehouse, catalog.STG_COURIERS, "object_value"), zip(couriers))
    for name, text, _ in stored(warehouse, catalog.STG_USERS).collect():
        assert text.count(unknown_fields[name]) == 1
    expected_line = (
        "u1",
        '{"$date":"2024-02-30T00:00:00Z"}',
        Decimal("12345678901234.56789"),
    )
    for view in StoredView(warehouse), Preview(sources):
        users_df, couriers_df, products_df = view.tables(*tables)
        assert_rows(users_df.select("user_name"), zip(unknown_fields))
        assert_rows(couriers_df, [("1.0", "1.50"), ("1", "1e2")])
        assert_rows(products_df.select("product_price"), [(1,)])
        assert_rows(
            order_lines(view).select("user_id", "order_status", "price"),
            [expected_line],
        )


def test_repeated_takeover_does_not_revert_rows_or_cursor(spark, warehouse, tmp_path):
    dataset = SourceDataset()
    for day, users in (1, "aab"), (2, "b"), (3, "bc"):
        dataset.now = at(f"2023-01-0{day}")
        for user in users:
            dataset.user(user)
    dataset.add(
        "wf_settings", 1, "stg_users", '{"last_loaded_ts": "2023-01-02 00:00:00"}'
    )
    sources = Sources.in_folder(spark, dataset.write(tmp_path))
    dumps = {"stg_users": sources.as_of(dataset.now)["user_docs"]}
    imports = take_over(warehouse, dumps, sources["wf_settings"])
    resume_workflows(warehouse, sources, dumps)
    take_over(warehouse, dumps, sources["wf_settings"])
    assert_rows(
        row_lineage(warehouse, dumps, imports).drop("workflow_key"),
        [
            ("a", 2, "imported", at("2023-01-01")),
            ("b", 2, "replaced", dataset.now),
            ("c", 0, "loaded", dataset.now),
        ],
    )
    assert warehouse.cursors("stg").load("stg_users") == {
        "last_loaded_ts": "2023-01-03 00:00:00"
    }
