"""Test source connectors without a server. URLs, keys and malformed responses are synthetic."""

import io
import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from uuid import uuid4

import pytest

from tests.support.compare import assert_rows, to_multiset, stored
from tests.support.frames import create_df
from tiffin import catalog
from tiffin.loads.staging import load_documents
from tiffin.operators.rules import RejectedBatch
from tiffin.plans import pages, records
from tiffin.sources import exports, paged
from tiffin.sources.live import (
    LiveSystems,
    connector_collection_reader,
    export_collection_reader,
)
from tiffin.sources.paged import PagedService, poll_service
from tiffin.sources.tables import SCHEMAS
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.sync import start_periodic_sync, sync

NOON = datetime(2024, 3, 10, 12)
URL = "https://couriers.invalid"


def listing(size, broken=()):
    """Return a fake API with ``size`` couriers. An offset fails once per entry in ``broken``."""
    failures = list(broken)

    def fetch(url, headers, params):
        assert (headers, params["sort_field"]) == ({"X-Key": "made-up"}, "id")
        if params["offset"] in failures:
            failures.remove(params["offset"])
            if len(failures) % 2:
                raise TimeoutError
            return '{"error": "busy"}'
        courier_ids = range(size)[params["offset"] :][: params["limit"]]
        return json.dumps([{"_id": str(courier_id)} for courier_id in courier_ids])

    return PagedService(URL, {"X-Key": "made-up"}, fetch=fetch, pause_seconds=0)


@pytest.mark.parametrize(("size", "readers"), [(0, 2), (50, 1), (101, 2), (420, 3)])
def test_poll_returns_each_record_once(spark, size, readers):
    records_df = pages.extract_poll_records(
        poll_service(spark, listing(size), 7, NOON, readers), records.COURIER_SCHEMA
    )
    assert_rows(
        records_df.selectExpr("poll_id", "int(record._id)"),
        [(7, n) for n in range(size)],
    )


def test_failed_pages_are_retried_and_reported_when_retries_are_exhausted(spark):
    pages_df = poll_service(
        spark, listing(200, broken=[50, 50, 100, 100, 100]), 7, NOON, readers=2
    )
    assert pages.extract_poll_records(pages_df, records.COURIER_SCHEMA).count() == 150
    assert_rows(pages.unanswered_offsets(pages_df), [(7, 100, 3)])


def test_unavailable_service_raises_and_unpaginated_service_is_requested_once():
    unavailable = PagedService(URL, fetch=lambda *args: None, pause_seconds=0)
    with pytest.raises(ConnectionError, match="5 pages in a row"):
        list(unavailable.walk(0, 1))
    unpaged = PagedService(
        URL, page_size=None, fetch=lambda url, _, params: json.dumps([*params])
    )
    assert list(unpaged.walk(0, 1)) == [(0, 0, '["sort_field", "sort_direction"]')]


def test_requests_include_headers_and_encoded_parameters(monkeypatch):
    def fake_urlopen(request, timeout):
        return io.BytesIO(f"{request.full_url} {request.headers}".encode())

    monkeypatch.setattr(paged, "urlopen", fake_urlopen)
    body = paged.http_get(
        "https://couriers.invalid/list", {"Key": "k"}, {"from": "1 2&3"}
    )
    assert body == "https://couriers.invalid/list?from=1%202%263 {'Key': 'k'}"


@pytest.fixture
def bonus_database(spark):
    """Return JDBC options for an in-memory Derby database in Spark's JVM, and an insert helper."""
    null_log_stream = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_log_stream)
    options = {"url": f"jdbc:derby:memory:bonus_{uuid4().hex};create=true"}

    def insert(table, rows):
        df = create_df(spark, SCHEMAS[f"bonus_{table}"], rows)
        writer = df.toDF(*map(str.upper, df.columns)).write.format("jdbc")
        writer.options(**options, dbtable=table).mode("append").save()

    return options, insert


def test_order_import_writes_typed_table_and_rejects(spark, tmp_path):
    order = {
        "_id": {"$oid": "o1"},
        "update_ts": {"$date": "2024-03-10T12:00:00.5Z"},
        "date": "never",
        "user": {"id": "u1"},
        "order_items": [
            {"id": "p1", "quantity": "2", "price": 0.1},
            {"quantity": 1.5},
            7,
        ],
    }
    export, table, rejects = (
        tmp_path / name for name in ("orders.json", "table", "rejects")
    )
    export.write_text(
        "\n".join([json.dumps(order), json.dumps(order), "{}", '{"_id": "cut', "[]"])
    )
    orders = exports.import_orders(spark, str(export), str(table), str(rejects))
    summary = ("o1", NOON.replace(microsecond=500000), None, None, None, "u1", 3, 2)
    assert_rows(
        exports.order_summaries(orders), [summary, summary, (*[None] * 6, 0, 0)]
    )
    assert orders.filter("order_key = 'o1'").first()["items"][0] == (
        "p1",
        2,
        Decimal("0.1"),
    )
    assert_rows(spark.read.text(str(rejects)), [('{"_id": "cut',), ("[]",)])


def test_connector_reader_converts_rows_to_documents(spark, tmp_path):
    users = create_df(
        spark, "_id int, name string, update_ts timestamp_ntz", [(1, None, NOON)]
    )
    users.write.parquet(str(tmp_path / "users"))
    read = connector_collection_reader(
        "parquet", {"path": f"{tmp_path}/{{collection}}"}
    )
    document = '{"_id":1,"name":null,"update_ts":"2024-03-10 12:00:00"}'
    documents = read(spark, "users", catalog.HISTORY_START)
    assert_rows(documents, [("1", NOON, document)])


def test_tz_aware_timestamps_keep_order_across_dst_transition(
    spark, settings, tmp_path
):
    settings({"spark.sql.session.timeZone": "Europe/Berlin"})
    timestamps = [datetime(2024, 10, 27, 0, 50), datetime(2024, 10, 27, 1, 10)]
    rows = enumerate(ts.replace(tzinfo=UTC) for ts in timestamps)
    create_df(spark, "_id int, update_ts timestamp", rows).write.parquet(
        str(tmp_path / "users")
    )
    read = connector_collection_reader(
        "parquet", {"path": f"{tmp_path}/{{collection}}"}
    )
    assert_rows(read(spark, "users", NOON).select("update_ts"), zip(timestamps))
    assert_rows(
        read(spark, "users", timestamps[0]).select("update_ts"), zip(timestamps[1:])
    )


def test_malformed_lines_fail_strict_load_and_each_file_is_read_once(
    spark, warehouse, tmp_path
):
    def load(target):
        versions = export_collection_reader(str(tmp_path))(spark, "users", NOON)
        return load_documents(target, catalog.STG_USERS, versions)

    def make_line(key, day):
        return json.dumps({"_id": key, "update_ts": f"2024-03-0{day} 00:00:00"}) + "\n"

    (tmp_path / "users").mkdir()
    (tmp_path / "users/1.json").write_text(
        make_line("good", 5) + '{"_id": "cut\n{"_id": "timeless"}'
    )
    with pytest.raises(
        RejectedBatch, match=r"malformed_document \(1\), time_missing \(1\)"
    ):
        load(Warehouse(spark, warehouse.folder.root, strict=True))
    assert_rows(stored(warehouse, catalog.STG_USERS), [])
    assert load(warehouse).quarantined_rows == 2
    rejects = warehouse.quarantine(catalog.STG_USERS).select("object_value")
    assert_rows(rejects, [('{"_id": "cut',), ('{"_id": "timeless"}',)])

    (tmp_path / "users/1.json").write_text(
        make_line("only seen by a second reading", 6)
    )
    (tmp_path / "users/2.json").write_text(make_line("late", 1) + make_line("good", 1))
    load(warehouse)
    staged_df = stored(warehouse, catalog.STG_USERS, "object_id", "day(update_ts)")
    assert_rows(staged_df, [("good", 5), ("late", 1)])


def test_sync_backfills_records_after_outage_or_failed_page(spark, warehouse):
    def sync_on_day(day, failing_offset=None):
        def fetch(url, headers, params):
            timestamps = (str(NOON + timedelta(days)) for days in range(day + 1))
            rows = [
                {"_id": t, "delivery_id": t}
                for t in timestamps
                if t >= params.get("from", "")
            ]
            page = json.dumps(rows[params["offset"] :][: params["limit"]])
            return None if params["offset"] == failing_offset else page

        systems = LiveSystems(
            lambda *args: create_df(spark, SCHEMAS["user_docs"], []),
            lambda _, name, after: create_df(spark, SCHEMAS[f"bonus_{name}"], []),
            PagedService(URL, page_size=3, fetch=fetch, pause_seconds=0),
            readers=1,
        )
        counts = sync(warehouse, systems, NOON + timedelta(day))
        return counts[catalog.STG_DELIVERIES].stored_rows

    assert [sync_on_day(0), sync_on_day(10, failing_offset=0), sync_on_day(20)] == [
        1,
        9,
        21,
    ]
    lost_pages = [
        (name, NOON + timedelta(10), 0, 3) for name in ("couriers", "deliveries")
    ]
    assert_rows(stored(warehouse, catalog.LOST_PAGES), lost_pages)


def test_sync_ingests_changes_from_all_three_systems(
    spark, warehouse, tmp_path, bonus_database
):
    def fetch(url, headers, params):
        courier = {"_id": "c1", "name": params["sort_field"]}
        delivery = {
            "delivery_id": "d1",
            "address": params.get("from"),
            "rate": "4",
            "tip_sum": 1.5,
        }
        return json.dumps(
            [] if params["offset"] else [courier if "couriers" in url else delivery]
        )

    def write_export(collection, key, update_ts):
        (tmp_path / collection).mkdir(exist_ok=True)
        line = json.dumps({"_id": {"$oid": key}, "update_ts": {"$date": update_ts}})
        (tmp_path / collection / f"{key}.json").write_text(line)

    options, insert = bonus_database
    service = {"url": "https://api.invalid/", "fetch": fetch}
    systems = LiveSystems.from_settings(
        {"orders": {"exports": str(tmp_path)}, "bonus": options, "couriers": service}
    )
    for collection in ("orders", "users", "restaurants"):
        write_export(collection, "first", "2024-03-01T00:00:00Z")
    insert("ranks", [(1, "Crumb", Decimal(1), Decimal(0))])
    insert("users", [(1, "first")])
    insert("outbox", [(1, NOON, "a", "{}")])
    sync(warehouse, systems, NOON)
    delivery = records.deliveries(warehouse.read(catalog.STG_DELIVERIES))
    expected = (NOON, "2024-03-03 12:00:00", 4, Decimal("1.5"))
    assert_rows(delivery.select("update_ts", "address", "rate", "tip_sum"), [expected])

    write_export("orders", "second", "2024-03-02T00:00:00Z")
    insert("outbox", [(2, NOON, "b", "{}")])
    query = start_periodic_sync(warehouse, systems)
    while not query.lastProgress:
        query.awaitTermination(1)
    query.stop()
    counts = [stored(warehouse, table).count() for table in catalog.STAGING_TABLES]
    assert counts == [1, 1, 2, 1, 1, 1, 1, 2]
    assert warehouse.changed_since(catalog.STG_BONUS_EVENTS, load_no=1).count() == 1


def test_pages_of_one_poll_are_distributed_across_partitions(
    spark, settings, many_partitions
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    bodies = ['[{"_id": "c"}]'] * 200 + ["[]", '[{"_id": "past the end"}]']
    rows = [(page, 7, NOON, page * 50, body) for page, body in enumerate(bodies)]
    pages_df = create_df(spark, SCHEMAS["courier_pages"], rows)
    for result_df in pages.filter_before_poll_end(pages_df), pages.extract_poll_records(
        pages_df, records.COURIER_SCHEMA
    ):
        partition_sizes = to_multiset(result_df.selectExpr("spark_partition_id()"))
        assert partition_sizes.total() == 200 and max(partition_sizes.values()) < 100
