"""Each stream ends with the brute-force result, despite shuffled rows, stops and replays."""

import random
from pathlib import Path

import pytest

from tests.support import model, values
from tests.support.background import started_ahead
from tests.support.compare import assert_rows
from tests.support.model import ReferenceModel
from tests.support.world import at, make_base_dataset, write_rows
from tiffin.plans import detail
from tiffin.plans.views import Preview
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.detail import Deliveries, LinePayments, Products
from tiffin.streaming.marts import CourierLedger, SettlementReport
from tiffin.streaming.staging import BonusEvents, StagedOrders


def check_orders(job, world):
    rows = job.result().collect()
    actual = {
        key: (time, values.parse_json(text), status) for key, text, time, status in rows
    }
    assert actual == {
        key: (time, value, value["final_status"])
        for key, time, value in model.documents(world["order_docs"]).values()
    }
    assert job.result().count() == len(actual)


def check_events(job, world):
    assert_rows(
        job.result(), [event for event in world["bonus_outbox"] if event.id > -1]
    )


def check_deliveries(job, world):
    couriers = ReferenceModel().run(world).tables["dm_couriers"]
    rows = {
        record: model.validate_delivery(record, couriers)
        for record in world["delivery_feed"]
    }
    newest_valid = model.get_latest_records(
        record for record, row in rows.items() if row
    )
    assert_rows(job.result(), [rows[record] for record in newest_valid.values()])
    rejected = [(record.record_no,) for record, row in rows.items() if not row]
    assert_rows(job.warehouse.quarantine(job.table).select("record_no"), rejected)


def check_products(job, world):
    assert_rows(
        job.result(),
        model.build_products(model.versions(world["restaurant_docs"])).values(),
    )


def check_line_payments(job, world):
    lines = model.lines(model.versions(world["order_docs"]))
    paid = model.payments(world["bonus_outbox"])
    assert_rows(
        job.result(), [(*key, *lines[key], *paid[key]) for key in lines if key in paid]
    )


def check_mart(job, world):
    assert_rows(job.result(), ReferenceModel().run(world).rows(job.table.name))


CHECKS = {
    CourierLedger: check_mart,
    SettlementReport: check_mart,
    LinePayments: check_line_payments,
    Products: check_products,
    Deliveries: check_deliveries,
    StagedOrders: check_orders,
    BonusEvents: check_events,
}


def delete_last_commit(job):
    """Leave the checkpoint as a crash right after the last batch's writes would."""
    commits = Path(job.checkpoint, "commits")
    last = max(int(file.name) for file in commits.glob("[0-9]*"))
    for file in (commits / str(last), commits / f".{last}.crc"):
        file.unlink(missing_ok=True)


@pytest.fixture(scope="module")
def runs(request, spark, chaos, chaos_dir, tmp_path_factory):
    static = Preview.of_folder(spark, chaos_dir)
    root = tmp_path_factory.mktemp("streams")

    def run(job_type):
        folder = root / job_type.__name__
        job = job_type(Warehouse(spark, str(folder / "warehouse")), static)
        for part in range(3):
            for source in job.sources:
                rows = random.Random(0).sample(chaos[source], len(chaos[source]))
                write_rows(
                    source,
                    rows[part::3] + rows[:5],
                    folder / source / f"{part}.parquet",
                )
            if part == 1:
                job.start(str(folder), files_per_batch=1).awaitTermination()
                delete_last_commit(job)
        query = job.start(str(folder))
        query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == [1, 2]
        CHECKS[job_type](job, chaos)

    with started_ahead(
        request, "test_shuffled_repeated_and_replayed_rows", run
    ) as futures:
        yield futures


@pytest.mark.parametrize("job_type", CHECKS)
def test_shuffled_repeated_and_replayed_rows(runs, job_type):
    runs[(job_type,)].result()


def test_an_open_order_counts_while_a_delivery_shares_its_instant(
    spark, warehouse, tmp_path
):
    world = make_base_dataset()
    world.sale("open", "2023-01-10", status="OPEN")
    world.delivery("unrelated", "elsewhere", "2023-01-10 12:00:00", "c2")
    job = CourierLedger(warehouse, Preview.of_folder(spark, world.write(tmp_path)))

    def paid_after_arrival(name):
        write_rows(
            "delivery_feed", world["delivery_feed"], tmp_path / "delivery_feed" / name
        )
        world["delivery_feed"].clear()
        job.start(str(tmp_path)).awaitTermination()
        return job.result().select("courier_id")

    assert_rows(paid_after_arrival("first.parquet"), [("c1",)])
    world.now = at("2023-03-02")
    world.delivery("unrelated", "elsewhere", "2023-01-10 12:00:01", "c2")
    assert_rows(paid_after_arrival("second.parquet"), [])


def ingest_batch(job, world, inbox, name):
    for source in job.sources:
        write_rows(source, world[source], inbox / source / f"{name}.parquet")
        world[source].clear()
    job.start(str(inbox)).awaitTermination()


def test_a_repeated_poll_restates_only_orders_of_several_deliveries(
    spark, warehouse, tmp_path, monkeypatch
):
    world = make_base_dataset()
    world.sale("steady", "2023-01-10")
    world.sale("shared", "2023-02-10")
    world.delivery("rival", "shared", "2023-02-10 12:40:00", "c2")
    job = CourierLedger(warehouse, Preview.of_folder(spark, world.write(tmp_path)))
    ingest_batch(job, world, tmp_path, "first")
    assert_rows(
        job.result().select("courier_id", "settlement_month"), [("c1", 1), ("c2", 2)]
    )

    def watched(orders, *parents):
        restated.extend(orders.select("order_key").collect())
        return link(orders, *parents)

    restated, link = [], detail.orders
    monkeypatch.setattr(detail, "orders", watched)
    world.now = at("2023-03-02")
    world.delivery("d-steady", "steady", "2023-01-10 12:30:00")
    world.delivery("d-shared", "shared", "2023-02-10 12:30:00")
    ingest_batch(job, world, tmp_path, "second")
    assert_rows(
        job.result().select("courier_id", "settlement_month"), [("c1", 1), ("c1", 2)]
    )
    assert_rows(restated, [("shared",)])


def test_a_repeated_poll_meets_the_static_tables_of_a_restarted_job(
    spark, warehouse, tmp_path
):
    world = make_base_dataset()
    world.delivery("d-late", "late", "2023-01-10 12:30:00")
    for arrival, paid in ("first", []), ("second", [("c1",)]):
        job = CourierLedger(warehouse, Preview.of_folder(spark, world.write(tmp_path)))
        ingest_batch(job, world, tmp_path, arrival)
        assert_rows(job.result().select("courier_id"), paid)
        world.now = at("2023-03-02")
        world.sale("late", "2023-01-10")
