"""Tests for multi-run jobs, checked against the brute-force reference model."""

from tests.support import model, values
from tests.support.compare import assert_rows
from tests.support.model import ReferenceModel
from tiffin.catalog import PUBLISHED_TABLES
from tiffin.jobs import drills, replays
from tiffin.reports.drift import AUDITED_TABLES
from tiffin.reports.status import CONTROL_COLUMNS
from tiffin.runtime.session import parallel_map


def test_incremental_loads_and_restarts_match_reference_model(spark, chaos, chaos_dir):
    jobs = (
        replays.warehouse_incremental_load,
        replays.settlement_refresh,
        replays.ledger_refresh,
        drills.warehouse_restart,
        replays.load_run_log,
        replays.warehouse_drift_audit,
    )
    results = parallel_map(spark, lambda job: job(spark, chaos_dir).collect(), jobs)
    sales_rows, settlement_rows, ledger_rows, restart_rows, run_log, drift_rows = (
        results
    )
    first_load = ReferenceModel().run(chaos, replays.DEFAULT_CUTOFF)
    full_load = ReferenceModel().run(chaos)
    second_load = ReferenceModel().run(chaos, replays.DEFAULT_CUTOFF).run(chaos)

    assert set(second_load.rows("fct_product_sales")) > set(
        full_load.rows("fct_product_sales")
    )
    assert_rows(sales_rows, second_load.rows("fct_product_sales"))
    assert_rows(
        settlement_rows,
        model.compute_restatements(first_load, second_load, "dm_settlement_report"),
    )
    assert_rows(
        ledger_rows,
        model.compute_restatements(first_load, second_load, "dm_courier_ledger"),
    )
    assert_rows(restart_rows, full_load.rows("dm_settlement_report"))
    table_names = [table.name for table in PUBLISHED_TABLES]
    assert_rows(
        run_log,
        model.build_run_log(chaos, [replays.DEFAULT_CUTOFF, None, None], table_names),
    )
    for table in AUDITED_TABLES:
        expected = model.compute_drift(
            second_load, full_load, table, CONTROL_COLUMNS.get(table)
        )
        assert_rows(
            [row for row in drift_rows if row.table_name == table.name], expected
        )


def test_surrogate_ids_are_unique_and_stable_across_loads(spark, chaos, chaos_dir):
    rows = replays.stable_surrogate_ids(spark, chaos_dir).collect()
    initial_deliveries = model.get_latest_records(
        model.get_sources_as_of(chaos, replays.DEFAULT_CUTOFF)["delivery_feed"]
    )
    all_deliveries = model.get_latest_records(chaos["delivery_feed"])
    assert_rows(
        [row[:2] for row in rows],
        [(key, key in initial_deliveries) for key in all_deliveries],
    )
    assert all(
        row.first_id == (row.final_id if row.in_first_run else None) for row in rows
    )
    assert len({row.final_id for row in rows} - {None}) == len(rows)


def test_strict_loads_commit_only_valid_batches(spark, chaos, chaos_dir):
    def count_malformed(table):
        recent_rows = [
            row
            for row in chaos[table]
            if row.update_ts and row.update_ts > model.HISTORY_START
        ]
        return sum(values.parse_json(row.document) is None for row in recent_rows)

    couriers = ReferenceModel().run(chaos).tables["dm_couriers"]
    invalid_counts = {
        "stg_users": count_malformed("user_docs"),
        "stg_restaurants": count_malformed("restaurant_docs"),
        "stg_orders": count_malformed("order_docs"),
        "stg_ranks_snapshot": 3,
        "stg_bonus_users": 0,
        "dm_couriers": len(model.couriers(chaos["courier_pages"])) - len(couriers),
        "dm_deliveries": sum(
            record.courier_id in couriers
            and not model.validate_delivery(record, couriers)
            for record in model.get_latest_records(chaos["delivery_feed"]).values()
        ),
    }
    row_counts = {
        "stg_users": len(model.documents(chaos["user_docs"])),
        "stg_restaurants": len(model.documents(chaos["restaurant_docs"])),
        "stg_bonus_users": len(chaos["bonus_users"]),
    }
    expected = [
        (name, count, not count, 0 if count else row_counts[name])
        for name, count in invalid_counts.items()
    ]
    assert_rows(drills.strict_load_verdicts(spark, chaos_dir), expected)
