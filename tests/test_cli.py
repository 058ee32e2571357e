"""End-to-end CLI tests, from the initial load to the payout export."""

from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.compare import assert_rows
from tests.support.world import SourceDataset, make_five_order_dataset, write_rows
from tiffin.cli import REPORTS, main
from tiffin.plans.views import Preview, StoredView
from tiffin.runtime.session import parallel_map
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.detail import Products


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    return make_five_order_dataset().write(tmp_path_factory.mktemp("cli"))


@pytest.fixture(scope="module")
def root(spark, sources, tmp_path_factory):
    root_dir = str(tmp_path_factory.mktemp("warehouse"))
    assert (
        main(
            [
                "stage",
                "--sources",
                sources,
                "--warehouse",
                root_dir,
                "--system",
                "bonus",
            ]
        )
        == 0
    )
    assert not Path(root_dir, "stg", "stg_orders").exists()
    for command in (["stage", "--sources", sources], ["detail"], ["marts"], ["init"]):
        assert main([*command, "--warehouse", root_dir]) == 0
    return root_dir


@pytest.fixture
def output(spark, tmp_path):
    def run_cli(*args):
        assert main([*args, "--output", str(tmp_path / "output")]) == 0
        return spark.read.parquet(str(tmp_path / "output"))

    return run_cli


def test_load_reports_control_totals(output, sources, root):
    totals_df = output(
        "load", "--sources", sources, "--warehouse", root, "--run-time", "2023-03-01"
    )
    by_table = {
        row.table_name: (row.row_count, row.control_sum) for row in totals_df.collect()
    }
    assert len(by_table) == 18
    assert by_table["dm_timestamps"] == (9, None)
    assert by_table["stg_bonus_users"] == (0, None)
    assert by_table["dm_settlement_report"] == (1, Decimal("1212.88"))


def test_run_log_records_row_counts(output, root):
    log_df = output("runs", "--warehouse", root).filter(
        "table_name = 'dm_orders' and not idle"
    )
    assert_rows(
        log_df.select("inserted_rows", "pending_rows", "stored_rows"), [(4, 1, 4)]
    )


def test_audit_finds_no_drift_after_full_load(output, sources, root):
    assert_rows(output("audit", "--sources", sources, "--warehouse", root), [])


def test_parameter_binding_prevents_sql_injection(output, root):
    sql = "select courier_id from dm_couriers where courier_name in (:a, :b)"
    parameters = ["--param", "a", "O'Neil", "--param", "b", "') or ('' = '"]
    assert_rows(output("sql", sql, "--warehouse", root, *parameters), [("c1",)])


def test_report_runs_against_warehouse(output, root):
    unloaded_df = output("report", "unloaded_orders", "--warehouse", root)
    assert_rows(unloaded_df, [("o4", "CLOSED", False, False, False, True)])


def test_reports_match_between_stored_view_and_preview(spark, sources, root):
    stored = StoredView(Warehouse(spark, root))
    preview = Preview.of_folder(spark, sources)

    def assert_report_matches(name):
        assert_rows(REPORTS[name](stored), REPORTS[name](preview), name)

    parallel_map(spark, assert_report_matches, REPORTS)


def test_payout_export_is_partitioned_by_month(root, tmp_path, capsys):
    assert main(["export-payouts", str(tmp_path), "--warehouse", root]) == 0
    export_dir = Path(capsys.readouterr().out.strip())
    [file] = export_dir.glob("settlement_year=2023/settlement_month=1/*.csv")
    assert '"2","c2","Иван","300.00","0.00","300.00"' in file.read_text("utf-8")


def test_strict_load_fails_and_reports_violated_rule(spark, tmp_path, capsys):
    dataset = make_five_order_dataset()
    dataset.add("bonus_ranks", 1, "Crumb", Decimal(-1), Decimal(0))
    path_args = [
        "--sources",
        dataset.write(tmp_path),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    assert main(["load", *path_args, "--table", "stg_ranks_snapshot", "--strict"]) == 1
    assert "percent_negative (1)" in capsys.readouterr().err


def test_export_fails_without_output_when_warehouse_is_missing(spark, tmp_path, capsys):
    assert (
        main(["export-payouts", str(tmp_path), "--warehouse", str(tmp_path / "typo")])
        == 1
    )
    assert "no warehouse" in capsys.readouterr().err and not list(tmp_path.iterdir())


def test_builtin_job_accepts_typed_parameters(output, sources):
    args = ["job", "upsert_listed_columns", "--sources", sources, "--param"]
    assert_rows(
        output(*args, "cut", "2020-01-01").select("action"), [("inserted",)] * 4
    )
    assert main([*args, "misspelt", "1"]) == 1


def test_stream_breaks_ties_across_restarts(spark, tmp_path):
    dataset = SourceDataset()
    root = str(tmp_path / "warehouse")
    for name, price in ("b", 2), ("c", 3), ("a", 1):
        dataset.restaurant("r1", name, p1=price)
        path = tmp_path / "restaurant_docs" / f"{name}.parquet"
        write_rows("restaurant_docs", dataset["restaurant_docs"][-1:], path)
        assert (
            main(
                ["stream", "dm_products", "--inbox", str(tmp_path), "--warehouse", root]
            )
            == 0
        )
    # All three versions share a timestamp, so the JSON that sorts last wins, whenever it arrived.
    assert_rows(
        Products(Warehouse(spark, root)).result().select("product_price"), [(3,)]
    )
