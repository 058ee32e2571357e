"""Load, query and maintain a food-delivery warehouse."""

from __future__ import annotations

import json
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tiffin.catalog import ALL_TABLES, DM_COURIER_LEDGER, PUBLISHED_TABLES
from tiffin.jobs import find_jobs
from tiffin.loads.detail import load_detail
from tiffin.loads.journal import record_run, read_run_log
from tiffin.loads.marts import load_marts
from tiffin.loads.staging import SYSTEMS, WORKFLOWS, load_staging
from tiffin.loads.takeover import take_over
from tiffin.loads.warehouse import load_warehouse, now
from tiffin.operators.rules import RejectedBatch
from tiffin.plans.views import Preview, StoredView
from tiffin.reports import loyalty, payouts, quality, reconciliation, sales, status
from tiffin.reports.ad_hoc import run_sql
from tiffin.reports.drift import detect_drift
from tiffin.reports.payout_export import write_export
from tiffin.runtime.scratch import Scratch
from tiffin.runtime.session import build_session
from tiffin.sources.live import LiveSystems
from tiffin.sources.tables import Sources
from tiffin.storage.warehouse import UnfinishedWrite, Warehouse
from tiffin.streaming.detail import Deliveries, LinePayments, Products
from tiffin.streaming.marts import CourierLedger, SettlementReport
from tiffin.streaming.staging import BonusEvents, StagedOrders
from tiffin.streaming.sync import start_periodic_sync, repeat, sync

Command = Callable[[SparkSession, Namespace], DataFrame | None]

TABLES = {table.name: table for table in ALL_TABLES}
STREAMS = {
    job.table.name: job
    for job in (
        StagedOrders,
        BonusEvents,
        Deliveries,
        Products,
        LinePayments,
        SettlementReport,
        CourierLedger,
    )
}
REPORTS = {
    report.__name__: report
    for report in (
        quality.delivery_rule_counts,
        quality.rejected_ledger_rows,
        quality.duplicate_keys,
        quality.orphan_references,
        reconciliation.unloaded_orders,
        reconciliation.unmatched_lines_and_payments,
        reconciliation.settlement_coverage,
        reconciliation.menu_price_gaps,
        payouts.ledger_method_gap,
        payouts.courier_tier_outlook,
        payouts.restaurant_monthly_statement,
        payouts.monthly_platform_margin,
        sales.order_lines,
        sales.sales_wide,
        sales.top_products,
        sales.delivery_time_quantiles,
        loyalty.bonus_payment_lines,
        loyalty.bonus_daily_balance,
        loyalty.user_bonus_ranks,
        loyalty.linked_user_accounts,
    )
}
MAX_DISPLAY_ROWS = 50

_PARAMETER_TYPES = {
    str: str,
    int: int,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


class UsageError(ValueError):
    """Raised when command-line arguments refer to something that does not exist."""


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, strict=getattr(args, "strict", False))


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Open a warehouse, failing if it has no tables so a mistyped path is not read as empty."""
    warehouse = _warehouse(spark, args)
    if not any(map(warehouse.exists, ALL_TABLES)):
        raise UsageError(f"there is no warehouse in {args.warehouse}")
    return warehouse


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create missing tables, leaving existing ones unchanged."""
    warehouse = _warehouse(spark, args)
    for table in PUBLISHED_TABLES:
        warehouse.create(table)


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring all layers up to date with landed sources, and report control totals."""
    warehouse = _warehouse(spark, args)
    sources = Sources.in_folder(spark, args.sources)
    tables = [TABLES[name] for name in args.table] or PUBLISHED_TABLES
    if args.continuous:
        load = partial(load_warehouse, warehouse, sources, tables)
        repeat(warehouse, "load", load).awaitTermination()
    else:
        load_warehouse(warehouse, sources, tables, args.run_time)
    return status.control_totals(warehouse)


def _stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load only the staging layer, from all or selected source systems."""
    warehouse = _warehouse(spark, args)
    tables = [table for system in args.system or SYSTEMS for table in SYSTEMS[system]]
    counts = load_staging(warehouse, Sources.in_folder(spark, args.sources), tables)
    record_run(warehouse, counts, now())
    return status.staging_status(warehouse)


def _detail(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load only the dimension and fact tables, from the stored staging layer."""
    warehouse = _open_existing_warehouse(spark, args)
    record_run(warehouse, load_detail(warehouse), now())
    return status.detail_status(warehouse)


def _marts(spark: SparkSession, args: Namespace) -> None:
    """Refresh only the marts, from the stored detail layer."""
    warehouse = _open_existing_warehouse(spark, args)
    run_time = args.run_time or now()
    record_run(warehouse, load_marts(warehouse, run_time), run_time)


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Stage changes from the live systems configured in a JSON settings file."""

    def expand_env_vars(section: dict) -> dict:
        return {
            k: os.path.expandvars(v) if isinstance(v, str) else v
            for k, v in section.items()
        }

    settings = json.loads(
        Path(args.settings).read_text("utf-8"), object_hook=expand_env_vars
    )
    warehouse = _warehouse(spark, args)
    systems = LiveSystems.from_settings(settings)
    if args.continuous:
        start_periodic_sync(warehouse, systems).awaitTermination()
    else:
        sync(warehouse, systems, args.run_time, args.backfill)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream files from an inbox folder into a live-layer table."""
    job = STREAMS[args.name](_warehouse(spark, args))
    job.start(args.inbox, args.continuous, args.files_per_batch).awaitTermination()


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report on a warehouse, or directly on landed sources."""
    if args.sources:
        view = Preview.of_folder(spark, args.sources)
    else:
        view = StoredView(_open_existing_warehouse(spark, args))
    return REPORTS[args.name](view)


def _job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in job on landed sources, without modifying any existing warehouse."""
    job = find_jobs()[args.name]
    type_hints = get_type_hints(job)
    for name, _ in args.param:
        if type_hints.get(name) not in _PARAMETER_TYPES:
            raise UsageError(
                f"{args.name} has no parameter {name} that can be set here"
            )
    params = {
        name: _PARAMETER_TYPES[type_hints[name]](text) for name, text in args.param
    }
    return job(spark, args.sources, **params)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL query against the stored tables."""
    return run_sql(
        _open_existing_warehouse(spark, args), args.statement, dict(args.param)
    )


def _held(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the quarantined and pending rows of each table, by rule."""
    return status.held_rows(_open_existing_warehouse(spark, args))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the courier ledger as monthly CSV files, and print the output path."""
    ledger_df = StoredView(_open_existing_warehouse(spark, args)).table(
        DM_COURIER_LEDGER
    )
    print(write_export(ledger_df, args.folder))


def _runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show how many rows each load inserted, updated and held back, latest run first."""
    run_log_df = read_run_log(_open_existing_warehouse(spark, args))
    return run_log_df.orderBy("run_no", "table_name", ascending=[False, True])


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the rows that differ between the warehouse and a full rebuild from its sources."""
    return detect_drift(
        _open_existing_warehouse(spark, args), Sources.in_folder(spark, args.sources)
    )


def _take_over(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import staged rows and cursors from a dump of a previous installation."""
    warehouse = _warehouse(spark, args)
    dump = Sources.in_folder(spark, args.dump)
    source_dfs = {
        name: dump[WORKFLOWS[name].source] for name in args.workflow or WORKFLOWS
    }
    take_over(warehouse, source_dfs, dump["wf_settings"])
    return status.staging_status(warehouse)


_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--sources": {"required": True, "help": "folder of landed source tables"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "time to record; default: now, in UTC",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad row instead of quarantining it",
    },
    "--continuous": {"action": "store_true", "help": "repeat every 15 minutes"},
    "--table": {
        "action": "append",
        "default": [],
        "choices": TABLES,
        "metavar": "NAME",
    },
    "--param": {
        "action": "append",
        "default": [],
        "nargs": 2,
        "metavar": ("NAME", "VALUE"),
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tiffin", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command, *options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, output=None)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    add_command("init", _init, "--warehouse")
    load_options = ("--sources", "--warehouse", "--strict", "--output")
    add_command("load", _load, *load_options, "--table", "--run-time", "--continuous")
    stage_cmd = add_command("stage", _stage, *load_options)
    stage_cmd.add_argument("--system", action="append", choices=SYSTEMS)
    add_command("detail", _detail, "--warehouse", "--strict", "--output")
    add_command("marts", _marts, "--warehouse", "--run-time", "--strict")
    sync_cmd = add_command("sync", _sync, "--warehouse", "--run-time", "--strict")
    sync_cmd.add_argument("settings")
    mode_group = sync_cmd.add_mutually_exclusive_group()
    mode_group.add_argument("--continuous", **_OPTIONS["--continuous"])
    mode_group.add_argument(
        "--backfill", action="store_true", help="ask for deliveries of any age"
    )
    stream_cmd = add_command("stream", _stream, "--warehouse", "--continuous")
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument(
        "--inbox", required=True, help="holds a folder of files per source table"
    )
    stream_cmd.add_argument("--files-per-batch", type=int)
    report_cmd = add_command("report", _report, "--output")
    report_cmd.add_argument("name", choices=REPORTS)
    input_group = report_cmd.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--warehouse")
    input_group.add_argument("--sources")
    job_cmd = add_command("job", _job, "--sources", "--param", "--output")
    job_cmd.add_argument(
        "name", choices=sorted(find_jobs()), metavar="NAME", help="%(choices)s"
    )
    add_command("sql", _sql, "--warehouse", "--param", "--output").add_argument(
        "statement"
    )
    add_command("held", _held, "--warehouse", "--output")
    add_command("export-payouts", _export, "--warehouse").add_argument("folder")
    add_command("runs", _runs, "--warehouse", "--output")
    add_command("audit", _audit, "--sources", "--warehouse", "--output")
    takeover_cmd = add_command("take-over", _take_over, "--warehouse", "--output")
    takeover_cmd.add_argument(
        "dump", help="holds wf_settings, and rows shaped like source tables"
    )
    takeover_cmd.add_argument("--workflow", action="append", choices=WORKFLOWS)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tiffin").setLevel(logging.INFO)
    try:
        result_df = args.run(build_session(), args)
    except (RejectedBatch, UnfinishedWrite, UsageError) as error:
        print(error, file=sys.stderr)
        return 1
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def run_program() -> None:
    """Run ``main`` as the process entry point, and clean up scratch folders on exit."""
    try:
        sys.exit(main())
    finally:
        if spark := SparkSession.getActiveSession():
            Scratch(spark).remove_with_siblings()
