"""Jobs for the payout marts and the finance reports derived from them."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tiffin import catalog
from tiffin.jobs.workspace import create_scratch_warehouse
from tiffin.loads.marts import publish_mart
from tiffin.loads.warehouse import load_warehouse, now
from tiffin.plans.marts import PayoutTerms
from tiffin.plans.views import Preview
from tiffin.reports import payout_export, payouts, status
from tiffin.runtime.scratch import Scratch
from tiffin.sources.tables import Sources
from tiffin.storage.table import Table


def _load_mart(spark: SparkSession, data_dir: str, mart: Table) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    publish_mart(
        warehouse, mart, Preview.of_folder(spark, data_dir).candidates(mart), now()
    )
    return warehouse.read(mart).selectExpr(*mart.columns)


def dm_settlement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return each restaurant's daily settlement for closed orders."""
    return _load_mart(spark, data_dir, catalog.DM_SETTLEMENT_REPORT)


def dm_courier_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return each courier's monthly payout, counting every order line."""
    return _load_mart(spark, data_dir, catalog.DM_COURIER_LEDGER)


def dm_courier_ledger_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return each courier's monthly payout, counting every order and tip once."""
    return _load_mart(spark, data_dir, catalog.DM_COURIER_LEDGER_PER_ORDER)


def warehouse_full_load(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Load all eighteen tables, as ``tiffin load`` does, and report their control totals."""
    warehouse = create_scratch_warehouse(spark)
    load_warehouse(warehouse, Sources.in_folder(spark, data_dir), run_time=run_time)
    return status.control_totals(warehouse)


def courier_payout_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the courier ledger as monthly CSV files and read them back."""
    export_dir = Scratch(spark).root
    ledger_df = Preview.of_folder(spark, data_dir).table(catalog.DM_COURIER_LEDGER)
    payout_export.write_export(ledger_df, export_dir)
    return payout_export.read_export(spark, export_dir)


def ledger_method_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly courier payouts between the per-line and per-order ledgers."""
    return payouts.ledger_method_gap(Preview.of_folder(spark, data_dir))


def courier_tier_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ratings needed for the next tier and the payout gain, per courier-month."""
    return payouts.courier_tier_outlook(Preview.of_folder(spark, data_dir))


def payout_terms_change(
    spark: SparkSession,
    data_dir: str,
    processing_fee: Decimal = Decimal("0.22"),
    tip_share: Decimal = Decimal("1"),
) -> DataFrame:
    """Report how a different fee and tip share affect monthly restaurant and courier payouts."""
    proposed_terms = PayoutTerms(processing_fee=processing_fee, tip_share=tip_share)
    return payouts.terms_impact(Preview.of_folder(spark, data_dir), proposed_terms)


def restaurant_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily settlements into monthly statements with a running total."""
    return payouts.restaurant_monthly_statement(Preview.of_folder(spark, data_dir))


def monthly_platform_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the monthly platform margin after courier payouts."""
    return payouts.monthly_platform_margin(Preview.of_folder(spark, data_dir))
