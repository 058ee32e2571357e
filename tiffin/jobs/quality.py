"""Source data quality audits: rule violations, duplicate keys, orphans and unsettled revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.catalog import DM_DELIVERIES
from tiffin.jobs.workspace import create_scratch_warehouse
from tiffin.loads.warehouse import load_warehouse
from tiffin.plans.views import Preview
from tiffin.reports import quality, reconciliation, status
from tiffin.sources.tables import Sources


def delivery_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries that fail each validation rule of the delivery dimension."""
    return quality.delivery_rule_counts(Preview.of_folder(spark, data_dir))


def quarantined_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid deliveries and return quarantined and pending rows with their failed rules."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.upsert(
        DM_DELIVERIES, Preview.of_folder(spark, data_dir).candidates(DM_DELIVERIES)
    )
    invalid_df = warehouse.quarantine(DM_DELIVERIES).unionByName(
        warehouse.pending(DM_DELIVERIES)
    )
    return invalid_df.selectExpr("delivery_id", "record_no", "failed_rules")


def rejected_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monthly courier payouts that violate the ledger's constraints."""
    return quality.rejected_ledger_rows(Preview.of_folder(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in staged data, which a load deduplicates to one row each."""
    return quality.duplicate_keys(Preview.of_folder(spark, data_dir))


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that have no matching record in the referenced source."""
    return quality.orphan_references(Preview.of_folder(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top-level fields and JSON types of all raw payloads."""
    return quality.payload_profile(Sources.in_folder(spark, data_dir))


def held_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full warehouse and count quarantined and pending rows by table and rule."""
    warehouse = create_scratch_warehouse(spark)
    load_warehouse(warehouse, Sources.in_folder(spark, data_dir))
    return status.held_rows(warehouse)


def unloaded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged orders missing from the order dimension, with their failed lookups."""
    return reconciliation.unloaded_orders(Preview.of_folder(spark, data_dir))


def unmatched_lines_and_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order lines without a bonus payment, and payments without an order line."""
    return reconciliation.unmatched_lines_and_payments(
        Preview.of_folder(spark, data_dir)
    )


def settlement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly closed-order revenue with settlements and explain unsettled amounts."""
    return reconciliation.settlement_coverage(Preview.of_folder(spark, data_dir))


def menu_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices charged on closed orders with current menu prices."""
    return reconciliation.menu_price_gaps(Preview.of_folder(spark, data_dir))
