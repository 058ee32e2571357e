"""Tests for physical plan properties that affect performance on a cluster."""

from datetime import datetime
from threading import Barrier
from unittest.mock import Mock

import pytest

from tiffin import catalog
from tiffin.loads.staging import load_staging
from tiffin.loads.warehouse import load_warehouse
from tiffin.operators.batches import filter_after_cursor
from tiffin.operators.lookups import SomeKeys, flag_missing, splittable
from tiffin.plans import detail, records, staging
from tiffin.plans.views import TABLE_PLANS, Preview
from tiffin.runtime.scratch import keep
from tiffin.sources.tables import Sources
from tiffin.storage.table import Table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def sources(spark, chaos_dir, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    settings({"spark.sql.maxMetadataStringLength": "999"})
    return Sources.in_folder(spark, chaos_dir)


def test_plans_avoid_row_udfs_broadcasts_cross_joins_and_single_partitions(sources):
    preview = Preview(sources)
    for table in TABLE_PLANS:
        plan_text = plan(preview.candidates(table))
        for operator in (
            "BatchEvalPython",
            "Broadcast",
            "Cartesian",
            "SinglePartition",
        ):
            assert operator not in plan_text, f"{operator} in {table}"


def test_staging_scans_once_with_cursor_pushdown_and_deduplicates_before_shuffle(
    sources,
):
    changed_df = filter_after_cursor(
        sources["order_docs"], "update_ts", datetime(2024, 2, 1)
    )
    plan_text = plan(staging.documents(staging.validate_documents(changed_df)))
    assert plan_text.count("FileScan") == 1
    assert plan_text.index("Exchange") < plan_text.index("1, Partial")
    assert "GreaterThan(update_ts,2024-02-01" in plan_text


def test_downstream_filter_does_not_reparse_payload(sources):
    payments_df = records.current_payments(
        records.payment_lines(sources["bonus_outbox"])
    )
    assert plan(payments_df.filter("account_id > 0")).count("ArrowEvalPython") == 1


def test_staged_orders_are_parsed_once_per_run(sources, warehouse, monkeypatch):
    parse_spy = Mock(wraps=records.orders)
    monkeypatch.setattr(records, "orders", parse_spy)
    load_warehouse(warehouse, sources, [catalog.FCT_PRODUCT_SALES])
    parse_spy.assert_called_once()


def test_incremental_read_does_not_shuffle_stored_table(sources, warehouse):
    load_staging(warehouse, sources, [catalog.STG_DELIVERIES])
    key_filter = SomeKeys(keep(warehouse.spark.sql("values ('d1'), ('d2')")))
    plan_text = plan(
        warehouse.read(catalog.STG_DELIVERIES, key_filter).select("order_id")
    )
    assert "hashpartitioning" not in plan_text and "object_value" not in plan_text
    assert (
        "GreaterThanOrEqual(object_id,d1), LessThanOrEqual(object_id,d2)" in plan_text
    )


@pytest.mark.parametrize("parent", ["written", "grouped", "updated"])
def test_lookup_uses_skew_join_for_hot_key(spark, settings, warehouse, parent):
    def upsert_and_read(keys_df):
        table = Table("test", "parents", {"k": "bigint"}, ("k",))
        for _ in range(3):
            warehouse.upsert(table, keys_df)
        return warehouse.read(table)

    prepare_parent = {
        "written": keep,
        "grouped": splittable,
        "updated": upsert_and_read,
    }[parent]
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    range_df = spark.range(30000, numPartitions=8)
    child_df = range_df.selectExpr("if(id % 3 = 0, 0, id) as k", "md5(string(id))")
    joined_df = flag_missing(
        child_df, "k", prepare_parent(child_df.select("k").distinct()), "missing"
    )
    assert len(joined_df.collect()) == 30000
    assert "skew=true" in plan(joined_df)


def test_payment_parsing_and_order_joins_run_concurrently(
    sources, warehouse, monkeypatch
):
    def with_barrier(build):
        def wait_and_build(*inputs):
            barrier.wait()
            return build(*inputs)

        return wait_and_build

    barrier = Barrier(2, timeout=30)
    monkeypatch.setattr(records, "payment_lines", with_barrier(records.payment_lines))
    monkeypatch.setattr(detail, "orders", with_barrier(detail.orders))
    counts = load_warehouse(warehouse, sources, [catalog.FCT_PRODUCT_SALES])
    assert counts[catalog.FCT_PRODUCT_SALES].stored_rows > 0
