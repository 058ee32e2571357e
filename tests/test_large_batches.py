"""Tests for batches large enough to be split across multiple tasks."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import arrow_udf

from tests.support.compare import assert_rows, list_data_files, stored
from tests.support.frames import create_df
from tests.support.model import ReferenceModel
from tests.support.world import make_object_id
from tests.test_incremental import (
    DERIVED_TABLES,
    EXPECTED_HELD_COUNTS,
    add_second_day,
    make_first_day_dataset,
)
from tests.test_storage import RULES, STOCK
from tiffin.loads import run
from tiffin.loads.warehouse import load_warehouse
from tiffin.operators.rules import check
from tiffin.reports.status import held_rows
from tiffin.sources.tables import Sources
from tiffin.storage.merge import MergeStrategy


def stock(spark, rows):
    return check(create_df(spark, "item string, units int", rows), RULES)


def test_merge_reads_each_stored_value_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(units):
        read_count.add(len(units))
        return units

    strategy = MergeStrategy(STOCK)
    stock_df = spark.range(100).selectExpr("id as item", "int(id) as units")
    existing_df = strategy.fitted(
        stock_df.withColumn("units", arrow_udf(count_reads, "int")("units"))
    )
    existing_df = existing_df.selectExpr("*", "1 as load_no")
    merged_df = strategy.applied(
        strategy.fitted(stock(spark, [("7", 70)])), existing_df, existing_df.limit(0), 2
    )
    assert_rows(
        merged_df.select("units"),
        [(70 if units == 7 else units,) for units in range(100)],
    )
    assert read_count.value == 100


def test_upsert_matches_existing_rows_when_partition_spans_multiple_tasks(
    spark, warehouse
):
    partition_sizes = {"2024-01-01": 9000, "2024-02-01": 30, "2024-03-01": 3000}
    item_ids = [
        make_object_id(day, i)
        for day, size in partition_sizes.items()
        for i in range(size)
    ]
    null_key_rows = [(None, -units) for units in range(1, 3000)]
    first_batch = dict.fromkeys(item_ids[:10000], 1) | dict.fromkeys(
        item_ids[:10000:5], 0
    )
    second_batch = dict.fromkeys(item_ids[::3], 2)
    for batch in first_batch, second_batch:
        warehouse.upsert(STOCK, stock(spark, [*batch.items(), *null_key_rows]))
    final_rows = (first_batch | second_batch).items()
    assert_rows(stored(warehouse, STOCK), [row for row in final_rows if row[1]])
    assert_rows(
        warehouse.pending(STOCK),
        [(*row, "uncounted") for row in final_rows if not row[1]],
    )
    assert_rows(
        warehouse.quarantine(STOCK), [(*row, "negative") for row in null_key_rows]
    )


@pytest.mark.usefixtures("many_partitions")
def test_initial_load_of_single_partition_is_written_by_multiple_tasks(
    spark, warehouse
):
    rows = [(make_object_id("2024-01-01", i), 1) for i in range(200)]
    warehouse.upsert(STOCK, stock(spark, rows), unique=True)
    assert len(list_data_files(warehouse, STOCK)) > 1
    assert_rows(stored(warehouse, STOCK), rows)


def test_large_incremental_load_matches_reference_without_parent_key_filter(
    spark, warehouse, tmp_path, monkeypatch
):
    dataset = make_first_day_dataset()
    key_filter_spy = Mock(wraps=run.SomeKeys)
    monkeypatch.setattr(run, "_MANY_KEYS", 1)
    monkeypatch.setattr(run, "SomeKeys", key_filter_spy)
    load_warehouse(warehouse, Sources.in_folder(spark, dataset.write(tmp_path)))
    add_second_day(dataset)
    load_warehouse(warehouse, Sources.in_folder(spark, dataset.write(tmp_path)))
    assert ["order_ts"] not in [
        call.args[0].columns for call in key_filter_spy.call_args_list
    ]
    model = ReferenceModel().run(make_first_day_dataset()).run(dataset)
    for table in DERIVED_TABLES:
        assert_rows(stored(warehouse, table), model.rows(table.name), table.name)
    assert_rows(held_rows(warehouse), EXPECTED_HELD_COUNTS)
