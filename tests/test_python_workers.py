"""Tests for Arrow batch sizes and the number of Python workers per task."""

import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from tests.support.compare import assert_rows
from tests.support.frames import create_df
from tests.support.world import at
from tiffin.plans import records, staging
from tiffin.sources.tables import SCHEMAS


def test_large_strings_are_sent_in_small_arrow_batches_without_truncation(spark):
    def measure_batch(batch):
        return pa.array([[len(batch), len(text)] for text in batch.to_pylist()])

    range_df = spark.range(100, numPartitions=1)
    text_df = range_df.selectExpr("repeat('x', if(id = 50, 3000000, 200000)) as text")
    sizes = [
        row[0]
        for row in text_df.select(
            arrow_udf(measure_batch, "array<bigint>")("text")
        ).collect()
    ]
    assert max(batch_size for batch_size, _ in sizes) < 10
    assert sum(length for _, length in sizes) == 99 * 200000 + 3000000


def count_workers_per_task(df):
    stages = df._jdf.queryExecution().executedPlan().toString().split("Exchange")
    branches = (branch for stage in stages for branch in stage.split("Scan"))
    return max(branch.count("ArrowEvalPython") for branch in branches)


def test_single_worker_normalises_and_parses_document(spark):
    document_row = ("o1", at("2023-03-01"), '{"user": {"id": {"$oid": "u1"}}}')
    staged_df = staging.latest_valid_documents(
        create_df(spark, SCHEMAS["order_docs"], [document_row])
    )
    orders_df = (
        records.orders(staged_df)
        .filter("user_id is not null")
        .select("order_key", "user_id")
    )
    assert count_workers_per_task(orders_df) == 1
    assert_rows(orders_df, [("o1", "u1")])


def test_single_worker_parses_courier_page_and_extracts_ids(spark):
    page = (1, 1, at("2023-03-01"), 0, '[{"_id": "c1"}, null, {"_id": 1.50}]')
    couriers_df = staging.couriers(create_df(spark, SCHEMAS["courier_pages"], [page]))
    assert count_workers_per_task(couriers_df) == 1
    expected = [("c1", '{"_id":"c1"}'), (None, "null"), ("1.50", '{"_id":1.50}')]
    assert_rows(couriers_df.select("object_id", "object_value"), expected)
