"""Spark session configuration and concurrent submission of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    # One restaurant or courier can account for a third of the rows. Split skewed join partitions
    # even if that introduces an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # If a union preserved its partitioning, a lookup join would skip the shuffle, so hot keys
    # could not be split.
    "spark.sql.unionOutputPartitioning": "false",
    # Parsed JSON uses many times more memory than its text, and Python workers do not release
    # allocated memory. A single value above this limit is still passed intact.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}

# A load runs many short queries, so per-query planning and compilation overhead adds up.
STARTUP_SETTINGS = {
    "spark.app.name": "tiffin",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.retainedExecutions": "20",
    # Parsing 1 MB of compressed JSON takes about a second, so it is worth parallelizing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings. Called when opening sources or a warehouse."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    builder = SparkSession.builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    return configure_session(builder.getOrCreate())


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a separate thread so their Spark jobs run concurrently.

    Waits for all calls to finish before raising the first exception, so no writes are still
    in progress when the caller retries.
    """
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently using ``parallel_map``."""
    return parallel_map(spark, lambda step: step(), steps)
