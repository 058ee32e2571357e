"""Incremental exact deduplication of document batches against immutable snapshots.

Two texts are duplicates if their bytes match after lower-casing A-Z. Each batch is first grouped
by SHA-256 digest, and its distinct digests are then prefiltered with each snapshot's binary fuse
filters. Only the candidates are joined to the snapshot's buckets, and only their texts are fetched
and compared. A snapshot's index stores no text, because the indexed documents are immutable.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx, pmod

from tiffin.llm.frames import (
    Columns,
    encode_documents,
    broadcast_if_small,
    lower_ascii,
    compute_text_metrics,
)
from tiffin.llm.fuse import FuseFilter
from tiffin.runtime.scratch import Scratch, keep
from tiffin.runtime.session import parallel_map

KEYS_PER_FILTER = 1 << 18
_FILTER_SCHEMA = "shard bigint, seed bigint, segment_length bigint, cells binary"


@dataclass(frozen=True)
class Batch:
    """A batch of documents with its duplicates grouped by digest.

    Attributes:
        rows: Each row's ``row_key`` and ``digest``.
        groups: One row per ``digest``, with the maximum doc_id (``keep_id``), the ``group_size``,
            a representative row's key (``witness``), and the digest's first 64 bits (``bucket``).
    """

    documents: DataFrame
    rows: DataFrame
    groups: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, scratch: Scratch) -> Batch:
        """Hash and group documents. Duplicates are combined map-side before the shuffle."""
        rows = scratch.keep(
            compute_text_metrics(
                documents, _compute_digests, "digest binary, bucket bigint"
            )
        )
        groups = rows.groupBy("digest", "bucket").agg(
            F.max("doc_id").alias("keep_id"),
            count("*").alias("group_size"),
            F.max("row_key").alias("witness"),
        )
        return cls(documents, rows, scratch.keep(groups))


@dataclass(frozen=True)
class Snapshot:
    """Immutable documents, their digest groups keyed by bucket, and one fuse filter per shard."""

    documents: DataFrame
    buckets: DataFrame
    filters: DataFrame

    @classmethod
    def seal(
        cls, batch: Batch, path: str, keys_per_filter: int = KEYS_PER_FILTER
    ) -> Snapshot:
        """Write a batch's index to a new directory and return the snapshot."""
        num_shards = max(1, math.ceil(batch.groups.count() / keys_per_filter))
        keys = batch.groups.select(
            "bucket", pmod("bucket", lit(num_shards)).alias("shard")
        )
        filters = keys.groupBy("shard").applyInArrow(_build_filter, _FILTER_SCHEMA)
        batch.groups.sortWithinPartitions("bucket").write.parquet(f"{path}/buckets")
        filters.withColumn("shards", lit(num_shards)).write.parquet(f"{path}/filters")
        return cls.open(batch.documents, path)

    @classmethod
    def open(cls, documents: DataFrame, path: str) -> Snapshot:
        """Load the index that ``seal`` wrote for these documents."""
        reader = documents.sparkSession.read
        return cls(
            documents,
            reader.parquet(f"{path}/buckets"),
            reader.parquet(f"{path}/filters"),
        )

    def screen(self, batch: Batch) -> DataFrame:
        """Return the batch's groups that pass the filters, including any false positives.

        Each filter is replicated across enough tasks to bound the number of probes per task.
        """
        num_shards = self.filters.select(F.max("shards")).first()[0] or 1
        num_slices = max(
            1, math.ceil(batch.groups.count() / num_shards / KEYS_PER_FILTER)
        )
        probes = batch.groups.selectExpr(
            "*",
            f"pmod(bucket, {num_shards}) as shard",
            f"pmod(hash(digest), {num_slices}) as slice",
        )
        filters = self.filters.selectExpr(
            "*", f"explode(sequence(0, {num_slices - 1})) as slice"
        )
        cogrouped = probes.groupBy("shard", "slice").cogroup(
            filters.groupBy("shard", "slice")
        )
        return cogrouped.applyInArrow(_probe_filter, probes.schema).drop(
            "shard", "slice"
        )

    def find(self, batch: Batch, scratch: Scratch) -> DataFrame:
        """Return each batch ``digest`` whose text is in the snapshot, with its ``known_id``."""
        indexed = self.buckets.selectExpr(
            "bucket", "keep_id as known_id", "witness as original"
        )
        candidates = scratch.keep(self.screen(batch).join(indexed, "bucket"))

        def fetch_texts(documents: DataFrame, key_col: str) -> DataFrame:
            rows = encode_documents(documents).toDF(key_col, f"{key_col}_text")
            return rows.join(
                broadcast_if_small(candidates.select(key_col)), key_col, "left_semi"
            )

        new_text = col("witness_text").cast("string")
        old_text = col("original_text").cast("string")
        return (
            candidates.join(
                fetch_texts(batch.documents, "witness").distinct(), "witness"
            )
            .join(fetch_texts(self.documents, "original").distinct(), "original")
            .filter(
                (new_text == old_text)
                | (lower_ascii(new_text) == lower_ascii(old_text))
            )
            .select("digest", "known_id")
        )


def find_exact_duplicates(input_batches: Sequence[DataFrame]) -> DataFrame:
    """Find exact duplicates within each batch and against snapshots of earlier batches.

    Returns, per input row: ``doc_id``; ``keep_id``, the maximum id with the same text;
    ``group_size``; ``kept``; ``text_sha256`` of the lower-cased text; and ``row_key``.

    Null text is treated as empty, and texts are compared in full regardless of length. Duplicate
    rows are all counted and get the same result. A null id sorts lowest, so it is kept only if its
    group has no other id. Extra columns are ignored, and empty input produces empty output.
    """
    spark = input_batches[0].sparkSession
    with Scratch(spark) as scratch:
        batches = parallel_map(
            spark, lambda documents: Batch.of(documents, scratch), input_batches
        )
        snapshots, row_dfs, group_dfs = [], [], []
        for batch_id, batch in enumerate(batches):
            row_dfs.append(batch.rows.withColumn("arrival", lit(batch_id)))
            groups_with_origin = _with_origin(batch, snapshots, scratch)
            group_dfs.append(groups_with_origin.withColumn("arrival", lit(batch_id)))
            if batch is not batches[-1]:
                snapshots.append(
                    Snapshot.seal(batch, scratch.path(f"snapshot-{batch_id}"))
                )
        # Each text has at most one group per batch.
        text_window = Window.partitionBy("digest", "origin")
        merged_groups = reduce(DataFrame.unionByName, group_dfs).select(
            "digest",
            "arrival",
            F.max("keep_id").over(text_window).alias("keep_id"),
            F.sum("group_size").over(text_window).alias("group_size"),
        )
        joined = reduce(DataFrame.union, row_dfs).join(
            merged_groups, ["digest", "arrival"]
        )
        return keep(
            joined.selectExpr(
                "doc_id",
                "keep_id",
                "group_size",
                "doc_id <=> keep_id as kept",
                "lower(hex(digest)) as text_sha256",
                "row_key",
            )
        )


def split_by_id_range(documents: DataFrame, num_batches: int = 2) -> list[DataFrame]:
    """Split a corpus into batches by ``doc_id`` range; null ids go in the first batch."""
    ids = documents.select(col("doc_id").cast("bigint"))
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        ids.select(percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    if not bounds:
        return [documents]
    doc_id = col("doc_id")
    inner_ranges = [(doc_id >= low) & (doc_id < high) for low, high in pairwise(bounds)]
    conditions = [
        doc_id.isNull() | (doc_id < bounds[0]),
        *inner_ranges,
        doc_id >= bounds[-1],
    ]
    return [documents.filter(condition) for condition in conditions]


def _with_origin(
    batch: Batch, snapshots: Sequence[Snapshot], scratch: Scratch
) -> DataFrame:
    """Add ``origin`` to each group: the index of the first matching snapshot, or of this batch."""
    batch_id = lit(len(snapshots))
    if not snapshots:
        return batch.groups.withColumn("origin", batch_id)
    matches = [
        snapshot.find(batch, scratch).withColumn("origin", lit(snapshot_id))
        for snapshot_id, snapshot in enumerate(snapshots)
    ]
    origins = (
        reduce(DataFrame.union, matches)
        .groupBy("digest")
        .agg(F.min("origin").alias("origin"))
    )
    return batch.groups.join(origins, "digest", "left").withColumn(
        "origin", coalesce("origin", batch_id)
    )


def _compute_digests(texts: pa.Array) -> Columns:
    digests = [sha256(text.lower()).digest() for text in texts.to_pylist()]
    return digests, [int.from_bytes(digest[:8], signed=True) for digest in digests]


def _build_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(keys["bucket"].to_numpy())
    return pa.table(
        {
            "shard": keys["shard"][:1],
            "seed": [fuse_filter.seed],
            "segment_length": [fuse_filter.segment_length],
            "cells": [fuse_filter.cells.tobytes()],
        }
    )


def _probe_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
    if not (probes.num_rows and filters.num_rows):
        return probes[:0]
    [filter_row] = filters.to_pylist()
    cells = np.frombuffer(filter_row["cells"], np.uint8)
    fuse_filter = FuseFilter(filter_row["seed"], filter_row["segment_length"], cells)
    return probes.filter(fuse_filter.may_contain(probes["bucket"].to_numpy()))
