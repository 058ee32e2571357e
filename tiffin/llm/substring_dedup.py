"""Substring deduplication with sharded suffix arrays.

A *window* is a substring of ``length`` bytes, identified by its start offset. Its *anchor*
(minimizer) is the minimum hash of its shorter substrings, so identical windows have the same anchor
regardless of position. Consecutive windows with the same anchor form a *segment*.

1. Exact duplicates of an earlier text are removed in full. In the remaining texts, a window with a
   unique anchor cannot be a duplicate. All other windows are *candidates*.
2. Candidate segments are sharded by anchor, which co-locates all copies of a window. Segments are
   first deduplicated, keeping the earliest, and hot anchors are split using longer anchors.
3. Each shard builds a suffix array, whose longest common prefixes identify first occurrences.
4. Every other candidate window is a duplicate, and its bytes are removed.

Hashes only filter and partition the data: a collision adds candidates but never a false match.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lead, lit, pmod, sort_array, struct

from tiffin.llm.arrays import (
    sliding_uint64_view,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    mark_run_starts,
    mix64,
)
from tiffin.llm.frames import (
    ROW_KEY_DDL,
    Columns,
    encode_documents,
    broadcast_if_small,
    map_blocks,
    merge_spans,
    shuffles_freed,
)
from tiffin.llm.suffix_array import permuted_lcp, build_suffix_array
from tiffin.llm.texts import TextBatch, to_binary_array
from tiffin.operators.groups import summarize
from tiffin.operators.lookups import splittable
from tiffin.runtime.scratch import Scratch, keep

SHARD_BYTES = 1 << 20
_WINDOWS_PER_CHUNK = 128
_HASH_BATCH_SIZE = 1 << 15
_SPAN_SCHEMA = f"{ROW_KEY_DDL}, start bigint, stop bigint"


def find_repeated_spans(
    documents: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Find the maximal byte ranges covered by windows that also occur earlier in the corpus.

    Returns ``row_key`` and its sorted ``spans`` (``start``, ``stop``) for the rows that have any.
    """
    if length < 1:
        raise ValueError("length must be positive")
    spark = documents.sparkSession
    texts = encode_documents(documents).filter(F.length("body") >= length)
    with shuffles_freed(spark), Scratch(spark) as scratch:
        duplicates, collisions = _find_duplicate_texts(texts, scratch)
        candidates = _find_candidate_spans(texts, collisions, length).join(
            duplicates, "row_key", "left_anti"
        )
        candidates = scratch.keep(candidates)
        segments = _shard_chunks(
            _extract_candidate_substrings(texts, candidates, length),
            length,
            shard_bytes,
            scratch,
        )
        total_bytes = segments.select(F.sum("size")).first()[0] or 0
        shard_id = pmod("anchor", lit(max(1, math.ceil(total_bytes / shard_bytes))))
        first_spans = (
            segments.select(shard_id.alias("shard"), "row_key", "start", "body")
            .groupBy("shard")
            .applyInArrow(lambda shard: _first_occurrences(shard, length), _SPAN_SCHEMA)
        )
        repeated_spans = _subtract_spans(candidates, first_spans).withColumn(
            "stop", col("stop") + length - 1
        )
        return keep(
            _collect_spans(
                merge_spans(repeated_spans, "row_key").unionByName(duplicates)
            )
        )


def remove_repeats(
    documents: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text. Matches never cross
    documents, may overlap, and are computed on the original input. Returns, per input row:
    ``doc_id``, ``n_bytes``, the removed ``spans``, and the ``kept`` bytes, which may end partway
    through a multi-byte character.

    Null text is treated as empty, and long texts are not truncated. Null ids sort first. Duplicate
    rows count as one document and get the same result; different texts with the same id are
    ordered by hash. Extra columns are ignored, and empty input gives empty output.
    """
    spans = find_repeated_spans(documents, length, shard_bytes)
    return map_blocks(
        _join_spans(encode_documents(documents), spans, "left"),
        _remove_spans,
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, "
        "kept binary",
    )


def _find_duplicate_texts(
    texts: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return full-text spans for duplicates of earlier rows, and for texts with hash collisions."""
    digests = scratch.keep(
        texts.selectExpr(
            "row_key",
            "row_key.text_hash",
            "sha2(body, 256) as digest",
            "length(body) as size",
        )
    )
    agg_exprs = (
        "min(row_key) as first",
        "count(*) as n",
        "min(digest) = max(digest) as same",
    )
    shared_hashes = summarize(digests, ["text_hash"], *agg_exprs).filter("n > 1")
    full_spans = scratch.keep(
        digests.join(splittable(shared_hashes), "text_hash")
        .filter("row_key != first or not same")
        .selectExpr("row_key", "0L as start", "bigint(size) as stop", "same")
        .distinct()
    )
    return full_spans.filter("same").drop("same"), full_spans.filter("not same").drop(
        "same"
    )


def _find_candidate_spans(
    texts: DataFrame, collisions: DataFrame, length: int
) -> DataFrame:
    """Find ranges of window starts whose anchor recurs, ignoring exact duplicates of their text.

    Texts are identified by hash, so every window of a text in ``collisions`` is a candidate. An
    anchor that repeats within a block is already a candidate. One of its segments keeps the key to
    match other blocks, and the rest are salted so that a hot anchor cannot skew a partition.
    """

    def compute_salted_anchors(block: pa.RecordBatch) -> Columns:
        text_idx, starts, window_counts, anchors, is_periodic = _compute_segments(
            TextBatch.of(block["body"]), length, 0
        )
        anchor_ids = pa.array(anchors).dictionary_encode().indices.to_numpy()
        is_first = mark_run_starts(np.maximum.accumulate(anchor_ids))
        salted_anchors = np.where(is_first, anchors, anchors + np.arange(len(anchors)))
        is_repeated = is_periodic | (np.bincount(anchor_ids)[anchor_ids] > 1)
        return (
            block["row_key"].take(text_idx),
            starts,
            window_counts,
            salted_anchors,
            is_repeated,
        )

    schema = (
        f"{ROW_KEY_DDL}, start bigint, windows bigint, anchor bigint, repeats boolean"
    )
    by_anchor = Window.partitionBy("anchor")
    text_hash = col("row_key.text_hash")
    is_candidate = F.max("repeats").over(by_anchor) | (
        F.min(text_hash).over(by_anchor) < F.max(text_hash).over(by_anchor)
    )
    segments = map_blocks(texts, compute_salted_anchors, schema).withColumn(
        "is_suspect", is_candidate
    )
    spans = segments.filter("is_suspect").selectExpr(
        "row_key", "start", "start + windows as stop"
    )
    collision_spans = collisions.withColumn("stop", col("stop") - length + 1)
    return merge_spans(spans.unionByName(collision_spans), "row_key")


def _join_spans(texts: DataFrame, span_lists: DataFrame, how: str) -> DataFrame:
    """Use a shuffle hash join to avoid sorting texts or broadcasting spans that grow with the corpus."""
    return texts.join(span_lists.hint("shuffle_hash"), "row_key", how)


def _extract_candidate_substrings(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Return the ``body`` and ``start`` of each contiguous range of candidate windows."""
    return (
        _join_spans(texts, _collect_spans(candidates), "inner")
        .selectExpr("row_key", "body", "inline(spans)")
        .selectExpr(
            "row_key",
            "start",
            f"substring(body, start + 1, stop - start + {length - 1}) as body",
        )
    )


def _shard_chunks(
    substrings: DataFrame, length: int, shard_bytes: int, scratch: Scratch
) -> DataFrame:
    """Deduplicate segments, keeping the earliest, and split hot anchors so each fits in a shard.

    The last level hashes whole windows, so no skew remains after deduplication.
    """
    completed = []
    last_level = len(_anchor_lengths(length)) - 1
    for level in range(last_level + 1):
        split_fn = partial(_split_segments, length=length, level=level)
        segments = scratch.keep(
            map_blocks(
                substrings,
                split_fn,
                f"{ROW_KEY_DDL}, start bigint, anchor bigint, body binary",
            )
            .groupBy("anchor", "body")
            .agg(F.min(struct("row_key", "start")).alias("first"))
            .select("anchor", "first.*", "body", F.length("body").alias("size"))
        )
        anchor_sizes = segments.groupBy("anchor").agg(F.sum("size").alias("load"))
        hot_anchors = scratch.keep(
            anchor_sizes.filter(col("load") > shard_bytes // 2).select("anchor")
        )
        if level == last_level or hot_anchors.isEmpty():
            break
        hot_anchors = broadcast_if_small(hot_anchors)
        completed.append(segments.join(hot_anchors, "anchor", "left_anti"))
        substrings = segments.join(hot_anchors, "anchor", "left_semi")
    return reduce(DataFrame.unionByName, completed, segments)


def _subtract_spans(spans: DataFrame, excluded_spans: DataFrame) -> DataFrame:
    """Subtract ``excluded_spans`` from the disjoint ``spans`` that contain them."""
    events = spans.selectExpr(
        "row_key", "stack(2, start, 1, stop, -1) as (start, change)"
    ).union(
        excluded_spans.selectExpr(
            "row_key", "stack(2, start, -1, stop, 1) as (start, change)"
        )
    )
    window_spec = Window.partitionBy("row_key").orderBy("start")
    intervals = events.select(
        "row_key",
        "start",
        lead("start").over(window_spec).alias("stop"),
        F.sum("change").over(window_spec).alias("depth"),
    )
    return intervals.filter("depth > 0 and stop > start").drop("depth")


def _collect_spans(spans: DataFrame) -> DataFrame:
    sorted_spans = sort_array(collect_list(struct("start", "stop")))
    return spans.groupBy("row_key").agg(sorted_spans.alias("spans"))


def _anchor_lengths(length: int) -> list[int]:
    return sorted({math.ceil(length * fraction) for fraction in (0.32, 0.75, 1)})


def _window_anchors(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each window's minimum substring hash and whether its first substring has that hash."""
    hashes, width = (
        (sliding_uint64_view(data)[:-8], 8)
        if anchor_length >= 8
        else (data.astype(np.uint64), 1)
    )
    while width < anchor_length:
        step = min(width, anchor_length - width)
        left = hashes[:-step] * 0x9E3779B97F4A7C15
        hashes = (left ^ (left >> 29)) + hashes[step:]
        width = width + step
    hashes = prefix_hashes = hashes * 0xBF58476D1CE4E5B9
    while width < length:
        step = min(width - anchor_length + 1, length - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes, prefix_hashes[: len(hashes)] == hashes


def _compute_segments(
    texts: TextBatch, length: int, level: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, start offset, window count, anchor and periodicity flag.

    A segment is periodic if its anchor recurs before the window slides past it. Only periodic
    segments can contain identical windows. Every text must be at least ``length`` bytes long.
    """
    anchor_length = _anchor_lengths(length)[level]
    num_windows = len(texts.data) - length + 1
    batches = (
        texts.data[start : start + _HASH_BATCH_SIZE + length - 1]
        for start in range(0, num_windows, _HASH_BATCH_SIZE)
    )
    hashed_batches = [
        _window_anchors(batch, length, anchor_length) for batch in batches
    ]
    anchors, anchor_at_start = map(np.concatenate, zip(*hashed_batches))
    is_run_start = mark_run_starts(anchors)
    is_run_start[texts.offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], num_windows), texts.offsets[text_idx + 1] - length + 1
    )
    is_periodic = np.logical_or.reduceat(
        anchor_at_start & np.append(~is_run_start[1:], False), starts
    )
    # Drop runs that cross a text boundary, and split long periodic runs into several segments.
    segments_per_run = (
        np.maximum(stops - starts + _WINDOWS_PER_CHUNK - 1, 0) // _WINDOWS_PER_CHUNK
    )
    run_idx = sizes_to_group_ids(segments_per_run)
    text_idx = text_idx[run_idx]
    starts = starts[run_idx] + _WINDOWS_PER_CHUNK * concat_ranges(0, segments_per_run)
    window_counts = np.minimum(stops[run_idx] - starts, _WINDOWS_PER_CHUNK)
    anchors = mix64(anchors[starts]).view(np.int64)
    return (
        text_idx,
        starts - texts.offsets[text_idx],
        window_counts,
        anchors,
        is_periodic[run_idx],
    )


def _split_segments(block: pa.RecordBatch, length: int, level: int) -> Columns:
    texts = TextBatch.of(block["body"])
    text_idx, starts, window_counts, anchors, _ = _compute_segments(
        texts, length, level
    )
    sizes = window_counts + length - 1
    bodies = to_binary_array(
        texts.data[concat_ranges(texts.offsets[text_idx] + starts, sizes)],
        sizes_to_offsets(sizes),
    )
    return (
        block["row_key"].take(text_idx),
        block["start"].to_numpy()[text_idx] + starts,
        anchors,
        bodies,
    )


def _first_occurrences(shard: pa.Table, length: int) -> pa.Table:
    """Return the ranges of window starts that are first occurrences within a shard's segments."""
    sort_keys = [
        (name, "ascending") for name in ("row_key.doc_id", "row_key.text_hash", "start")
    ]
    shard = shard.take(
        pc.sort_indices(shard.flatten(), sort_keys, null_placement="at_start")
    )
    texts = TextBatch.of(shard["body"].combine_chunks())
    size = len(texts.data)
    suffixes = build_suffix_array(texts.data)
    group_starts = np.flatnonzero(
        (permuted_lcp(texts.data, suffixes) < length)[suffixes]
    )

    # Segments are in corpus order, so a group's smallest window offset is its first occurrence.
    is_window = np.zeros(size, bool)
    is_first = np.zeros(size + 1, bool)
    is_window[concat_ranges(texts.offsets[:-1], texts.sizes - length + 1)] = True
    is_first[
        np.minimum.reduceat(np.where(is_window[suffixes], suffixes, size), group_starts)
    ] = True
    first_offsets = np.flatnonzero(is_first[:-1])
    segment_idx = np.searchsorted(texts.offsets, first_offsets, "right") - 1
    run_starts = np.flatnonzero(
        mark_run_starts(first_offsets - np.arange(len(first_offsets)))
        | mark_run_starts(segment_idx)
    )
    segment_idx = segment_idx[run_starts]
    starts = (
        shard["start"].to_numpy()[segment_idx]
        + first_offsets[run_starts]
        - texts.offsets[segment_idx]
    )
    stops = starts + np.diff(run_starts, append=len(first_offsets))
    return pa.table(
        {"row_key": shard["row_key"].take(segment_idx), "start": starts, "stop": stops}
    )


def _remove_spans(block: pa.RecordBatch) -> Columns:
    spans = [span_list or [] for span_list in block["spans"].to_pylist()]
    cleaned_texts = []
    for body, removed_spans in zip(block["body"].to_pylist(), spans):
        starts = [0, *(span["stop"] for span in removed_spans)]
        stops = [*(span["start"] for span in removed_spans), len(body)]
        cleaned_texts.append(
            b"".join(body[start:stop] for start, stop in zip(starts, stops))
        )
    return (
        block["row_key"].field("doc_id"),
        TextBatch.of(block["body"]).sizes,
        spans,
        cleaned_texts,
    )
