"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012). If two
fingerprints differ in d bits, one of their halves differs in at most d // 2. Each half is therefore
an index key, each fingerprint probes a small Hamming ball around its halves, and candidates are
verified on all 64 bits. Fingerprints are deduplicated before the search.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    shiftrightunsigned,
)
from xxhash import xxh64_intdigest

from tiffin.llm.arrays import sizes_to_group_ids, concat_ranges
from tiffin.llm.frames import Columns, broadcast_if_small, compute_text_metrics
from tiffin.llm.texts import NON_BLANK, WordBatch
from tiffin.operators.components import connected_components
from tiffin.operators.groups import summarize
from tiffin.operators.lookups import splittable
from tiffin.runtime.scratch import Scratch, keep

SEED = 42
BUCKET_SIZE = 64
_SEGMENT_BITS, _SEGMENTS = 32, 2
_SHINGLE_BATCH_SIZE = 1 << 16
_EDGE_BATCH_SIZE = 1 << 20
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed integer) and ``row_key`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes. A text shorter than a shingle counts as one shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_fn = partial(_fingerprint_block, shingle_words=shingle_words)
    return compute_text_metrics(documents, fingerprint_fn, "fingerprint bigint")


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Transitively group documents whose fingerprints differ in at most ``max_distance`` bits.

    Returns, per input row: ``doc_id``, ``fingerprint``, the group's minimum id as
    ``component_id``, its minimum fingerprint as ``root``, and ``row_key``.

    A text that is null or has no words gets fingerprint 0 and is matched normally. Long texts are
    not truncated, and duplicate rows get the same result. Rows with a null id are also matched, but
    ``component_id`` is null only if the group has no other id. Extra columns are ignored, and empty
    input gives empty output.
    """
    with Scratch(documents.sparkSession) as scratch:
        doc_fingerprints = scratch.keep(compute_fingerprints(documents, shingle_words))
        fingerprints = scratch.keep(
            summarize(doc_fingerprints, ["fingerprint"], "min(doc_id) as least_id")
        )
        roots = find_hamming_components(
            fingerprints.select("fingerprint"), max_distance, bucket_size
        )
        with_roots = fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        component_ids = splittable(
            summarize(with_roots, ["root"], "min(least_id) as component_id")
        )
        grouped = doc_fingerprints.join(
            with_roots.join(component_ids, "root"), "fingerprint"
        )
        return keep(
            grouped.select("doc_id", "fingerprint", "component_id", "root", "row_key")
        )


def find_hamming_components(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return each ``fingerprint`` that has a neighbour, with its connected component's ``root``.

    The input must be distinct and materialised. To avoid a quadratic join, fingerprints in buckets
    larger than ``bucket_size`` probe the index but are not added to it. They are matched to each
    other through Hamming balls over all 64 bits.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    with Scratch(fingerprints.sparkSession) as scratch:
        keys = array(*(_segment_key(segment) for segment in range(_SEGMENTS)))
        entries = fingerprints.select("fingerprint", explode(keys).alias("key"))
        hot_keys = entries.groupBy("key").count().filter(col("count") > bucket_size)
        hot_entries = entries.join(splittable(hot_keys), "key").selectExpr(
            "fingerprint", "true as crowded"
        )
        hot_fingerprints = scratch.keep(hot_entries.distinct())
        hot_lookup = broadcast_if_small(hot_fingerprints)
        index = entries.join(hot_lookup, "fingerprint", "left_anti").toDF(
            "other", "key"
        )
        probes = _generate_probe_keys(
            fingerprints.join(hot_lookup, "fingerprint", "left"), max_distance
        )
        candidates = probes.join(index, "key").unionByName(
            _link_by_ball_overlap(hot_fingerprints, max_distance)
        )
        edges = candidates.filter(
            f"bit_count(fingerprint ^ other) between 1 and {max_distance}"
        )
        edges = scratch.keep(edges.select("fingerprint", "other"))
        coalesced_edges = edges.coalesce(
            max(1, math.ceil(edges.count() / _EDGE_BATCH_SIZE))
        )
        star_edges = coalesced_edges.mapInArrow(_contract_edges, edges.schema)
        return connected_components(star_edges).toDF("fingerprint", "root")


def _segment_key(segment: int) -> Column:
    """Build a join key from a segment's bits, with the segment index in the high bits."""
    bits = shiftrightunsigned("fingerprint", segment * _SEGMENT_BITS)
    return bits.bitwiseAND((1 << _SEGMENT_BITS) - 1) + (segment << _SEGMENT_BITS)


def _explode_hamming_ball(num_bits: int, radius: int) -> Column:
    """Generate one row per mask of width ``num_bits`` with at most ``radius`` bits set."""
    flips = (
        flip
        for size in range(radius + 1)
        for flip in combinations(range(num_bits), size)
    )
    masks = np.array([sum(1 << bit for bit in flip) for flip in flips], np.uint64).view(
        np.int64
    )
    masks_csv = ",".join(map(str, masks))
    return explode(from_json(lit(f"[{masks_csv}]"), "array<bigint>")).alias("mask")


def _generate_probe_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Generate probe keys. For two indexed fingerprints, only the one with the larger key probes."""
    radius, remainder = divmod(max_distance, _SEGMENTS)
    segment_probes = [
        fingerprints.withColumn("own", _segment_key(segment)).select(
            "*",
            _explode_hamming_ball(
                _SEGMENT_BITS, radius if segment <= remainder else radius - 1
            ),
        )
        for segment in range(_SEGMENTS)
    ]
    probes = reduce(DataFrame.union, segment_probes).selectExpr(
        "*", "own ^ mask as key"
    )
    return probes.filter("key <= own or crowded").select("fingerprint", "key")


def _link_by_ball_overlap(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return a linear number of edges that give the same components as all matching pairs.

    Two fingerprints are within ``max_distance`` if and only if their Hamming balls of half that
    radius overlap. All fingerprints that reach a key are within range of that key's minimum
    fingerprint, so one edge each is enough.
    """

    def generate_ball_keys(radius: int) -> DataFrame:
        with_masks = fingerprints.select(
            "fingerprint", _explode_hamming_ball(64, radius)
        )
        return with_masks.selectExpr("fingerprint", "fingerprint ^ mask as key")

    representatives = summarize(
        generate_ball_keys(max_distance // 2), ["key"], "min(fingerprint) as other"
    )
    return generate_ball_keys(max_distance - max_distance // 2).join(
        representatives, "key"
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded block of edges into star graphs to reduce distributed iterations."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= _EDGE_BATCH_SIZE:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.record_batch([nodes, nodes[roots]], schema=edges.schema)


def _fingerprint_block(texts: pa.Array, shingle_words: int) -> Columns:
    words = WordBatch.of(texts, NON_BLANK)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx = sizes_to_group_ids(shingle_counts)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = words.bounds[first_words]
    stops = (
        words.bounds[
            np.minimum(first_words + shingle_words, words.offsets[text_idx + 1])
        ]
        - 1
    )
    data = words.data.tobytes()
    hashes = np.empty(len(first_words), "<u8")
    for offset in range(0, len(first_words), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch_slice].tolist(), stops[batch_slice].tolist())
        hashes[batch_slice] = [
            xxh64_intdigest(data[start:stop], SEED) for start, stop in spans
        ]
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return [np.packbits(bits, bitorder="little").view("<i8")]
