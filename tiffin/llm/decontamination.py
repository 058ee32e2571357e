"""Detect benchmark contamination in training documents with a positional inverted index.

The index is partitioned by document: each row is a segment with the postings for a few megabytes
of complete documents. Neither building nor searching shuffles postings, and the posting list of a
very frequent word is spread across all segments. An index is built once and can be reused for any
benchmark.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tiffin.llm.frames import (
    ROW_KEY_DDL,
    Columns,
    encode_documents,
    map_blocks,
    merge_spans,
)
from tiffin.llm.postings import Phrases, Segment
from tiffin.llm.texts import WordBatch
from tiffin.operators.groups import summarize
from tiffin.operators.lookups import splittable
from tiffin.runtime.scratch import keep

SEGMENT_BYTES = 4 << 20
QUERY_BYTES = 2 << 20
_SEGMENT_SCHEMA = (
    "row_keys array<struct<doc_id: bigint, text_hash: bigint>>, word_counts array<bigint>, "
    "terms binary, frequencies binary, postings binary"
)
# Keep row groups small: each row is megabytes long, and readers hold a whole row group in memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted positional inverted index. Words are alphanumeric runs with A-Z lowercased."""

    segments: DataFrame

    @classmethod
    def build(
        cls, documents_df: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> PositionalIndex:
        """Index the documents and write the index to a new directory."""
        segments_df = map_blocks(
            encode_documents(documents_df),
            _pack_segment,
            _SEGMENT_SCHEMA,
            segment_bytes,
        )
        segments_df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path)
        return cls.open(documents_df.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Open an existing index."""
        return cls(spark.read.schema(_SEGMENT_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return the ``row_key`` and ``n_words`` of each indexed row."""
        exploded_df = self.segments.selectExpr(
            "inline(arrays_zip(row_keys, word_counts))"
        )
        return exploded_df.toDF("row_key", "n_words")

    def search(
        self,
        items_df: DataFrame,
        ngram_size: int = 10,
        slop: int = 0,
        query_bytes: int = QUERY_BYTES,
    ) -> DataFrame:
        """Find every occurrence of each item's word n-grams, or of the whole item if shorter.

        ``items_df`` has ``item_id`` and ``text`` columns and is sent to executors in blocks of
        about ``query_bytes``. Returns ``row_key``, ``item_id`` as a string, the word span
        ``[start, stop)``, and ``gap``: 0 for an exact match, otherwise the number of intervening
        words (at most ``slop``).
        """
        if ngram_size < 1 or slop < 0:
            raise ValueError("width must be positive and slop must not be negative")
        items_df = items_df.selectExpr(
            "nvl(string(item_id), '') as item_id",
            "binary(nvl(string(text), '')) as body",
        ).distinct()
        total_bytes = (
            items_df.selectExpr("sum(length(body) + length(item_id))").first()[0] or 0
        )
        num_blocks = max(1, math.ceil(total_bytes / query_bytes))
        block = pmod(xxhash64("item_id", "body"), lit(num_blocks))
        match_dfs = [
            self._search_block(
                items_df.filter(block == block_id).toArrow(), ngram_size, slop
            )
            for block_id in range(num_blocks)
        ]
        return reduce(DataFrame.union, match_dfs)

    def _search_block(self, items: pa.Table, ngram_size: int, slop: int) -> DataFrame:
        phrases = Phrases.of(items["body"].combine_chunks(), ngram_size)
        item_ids = items["item_id"].combine_chunks()

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            ):
                row_keys = row["row_keys"][0].values
                for doc_idx, item_idx, *span_columns in _unpack_segment(row).search(
                    phrases, slop
                ):
                    columns = [
                        row_keys.take(doc_idx),
                        item_ids.take(item_idx),
                        *span_columns,
                    ]
                    yield pa.record_batch(
                        columns, ["row_key", "item_id", "start", "stop", "gap"]
                    )

        schema = f"{ROW_KEY_DDL}, item_id string, start bigint, stop bigint, gap bigint"
        return keep(self.segments.mapInArrow(search_partition, schema))


def measure_contamination(
    index: PositionalIndex, items_df: DataFrame, ngram_size: int = 10, slop: int = 2
) -> DataFrame:
    """Aggregate benchmark item matches per document.

    Returns, per indexed row: ``doc_id``; ``n_words``; ``n_hit``, the number of words covered by
    exact matches; ``items``, the sorted IDs of items with exact matches; ``near_items``, those
    with only gapped matches; and ``row_key``.

    A document or item with null or empty text has no words and no matches. Long texts are not
    truncated. Duplicate rows get the same result, and a null ``doc_id`` is passed through. Items
    sharing an ID count as one, and a null ``item_id`` is treated as an empty string. Extra columns
    are ignored, and an empty index returns no rows.
    """
    matches_df = index.search(items_df, ngram_size, slop)
    exact_df = (
        matches_df.filter("gap = 0").select("row_key", "start", "stop").distinct()
    )
    hits_df = summarize(
        merge_spans(exact_df, "row_key"), ["row_key"], "sum(stop - start) as n_hit"
    )
    matched_items_df = summarize(
        matches_df,
        ["row_key"],
        "collect_set(item_id) filter (where gap = 0) as exact",
        "collect_set(item_id) as near",
    )
    match_summary_df = splittable(matched_items_df.join(hits_df, "row_key", "left"))
    contamination_df = index.documents().join(match_summary_df, "row_key", "left")
    return contamination_df.selectExpr(
        "row_key.doc_id",
        "n_words",
        "nvl(n_hit, 0) as n_hit",
        "nvl(sort_array(exact), array()) as items",
        "nvl(sort_array(array_except(near, exact)), array()) as near_items",
        "row_key",
    )


def _pack_segment(block: pa.RecordBatch) -> Columns:
    segment = Segment.of(block["body"])
    terms = pa.ListArray.from_arrays([0, len(segment.terms)], segment.terms)
    return (
        pa.ListArray.from_arrays([0, len(block)], block["row_key"]),
        [segment.word_counts],
        pc.binary_join(terms, pa.scalar(b" ")),
        [_pack(segment.frequencies)],
        [_pack(segment.postings)],
    )


def _unpack_segment(row: pa.RecordBatch) -> Segment:
    return Segment(
        WordBatch.of(row["terms"]).array(),
        _unpack(row["frequencies"][0].as_buffer()),
        _unpack(row["postings"][0].as_buffer()),
        row["word_counts"][0].values.to_numpy(),
    )


def _pack(values: np.ndarray) -> bytes:
    """Serialize 32-bit integers with bytes grouped by significance to improve compression."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: pa.Buffer) -> np.ndarray:
    byte_planes = np.frombuffer(packed, np.uint8).reshape(4, -1)
    return byte_planes.T.flatten().view("<u4").astype(np.int64)
