"""Label utilities for the classifiers: held-out folds and size-bounded training samples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, length, xxhash64

from tiffin.llm.frames import encode_documents
from tiffin.runtime.scratch import Scratch


@dataclass(frozen=True)
class Fold:
    """A hash-based fold: the documents where ``crc32(string(doc_id)) % folds == remainder``."""

    folds: int
    remainder: int

    def contains(self) -> Column:
        """Return whether ``doc_id`` is in this fold; null ids belong to no fold."""
        return (crc32(col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.remainder
        )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping nulls and non-binary or conflicting labels."""
    valid_labels = labels.filter("doc_id is not null and label in (0, 1)")
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("low"), F.max("label").alias("high")
    )
    return label_ranges.filter("low = high").selectExpr("doc_id", "int(low) as label")


@dataclass(frozen=True)
class SampleSize:
    """Per-label limits on the document count and text bytes in a training sample."""

    documents: int = 2000
    text_bytes: int = 8 << 20


def sample_training_data(
    documents: DataFrame, labels: DataFrame, limits: SampleSize
) -> tuple[pa.Array, np.ndarray]:
    """Sample distinct, untruncated texts and their labels deterministically by id hash."""
    matched_labels = clean_labels(labels).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sample_window = Window.partitionBy("label").orderBy(xxhash64("doc_id"), "doc_id")
    with Scratch(documents.sparkSession) as scratch:
        matched_labels = scratch.keep(matched_labels)
        negatives, positives = (
            matched_labels.filter(col("label") == label).orderBy(
                xxhash64("doc_id"), "doc_id"
            )
            for label in (0, 1)
        )
        sampled_labels = negatives.limit(limits.documents).union(
            positives.limit(limits.documents)
        )
        texts = encode_documents(documents).select("row_key.doc_id", "body")
        sampled_docs = scratch.keep(texts.join(broadcast(sampled_labels), "doc_id"))
        # The aggregation leaves at most one row per sampled id.
        sample = (
            sampled_docs.filter(length("body") <= limits.text_bytes)
            .groupBy("doc_id", "label")
            .agg(F.min("body").alias("body"))
            .withColumn("so_far", F.sum(length("body")).over(sample_window))
            .filter(col("so_far") <= limits.text_bytes)
            .select("body", "label")
            .toArrow()
        )
    rows = sorted(set(zip(sample["body"].to_pylist(), sample["label"].to_pylist())))
    texts = pa.array([text for text, _ in rows], pa.binary())
    return texts, np.array([label for _, label in rows], np.int64)
