"""Pipeline stages that wrap the operators. Each takes documents and returns the next stage's input.

Every stage preserves all input columns, whatever their names, and never modifies a value. Null,
empty and long texts are handled as the operator documents, and empty input gives empty output. Rows
with the same id and text are kept or dropped together, except that deduplication keeps only one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.llm.decontamination import PositionalIndex
from tiffin.llm.exact_dedup import find_exact_duplicates, split_by_id_range
from tiffin.llm.frames import deduplicate_by_group, exclude_rows
from tiffin.llm.jobs import QUALITY_HELD_OUT, read_table, load_training_labels
from tiffin.llm.mixing import mix_sources, compute_temperature_weights
from tiffin.llm.quality import score_quality
from tiffin.llm.simhash import find_near_duplicates
from tiffin.runtime.scratch import Scratch


def drop_low_quality(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality ranker trained on ``labels``."""
    labels = load_training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT)
    return exclude_rows(
        documents, score_quality(documents, labels).filter("predicted = 0")
    )


def drop_exact_copies(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact duplicates, keeping the document with the largest id in each group."""
    grouped = find_exact_duplicates(split_by_id_range(documents))
    return deduplicate_by_group(documents, grouped, "text_sha256", "keep_id")


def drop_near_copies(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop SimHash near duplicates, keeping the document with the smallest id in each group."""
    return deduplicate_by_group(
        documents, find_near_duplicates(documents), "root", "component_id"
    )


def drop_contaminated(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a ``benchmark`` item."""
    with Scratch(spark) as scratch:
        index = PositionalIndex.build(documents, scratch.path("index"))
        matches = index.search(read_table(spark, data_dir, "benchmark"))
        return exclude_rows(documents, matches.select("row_key").distinct())


def mix(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Upsample and shuffle documents, weighting each source by the root of its size."""
    return mix_sources(documents, compute_temperature_weights(documents))
