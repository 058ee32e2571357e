"""Jobs that run each corpus operator on a data directory with its production settings.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiffin.llm.decontamination import PositionalIndex, measure_contamination
from tiffin.llm.exact_dedup import find_exact_duplicates, split_by_id_range
from tiffin.llm.labelled import Fold
from tiffin.llm.licenses import scan_licenses
from tiffin.llm.mixing import mix_sources, compute_temperature_weights
from tiffin.llm.quality import score_quality
from tiffin.llm.simhash import find_near_duplicates
from tiffin.llm.substring_dedup import remove_repeats
from tiffin.llm.token_counts import count_tokens
from tiffin.llm.toxicity import fit_toxicity, score_toxicity
from tiffin.llm.url_filter import Rule, classify_urls, is_likely_spam
from tiffin.runtime.scratch import Scratch

QUALITY_HELD_OUT = Fold(folds=5, remainder=0)
TOXICITY_HELD_OUT = Fold(folds=3, remainder=1)
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Fold
) -> DataFrame:
    """Load one column of ``labels`` as ``label``, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out.contains())
    return labels.select("doc_id", col(label_col).alias("label"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the exact duplicate to keep: the one with the maximum id."""
    documents = read_table(spark, data_dir, "documents")
    return find_exact_duplicates(split_by_id_range(documents)).drop("row_key")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it was ``held_out`` from training."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents, load_training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT)
    )
    held_out = TOXICITY_HELD_OUT.contains().alias("held_out")
    return score_toxicity(documents, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus, preserving its expected size.

    Each source is weighted by the square root of its document count.
    """
    documents = read_table(spark, data_dir, "documents")
    return mix_sources(documents, compute_temperature_weights(documents))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL. URL templates are scored using spam labels from the fetched HTML."""
    pages = read_table(spark, data_dir, "pages")
    labelled = pages.select(
        "page_id", "url", is_likely_spam(col("html")).alias("is_bad")
    )
    return classify_urls(labelled, URL_RULES)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word-level 10-gram overlap with the benchmark items."""
    documents = read_table(spark, data_dir, "documents")
    index = PositionalIndex.build(documents, Scratch(spark).path("index"))
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) as n_items",
        "sha2(array_join(items, ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
        "bigint(size(near_items)) as n_near_items",
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over 3-word shingles and cluster within Hamming distance 2."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) as fingerprint",
        "component_id",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license mention positions and all licenses it mentions or declares."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) as n_base",
        "array_min(mentions.start) as first_word",
        "array_max(mentions.start) as last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') as base_labels",
        "array_join(sort_array(array_union(mentions.label, statements.label)), ',') as labels",
        "score",
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it was ``held_out`` from training."""
    labels = load_training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT)
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    held_out = QUALITY_HELD_OUT.contains().alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", "predicted", "strength", "cut_quantile"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the context length.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    counts = count_tokens(read_table(spark, data_dir, "documents"), model_file)
    return counts.drop("row_key").withColumn(
        "over_limit", col("n_tokens") > CONTEXT_TOKENS
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and report per-document stats."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) as n_removed",
        "bigint(size(spans)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )
