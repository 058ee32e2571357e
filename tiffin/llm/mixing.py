"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source's sampling *rate* is the mean number of copies per document needed to reach its target
share. Each document's hash is mapped to a Poisson count with that mean, the document is replicated
that many times, and all copies are sorted into a global pseudo-random order. Sampling is
deterministic, so a retried task produces the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from tiffin.llm.frames import broadcast_if_small, row_key, make_unique_column_name
from tiffin.runtime.scratch import Scratch, keep
from tiffin.runtime.session import configure_session

# Beyond this many standard deviations, the Poisson tail is below the uniform sample's resolution.
_POISSON_TAIL_WIDTH = 12
_COPIES_PER_CHUNK = 4096


def create_fixed_weights(
    spark: SparkSession, weights: Mapping[str | None, float]
) -> DataFrame:
    """Create a DataFrame of target weights from a mapping; a ``None`` key matches null sources."""
    rows = [
        struct(lit(source).cast("string"), lit(float(weight)))
        for source, weight in weights.items()
    ]
    if not rows:
        raise ValueError("give at least one weight")
    return spark.range(1).select(inline(array(*rows))).toDF("source", "weight")


def compute_temperature_weights(
    documents: DataFrame, exponent: float = 0.5
) -> DataFrame:
    """Weight each source by a power of its document count: 1 is proportional, 0 is uniform."""
    return documents.groupBy("source").agg(F.pow(count("*"), exponent).alias("weight"))


def compute_sampling_rates(
    documents: DataFrame,
    weights: DataFrame,
    total: float | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Compute the ``rate`` of each ``source`` with positive weight and size; see ``mix_sources``."""
    source_key = struct(col("source").cast("string").alias("name")).alias("key")
    doc_size = lit(1.0) if size is None else greatest(size.cast("double"), lit(0.0))
    source_sizes = documents.groupBy(source_key).agg(F.sum(doc_size).alias("held"))
    target_weights = weights.groupBy(source_key).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    with Scratch(documents.sparkSession) as scratch:
        sources = scratch.keep(
            source_sizes.filter("held > 0").join(target_weights, "key", "left")
        )
        corpus_size, total_weight, min_weight = sources.selectExpr(
            "nvl(sum(held), 0)", "nvl(sum(weight), 0)", "nvl(min(weight), 0)"
        ).first()
        total = corpus_size if total is None else total
        if min_weight < 0 or total < 0 or not math.isfinite(total_weight + total):
            raise ValueError("weights and the total must be finite and not negative")
        rate = (
            col("weight")
            / col("held")
            * (total / total_weight if total_weight else 0.0)
        )
        rates = sources.select(col("key.name").alias("source"), rate.alias("rate"))
        return keep(rates.filter("rate > 0"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    total: float | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target share, then shuffle globally.

    ``weights`` has ``source`` and ``weight`` columns and is normalized over the sources present.
    Shares and the expected ``total`` are measured in documents, or in ``size`` (e.g. token count)
    if given. ``total`` defaults to the corpus size. Returns all input columns followed by a 1-based
    ``copy_no``, whose name gets trailing underscores if it collides with an existing column.

    A null source is treated as its own source. Sources without a weight are dropped, and a null
    size counts as 0. Texts are never modified, whether null, empty or long. Rows with the same id
    and text, including nulls, get the same copy count. Empty input produces empty output.
    """
    spark = configure_session(documents.sparkSession)
    dist_col, copies_col, chunk_start_col, copy_no_col = (
        make_unique_column_name(documents, name)
        for name in ("law", "copies", "first_copy", "copy_no")
    )
    distributions = keep(
        _build_poisson_cdfs(compute_sampling_rates(documents, weights, total, size))
    )
    payload_bytes = F.size(f"{dist_col}.cdf") * 8 + coalesce(
        octet_length(f"{dist_col}.source"), lit(0)
    )
    distributions = broadcast_if_small(
        distributions.select(struct("*").alias(dist_col)), payload_bytes
    )

    uniform_sample = _hash_to_uniform(lit(seed), row_key())
    num_copies = col(f"{dist_col}.least") + F.size(
        F.filter(f"{dist_col}.cdf", lambda p: p <= uniform_sample)
    )
    chunk_end = least(col(chunk_start_col) + _COPIES_PER_CHUNK - 1, col(copies_col))
    replicated = (
        documents.join(
            distributions,
            col("source").cast("string").eqNullSafe(col(f"{dist_col}.source")),
        )
        .withColumn(copies_col, num_copies)
        .filter(col(copies_col) > 0)
        .withColumn(
            chunk_start_col,
            explode(sequence(lit(1), copies_col, lit(_COPIES_PER_CHUNK))),
        )
        .withColumn(copy_no_col, explode(sequence(chunk_start_col, chunk_end)))
        .drop(dist_col, copies_col, chunk_start_col)
    )
    # Sort keys are uniform, so equal-width range partitions avoid a global sort's sampling pass.
    sort_key = _hash_to_uniform(lit(seed), row_key(), col(copy_no_col))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = replicated.repartitionById(
        num_partitions, (sort_key * num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions(sort_key)


def _hash_to_uniform(*cols: Column) -> Column:
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's truncated Poisson ``cdf``, starting at the minimum count ``least``.

    Probabilities are computed in log space and then normalized, as ``exp(-rate)`` can underflow.
    """
    running_window = "over (partition by source order by copies)"
    margin = f"{_POISSON_TAIL_WIDTH} * (sqrt(rate) + 1)"
    return (
        rates.selectExpr("*", f"greatest(0, floor(rate - {margin})) as least")
        .selectExpr("*", f"explode(sequence(least, ceil(rate + {margin}))) as copies")
        .selectExpr(
            "*",
            f"exp(sum(if(copies = least, 0, ln(rate / copies))) {running_window}) as mass",
        )
        .selectExpr(
            "*",
            f"sum(mass) {running_window} / sum(mass) over (partition by source) as step",
        )
        .groupBy("source", "least")
        .agg(sort_array(collect_list("step")).alias("cdf"))
    )
