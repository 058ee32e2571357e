"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)`` and returns the input documents for the next stage.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.llm import stages
from tiffin.llm.jobs import read_table
from tiffin.runtime.scratch import Scratch

STAGES = [
    ("quality", stages.drop_low_quality),
    ("exact_dedup", stages.drop_exact_copies),
    ("simhash_dedup", stages.drop_near_copies),
    ("decontamination", stages.drop_contaminated),
    ("source_mix", stages.mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor recomputes at most one stage's tasks. Each checkpoint is deleted once the
    next one is complete.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = Scratch(spark)
    for _, stage in STAGES:
        checkpoint = Scratch(spark)
        docs = checkpoint.keep(stage(spark, docs, sf_dir))
        previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return docs
