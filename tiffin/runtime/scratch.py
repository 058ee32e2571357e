"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss and gives Spark size statistics for join planning.
A cached DataFrame does neither, and hides its last join from skew join optimization.
"""

from __future__ import annotations

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tiffin.runtime.files import Folder

_PROCESS_FOLDER = f"tiffin-{uuid4().hex}"
# Spark decodes thousands of rows per batch. For rows as large as API pages, that is a whole row group.
_ROW_GROUP_BYTES = 16 * 1024 * 1024


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiffin-"))
    return sc.getCheckpointDir()


class Scratch(Folder):
    """A unique scratch directory under the shared checkpoint directory.

    When used as a context manager, the directory is deleted on exit. Otherwise it is retained,
    because DataFrames returned to the caller still read from it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._parent = f"{shared_folder(spark).rstrip('/')}/{_PROCESS_FOLDER}"
        self._spark = spark
        super().__init__(spark, f"{self._parent}/{uuid4().hex}")

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads the result."""
        path = self.path(uuid4().hex)
        writer = rows.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        # Dictionary encoding is slow for high-cardinality IDs and makes Spark underestimate table size.
        writer.option("parquet.enable.dictionary", "false").parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        """Delete this scratch directory and its contents."""
        self._files.delete(self._hadoop_path(self.root), True)

    def remove_with_siblings(self) -> None:
        """Delete all scratch directories created by this process. Call only at shutdown."""
        self._files.delete(self._hadoop_path(self._parent), True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


def keep(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a scratch directory that is retained after the call returns."""
    return Scratch(rows.sparkSession).keep(rows)
