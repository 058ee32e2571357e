"""Stream files from an inbox directory and apply the micro-batches to a warehouse."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiffin.plans.views import StoredView, View
from tiffin.sources.tables import SCHEMAS
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

LAYER = "live"
REFRESH_INTERVAL = "15 minutes"


def read_inbox(
    spark: SparkSession, inbox: str, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``<inbox>/<source>``."""
    reader = spark.readStream.schema(SCHEMAS[source])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{inbox}/{source}")


class StreamJob(ABC):
    """Base class for streaming jobs that update ``table`` from ``sources``.

    State is persisted between micro-batches in ``working_tables``. Non-streaming tables come from
    ``static``, which defaults to the warehouse's batch layers as of the time the job first
    accesses them.
    """

    sources: tuple[str, ...]
    table: Table
    working_tables: tuple[Table, ...] = ()

    def __init__(self, warehouse: Warehouse, static: View | None = None) -> None:
        self.warehouse = warehouse
        self.static = static or StoredView(warehouse)
        self.checkpoint = warehouse.checkpoint(str(self.table))

    @abstractmethod
    def apply(self, *batches: DataFrame) -> None:
        """Apply one micro-batch per source to the stored tables."""

    def start(
        self, inbox: str, continuous: bool = False, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        It stops once caught up or, if ``continuous``, triggers every ``REFRESH_INTERVAL``.
        """
        spark = self.warehouse.spark
        for table in (self.table, *self.working_tables):
            self.warehouse.recover(table)
        # Union all sources into one query so that each table has a single writer.
        streams = (
            read_inbox(spark, inbox, source, files_per_batch).selectExpr(
                f"struct(*) as {source}"
            )
            for source in self.sources
        )
        combined_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), streams
        )
        trigger = (
            {"processingTime": REFRESH_INTERVAL}
            if continuous
            else {"availableNow": True}
        )
        writer = combined_df.writeStream.foreachBatch(self._on_batch).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint).start()

    def result(self) -> DataFrame:
        """Return the current contents of the target table."""
        return self.warehouse.read(self.table).selectExpr(*self.table.columns)

    def _on_batch(self, combined_df: DataFrame, batch_id: int) -> None:
        batches = (
            combined_df.filter(f"{name} is not null").select(f"{name}.*")
            for name in self.sources
        )
        self.apply(*batches)
