"""Streaming jobs that load staging tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tiffin.catalog import HISTORY_START, ID_START, STG_BONUS_EVENTS, STG_ORDERS
from tiffin.operators.batches import filter_after_cursor
from tiffin.operators.parsing import with_payload
from tiffin.plans import staging
from tiffin.streaming.base import LAYER, StreamJob


class StagedOrders(StreamJob):
    """Stage each order's latest document as canonical JSON, with its ``final_status``.

    The raw text is also stored as a tiebreaker for late-arriving versions with the same timestamp.
    """

    sources = ("order_docs",)
    table = (
        replace(STG_ORDERS, layer=LAYER)
        .with_column("final_status", "string")
        .with_column("document", "string")
    )

    def apply(self, batch: DataFrame) -> None:
        validated_docs = staging.validate_documents(
            filter_after_cursor(batch, "update_ts", HISTORY_START)
        )
        staged_docs = with_payload(
            staging.documents(validated_docs),
            "object_value",
            "struct<final_status string>",
        ).selectExpr("* except (payload)", "payload.final_status")
        self.warehouse.upsert(
            self.table, staged_docs, version=staging.DOCUMENT_VERSION, unique=True
        )

    def result(self) -> DataFrame:
        return super().result().drop("document")


class BonusEvents(StreamJob):
    """Stage deduplicated outbox events. No ID cursor is tracked, so IDs may arrive out of order."""

    sources = ("bonus_outbox",)
    table = replace(STG_BONUS_EVENTS, layer=LAYER)

    def apply(self, batch: DataFrame) -> None:
        # Events are immutable, so a redelivered event is an exact duplicate.
        self.warehouse.upsert(self.table, filter_after_cursor(batch, "id", ID_START))
