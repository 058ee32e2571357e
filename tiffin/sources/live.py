"""Readers and connection settings for the live source systems."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.times import TIME
from tiffin.plans import pages, records
from tiffin.plans.staging import LOOKBACK
from tiffin.sources import database, exports
from tiffin.sources.paged import PagedService, poll_service

# Readers take a session, a source name and a cursor. Rows up to the cursor may be skipped.
CollectionReader = Callable[[SparkSession, str, datetime], DataFrame]
TableReader = Callable[[SparkSession, str, int | None], DataFrame]

# Map each source table to its name in the upstream system.
COLLECTIONS = {
    "order_docs": "orders",
    "user_docs": "users",
    "restaurant_docs": "restaurants",
}
BONUS_TABLES = {
    "bonus_outbox": "outbox",
    "bonus_users": "users",
    "bonus_ranks": "ranks",
}
# Sort field for each courier service endpoint.
SORT_FIELDS = {"couriers": "id", "deliveries": "date"}


def export_collection_reader(base_path: str) -> CollectionReader:
    """Return a reader that streams JSON Lines files from ``<base_path>/<collection>``.

    Spark tracks processed files, so each is parsed once, regardless of the age of its records.
    """

    def read(spark: SparkSession, collection: str, cursor: datetime) -> DataFrame:
        stream_reader = spark.readStream.option("maxFileAge", "36500d")
        return exports.to_documents(stream_reader.text(f"{base_path}/{collection}"))

    return read


def connector_collection_reader(
    source_format: str, options: Mapping[str, str]
) -> CollectionReader:
    """Return a reader backed by a Spark connector. Options may use a ``{collection}`` placeholder.

    Timezone-aware timestamps are converted to UTC, regardless of the session time zone.
    """

    def read(spark: SparkSession, collection: str, cursor: datetime) -> DataFrame:
        read_options = {
            key: value.replace("{collection}", collection)
            for key, value in options.items()
        }
        df = spark.read.load(format=source_format, **read_options)
        update_ts = "update_ts"
        if dict(df.dtypes)["update_ts"] == "timestamp":
            # The predicate is only pushed down to the connector if it uses the column's own type.
            df = df.filter(f"update_ts > timestamp'{cursor.isoformat()}Z'")
            update_ts = (
                f"{TIME}'1970-01-01' + unix_micros(update_ts) * interval 1 microsecond"
            )
        json_options = """map('ignoreNullFields', 'false', 'timeZone', 'UTC',
                         'timestampFormat', 'yyyy-MM-dd HH:mm:ss',
                         'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss')"""
        return df.selectExpr(
            "string(_id) as object_id",
            f"cast({update_ts} as {TIME}) as update_ts",
            f"to_json(struct(*), {json_options}) as document",
        )

    return read


def jdbc_table_reader(options: Mapping[str, str], num_readers: int = 8) -> TableReader:
    """Return a JDBC table reader that partitions new IDs across ``num_readers`` tasks."""
    return lambda spark, table, cursor: database.read_table(
        spark, options, table, cursor, num_readers
    )


@dataclass(frozen=True)
class LiveSystems:
    """Connection settings for the order system, the bonus system and the courier service.

    Attributes:
        courier_service: The service's base URL and headers, shared by both endpoints.
        lookback: How far each deliveries poll overlaps the last complete poll.
        readers: Number of tasks that poll the courier service concurrently.
    """

    collections: CollectionReader
    bonus_tables: TableReader
    courier_service: PagedService
    lookback: timedelta = LOOKBACK
    readers: int = 8

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> LiveSystems:
        """Build from the ``orders``, ``bonus`` and ``couriers`` sections of a settings file."""
        order_settings = settings["orders"]
        if "exports" in order_settings:
            reader = export_collection_reader(order_settings["exports"])
        else:
            reader = connector_collection_reader(
                order_settings["format"], order_settings["options"]
            )
        service = PagedService(**settings["couriers"])
        return cls(reader, jdbc_table_reader(settings["bonus"]), service)

    def answers(
        self,
        spark: SparkSession,
        endpoint: str,
        run_time: datetime,
        since: datetime | None = None,
    ) -> DataFrame:
        """Return the responses from one poll of a courier endpoint, timestamped with ``run_time``."""
        base_service = self.courier_service
        time_filter = {} if since is None else {"from": since.isoformat(" ", "seconds")}
        service = replace(
            base_service,
            url=f"{base_service.url.rstrip('/')}/{endpoint}",
            sort_field=SORT_FIELDS[endpoint],
            params={**base_service.params, **time_filter},
        )
        return poll_service(spark, service, 1, run_time, self.readers)


def responses_to_feed(responses_df: DataFrame) -> DataFrame:
    """Convert the responses from one deliveries poll to the delivery feed's landing schema."""
    records_df = pages.extract_poll_records(responses_df, records.DELIVERY_SCHEMA)
    numbered_df = records_df.selectExpr(
        "*", "bigint(page_offset) + position as record_no"
    )
    return records.to_delivery_feed(numbered_df, "record")
