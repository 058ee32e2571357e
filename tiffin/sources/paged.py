"""Poll a paginated HTTP API from the executors."""

from __future__ import annotations

import itertools
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from http.client import HTTPException
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.exact_json import JsonCodec
from tiffin.functions.times import to_sql_literal

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fetcher = Callable[[str, Mapping[str, str], Mapping[str, object]], str | None]

REQUEST_TIMEOUT_SECONDS = 60

_RESPONSE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "page_offset": pa.int32(), "body": pa.string()}
)


def http_get(url: str, headers: Mapping[str, str], params: Mapping[str, object]) -> str:
    """Send a GET request and return the response body. This is the default fetcher."""
    request = Request(
        f"{url}?{urlencode(params, quote_via=quote)}", headers=dict(headers)
    )
    with urlopen(request, timeout=REQUEST_TIMEOUT_SECONDS) as response:
        return response.read().decode()


@dataclass(frozen=True)
class PagedService:
    """A paginated endpoint that returns JSON arrays, with an empty array marking the end.

    Attributes:
        page_size: Records per page, or ``None`` for an unpaginated endpoint.
        params: Additional query parameters, such as a time filter.
        fetch: Called with the URL, headers and parameters of each request.
        attempts: Maximum attempts per page. Any response other than a JSON array is a failure.
        pause_seconds: Backoff before the first retry; doubles with each subsequent retry.
        max_failed_pages: Number of consecutive failed pages after which a reader aborts.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    sort_field: str = "id"
    sort_direction: str = "asc"
    page_size: int | None = 50
    params: Mapping[str, object] = field(default_factory=dict)
    fetch: Fetcher = http_get
    attempts: int = 3
    pause_seconds: float = 1.0
    max_failed_pages: int = 5

    def walk(
        self, reader_id: int, readers: int
    ) -> Iterator[tuple[int, int, str | None]]:
        """Fetch pages ``reader_id``, ``reader_id + readers``, ... and yield (ID, offset, body)."""
        pages = itertools.count(reader_id, readers) if self.page_size else [0]
        consecutive_failures = 0
        for page in pages:
            offset = page * (self.page_size or 0)
            for attempt in range(self.attempts):
                body = self._ask(offset, attempt)
                yield page * self.attempts + attempt, offset, body
                if (num_records := _record_count(body)) is not None:
                    break
            if num_records == 0:
                return
            consecutive_failures = (
                consecutive_failures + 1 if num_records is None else 0
            )
            if consecutive_failures == self.max_failed_pages:
                raise ConnectionError(
                    f"{self.url} failed for {consecutive_failures} pages in a row"
                )

    def _ask(self, offset: int, attempt: int) -> str | None:
        if attempt:
            time.sleep(self.pause_seconds * 2 ** (attempt - 1))
        params = {"sort_field": self.sort_field, "sort_direction": self.sort_direction}
        if self.page_size:
            params |= {"limit": self.page_size, "offset": offset}
        try:
            return self.fetch(self.url, self.headers, {**params, **self.params})
        except (OSError, HTTPException, UnicodeDecodeError):
            return None


def _record_count(body: str | None) -> int | None:
    encoded = (body or "").encode(errors="replace")
    return JsonCodec().read(
        encoded, lambda value: len(value) if isinstance(value, list) else None
    )


def poll_service(
    spark: SparkSession,
    service: PagedService,
    poll_id: int,
    fetched_ts: datetime,
    readers: int = 8,
) -> DataFrame:
    """Return all responses from one poll, including failures, in the page landing table schema.

    Pages are distributed across ``readers`` tasks, which limits the load on the service. Every
    action on the result polls the service again, so write it to storage before using it.
    """
    readers = readers if service.page_size else 1

    def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for reader_id in batch["id"].to_pylist():
                for response in service.walk(reader_id, readers):
                    yield pa.record_batch(
                        [[value] for value in response], schema=_RESPONSE_SCHEMA
                    )

    responses_df = spark.range(readers, numPartitions=readers).mapInArrow(
        fetch_pages, "page_id bigint, page_offset int, body string"
    )
    return responses_df.selectExpr(
        "page_id",
        f"{to_sql_literal(poll_id)} as poll_id",
        f"{to_sql_literal(fetched_ts)} as fetched_ts",
        "page_offset",
        "body",
    )
