"""Fetch monthly archives in parallel on Spark executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from newsbeat.months import MonthRange
from newsbeat.schemas import ARCHIVE_RESPONSE, STRING, record

TIMEOUT_SECONDS = 360
FETCHED = record(ARCHIVE_RESPONSE, failure=STRING)

_CHARACTERS_PER_BATCH = 16_000_000


@dataclass(frozen=True)
class ArchiveService:
    """A client for fetching monthly archives.

    `fetch(path, page, access_key, timeout)` runs on an executor and yields `(fetch_id, body)` for
    each response. If the service splits a month into several `pages`, numbered from 0, that many
    tasks can fetch a large month in parallel.
    """

    fetch: Callable[[str, int, str, int], Iterable[tuple[int, str | None]]]
    pages: int = 1


def http_service(base_url: str, open_url: Callable = urlopen) -> ArchiveService:
    """Create a client for `<base_url>/<year>/<month>.json`, which returns one body per month."""

    def fetch(
        path: str, page: int, access_key: str, timeout: int
    ) -> Iterator[tuple[int, str]]:
        credentials = {"api-key": access_key}
        url = f"{base_url.rstrip('/')}/{path}?{urlencode(credentials)}"
        with open_url(Request(url, headers=credentials), timeout=timeout) as response:
            yield uuid.uuid4().int % 2**62, response.read().decode()

    return ArchiveService(fetch)


def request_path() -> Column:
    """Build the request path for a row's archive month, such as `2022/1.json`."""
    return F.format_string("%d/%d.json", "archive_year", "archive_month")


def fetch_months(
    spark: SparkSession,
    service: ArchiveService,
    months: MonthRange,
    access_key: str,
    timeout: int = TIMEOUT_SECONDS,
    max_parallel: int = 8,
    skip: Collection[str] = (),
) -> DataFrame:
    """Request each month once, using at most `max_parallel` tasks, and return the responses.

    Months whose `request_path` is in `skip` are excluded.

    A request that raises produces a row with a null body. Only the exception type is recorded in
    `failure`, because the message may contain the access key. Every action on the result repeats
    the requests, so write it to storage before using it.
    """
    fetch = service.fetch
    arrow_schema = to_arrow_schema(FETCHED)

    def fetch_responses(request: dict) -> Iterator[dict]:
        try:
            for fetch_id, body in fetch(
                request["path"], request["page"], access_key, timeout
            ):
                yield {"fetch_id": fetch_id, "body": body}
        except Exception as error:
            yield {"failure": type(error).__name__}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_chars = [], 0
        for request in (row for batch in batches for row in batch.to_pylist()):
            for response in fetch_responses(request):
                rows.append(
                    request | response | {"fetched_at": datetime.now(timezone.utc)}
                )
                buffered_chars += len(response.get("body") or "")
                if buffered_chars >= _CHARACTERS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_chars = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    pages = F.explode(F.sequence(F.lit(0), F.lit(service.pages - 1)))
    requests = months.table(spark).select(
        "*", request_path().alias("path"), pages.alias("page")
    )
    num_partitions = min(max_parallel, len(months) * service.pages)
    return (
        requests.where(~F.col("path").isin(*skip))
        .repartition(num_partitions)
        .mapInArrow(fetch_partition, FETCHED)
    )
