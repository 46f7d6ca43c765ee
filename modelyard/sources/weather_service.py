"""Sources for fetching weather pages.

A page source takes requests ``(station_id, req_day, start_dt, start_hh)`` and returns one response
row per request in the ``weather_pages`` schema. Failed requests also produce a row.
"""

import functools
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from modelyard.operators.ingest import DAY_KEYS, get_latest_fetches
from modelyard.runtime import arrow_schema
from modelyard.schemas import TABLE_SCHEMAS

MAX_CONNECTIONS = 1024

PageSource = Callable[[DataFrame], DataFrame]
FetchFn = Callable[[Mapping[str, Any]], tuple[int, str]]


def make_replay_source(pages: DataFrame) -> PageSource:
    """Create a source that replays the latest recorded page, if any, for each station and day."""

    def replay_pages(requests: DataFrame) -> DataFrame:
        return requests.select(*DAY_KEYS).join(
            get_latest_fetches(pages), list(DAY_KEYS), "left"
        )

    return replay_pages


def make_remote_source(fetch: FetchFn, connections: int = 8) -> PageSource:
    """Create a source that calls ``fetch(request) -> (status, body)`` from ``connections`` tasks.

    Timeouts and connection errors are recorded with a null status and body. Page IDs combine the
    arrival time in microseconds with the partition ID, so they increase with arrival time.
    """
    if not 1 <= connections <= MAX_CONNECTIONS:
        raise ValueError(
            f"a source opens 1 to {MAX_CONNECTIONS} connections, not {connections}"
        )

    def fetch_pages(requests: DataFrame) -> DataFrame:
        schema = arrow_schema(TABLE_SCHEMAS["weather_pages"])

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                responses = [
                    _fetch_page(fetch, request) for request in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(responses, schema)

        partitioned_df = requests.repartition(connections, *DAY_KEYS)
        return partitioned_df.mapInArrow(
            fetch_partition, TABLE_SCHEMAS["weather_pages"]
        )

    return fetch_pages


def _fetch_page(fetch: FetchFn, request: dict[str, Any]) -> dict[str, Any]:
    try:
        status, body = fetch(request)
    except (OSError, HTTPException):
        status, body = None, None
    return request | {
        "page_id": time.time_ns() // 1000 * MAX_CONNECTIONS
        + TaskContext.get().partitionId(),
        "start_hour": int(request["start_hh"]),
        "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        "status": status,
        "body": body,
    }


def make_url_source(
    template: str, connections: int = 8, timeout: float = 30.0
) -> PageSource:
    """Create a source that fetches the URL ``template``, formatted with each request's fields.

    For example ``https://host/hourly?station={station_id}&day={start_dt}&hour={start_hh}``.
    """
    return make_remote_source(
        functools.partial(_open_url, template, timeout), connections
    )


def _open_url(
    template: str, timeout: float, request: Mapping[str, Any]
) -> tuple[int, str]:
    try:
        response = urllib.request.urlopen(template.format_map(request), timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status or 200, response.read().decode(errors="replace")
