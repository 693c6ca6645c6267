"""Fetch feed pages on the executors from a pluggable source."""

import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import chain, groupby
from operator import itemgetter
from typing import Any, NamedTuple
from urllib import error, parse, request

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epitally.session import register_pickle_by_value

REQUEST_KEY = ("run_date", "continent", "metric", "page_no")

_FETCH_RESULT_SCHEMA = (
    "run_date date, continent string, metric string, page_no bigint, fetched_at timestamp_ntz, "
    "attempts int, http_code int, body string"
)
# Each task flushes its buffered pages at this many characters to bound memory usage.
_FLUSH_CHARACTERS = 2_000_000
# Requests can have large columns, so convert only this many to Python objects at a time.
_REQUEST_BATCH_SIZE = 32


class Response(NamedTuple):
    """The result of one attempt; ``http_code`` is None if no response was received."""

    http_code: int | None
    body: str | None


# A source takes a request's columns and lazily yields one response per attempt.
PageSource = Callable[[Mapping[str, Any]], Iterable[Response]]


@dataclass(frozen=True)
class HttpSource:
    """Fetches ``url_template``, filling placeholders such as ``{metric}`` from the request."""

    url_template: str
    max_attempts: int = 4
    timeout_seconds: float = 60.0
    backoff_seconds: float = 1.0

    def __call__(self, page_request: Mapping[str, Any]) -> Iterator[Response]:
        fields = {
            name: parse.quote(str(value), safe="")
            for name, value in page_request.items()
        }
        url = self.url_template.format(**fields)
        for attempt in range(self.max_attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            yield self._get(url)

    def _get(self, url: str) -> Response:
        try:
            with request.urlopen(url, timeout=self.timeout_seconds) as response:
                # Mirrors served from file: URLs return no HTTP status.
                return Response(response.status or 200, response.read().decode())
        except error.HTTPError as http_error:
            return Response(http_error.code, None)
        except (OSError, HTTPException, UnicodeDecodeError):
            return Response(None, None)


def fetch_pages(
    requests_df: DataFrame, source: PageSource, connections: int | None = None
) -> DataFrame:
    """Fetch each request, retrying until it returns HTTP 200 or the source is exhausted.

    Returns one feed response per request with its number of ``attempts``; only successful responses
    have a body. Multiple rows for the same request, such as one per mirror, are tried in
    ``preference`` order if that column exists.

    Requests are distributed across ``connections`` tasks, one per core by default. Every action
    on the result repeats the fetch, so write it to storage before using it.
    """
    register_pickle_by_value()
    schema = StructType.fromDDL(_FETCH_RESULT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, buffered_chars = [], 0
        for key, candidates in groupby(
            _iter_page_requests(batches), itemgetter(*REQUEST_KEY)
        ):
            results.append(
                _fetch_one(key, chain.from_iterable(map(source, candidates)))
            )
            buffered_chars += len(results[-1]["body"] or "")
            if buffered_chars >= _FLUSH_CHARACTERS:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    connections = (
        connections or requests_df.sparkSession.sparkContext.defaultParallelism
    )
    sort_cols = [
        name for name in (*REQUEST_KEY, "preference") if name in requests_df.columns
    ]
    sorted_df = requests_df.repartition(connections, *REQUEST_KEY).sortWithinPartitions(
        *sort_cols
    )
    fetched_df = sorted_df.mapInArrow(fetch_partition, schema)
    return fetched_df.withColumn("response_id", F.xxhash64(*REQUEST_KEY, "fetched_at"))


def _iter_page_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _REQUEST_BATCH_SIZE):
            yield from batch.slice(offset, _REQUEST_BATCH_SIZE).to_pylist()


def _fetch_one(key: tuple, responses: Iterator[Response]) -> dict[str, Any]:
    attempts, response = 0, Response(None, None)
    for response in responses:
        attempts += 1
        if response.http_code == 200:
            break
    return {
        **dict(zip(REQUEST_KEY, key, strict=True)),
        "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        "attempts": attempts,
        "http_code": response.http_code,
        "body": response.body if response.http_code == 200 else None,
    }
