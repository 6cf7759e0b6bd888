"""Fetching from the stats API on the executors.

A request row (run_at, media_id, dataset, window_start, window_end) becomes
one response row per fetched page. Requests are spread over tasks with
``repartition(n)``, which also caps how many requests run against the API
at once; within one request, event pages are read one after another until
a page is empty or shorter than a full page, or a page fails.

The HTTP call itself is an injected ``transport``: a callable taking the
relative request path and returning ``(status, body)``, raising
``TimeoutError`` or ``ConnectionError`` when no response arrives. It is
built on the executor by a picklable factory, so credentials live in the
factory and never in a column. Responses should be staged once
(``plans.ingest.stage_responses``): every action on a lazy fetch would
call the API again.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import (DateType, IntegerType, StringType, StructField, StructType,
                               TimestampType)

from playlens.operators.responses import EVENTS_PER_PAGE, REQUEST_TEMPLATES

Transport = Callable[[str], tuple[int, str | None]]
TransportFactory = Callable[[], Transport]

# HTTP statuses worth another attempt; anything else but 200 fails at once.
RETRYABLE_STATUS = frozenset({429, 500, 502, 503, 504})
ATTEMPTS = 3
BACKOFF = 2.0
# Pages handed back to Spark at a time, so a long paged request streams out
# instead of accumulating in the task.
PAGES_PER_BATCH = 64

RESPONSE_SCHEMA = StructType([
    StructField("run_at", TimestampType()),
    StructField("window_start", DateType()),
    StructField("window_end", DateType()),
    StructField("media_id", StringType()),
    StructField("dataset", StringType()),
    StructField("page", IntegerType()),
    StructField("attempts", IntegerType()),
    StructField("http_status", IntegerType()),
    StructField("outcome", StringType()),
    StructField("error", StringType()),
    StructField("body", StringType()),
    StructField("fetched_at", TimestampType()),
])


def request_path(media_id: str, dataset: str, start: dt.date, end: dt.date,
                 page: int = 1) -> str:
    """Relative path and query string of one request."""
    s, e = start.strftime("%Y-%m-%d"), end.strftime("%Y-%m-%d")
    if dataset == "metadata":
        return REQUEST_TEMPLATES["metadata"] % media_id
    if dataset == "stats_by_date":
        return REQUEST_TEMPLATES["stats_by_date"] % (media_id, s, e)
    return REQUEST_TEMPLATES["events"] % (media_id, s, e, page)


def record_count(body: str | None) -> int | None:
    """Records in a body: array length, 1 for an object; None if not JSON."""
    if body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    if isinstance(value, list):
        return len(value)
    return 1 if isinstance(value, dict) and value else 0


def call_with_retry(transport: Transport, path: str, attempts: int = ATTEMPTS,
                    backoff: float = BACKOFF,
                    sleep: Callable[[float], None] = time.sleep) -> dict:
    """One request under the retry policy.

    200 succeeds (``ok``, or ``empty`` with no records); 429, 500, 502,
    503, 504, timeouts and connection errors are tried again after
    ``backoff ** attempt`` seconds, up to ``attempts`` tries in all, with no
    wait after the last; any other status fails at once.
    """
    for attempt in range(1, attempts + 1):
        try:
            status, body = transport(path)
        except Exception as exc:  # whatever a client raises fails this request alone
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
            retry = isinstance(exc, OSError)  # network errors and timeouts of all common clients
        else:
            if status == 200:
                n = record_count(body)
                outcome = "empty" if n == 0 else "ok"
                return {"attempts": attempt, "http_status": 200, "outcome": outcome,
                        "error": None, "body": body}
            error, retry = f"HTTP {status}", status in RETRYABLE_STATUS
        if not retry or attempt == attempts:
            return {"attempts": attempt, "http_status": status, "outcome": "failed",
                    "error": error, "body": None}
        sleep(backoff ** attempt)
    raise AssertionError("unreachable")


def fetch_pages(transport: Transport, req: dict, per_page: int = EVENTS_PER_PAGE,
                attempts: int = ATTEMPTS, backoff: float = BACKOFF,
                sleep: Callable[[float], None] = time.sleep) -> Iterator[dict]:
    """Every page of one request, in order; events stop on a short page or failure."""
    page = 1
    while True:
        path = request_path(req["media_id"], req["dataset"], req["window_start"],
                            req["window_end"], page)
        res = call_with_retry(transport, path, attempts, backoff, sleep)
        yield {**req, "page": page, **res, "fetched_at": dt.datetime.now(dt.timezone.utc)
               .replace(tzinfo=None)}
        if req["dataset"] != "events" or res["outcome"] == "failed":
            return
        n = record_count(res["body"]) or 0
        if n < per_page:
            return
        page += 1


def fetch_responses(requests: DataFrame, transport_factory: TransportFactory,
                    parallelism: int | None = None, per_page: int = EVENTS_PER_PAGE,
                    attempts: int = ATTEMPTS, backoff: float = BACKOFF,
                    sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Response rows for a request table, fetched on the executors."""
    from playlens.session import ship_package

    ship_package(requests.sparkSession)
    cols = ["run_at", "window_start", "window_end", "media_id", "dataset"]
    reqs = requests.select(*cols)
    if parallelism:
        reqs = reqs.repartition(parallelism)

    names = RESPONSE_SCHEMA.fieldNames()

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        rows: list[dict] = []
        for batch in batches:
            for req in batch.to_dict("records"):
                for row in fetch_pages(transport, _plain(req), per_page, attempts, backoff,
                                       sleep):
                    rows.append(row)
                    if len(rows) >= PAGES_PER_BATCH:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
        if rows:
            yield pd.DataFrame(rows, columns=names)

    return reqs.mapInPandas(fetch, RESPONSE_SCHEMA)


def _plain(req: dict) -> dict:
    out = dict(req)
    for key in ("window_start", "window_end"):
        v = out[key]
        if isinstance(v, pd.Timestamp):
            out[key] = v.date()
        elif isinstance(v, dt.datetime):
            out[key] = v.date()
    if isinstance(out["run_at"], pd.Timestamp):
        out["run_at"] = out["run_at"].to_pydatetime()
    return out
