"""Answers API requests from a table of prepared replies, in place of the network.

Lets an ingest run be checked, or run again, from stored replies alone. Spark brings
each request together with its own replies, so no task reads the whole table; what
the client does with them (retries, paging, giving up) is the code of a live fetch.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame

from playlens.sources.api import RESPONSE_SCHEMA, _plain, fetch_pages

REQUEST = ["media_id", "dataset", "window_start", "window_end"]


class PreparedReplies:
    """A transport for one request: the n-th try of a page gets that page's n-th reply.

    ``replies`` maps (page, attempt) to (http_status, error, body). A try without
    a reply finds no connection.
    """

    def __init__(self, replies: dict[tuple[int, int], tuple[int | None, str | None, str | None]]):
        self.replies = replies
        self.tries: dict[int, int] = {}

    def __call__(self, path: str) -> tuple[int, str | None]:
        page = int(path.rpartition("&page=")[2]) if "&page=" in path else 1
        attempt = self.tries[page] = self.tries.get(page, 0) + 1
        status, error, body = self.replies.get((page, attempt), (None, "connection", None))
        if status is None:
            kind = {"timeout": TimeoutError, "connection": ConnectionError}.get(error, RuntimeError)
            raise kind(error)
        return status, body


def replay_responses(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Response rows for a request table, as ``sources.api.fetch_responses`` gives them.

    requests: run_at, media_id, dataset, window_start, window_end, one row each.
    replies: the last four, page, attempt, http_status, error and body. Waits between tries are skipped.
    """
    from playlens.session import ship_package

    ship_package(requests.sparkSession)
    names = RESPONSE_SCHEMA.fieldNames()

    def answer(request: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        known = {(int(r.page), int(r.attempt)): (None if pd.isna(r.http_status) else int(r.http_status), r.error, r.body)
                 for r in own.itertuples()}
        rows = [page for req in request.to_dict("records")
                for page in fetch_pages(PreparedReplies(known), _plain(req), sleep=lambda _: None)]
        return pd.DataFrame(rows, columns=names)

    asked = requests.select("run_at", *REQUEST)
    wanted = (replies.join(asked.select(*REQUEST).distinct(), REQUEST, "left_semi")
              .select(*REQUEST, "page", "attempt", "http_status", "error", "body"))
    return asked.groupBy(*REQUEST).cogroup(wanted.groupBy(*REQUEST)).applyInPandas(answer, RESPONSE_SCHEMA)
