"""The ingest cursor: last fully ingested day, window planning and commits.

The cursor is a small append-only table of ``(committed_at, last_date)``
rows; the latest committed row decides the next window. A blank or missing
cursor falls back to the default start; corrupt text is an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions import strip_ws
from playlens.operators.responses import DATASETS, dedupe_pages, request_status

DEFAULT_START = "2026-03-06"
CURSOR_DAY_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}$"


def cursor_status(last_date: Column) -> tuple[Column, Column]:
    """(status, day) of a stored cursor text: blank, ok or corrupt."""
    t = strip_ws(F.coalesce(last_date, F.lit("")))
    day = F.when(t.rlike(CURSOR_DAY_PATTERN), t.try_cast("date"))
    status = (F.when(t == "", "blank").when(day.isNotNull(), "ok").otherwise("corrupt"))
    return status, day


def next_day_string(cursor: DataFrame) -> DataFrame:
    """Each stored cursor text with its status and the next start as yyyy-MM-dd."""
    status, day = cursor_status(F.col("last_date"))
    return cursor.select("committed_at", "last_date", status.alias("status"),
                         F.date_format(F.date_add(day, 1), "yyyy-MM-dd").alias("next_start"))


def next_start_date(cursor: DataFrame, default_start: str = DEFAULT_START) -> DataFrame:
    """One row: the next window's first day, and whether the cursor gave it."""
    latest = cursor.agg(F.max(F.struct("committed_at", "last_date")).alias("_c"))
    status, day = cursor_status(F.col("_c.last_date"))
    from_cursor = F.col("_c").isNotNull() & (status != "blank")
    start = (F.when(F.col("_c").isNull() | (status == "blank"), F.lit(default_start).cast("date"))
             .when(status == "ok", F.date_add(day, 1))
             .otherwise(F.raise_error(F.concat(F.lit("corrupt ingest cursor: "),
                                               F.coalesce(F.col("_c.last_date"), F.lit(""))))
                        .cast("date")))
    return latest.select(start.alias("start_date"), from_cursor.alias("from_cursor"),
                         F.when(from_cursor, F.col("_c.committed_at"))
                         .alias("cursor_committed_at"))


def ingest_window(cursor: DataFrame, run_date: str | Column,
                  default_start: str = DEFAULT_START) -> DataFrame:
    """The next run's inclusive window; no row when there is nothing to fetch."""
    end = F.lit(run_date).cast("date") if isinstance(run_date, str) else run_date
    start = next_start_date(cursor, default_start)
    return (start.select(F.col("start_date").alias("window_start"), end.alias("window_end"))
            .where(F.col("window_start") <= F.col("window_end"))
            .withColumn("days", (F.datediff("window_end", "window_start") + 1).cast("bigint")))


def plan_requests(tracked: DataFrame, window: DataFrame) -> DataFrame:
    """A metadata, a statistics and an events request per tracked media.

    The one-row window enters as scalar subqueries, so the plan is a
    projection of the tracked media with no join; no window, no rows.
    """
    start = window.select("window_start").scalar()
    end = window.select("window_end").scalar()
    datasets = F.array(*[F.lit(d) for d in DATASETS])
    return (tracked.select("media_id").distinct()
            .select("media_id", F.explode(datasets).alias("dataset"),
                    start.alias("window_start"), end.alias("window_end"))
            .where(F.col("window_start").isNotNull()))


def commit_cursor(responses: DataFrame) -> DataFrame:
    """Per run: requests, failures and the cursor day it commits, if any.

    Only a run with no failed request commits, and it commits the day
    before its run date, so the still-open run day is fetched again.
    """
    return run_commits(request_status(dedupe_pages(responses)))


def run_commits(status: DataFrame) -> DataFrame:
    """The commit decision of each run from the status of its requests."""
    per_run = (status.groupBy("run_at")
               .agg(F.min("window_start").alias("window_start"),
                    F.max("window_end").alias("window_end"),
                    F.count(F.lit(1)).alias("requests"),
                    F.count_if("failed").alias("failed_requests")))
    commit = F.col("failed_requests") == 0
    return per_run.select(
        "run_at", "window_start", "window_end", "requests", "failed_requests",
        commit.alias("commit"),
        F.when(commit, F.date_sub(F.to_date("run_at"), 1)).alias("new_last_date"))
