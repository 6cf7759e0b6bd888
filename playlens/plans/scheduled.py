"""The whole daily job: ingest the open window, then rebuild gold if nothing is missing.

Gold is only as good as the raw data below it, so one failed request leaves the
gold tables and the cursor as they were. The media whose requests succeeded land all
the same, and the next run fetches the whole window again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlens.functions import iso_day_text, landing_day
from playlens.operators.cursor import DEFAULT_START, ingest_window, plan_requests
from playlens.operators.responses import dedupe_pages, landed_records
from playlens.plans.gold import build_gold
from playlens.plans.ingest import incremental_ingest, run_instant, stage_responses, with_response_ids
from playlens.sinks.gold import write_gold
from playlens.sources.schemas import RAW_EVENT, RAW_STATS, TABLE_SCHEMAS


def replace_partitions(history: DataFrame, landed: DataFrame, media: str, day: Column) -> DataFrame:
    """``history`` with the media-days that ``landed`` holds exchanged for its rows.

    landed: the columns of ``history``, and the partition as ``_media`` and ``_day``; ``day`` says in which partition a row of ``history`` belongs, NULL being one of its own.
    """
    fresh = landed.select(F.col("_media").alias("_m"), F.col("_day").alias("_d")).distinct()
    old = history.withColumn("_own", day)
    same = (old[media] == fresh["_m"]) & old["_own"].eqNullSafe(fresh["_d"])
    return (old.join(fresh, same, "left_anti").select(history.columns)
            .unionByName(landed.drop("_media", "_day")))


def with_landed(history: dict[str, DataFrame], records: DataFrame, window_end: str) -> dict[str, DataFrame]:
    """The raw datasets after ``records`` (media_id, dataset, date, payload) have landed."""

    def landed(dataset: str, schema: StructType) -> DataFrame:
        return (records.where(F.col("dataset") == dataset)
                .select(F.col("media_id").alias("_media"), F.col("date").alias("_day"), F.from_json("payload", schema).alias("r"))
                .select("_media", "_day", "r.*"))

    created = F.coalesce(landing_day("created"), F.lit(window_end))
    stats = landed("stats_by_date", RAW_STATS).withColumn("media_id", F.col("_media"))
    events = landed("events", RAW_EVENT).withColumn("media_id", F.col("_media"))
    return {
        "media_meta": replace_partitions(history["media_meta"], landed("metadata", TABLE_SCHEMAS["media_meta"]), "hashed_id", created),
        "daily_stats": replace_partitions(history["daily_stats"], stats, "media_id", iso_day_text("date")),
        "play_events": replace_partitions(history["play_events"], events, "media_id", landing_day("received_at")),
    }


def scheduled_refresh(spark: SparkSession, tracked: DataFrame, cursor: DataFrame, fetch: Callable[[DataFrame], DataFrame],
                      history: dict[str, DataFrame], raw_root: str, gold_root: str, cursor_path: str, run_date: str,
                      default_start: str = DEFAULT_START) -> bool:
    """Runs the job for one day; returns whether gold was rebuilt.

    fetch: from a request table to response rows, called once and staged. history: the raw
    datasets landed before (media_meta, daily_stats, play_events). Records land under
    ``raw_root``, which must be new for each run, with an audit row for each request. Without a window nothing happens.
    """
    window = ingest_window(cursor, run_date, default_start)
    plan = plan_requests(tracked, window).withColumn("run_at", run_instant(run_date))
    if plan.isEmpty():
        return False
    staged = stage_responses(with_response_ids(fetch(plan)), f"{raw_root}/_staged")
    audit = incremental_ingest(spark, staged, raw_root, cursor_path=cursor_path)
    if not audit.where("failed").isEmpty():
        return False
    raw = with_landed(history, landed_records(dedupe_pages(staged)), run_date)
    write_gold(build_gold(raw["media_meta"], raw["daily_stats"], raw["play_events"]), gold_root)
    return True
