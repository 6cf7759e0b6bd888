"""Incremental ingest: staged API responses -> raw trees, audit, cursor.

One ingest run plans a metadata, a statistics and an events request per
tracked media over the window after the cursor, fetches them on the
executors (``sources.api``), and **stages** the responses once as Parquet.
Landing, the audit and the cursor decision all read that staged copy, so
no action re-runs the fetch. Failed requests land nothing; other media
still land; the cursor advances only when no request of the run failed,
and only after its landing has been written.

The same functions replay any number of staged runs at once: each landed
partition ends up holding the records of the latest run that wrote it,
which is what applying the runs one after another in time order gives.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from playlens.operators.cursor import run_commits
from playlens.operators.repair import overwritten_events
from playlens.operators.responses import (REQUEST_KEY, dedupe_pages, landed_records,
                                          request_status)
from playlens.session import checkpoint_root
from playlens.sinks.landing import DATASETS, land_records, overwrite_partitions, partition_owners
from playlens.sources.raw import (raw_events_scan, raw_media_scan, raw_stats_scan,
                                  read_json_tree)

AUDIT_DIR = "_audit"


def stage_responses(responses: DataFrame, path: str) -> DataFrame:
    """Write one run's responses to a folder of its own below ``path`` and return a scan of it."""
    own = f"{path.rstrip('/')}/{uuid.uuid4().hex}"
    responses.write.parquet(own)
    return responses.sparkSession.read.parquet(own)


def request_audit(status: DataFrame, records: DataFrame) -> DataFrame:
    """Per request: pages, failure, records landed, partitions, run committed."""
    landed = (records.groupBy(*REQUEST_KEY)
              .agg(F.count(F.lit(1)).alias("records"),
                   F.count_distinct(F.struct("date")).alias("partitions")))
    runs = status.groupBy("run_at").agg((~F.bool_or("failed")).alias("committed"))
    return (status.join(landed, REQUEST_KEY, "left").join(runs, "run_at")
            .select(*REQUEST_KEY, F.col("pages").cast("bigint").alias("pages"), "failed",
                    F.coalesce("records", F.lit(0)).alias("records"),
                    F.coalesce("partitions", F.lit(0)).alias("partitions"),
                    "committed"))


def cursor_rows(status: DataFrame) -> DataFrame:
    """Cursor rows to append: one per run that commits.

    A run commits at its own instant, so the latest run's day is the latest
    cursor however many runs are committed together or replayed later.
    """
    commits = run_commits(status).where(F.col("commit"))
    return commits.select(F.col("run_at").alias("committed_at"),
                          F.date_format("new_last_date", "yyyy-MM-dd").alias("last_date"),
                          "run_at")


def incremental_ingest(spark: SparkSession, staged: DataFrame, raw_root: str,
                       cursor_path: str | None = None,
                       audit_path: str | None = None) -> DataFrame:
    """Land staged responses, write the audit, then commit the cursor.

    Returns the audit rows (one per request) as written. The deduplicated
    pages, their records and the status of each request are kept for the
    landing, the audit and the cursor decision (a lost executor's blocks are
    recomputed from the staged copy).
    """
    pages = dedupe_pages(staged).persist(StorageLevel.MEMORY_AND_DISK)
    records = landed_records(pages).persist(StorageLevel.MEMORY_AND_DISK)
    status = request_status(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        land_records(spark, records, raw_root)
        audit_path = audit_path or f"{raw_root.rstrip('/')}/{AUDIT_DIR}/{uuid.uuid4().hex}"
        request_audit(status, records).write.mode("overwrite").parquet(audit_path)
        if cursor_path:
            (cursor_rows(status).select("committed_at", "last_date")
             .write.mode("append").parquet(cursor_path))
    finally:
        status.unpersist()
        records.unpersist()
        pages.unpersist()
    return spark.read.parquet(audit_path)


def land_runs(spark: SparkSession, staged: DataFrame, raw_root: str,
              datasets: Sequence[str] = DATASETS) -> DataFrame:
    """Land the records of staged runs, of some datasets or all; returns them.

    The landing looks at the pages several times, so they are kept until it has ended.
    """
    pages = (dedupe_pages(staged.where(F.col("dataset").isin(*datasets)))
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        records = landed_records(pages)
        land_records(spark, records, raw_root, datasets)
    finally:
        pages.unpersist()
    return records


def repair_event_days(spark: SparkSession, staged: DataFrame, raw_root: str) -> DataFrame:
    """Restore events that later landings of a few late ones pushed out of their day.

    Only partitions that gain records are rewritten, whole payloads kept. Returns one row for each
    of them with its records before (landed_records) and those gained; a second repair finds none.
    """
    checkpoint_root(spark)
    due = overwritten_events(staged).checkpoint()
    minimal = StructType([StructField("_x", StringType())])
    landed = (read_json_tree(spark, f"{raw_root.rstrip('/')}/events", minimal, layout="lines")
              .groupBy("media_id", "date").agg(F.count(F.lit(1)).alias("landed_records"))
              .select(F.col("media_id").alias("_m"), F.col("date").alias("_d"), "landed_records"))
    counts = due.groupBy("media_id", "date").agg(F.count(F.lit(1)).alias("_due"))
    same = (F.col("media_id") == F.col("_m")) & F.col("date").eqNullSafe(F.col("_d"))
    # Cut off from the tree, whose partitions the next step replaces.
    gains = (counts.join(landed, same).where("_due > landed_records")
             .select("media_id", "date", "landed_records", (F.col("_due") - F.col("landed_records")).alias("restored_records"))
             .checkpoint())
    keys = gains.select(F.col("media_id").alias("_m"), F.col("date").alias("_d"))
    repaired = due.join(keys, same, "left_semi").select("payload", "media_id", "date")
    overwrite_partitions(repaired, f"{raw_root.rstrip('/')}/events")
    return gains


def landed_inventory(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per landed partition: dataset, media_id, date, records and last run."""
    minimal = StructType([StructField("_x", StringType())])
    parts = []
    for dataset in ("metadata", "stats_by_date", "events"):
        df = read_json_tree(spark, f"{raw_root.rstrip('/')}/{dataset}", minimal, layout="lines")
        parts.append(df.groupBy("media_id", "date").agg(F.count(F.lit(1)).alias("records"))
                     .withColumn("dataset", F.lit(dataset)))
    inv = parts[0].unionByName(parts[1]).unionByName(parts[2])
    owners = partition_owners(spark, raw_root)
    cond = ((inv["dataset"] == owners["dataset"]) & (inv["media_id"] == owners["media_id"])
            & inv["date"].eqNullSafe(owners["date"]))
    return (inv.join(owners, cond, "left")
            .select(inv["dataset"], inv["media_id"], inv["date"], "records",
                    F.col("landed_run_at").alias("last_run_at")))


def _with_owner(spark: SparkSession, df: DataFrame, raw_root: str, dataset: str) -> DataFrame:
    owners = (partition_owners(spark, raw_root).where(F.col("dataset") == dataset)
              .select(F.col("media_id").alias("_m"), F.col("date").alias("_d"),
                      "landed_run_at"))
    cond = (df["media_id"] == owners["_m"]) & df["date"].eqNullSafe(owners["_d"])
    return df.join(owners, cond, "left").drop("_m", "_d")


def landed_media(spark: SparkSession, raw_root: str) -> DataFrame:
    df = raw_media_scan(spark, raw_root, layout="lines")
    return (_with_owner(spark, df, raw_root, "metadata")
            .select("media_id", "date", "hashed_id", "name", "duration", "created",
                    "landed_run_at"))


def landed_stats(spark: SparkSession, raw_root: str) -> DataFrame:
    df = raw_stats_scan(spark, raw_root, layout="lines")
    return (_with_owner(spark, df, raw_root, "stats_by_date")
            .select("media_id", "date", "load_count", "play_count", "hours_watched",
                    "landed_run_at"))


def landed_events(spark: SparkSession, raw_root: str) -> DataFrame:
    df = raw_events_scan(spark, raw_root, layout="lines")
    return (_with_owner(spark, df, raw_root, "events")
            .select("media_id", "date", "event_key", "visitor_key", "received_at",
                    "percent_viewed", "embed_url", "landed_run_at"))


def landing_audit(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Per media and dataset over all runs: requests, failures, records, partitions."""
    status = request_status(pages)
    req = (status.groupBy("media_id", "dataset")
           .agg(F.count_distinct("run_at").alias("runs"),
                F.count_if("failed").alias("failed_requests")))
    day = F.col("date").cast("date")
    outside = ((F.col("dataset") == "events")
               & (day.isNull() | (day < F.col("window_start")) | (day > F.col("window_end"))))
    rec = (records.groupBy("media_id", "dataset")
           .agg(F.count(F.lit(1)).alias("records_landed"),
                F.count_distinct(F.struct("date")).alias("partitions_written"),
                F.count_if(outside).alias("outside_window")))
    return (req.join(rec, ["media_id", "dataset"], "left")
            .select("media_id", "dataset", "runs", "failed_requests",
                    F.coalesce("records_landed", F.lit(0)).alias("records_landed"),
                    F.coalesce("partitions_written", F.lit(0)).alias("partitions_written"),
                    F.coalesce("outside_window", F.lit(0)).alias("outside_window")))


def run_ingest(spark: SparkSession, tracked: DataFrame, cursor: DataFrame,
               transport_factory, raw_root: str, staging_path: str, cursor_path: str,
               run_date: str, parallelism: int | None = None, sleep=None,
               default_start: str | None = None) -> DataFrame:
    """One scheduled run: window after the cursor, fetch, stage, land, commit.

    Returns the audit rows; no window (already up to date) means no
    requests, no landing and no commit.
    """
    from playlens.operators.cursor import DEFAULT_START, ingest_window, plan_requests
    from playlens.sources.api import fetch_responses

    window = ingest_window(cursor, run_date, default_start or DEFAULT_START)
    plan = plan_requests(tracked, window).withColumn("run_at", run_instant(run_date))
    kwargs = {"sleep": sleep} if sleep else {}
    fetched = fetch_responses(plan, transport_factory, parallelism=parallelism, **kwargs)
    staged = stage_responses(with_response_ids(fetched), staging_path)
    return incremental_ingest(spark, staged, raw_root, cursor_path=cursor_path)


def backfill(spark: SparkSession, tracked: DataFrame, cursor: DataFrame, transport_factory,
             start: str, end: str, raw_root: str, staging_path: str,
             cursor_path: str | None = None, parallelism: int | None = None,
             sleep=None, fetch: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Re-ingest [start, end] for all tracked media; the cursor never moves back.

    The backfill lands like a normal run. A cursor row is appended only if
    every request succeeded, the range starts no later than the day after the
    cursor, so that no day is skipped, and it ends after the cursor. The new
    cursor is never later than yesterday: the open day is fetched again.
    ``fetch``, from requests to response rows, takes the place of the transport.
    """
    from playlens.operators.cursor import DEFAULT_START, cursor_status
    from playlens.sources.api import fetch_responses

    plan = (tracked.select("media_id").distinct()
            .select("media_id", F.explode(F.array(*[F.lit(d) for d in DATASETS])).alias("dataset"),
                    F.lit(start).cast("date").alias("window_start"),
                    F.lit(end).cast("date").alias("window_end"))
            .withColumn("run_at", F.current_timestamp()))
    kwargs = {"sleep": sleep} if sleep else {}
    fetched = fetch(plan) if fetch else fetch_responses(plan, transport_factory, parallelism=parallelism, **kwargs)
    staged = stage_responses(with_response_ids(fetched), staging_path)
    audit = incremental_ingest(spark, staged, raw_root)
    if cursor_path:
        latest = cursor.agg(F.max(F.struct("committed_at", "last_date")).alias("_c"))
        _, day = cursor_status(F.col("_c.last_date"))
        day = F.coalesce(day, F.date_sub(F.lit(DEFAULT_START).cast("date"), 1))
        ok = audit.agg(F.bool_and(~F.col("failed"))).scalar()
        last = F.least(F.lit(end).cast("date"), F.date_sub(F.current_date(), 1))
        after = F.col("_c.committed_at") + F.expr("INTERVAL 1 MICROSECOND")
        row = (latest.where(ok & (F.lit(start).cast("date") <= F.date_add(day, 1)) & (day < last))
               .select(F.coalesce(after, F.current_timestamp()).alias("committed_at"),
                       F.date_format(last, "yyyy-MM-dd").alias("last_date")))
        row.write.mode("append").parquet(cursor_path)
    return audit


def run_instant(run_date: str) -> F.Column:
    """The run's instant: its run date at the current time of day.

    The cursor commit is derived from it (run date minus one day), and two
    runs on one day stay two runs.
    """
    clock = F.date_format(F.current_timestamp(), "HH:mm:ss.SSSSSS")
    return F.to_timestamp(F.concat(F.lit(run_date), F.lit(" "), clock))


def with_response_ids(fetched: DataFrame) -> DataFrame:
    """Give fetched pages a unique response id, as staged responses carry."""
    return fetched.withColumn("response_id", F.monotonically_increasing_id())
