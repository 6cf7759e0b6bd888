"""Raw trees in both layouts, partition-scoped writes, and plan properties."""

from __future__ import annotations

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F
from playlens.plans import gold
from playlens.sinks.landing import land_records, overwrite_partitions
from playlens.sources import tables


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_overwrite_replaces_only_written_partitions(spark, scratch):
    rows = [("{\"v\": 1}", "m1", "2026-03-01"), ("{\"v\": 2}", "m1", "2026-03-02"),
            ("{\"v\": 3}", "m2", "2026-03-01")]
    df = spark.createDataFrame(rows, "payload string, media_id string, date string")
    overwrite_partitions(df, f"{scratch}/t")
    new = spark.createDataFrame([("{\"v\": 9}", "m1", "2026-03-02")],
                                "payload string, media_id string, date string")
    overwrite_partitions(new, f"{scratch}/t")
    overwrite_partitions(new, f"{scratch}/t")
    back = spark.read.text(f"{scratch}/t").select("value", "media_id",
                                                   F.col("date").cast("string")).collect()
    assert sorted(map(tuple, back)) == [('{"v": 1}', "m1", "2026-03-01"),
                                         ('{"v": 3}', "m2", "2026-03-01"),
                                         ('{"v": 9}', "m1", "2026-03-02")]


def test_landed_folders_hold_no_checksum_files(spark, scratch):
    df = spark.createDataFrame([("{}", "m1", "2026-03-01")], "payload string, media_id string, date string")
    for _ in range(2):
        overwrite_partitions(df, f"{scratch}/t")
        names = os.listdir(f"{scratch}/t/media_id=m1/date=2026-03-01")
        assert len(names) == 1 and names[0].startswith("part-")


def _writing_tasks(path):
    files = [f for _, _, names in os.walk(path) for f in names if f.startswith("part-")]
    return {f.split("-")[1] for f in files}


def test_small_partitions_are_written_by_many_tasks(spark, scratch):
    df = spark.range(60).coalesce(1).selectExpr("string(id) AS payload", "concat('m', id % 6) AS media_id",
                                                "concat('2026-03-0', id % 5) AS date")
    overwrite_partitions(df, f"{scratch}/t")
    assert len(_writing_tasks(f"{scratch}/t")) > 4
    assert spark.read.text(f"{scratch}/t").count() == 60


def test_landed_days_are_written_by_many_tasks(spark, scratch):
    records = spark.range(60).selectExpr(
        "'events' AS dataset", "concat('m', id % 6) AS media_id", "concat('2026-03-0', id % 5) AS date",
        "timestamp'2026-03-09 08:00:00' AS run_at", "string(id) AS payload")
    assert land_records(spark, records, scratch).count() == 30
    assert len(_writing_tasks(f"{scratch}/events")) > 4


def test_hot_media_are_reduced_before_the_join(spark):
    """Joins on media meet one row per media and day, or are followed by a shuffle of their own."""
    from playlens.operators import channels, quality
    events = spark.createDataFrame(
        [("m1", "v1", "2026-03-01T10:00:00Z", 0.5), ("m1", "v2", "2026-03-01T11:00:00Z", 0.25),
         ("m1", "v2", "2026-03-09T11:00:00Z", 1.0), ("m2", "v1", "2026-03-02T10:00:00Z", None),
         ("m2", "v1", "2026-03-03T10:00:00Z", 1.0)],
        "media_id string, visitor_key string, received_at string, percent_viewed double")
    stats = spark.createDataFrame([("m1", "2026-03-01", 4, 2, 1.0)],
                                  "media_id string, date string, load_count bigint, "
                                  "play_count bigint, hours_watched double")
    media = spark.createDataFrame([("m1", "One", "Unknown", 7200.0, "2026-03-01")],
                                  "media_id string, title string, channel string, "
                                  "duration_secs double, created_at string")
    meta = media.select(F.col("media_id").alias("hashed_id"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hours = quality.watch_time_reconciliation(stats, events, media)
        assert [tuple(r)[2:] for r in hours.collect()] == [(1.0, 1.5, -0.5)]
        orphans = quality.orphan_events(events, meta, stats)
        assert [(r[0], r[1], str(r[2]), str(r[3]), r[4]) for r in orphans.collect()] == [
            ("m2", 2, "2026-03-02", "2026-03-03", False)]
        launch = channels.media_launch_week(events, media.withColumn("created_at", F.to_timestamp("created_at")))
        assert [tuple(r)[4:] for r in launch.collect()] == [(2, 2, 0.375)]
        plan = launch._jdf.queryExecution().optimizedPlan().toString()
        assert "RepartitionByExpression" in plan
        for report in (hours, orphans):
            lines = report._jdf.queryExecution().optimizedPlan().toString().splitlines()
            below = lines[max(i for i, line in enumerate(lines) if "Join" in line) + 1:]
            assert "Aggregate" in below[0] or "Aggregate" in below[1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_gold_plans_stay_in_the_jvm(spark, sf001):
    ev, mm, ds = (tables.play_events(spark, sf001), tables.media_meta(spark, sf001),
                  tables.daily_stats(spark, sf001))
    for name, df in gold.build_gold(mm, ds, ev).items():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, name
        assert "Exchange rangepartitioning" not in plan, name


def test_scan_reads_only_needed_columns(spark, sf001):
    df = gold.dim_visitor(tables.play_events(spark, sf001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "percent_viewed" not in scan and "embed_url" not in scan


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    from playlens import jobs
    from tests.compare import assert_rows_close
    for name in ("dim_visitor", "fact_media_engagement_daily", "channel_summary"):
        base = [tuple(r) for r in getattr(jobs, name)(spark, odd_dir).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        try:
            again = [tuple(r) for r in getattr(jobs, name)(spark, odd_dir).collect()]
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert_rows_close(base, again)
