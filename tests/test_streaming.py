"""Streaming jobs equal their batch counterparts, also across a stop and restart.

The source folder is filled in two steps; the second run continues from
the first run's checkpoint, as after a stop.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from playlens.operators.daily import daily_event_audience
from playlens.plans import gold
from playlens.streaming import jobs as streams
from playlens.sources import tables
from tests.compare import assert_frames_close


def _slices(df, order, n, path):
    (df.repartitionByRange(n, order).withColumn("_slice", F.spark_partition_id())
     .write.partitionBy("_slice").parquet(path))


def _stream(spark, path, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(path))


def _two_step(spark, scratch, df, order, run):
    """Run once on the first half of the slices, then again on all of them."""
    all_path, src = f"{scratch}/all", f"{scratch}/src"
    _slices(df, order, 4, all_path)
    parts = sorted(p for p in spark.read.parquet(all_path).select("_slice").distinct()
                   .toPandas()["_slice"])
    first = spark.read.parquet(all_path).where(F.col("_slice").isin(parts[:2]))
    first.write.partitionBy("_slice").parquet(src)
    schema = df.schema
    run(_stream(spark, src, schema))
    rest = spark.read.parquet(all_path).where(~F.col("_slice").isin(parts[:2]))
    rest.write.mode("append").partitionBy("_slice").parquet(src)
    run(_stream(spark, src, schema))


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_daily_engagement_restart_equals_batch(spark, scratch, odd_dir):
    ev = tables.play_events(spark, odd_dir)
    base = f"{scratch}/engagement"
    _two_step(spark, scratch, ev, F.col("event_key"),
              lambda s: streams.daily_engagement(s, base, f"{base}/_ckpt"))
    got = streams.read_daily_engagement(spark, base)
    want = daily_event_audience(ev)
    assert_frames_close(got.select(*want.columns), want)


def test_visitor_latest_restart_equals_dim_visitor(spark, scratch, odd_dir):
    ev = tables.play_events(spark, odd_dir)
    table = f"{scratch}/visitors"
    _two_step(spark, scratch, ev, F.col("received_at"),
              lambda s: streams.visitor_latest(s, table, f"{table}_ckpt", buckets=4))
    assert _rows(streams.read_visitor_table(spark, table)) == _rows(gold.dim_visitor(ev))


def test_land_events_stream_equals_batch_landing(spark, scratch, odd_dir):
    from playlens import jobs
    from playlens.plans.ingest import landed_events
    resp = tables.api_responses(spark, odd_dir)
    base = f"{scratch}/landing"
    _two_step(spark, scratch, resp, F.col("fetched_at"),
              lambda s: streams.land_events(s, base, f"{base}/raw", f"{base}/_ckpt"))
    got = landed_events(spark, f"{base}/raw")
    want = jobs.land_events(spark, odd_dir)
    assert _rows(got) == _rows(want)
