"""Structured Streaming jobs over play events and staged API responses.

Each job reads a stream, keeps restartable progress in a checkpoint
folder, and writes through an idempotent sink, so a stop at any point and
a restart give the same final table with nothing lost or doubled:

* ``daily_engagement``: per micro-batch, partial aggregates and distinct
  (media, day, visitor) pairs are written under the batch id; the output
  rows of the days a batch touched are then recomputed from all partials
  of those days. Late rows simply touch an older day again.
* ``channel_totals``: a stream-static join to the media lookup and a
  built-in streaming aggregation, re-emitted in full each batch.
* ``visitor_latest``: a built-in streaming ``max_by`` per visitor, upserted
  into a hash-bucketed table.
* ``land_events``: pages are staged per batch; requests whose last page or
  failure has arrived are landed with the batch landing rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType)

from playlens.functions import parse_day, parse_instant, watch_time_hours_raw
from playlens.operators.responses import (EVENTS_PER_PAGE, dedupe_pages, landed_records,
                                          with_page_status)
from playlens.sinks.landing import land_records
from playlens.sources.schemas import DIM_VISITOR
from playlens.streaming.tables import read_or_empty, upsert_by_bucket, write_partitions

PARTIAL_SCHEMA = StructType([
    StructField("media_id", StringType()), StructField("events", LongType()),
    StructField("pv_sum", DoubleType()), StructField("pv_n", LongType()),
    StructField("date", DateType()), StructField("batch_id", LongType()),
])
PAIR_SCHEMA = StructType([
    StructField("media_id", StringType()), StructField("visitor_key", StringType()),
    StructField("date", DateType()), StructField("batch_id", LongType()),
])
ENGAGEMENT_SCHEMA = StructType([
    StructField("media_id", StringType()), StructField("events", LongType()),
    StructField("visitors", LongType()), StructField("avg_watched", DoubleType()),
    StructField("date", DateType()),
])


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise RuntimeError(str(exc))
    return query


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")


# --- daily engagement ------------------------------------------------------

def engagement_batch(batch: DataFrame, batch_id: int, base: str) -> None:
    """Fold one micro-batch of play events into the daily engagement table."""
    spark = batch.sparkSession
    ev = batch.select("media_id", "visitor_key", "percent_viewed",
                      parse_day("received_at").alias("date")).persist()
    try:
        partials = (ev.groupBy("media_id", "date")
                    .agg(F.count(F.lit(1)).alias("events"),
                         F.sum("percent_viewed").alias("pv_sum"),
                         F.count("percent_viewed").alias("pv_n"))
                    .withColumn("batch_id", F.lit(batch_id).cast("long")))
        pairs = (ev.where(F.col("visitor_key").isNotNull())
                 .select("media_id", "visitor_key", "date").distinct()
                 .withColumn("batch_id", F.lit(batch_id).cast("long")))
        write_partitions(partials.select(*PARTIAL_SCHEMA.fieldNames()), f"{base}/partials",
                         ["date", "batch_id"])
        write_partitions(pairs.select(*PAIR_SCHEMA.fieldNames()), f"{base}/pairs",
                         ["date", "batch_id"])
        # One row per day: sent to every task, so that no task gathers a whole day to compare it.
        days = F.broadcast(ev.select("date").distinct())
    finally:
        ev.unpersist()
    all_partials = read_or_empty(spark, f"{base}/partials", PARTIAL_SCHEMA)
    all_pairs = read_or_empty(spark, f"{base}/pairs", PAIR_SCHEMA)
    touched_p = all_partials.join(days, all_partials["date"].eqNullSafe(days["date"]), "left_semi")
    touched_v = all_pairs.join(days, all_pairs["date"].eqNullSafe(days["date"]), "left_semi")
    totals = (touched_p.groupBy("media_id", "date")
              .agg(F.sum("events").alias("events"), F.sum("pv_sum").alias("_s"),
                   F.sum("pv_n").alias("_n")))
    visitors = (touched_v.groupBy("media_id", "date")
                .agg(F.count_distinct("visitor_key").alias("visitors")))
    cond = (totals["media_id"].eqNullSafe(visitors["media_id"])
            & totals["date"].eqNullSafe(visitors["date"]))
    out = (totals.join(visitors, cond, "left")
           .select(totals["media_id"], totals["date"], "events",
                   F.coalesce("visitors", F.lit(0)).cast("long").alias("visitors"),
                   F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("avg_watched")))
    write_partitions(out.select(*ENGAGEMENT_SCHEMA.fieldNames()), f"{base}/output", ["date"])


def daily_engagement(events: DataFrame, base: str, checkpoint: str,
                     available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Keep per (media, event day) plays, visitors and mean share up to date."""
    q = (_writer(events, checkpoint, available_now)
         .foreachBatch(lambda df, bid: engagement_batch(df, bid, base)).start())
    return _run(q, wait)


def read_daily_engagement(spark: SparkSession, base: str) -> DataFrame:
    return (read_or_empty(spark, f"{base}/output", ENGAGEMENT_SCHEMA)
            .select("media_id", "date", "events", "visitors", "avg_watched"))


# --- channel totals --------------------------------------------------------

def channel_totals(events: DataFrame, media: DataFrame, out_path: str, checkpoint: str,
                   available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Running per-channel plays and event watch hours.

    ``media`` (media_id, duration_secs, channel) is static for the run;
    events of unknown media count under a NULL channel.
    """
    joined = (events.select("media_id", "percent_viewed")
              .join(media.select("media_id", "duration_secs", "channel"), "media_id", "left"))
    totals = (joined.groupBy("channel")
              .agg(F.count(F.lit(1)).alias("events"),
                   F.sum(watch_time_hours_raw("percent_viewed", "duration_secs"))
                   .alias("watch_hrs"),
                   F.avg("percent_viewed").alias("avg_watched")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Not coalesce, which would run the aggregation itself in one task.
        batch.repartition(1).write.mode("overwrite").parquet(out_path)

    q = (_writer(totals, checkpoint, available_now).outputMode("complete")
         .foreachBatch(sink).start())
    return _run(q, wait)


# --- latest visitor row ----------------------------------------------------

VISITOR_BUCKETS = 64


def visitor_latest(events: DataFrame, table_path: str, checkpoint: str,
                   buckets: int = VISITOR_BUCKETS, available_now: bool = True,
                   wait: bool = True) -> StreamingQuery:
    """Upsert each visitor's latest event into the visitor table.

    Newer means a greater (event time, event_key); later-arriving older
    events never win, because the streaming ``max_by`` keeps the greatest
    ordering seen so far for every visitor.
    """
    fields = ["ip_address", "country", "region", "city", "browser", "platform", "is_mobile"]
    rows = events.select(
        F.col("visitor_key").alias("visitor_id"),
        parse_instant("received_at").alias("_ts"), "event_key", "received_at",
        F.col("ip").alias("ip_address"), "country", "region", "city",
        F.col("user_agent_details.browser").alias("browser"),
        F.col("user_agent_details.platform").alias("platform"),
        F.col("user_agent_details.mobile").alias("is_mobile"))
    order = F.struct("_ts", "event_key", "received_at", *fields)
    latest = (rows.groupBy("visitor_id")
              .agg(F.max_by(F.struct(*fields), order).alias("_v"))
              .select("visitor_id", *[F.col(f"_v.{c}").alias(c) for c in fields]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_by_bucket(batch.sparkSession, batch, table_path, "visitor_id",
                         StructType(list(DIM_VISITOR.fields)), buckets)

    q = (_writer(latest, checkpoint, available_now).outputMode("update")
         .foreachBatch(sink).start())
    return _run(q, wait)


def read_visitor_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_or_empty(spark, table_path, DIM_VISITOR).select(*DIM_VISITOR.fieldNames())


# --- landing event pages ---------------------------------------------------

def complete_requests(pages: DataFrame) -> DataFrame:
    """Event requests whose last page or a failure has arrived.

    A request is complete when one of its pages failed, or when a page
    shorter than a full page has arrived and every page before it too.
    """
    st = with_page_status(pages).withColumn(
        "_n", F.when(F.col("outcome") == "empty", F.lit(0))
        .otherwise(F.json_array_length("body")))
    short = F.when(~F.col("page_failed") & (F.coalesce("_n", F.lit(0)) < EVENTS_PER_PAGE),
                   F.col("page"))
    per = (st.groupBy("run_at", "media_id", "dataset")
           .agg(F.bool_or("page_failed").alias("_failed"),
                F.min(short).alias("_last"),
                F.count_distinct("page").alias("_pages")))
    done = F.col("_failed") | (F.col("_last").isNotNull() & (F.col("_pages") >= F.col("_last")))
    return per.where(done).select("run_at", "media_id", "dataset")


STAGED_PAGE_COLS = ["response_id", "run_at", "window_start", "window_end", "media_id",
                    "dataset", "page", "outcome", "body", "fetched_at"]


def land_events_batch(batch: DataFrame, batch_id: int, base: str, raw_root: str) -> None:
    """Stage one batch of event pages, then land every request it completed."""
    spark = batch.sparkSession
    pages = (batch.where(F.col("dataset") == "events").select(*STAGED_PAGE_COLS)
             .withColumn("run_day", F.to_date("run_at"))
             .withColumn("batch_id", F.lit(batch_id).cast("long")))
    write_partitions(pages, f"{base}/pages", ["run_day", "batch_id"])
    runs = pages.select("run_day").distinct()
    staged = spark.read.parquet(f"{base}/pages").join(runs, "run_day", "left_semi")
    touched = pages.select("run_at", "media_id").distinct()
    relevant = staged.join(touched, ["run_at", "media_id"], "left_semi").select(*STAGED_PAGE_COLS)
    deduped = dedupe_pages(relevant)
    done = complete_requests(deduped)
    records = landed_records(deduped.join(done, ["run_at", "media_id", "dataset"], "left_semi"))
    land_records(spark, records, raw_root)


def land_events(responses: DataFrame, base: str, raw_root: str, checkpoint: str,
                available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Land event pages continuously as staged responses arrive."""
    q = (_writer(responses, checkpoint, available_now)
         .foreachBatch(lambda df, bid: land_events_batch(df, bid, base, raw_root)).start())
    return _run(q, wait)
