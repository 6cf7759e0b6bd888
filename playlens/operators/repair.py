"""Keeping the event layer complete: cleaning, missing days and overwritten days."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions import parse_day, parse_instant_or_day
from playlens.operators.responses import dedupe_pages, landed_records, request_status


def clean_play_events(play_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One typed row per play event, and the rows that are of no use with their ``reason``.

    A row needs a media id and a time. Of an event sent again the row that got
    furthest is kept, then the latest; the choice is total, so neither input order nor copies matter.
    """
    rows = play_events.withColumns({"_at": parse_instant_or_day("received_at"), "_day": parse_day("received_at")})
    missing = F.concat_ws(", ", F.when(F.col("media_id").isNull(), "no media id"), F.when(F.col("_at").isNull(), "no time"))
    share = F.when(~F.isnan("percent_viewed"), F.col("percent_viewed"))
    best = F.max(F.struct(share.alias("share"), "_at", "media_id", "visitor_key", "embed_url", "_day"))
    clean = (rows.where(missing == "").groupBy("event_key").agg(best.alias("e"))
             .select("event_key", "e.media_id", F.col("e.visitor_key").alias("visitor_id"), F.col("e._at").alias("received_at"),
                     F.col("e._day").alias("date"), F.col("e.share").alias("watched_percent_visitor"), F.col("e.embed_url").alias("url")))
    return clean, rows.where(missing != "").select(*play_events.columns, missing.alias("reason"))


def ingest_gaps(responses: DataFrame) -> DataFrame:
    """The longest runs of days that no request has fetched completely, per media and dataset.

    A request covers its window up to the day before it ran, the day of the run being still open.
    failed_requests counts the failed ones that touch the gap.
    """
    key = ["media_id", "dataset"]
    requests = request_status(responses.where(F.col("dataset").isin("stats_by_date", "events")))
    done = (requests.where(~F.col("failed"))
            .select(*key, F.col("window_start").alias("first"),
                    F.least("window_end", F.date_sub(F.to_date("run_at"), 1)).alias("last"))
            .where("first <= last"))
    # The days next to the whole range count as covered, so that gaps at its ends are found like all others.
    ends = (requests.groupBy(*key).agg(F.date_sub(F.min("window_start"), 1).alias("a"), F.date_add(F.max("window_end"), 1).alias("b"))
            .select(*key, F.explode(F.array("a", "b")).alias("first")).withColumn("last", F.col("first")))
    # At most one row per media and day remains to be ordered.
    covered = done.unionByName(ends).groupBy(*key, "first").agg(F.max("last").alias("last"))
    before = F.max("last").over(Window.partitionBy(*key).orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    gaps = (covered.withColumn("before", before).where(F.col("first") > F.date_add("before", 1))
            .select(*key, F.date_add("before", 1).alias("gap_start"), F.date_sub("first", 1).alias("gap_end")))
    failed = (requests.where("failed").groupBy(*key, "window_start", "window_end").agg(F.count("*").alias("n")))
    touching = ((gaps["media_id"] == failed["media_id"]) & (gaps["dataset"] == failed["dataset"])
                & (F.col("window_start") <= F.col("gap_end")) & (F.col("window_end") >= F.col("gap_start")))
    return (gaps.join(failed, touching, "left").groupBy(gaps["media_id"], gaps["dataset"], "gap_start", "gap_end")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failed_requests"))
            .select(*key, "gap_start", "gap_end", (F.datediff("gap_end", "gap_start") + 1).cast("long").alias("days"), "failed_requests"))


def overwritten_events(responses: DataFrame) -> DataFrame:
    """Event records that each media-day should hold (media_id, date, run_at, payload).

    A run whose window holds the day has fetched all of it; a later run with only a few
    late events of that day replaces it when it lands. The day's records are those of the last
    run that fetched all of it, or else of the first that wrote it, and of all later ones; an event sent again counts as sent last.
    """
    key = ["media_id", "date"]
    events = landed_records(dedupe_pages(responses.where(F.col("dataset") == "events")))
    events = events.withColumns({"date": F.coalesce("date", F.lit("")), "event_key": F.get_json_object("payload", "$.event_key")})
    whole = F.col("date").try_cast("date").between(F.col("window_start"), F.col("window_end"))
    base = events.groupBy(*key).agg(F.coalesce(F.max(F.when(whole, F.col("run_at"))), F.min("run_at")).alias("base"))
    last = (events.where("event_key is not null").groupBy(*key, "event_key").agg(F.max("run_at").alias("sent_last")))
    return (events.join(base, key).where("run_at >= base").join(last, [*key, "event_key"], "left")
            .where("sent_last is null or run_at = sent_last")
            .select("media_id", F.nullif("date", F.lit("")).alias("date"), "run_at", "payload"))


def _kind(value: object) -> str:
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    return kinds.get(type(value), "number")


def _fields(record: dict, prefix: str = "") -> Iterator[tuple[str, str]]:
    for name, value in record.items():
        yield prefix + name, _kind(value)
        if isinstance(value, dict):
            yield from _fields(value, f"{prefix}{name}.")


def payload_field_inventory(responses: DataFrame) -> DataFrame:
    """Every field in the payloads of ok responses by type, with its records and first and last run.

    Fields of nested objects are written with dots; arrays are not entered. Tasks
    count the fields they see, so only one row for each field and run is shuffled.
    """

    def strict(constant: str) -> None:
        raise ValueError(constant)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, int] = {}
        for batch in batches:
            for dataset, run, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                try:
                    value = json.loads(body or "", parse_constant=strict)
                except ValueError:
                    continue
                if (dataset == "metadata") == isinstance(value, list):
                    continue
                for record in value if isinstance(value, list) else [value]:
                    if isinstance(record, dict):
                        for field, kind in set(_fields(record)):
                            at = dataset, field, kind, run
                            found[at] = found.get(at, 0) + 1
        columns = list(zip(*found, strict=True)) or [[]] * 4
        yield pa.record_batch([*(pa.array(c, pa.string()) for c in columns[:3]), pa.array(columns[3], pa.int64()),
                               pa.array(found.values(), pa.int64())], names=["dataset", "field", "json_type", "run", "n"])

    bodies = responses.where(F.col("outcome") == "ok").select("dataset", F.unix_micros("run_at").alias("run"), "body")
    return (bodies.mapInArrow(count, "dataset string, field string, json_type string, run long, n long")
            .groupBy("dataset", "field", "json_type")
            .agg(F.sum("n").alias("records"), F.timestamp_micros(F.min("run")).alias("first_run_at"),
                 F.timestamp_micros(F.max("run")).alias("last_run_at")))
