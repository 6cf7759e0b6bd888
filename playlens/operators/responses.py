"""Staged API responses: pages, request outcomes and the records they carry.

A staged response row is one fetched page: ``run_at, window_start,
window_end, media_id, dataset, page, outcome, body`` (plus ids and
timings). A request is ``(run_at, media_id, dataset)``. Bodies stay JSON
text and are parsed on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions import (extra_fields, is_json_array, is_json_object, iso_day_text,
                                json_records, landing_day)
from playlens.sources.schemas import RAW_EVENT, RAW_STATS

REQUEST_KEY = ["run_at", "media_id", "dataset"]
PAGE_KEY = REQUEST_KEY + ["page"]
DATASETS = ("metadata", "stats_by_date", "events")
EVENTS_PER_PAGE = 100

# Relative request paths of the stats API, by dataset; values are inserted
# as they are, parameters in this order.
REQUEST_TEMPLATES = {
    "metadata": "/v1/medias/%s.json",
    "stats_by_date": "/v1/stats/medias/%s/by_date.json?start_date=%s&end_date=%s",
    "events": ("/v1/stats/events.json?media_id=%s&start_date=%s&end_date=%s"
               "&per_page=" + str(EVENTS_PER_PAGE) + "&page=%s"),
}


def body_is_valid(dataset: Column, body: Column) -> Column:
    """Metadata bodies must be JSON objects, the others JSON arrays."""
    return F.when(dataset == "metadata", is_json_object(body)).otherwise(is_json_array(body))


def dedupe_pages(responses: DataFrame) -> DataFrame:
    """One row per fetched page of a run; a page fetched twice counts once.

    Repeated fetches carry the same body; the one with the smallest
    response_id is kept, so the choice is deterministic. A single
    ``min_by`` aggregate on the page key reads the responses once and
    shuffles each body once (measured faster than matching the smallest
    ids back with a semi-join, which reads the responses twice).
    """
    cols = [c for c in responses.columns if c not in PAGE_KEY]
    kept = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("response_id"))
    return (responses.groupBy(*PAGE_KEY).agg(kept.alias("_r"))
            .select(*PAGE_KEY, *[F.col(f"_r.{c}").alias(c) for c in cols]))


def with_page_status(pages: DataFrame) -> DataFrame:
    """Adds ``page_failed``: outcome failed, or an ok body that is not valid JSON."""
    ok = F.col("outcome") == "ok"
    bad_body = ok & ~body_is_valid(F.col("dataset"), F.col("body"))
    return pages.withColumn("page_failed", (F.col("outcome") == "failed") | bad_body)


def request_status(pages: DataFrame) -> DataFrame:
    """Per request: window, distinct pages and whether any page failed."""
    return (with_page_status(pages).groupBy(*REQUEST_KEY)
            .agg(F.min("window_start").alias("window_start"),
                 F.max("window_end").alias("window_end"),
                 F.count_distinct("page").alias("pages"),
                 F.bool_or("page_failed").alias("failed")))


def _landable_pages(pages: DataFrame) -> DataFrame:
    """Ok pages with valid bodies of requests that did not fail."""
    status = request_status(pages).where(~F.col("failed")).select(*REQUEST_KEY)
    good = (with_page_status(pages)
            .where((F.col("outcome") == "ok") & ~F.col("page_failed")))
    return good.join(status, REQUEST_KEY, "left_semi")


def landed_records(pages: DataFrame) -> DataFrame:
    """Every record a set of deduplicated pages lands, with its partition.

    Columns: run_at, media_id, dataset, window_start, window_end, date
    (landing partition text, NULL for the NULL partition) and payload (the
    record's JSON text, unknown fields included).
    """
    good = _landable_pages(pages)
    meta = (good.where(F.col("dataset") == "metadata")
            .select(*REQUEST_KEY, "window_start", "window_end", F.col("body").alias("payload")))
    meta = meta.withColumn(
        "date",
        F.coalesce(landing_day(F.get_json_object("payload", "$.created")),
                   F.date_format("window_end", "yyyy-MM-dd")))
    arrays = (good.where(F.col("dataset") != "metadata")
              .select(*REQUEST_KEY, "window_start", "window_end",
                      F.explode(json_records(F.col("body"))).alias("payload")))
    arrays = arrays.withColumn(
        "date",
        F.when(F.col("dataset") == "events",
               landing_day(F.get_json_object("payload", "$.received_at")))
        .otherwise(iso_day_text(F.get_json_object("payload", "$.date"))))
    cols = [*REQUEST_KEY, "window_start", "window_end", "date", "payload"]
    return meta.select(*cols).unionByName(arrays.select(*cols))


def concat_event_pages(responses: DataFrame) -> DataFrame:
    """One row per element of every ok events page with a valid array body.

    Every fetched page counts, repeats included; nothing is reordered.
    """
    pages = responses.where((F.col("dataset") == "events") & (F.col("outcome") == "ok")
                            & is_json_array(F.col("body")))
    exploded = pages.select("response_id", "run_at", "media_id", "page",
                            F.posexplode(json_records(F.col("body"))).alias("_pos", "_rec"))
    rec = F.from_json("_rec", RAW_EVENT)
    return exploded.select(
        "response_id", "run_at", "media_id", "page",
        (F.col("_pos") + 1).cast("int").alias("position"),
        rec["event_key"].alias("event_key"), rec["received_at"].alias("received_at"),
        rec["visitor_key"].alias("visitor_key"),
        rec["percent_viewed"].alias("percent_viewed"))


def response_records(responses: DataFrame) -> DataFrame:
    """One row per day record of every ok statistics response, extra fields named."""
    pages = responses.where((F.col("dataset") == "stats_by_date") & (F.col("outcome") == "ok")
                            & is_json_array(F.col("body")))
    exploded = pages.select("response_id",
                            F.posexplode(json_records(F.col("body"))).alias("_pos", "_rec"))
    rec = F.from_json("_rec", RAW_STATS)
    known = [f.name for f in RAW_STATS.fields]
    return exploded.select(
        "response_id", (F.col("_pos") + 1).cast("int").alias("position"),
        *[rec[n].alias(n) for n in known],
        extra_fields(F.col("_rec"), known).alias("extra_fields"))


def window_edge_events(responses: DataFrame) -> DataFrame:
    """Per run and media: event records dated inside, before, after or without a day."""
    pages = dedupe_pages(responses.where(F.col("dataset") == "events"))
    good = pages.where((F.col("outcome") == "ok") & is_json_array(F.col("body")))
    recs = good.select("run_at", "media_id", "window_start", "window_end",
                       F.explode(json_records(F.col("body"))).alias("_rec"))
    day = landing_day(F.get_json_object("_rec", "$.received_at")).cast("date")
    recs = recs.withColumn("_day", day)
    out = (recs.groupBy("run_at", "media_id")
           .agg(F.count_if(F.col("_day").between(F.col("window_start"), F.col("window_end")))
                .alias("in_window"),
                F.count_if(F.col("_day") < F.col("window_start")).alias("before_window"),
                F.count_if(F.col("_day") > F.col("window_end")).alias("after_window"),
                F.count_if(F.col("_day").isNull()).alias("no_date")))
    return out.where((F.col("before_window") + F.col("after_window") + F.col("no_date")) > 0)


def request_path(media_id: Column, dataset: Column, start: Column, end: Column,
                 page: Column) -> Column:
    """Relative request path and query string of one fetch."""
    s = F.date_format(start, "yyyy-MM-dd")
    e = F.date_format(end, "yyyy-MM-dd")
    return (F.when(dataset == "metadata",
                   F.format_string(REQUEST_TEMPLATES["metadata"], media_id))
            .when(dataset == "stats_by_date",
                  F.format_string(REQUEST_TEMPLATES["stats_by_date"], media_id, s, e))
            .when(dataset == "events",
                  F.format_string(REQUEST_TEMPLATES["events"], media_id, s, e,
                                  page.cast("string"))))


def request_urls(responses: DataFrame) -> DataFrame:
    """The request path of every distinct fetched page of every run."""
    pages = (responses.groupBy(*PAGE_KEY)
             .agg(F.min("window_start").alias("window_start"),
                  F.max("window_end").alias("window_end")))
    return pages.select(*PAGE_KEY,
                        request_path(F.col("media_id"), F.col("dataset"),
                                     F.col("window_start"), F.col("window_end"),
                                     F.col("page")).alias("request"))
