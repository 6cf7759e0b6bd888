"""Gold tables and the channel summary on small hand-built rows.

The rows are made up for the test: duplicate media keys, letter case, a
title naming both channels, a NULL title, zero-load days, a rounding tie,
media without metadata and a stats day without events.
"""

from __future__ import annotations

import datetime as dt

import pytest

from playlens.operators import channels, daily, dedup, urls
from playlens.plans import gold
from playlens.sources.schemas import RAW_EVENT, RAW_MEDIA

STATS = "media_id string, date string, load_count bigint, play_count bigint, hours_watched double"


@pytest.fixture()
def edge(spark):
    media = spark.createDataFrame([
        ("mA", "Promo Facebook Paid Ads", 1800.0, None),
        ("mA", "Promo Facebook Paid Ads", 1800.0, None),
        ("mB", "Promo Youtube Paid Ads", 3600.0, None),
        ("mC", "youtube cut for FACEBOOK", 90.5, None),
        ("mD", None, None, None),
    ], RAW_MEDIA)
    stats = spark.createDataFrame([
        ("mA", "2026-03-06", 4, 3, 0.75), ("mA", "2026-03-07", 0, 0, 0.0),
        ("mB", "2026-03-06", 3, 2, 1.25), ("mB", "2026-03-07", 800, 57, 2.0),
        ("mD", "2026-03-06", 0, 0, 0.0), ("mX", "2026-03-06", 2, 1, 0.5),
    ], STATS)

    def ev(key, media_id, visitor, at, share, url, ip):
        return (key, media_id, visitor, at, share, url, ip, None, None, None, None)

    events = spark.createDataFrame([
        ev("e1", "mA", "v1", "2026-03-06T08:00:00Z", 0.5, "/a", "192.0.2.1"),
        ev("e2", "mA", "v1", "2026-03-06T09:00:00Z", 1.0, "/a", "192.0.2.2"),
        ev("e3", "mA", "v2", "2026-03-06T23:59:59Z", 0.0, "/b", "192.0.2.3"),
        ev("e4", "mB", "v2", "2026-03-06T10:00:00Z", 0.25, "/d", "192.0.2.4"),
        ev("e5", "mB", None, "2026-03-06T11:00:00Z", None, "/c", "192.0.2.5"),
        ev("e6", "mB", "v3", "2026-03-08T00:00:00Z", 1.0, None, "192.0.2.6"),
        ev("e7", "mX", "v3", "2026-03-06T12:00:00Z", 0.5, None, "192.0.2.7"),
    ], RAW_EVENT)
    return media, stats, events


def test_dim_media(edge):
    media, _, events = edge
    got = {r["media_id"]: (r["channel"], r["embed_url"])
           for r in gold.dim_media(media, events).collect()}
    assert got == {"mA": ("Facebook", "/a"), "mB": ("YouTube", "/c"),
                   "mC": ("Facebook", None), "mD": ("Unknown", None)}


def test_dim_visitor(edge):
    _, _, events = edge
    got = {r["visitor_id"]: r["ip_address"] for r in gold.dim_visitor(events).collect()}
    assert got == {"v1": "192.0.2.2", "v2": "192.0.2.3", "v3": "192.0.2.6",
                   None: "192.0.2.5"}


def test_fact_visitor_events(edge):
    media, _, events = edge
    fact = gold.fact_visitor_events(events, gold.media_records(media))
    got = {r["event_key"]: r["total_watch_time_hrs_visitor"] for r in fact.collect()}
    assert got == {"e1": 0.25, "e2": 0.5, "e3": 0.0, "e4": 0.25, "e5": None, "e6": 1.0,
                   "e7": None}
    assert fact.where("event_key = 'e1'").first()["date"] == dt.date(2026, 3, 6)


def test_fact_media_engagement_daily(edge):
    _, stats, events = edge
    rows = gold.fact_media_engagement_daily(stats, events).collect()
    got = {(r["media_id"], r["date"].day): (r["visitor_count_daily"], r["play_rate"],
                                            r["avg_watched_percent_daily"]) for r in rows}
    assert got == {
        ("mA", 6): (2, 0.75, 0.5), ("mA", 7): (None, None, None),
        ("mB", 6): (1, 0.6667, 0.25), ("mB", 7): (None, 0.0713, None),
        ("mD", 6): (None, None, None), ("mX", 6): (1, 0.5, 0.5),
    }


def test_channel_summary(edge):
    media, stats, _ = edge
    out = channels.channel_summary(daily.daily_play_rate(stats), gold.media_channels(media))
    got = {r["channel"]: tuple(r)[1:] for r in out.collect()}
    assert got == {"Facebook": (2, 3, 4, 0.75, 0.75), "Unknown": (1, 0, 0, None, 0.0),
                   "YouTube": (2, 59, 803, 0.369, 3.25)}


def test_top_embed_url_ties_and_null(spark):
    # A NULL page wins only on a strictly higher count; ties go to the smallest URL.
    rows = [("m1", None), ("m1", None), ("m1", "/z"),
            ("m2", None), ("m2", "/b"), ("m2", "/a"),
            ("m3", "/q"), ("m3", "/p"), ("m3", "/p")]
    df = spark.createDataFrame(rows, "media_id string, embed_url string")
    got = {r["media_id"]: (r["embed_url"], r["events"], r["tied"])
           for r in urls.top_embed_url(df, with_ties=True).collect()}
    assert got == {"m1": (None, 2, False), "m2": ("/a", 1, True), "m3": ("/p", 2, False)}


def test_dedup_media_ignores_input_order(spark, edge):
    media, _, _ = edge
    a = sorted(map(tuple, dedup.dedup_media(media).collect()))
    b = sorted(map(tuple, dedup.dedup_media(media.repartition(5).orderBy("name")).collect()))
    assert a == b


def test_dimensions_have_unique_keys_and_facts_keep_rows(spark, sf001):
    from playlens.sources import tables
    ev, mm, ds = (tables.play_events(spark, sf001), tables.media_meta(spark, sf001),
                  tables.daily_stats(spark, sf001))
    built = gold.build_gold(mm, ds, ev)
    dm, dv = built["dim_media"], built["dim_visitor"]
    assert dm.count() == dm.select("media_id").distinct().count() == \
        mm.select("hashed_id").distinct().count()
    assert dv.count() == ev.select("visitor_key").distinct().count()
    assert built["fact_visitor_events"].count() == ev.count()
    assert built["fact_media_engagement_daily"].count() == ds.count()
