"""Campaign tags, anonymised events and metadata versions against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict
from urllib.parse import unquote_to_bytes

import pytest

from playlens import jobs
from playlens.operators import audience, daily, history, privacy
from playlens.sources import tables
from tests.compare import assert_frames_close


def _tags(url):
    query = (url or "").split("#")[0].partition("?")[2]
    found = dict.fromkeys(audience.CAMPAIGN_TAGS)
    for param in query.split("&"):
        name, _, value = param.partition("=")
        try:
            clean = unquote_to_bytes(value.replace("+", " ")).decode()
        except UnicodeDecodeError:
            clean = value
        if name.lower() in found and clean.strip():
            found[name.lower()] = found[name.lower()] or clean.strip().lower()
    return tuple(found.values())


def _campaigns(events):
    groups = defaultdict(list)
    for e in events.select("embed_url", "media_id", "visitor_key", "percent_viewed").collect():
        groups[_tags(e.embed_url)].append(e)
    for tags, rows in groups.items():
        shares = [r.percent_viewed for r in rows if r.percent_viewed is not None]
        yield (*tags, len(rows), len({r.media_id for r in rows} - {None}), len({r.visitor_key for r in rows} - {None})), (
            math.fsum(shares) / len(shares) if shares else None)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_campaigns(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    want = dict(_campaigns(tables.play_events(spark, root)))
    found = {tuple(r)[:-1]: r.avg_watched for r in jobs.campaign_performance(spark, root).collect()}
    assert found.keys() == want.keys()
    assert all(found[k] == want[k] or math.isclose(found[k], want[k], rel_tol=1e-9) for k in want)


def test_awkward_campaign_tags(spark):
    # Made-up page addresses.
    urls = {"http://a/?UTM_Source=%20A+b%C3%A9&utm_source=c": ("a bé", None, None), None: (None,) * 3, "": (None,) * 3,
            "http://a/#?utm_source=x": (None,) * 3, "http://a/?utm_source=&utm_source=+&utm_source=z=1?": ("z=1?", None, None),
            "?x=1&utm_medium=%FF+A&utm_campaign=%EF%BF%BD#&utm_source=q": (None, "%ff+a", "\ufffd"), "?utm_source&utm_mediums=1": (None,) * 3}
    for url, tags in urls.items():
        events = spark.createDataFrame([(url, "m", None, None)], "embed_url string, media_id string, visitor_key string, percent_viewed double")
        assert [tuple(r) for r in audience.campaign_performance(events).collect()] == [(*tags, 1, 1, 0, None)]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_anonymised_events_keep_the_daily_audience(spark, data_dir, which):
    events = tables.play_events(spark, f"{data_dir}/{which}")
    done = jobs.anonymise_old_events(spark, f"{data_dir}/{which}")
    assert done.schema.simpleString() == events.schema.simpleString()
    assert_frames_close(daily.daily_event_audience(done), daily.daily_event_audience(events))
    recent = "coalesce(to_date(substr(received_at, 1, 10)) >= '2026-02-28', false)"
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert done.where(recent).exceptAll(events.where(recent)).isEmpty()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_pseudonyms_hold_for_one_media_and_day(spark):
    # Made-up events; the last one is recent.
    rows = [("v", "m", "2026-02-27T23:00:00Z"), ("v", "m", "2026-02-27"), ("v", "n", "2026-02-27"), ("v", "m", "2026-02-26"),
            ("w", "m", "2026-02-27"), ("v", None, None), ("v", None, "soon"), (None, "m", None), ("v", "m", "2026-02-28")]
    events = spark.createDataFrame([(*r, "1.2.3.4", "DE", "BE", "Berlin", "http://a/b?c=1#d") for r in rows],
                                   "visitor_key string, media_id string, received_at string, ip string, country string, region string, "
                                   "city string, embed_url string").coalesce(1)
    found = privacy.anonymise_old_events(events, "2026-03-30", "made-up secret").collect()
    keys = [r.visitor_key for r in found]
    assert keys[0] == keys[1] and keys[5] == keys[6] and keys[7] is None and keys[8] == "v"
    assert len(set(keys)) == 7 and "w" not in keys
    assert all(tuple(r)[3:] == (None, "DE", None, None, "http://a/b") for r in found[:-1])
    assert tuple(found[-1]) == tuple(events.collect()[-1])
    other = privacy.anonymise_old_events(events, "2026-03-30", "another secret").collect()
    assert other[0].visitor_key != keys[0]


def test_returning_metadata_is_a_new_version(spark):
    # Made-up replies of six runs: the third is cut off, the fifth came twice.
    run = lambda d: dt.datetime(2026, 3, d, 8)
    body = lambda name: json.dumps({"name": name, "duration": 1, "extra": 5})
    rows = [(1, 1, "a"), (2, 2, "a"), (4, 4, "b youtube"), (5, 5, "x"), (5, 6, "a"), (6, 7, None)]
    pages = [("m", "metadata", "ok", run(d), i, run(d), body(name)) for d, i, name in rows]
    pages += [("m", "metadata", "ok", run(3), 3, run(3), '{"name": "c'), ("m", "events", "ok", run(7), 8, run(7), "{}")]
    staged = spark.createDataFrame(pages, "media_id string, dataset string, outcome string, run_at timestamp, response_id long, "
                                          "fetched_at timestamp, body string")
    found = [(r.version, r.title, r.channel, r.valid_from, r.valid_to, r.runs)
             for r in history.media_history(staged).orderBy("version").collect()]
    assert found == [(1, "a", "Unknown", run(1), run(4), 2), (2, "b youtube", "YouTube", run(4), run(5), 1),
                     (3, "a", "Unknown", run(5), run(6), 1), (4, None, "Unknown", run(6), None, 1)]
