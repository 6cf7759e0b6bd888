"""Ingest runs against an in-process stats API.

The transport below is made up for the test: it serves canned metadata,
daily statistics and event pages, and can be told to fail, time out or
return errors. Waits between attempts are recorded, not slept.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from playlens.sinks.landing import land_records
from playlens.operators.cursor import ingest_window, next_start_date
from playlens.plans import ingest
from playlens.sources import api

AS_OF = "2026-03-10"

# The fake API runs inside Python workers, which cannot import this file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeApi:
    """Canned responses keyed by media; ``script`` overrides statuses per path."""

    def __init__(self, events_per_media=None, script=None, created="2026-03-01T00:00:00Z"):
        self.events = events_per_media or {}
        self.script = script or {}
        self.created = created
        self.calls: list[str] = []

    def __call__(self, path: str):
        self.calls.append(path)
        scripted = self.script.get(path)
        if scripted:
            step = scripted.pop(0)
            if step == "timeout":
                raise TimeoutError("no answer")
            if step != 200:
                return step, None
        m = re.match(r"^/v1/medias/([^/]+)\.json$", path)
        if m:
            body = {"hashed_id": m.group(1), "name": f"{m.group(1)} Facebook", "duration": 60.0,
                    "updated": "2026-03-09"}
            if self.created:
                body["created"] = self.created
            return 200, json.dumps(body)
        m = re.match(r"^/v1/stats/medias/([^/]+)/by_date\.json", path)
        if m:
            return 200, json.dumps([{"date": "2026-03-08", "load_count": 3, "play_count": 2,
                                     "hours_watched": 0.1, "engagement": 0.5}])
        m = re.match(r"^/v1/stats/events\.json\?media_id=([^&]+)&.*&page=(\d+)$", path)
        media, page = m.group(1), int(m.group(2))
        evs = self.events.get(media, [])
        chunk = evs[(page - 1) * 100: page * 100]
        return 200, json.dumps(chunk)


def _events(media, n, day="2026-03-08"):
    return [{"event_key": f"{media}-{i}", "media_id": media, "visitor_key": f"v{i % 7}",
             "received_at": f"{day}T10:{i % 60:02d}:00Z", "percent_viewed": 0.5,
             "player_version": "9"} for i in range(n)]


def _requests(spark, media, dataset="events", start="2026-03-06", end=AS_OF):
    rows = [(dt.datetime(2026, 3, 10, 8), dt.date.fromisoformat(start),
             dt.date.fromisoformat(end), m, dataset) for m in media]
    return spark.createDataFrame(
        rows, "run_at timestamp, window_start date, window_end date, media_id string, "
              "dataset string")


def _fetch(spark, fake, reqs):
    waits = []
    df = api.fetch_responses(reqs, lambda: fake, sleep=waits.append)
    return df.collect(), waits


@pytest.mark.parametrize("n,pages", [(0, 1), (99, 1), (100, 2), (250, 3)])
def test_event_paging(spark, n, pages):
    rows, _ = _fetch(spark, FakeApi({"m1": _events("m1", n)}), _requests(spark, ["m1"]))
    assert len(rows) == pages
    got = sum(len(json.loads(r["body"])) for r in rows if r["body"])
    assert got == n


def test_retry_policy():
    waits = []
    path = "/v1/medias/m1.json"
    fake = FakeApi(script={path: [429, 503, 200]})
    res = api.call_with_retry(fake, path, sleep=waits.append)
    assert (res["outcome"], res["attempts"], waits) == ("ok", 3, [2.0, 4.0])

    fake = FakeApi(script={path: ["timeout", "timeout", "timeout"]})
    waits = []
    res = api.call_with_retry(fake, path, sleep=waits.append)
    assert (res["outcome"], res["attempts"], res["http_status"], waits) == \
        ("failed", 3, None, [2.0, 4.0])

    for status in (404, 501):
        fake = FakeApi(script={path: [status]})
        res = api.call_with_retry(fake, path, sleep=lambda s: None)
        assert (res["outcome"], res["attempts"], res["http_status"]) == ("failed", 1, status)


def test_empty_page_is_empty_not_failed(spark):
    rows, _ = _fetch(spark, FakeApi({}), _requests(spark, ["m1"]))
    assert [(r["outcome"], r["body"]) for r in rows] == [("empty", "[]")]


def _cursor(spark, rows):
    return spark.createDataFrame(rows, "committed_at timestamp, last_date string")


def test_windows_from_cursor(spark):
    none = _cursor(spark, [])
    assert ingest_window(none, AS_OF).collect()[0][:2] == (dt.date(2026, 3, 6), dt.date(2026, 3, 10))
    c = _cursor(spark, [(dt.datetime(2026, 3, 8, 9), "2026-03-08\n")])
    assert ingest_window(c, AS_OF).collect()[0][:2] == (dt.date(2026, 3, 9), dt.date(2026, 3, 10))
    c = _cursor(spark, [(dt.datetime(2026, 3, 10, 9), "2026-03-10")])
    assert ingest_window(c, AS_OF).count() == 0
    blank = _cursor(spark, [(dt.datetime(2026, 3, 1), "2026-03-01"),
                            (dt.datetime(2026, 3, 2), "   ")])
    assert next_start_date(blank).first()["start_date"] == dt.date(2026, 3, 6)


def test_corrupt_cursor_is_an_error(spark):
    c = _cursor(spark, [(dt.datetime(2026, 3, 2), "O2026-01-2")])
    with pytest.raises(Exception):
        next_start_date(c).collect()


def _run(spark, scratch, fake, media, cursor_rows=None):
    tracked = spark.createDataFrame([(m,) for m in media], "media_id string")
    cursor_path = f"{scratch}/cursor"
    cursor = _cursor(spark, cursor_rows or [])
    audit = ingest.run_ingest(spark, tracked, cursor, lambda: fake, f"{scratch}/raw",
                              f"{scratch}/staged/{len(fake.calls)}", cursor_path, AS_OF,
                              sleep=lambda s: None)
    return audit.collect(), cursor_path


def test_run_lands_all_and_commits_day_before_run(spark, scratch):
    fake = FakeApi({"m1": _events("m1", 250), "m2": _events("m2", 5)})
    audit, cursor_path = _run(spark, scratch, fake, ["m1", "m2"])
    assert all(r["committed"] and not r["failed"] for r in audit)
    cur = spark.read.parquet(cursor_path).collect()
    assert [r["last_date"] for r in cur] == ["2026-03-09"]
    landed = ingest.landed_events(spark, f"{scratch}/raw")
    assert landed.count() == 255
    meta = ingest.landed_media(spark, f"{scratch}/raw").collect()
    assert sorted(r["date"] for r in meta) == ["2026-03-01", "2026-03-01"]


def test_failed_page_blocks_its_media_and_the_cursor(spark, scratch):
    bad = "/v1/stats/events.json?media_id=m1&start_date=2026-03-06&end_date=2026-03-10" \
          "&per_page=100&page=2"
    fake = FakeApi({"m1": _events("m1", 250), "m2": _events("m2", 5)},
                   script={bad: [404]})
    audit, cursor_path = _run(spark, scratch, fake, ["m1", "m2"])
    failed = {(r["media_id"], r["dataset"]) for r in audit if r["failed"]}
    assert failed == {("m1", "events")}
    assert not any(r["committed"] for r in audit)
    landed = ingest.landed_events(spark, f"{scratch}/raw")
    assert landed.where(F.col("media_id") == "m1").count() == 0
    assert landed.where(F.col("media_id") == "m2").count() == 5
    assert spark.read.parquet(cursor_path).count() == 0


def test_rerun_is_idempotent_and_keeps_neighbours(spark, scratch):
    fake = FakeApi({"m1": _events("m1", 120, "2026-03-07") + _events("m1", 3, "2026-03-08")})
    _run(spark, scratch, fake, ["m1"])
    first = sorted(map(tuple, ingest.landed_inventory(spark, f"{scratch}/raw")
                       .drop("last_run_at").collect()))
    _run(spark, scratch, fake, ["m1"])
    second = sorted(map(tuple, ingest.landed_inventory(spark, f"{scratch}/raw")
                        .drop("last_run_at").collect()))
    assert first == second
    ev = ingest.landed_events(spark, f"{scratch}/raw")
    assert ev.count() == 123


def test_metadata_without_created_and_event_without_time(spark, scratch):
    events = _events("m1", 2)
    del events[1]["received_at"]
    fake = FakeApi({"m1": events}, created=None)
    _run(spark, scratch, fake, ["m1"])
    meta = ingest.landed_media(spark, f"{scratch}/raw").collect()
    assert [r["date"] for r in meta] == [AS_OF]
    ev = ingest.landed_events(spark, f"{scratch}/raw").collect()
    assert sorted((r["date"] is None) for r in ev) == [False, True]


def test_unknown_payload_fields_are_kept(spark, scratch):
    fake = FakeApi({"m1": _events("m1", 1)})
    _run(spark, scratch, fake, ["m1"])
    text = spark.read.text(f"{scratch}/raw/events").first()["value"]
    assert json.loads(text)["player_version"] == "9"


def test_backfill_lands_range_without_rewinding_cursor(spark, scratch):
    tracked = spark.createDataFrame([("m1",)], "media_id string")
    fake = FakeApi({"m1": _events("m1", 3, "2026-03-02")})
    newer = _cursor(spark, [(dt.datetime(2026, 3, 9, 8), "2026-03-08")])
    audit = ingest.backfill(spark, tracked, newer, lambda: fake, "2026-03-01", "2026-03-03",
                            f"{scratch}/raw", f"{scratch}/staged", f"{scratch}/cursor",
                            sleep=lambda s: None).collect()
    assert {r["dataset"] for r in audit} == {"metadata", "stats_by_date", "events"}
    assert ingest.landed_events(spark, f"{scratch}/raw").count() == 3
    assert not os.path.exists(f"{scratch}/cursor") or \
        spark.read.parquet(f"{scratch}/cursor").count() == 0

    older = _cursor(spark, [(dt.datetime(2026, 3, 1, 8), "2026-02-28")])
    ingest.backfill(spark, tracked, older, lambda: fake, "2026-03-01", "2026-03-03",
                    f"{scratch}/raw2", f"{scratch}/staged2", f"{scratch}/cursor2",
                    sleep=lambda s: None).collect()
    assert [r["last_date"] for r in spark.read.parquet(f"{scratch}/cursor2").collect()] == \
        ["2026-03-03"]

    gap = _cursor(spark, [(dt.datetime(2026, 2, 20, 8), "2026-02-19")])
    ingest.backfill(spark, tracked, gap, lambda: fake, "2026-03-01", "2026-03-03",
                    f"{scratch}/raw3", f"{scratch}/staged3", f"{scratch}/cursor3",
                    sleep=lambda s: None).collect()
    assert spark.read.parquet(f"{scratch}/cursor3").count() == 0


def test_an_older_run_leaves_newer_partitions_alone(spark, scratch):
    rows = [("events", "m1", "2026-03-07", dt.datetime(2026, 3, day, 8), f'{{"event_key": "{day}"}}')
            for day in (9, 8)]
    for row in rows:
        records = spark.createDataFrame(
            [row], "dataset string, media_id string, date string, run_at timestamp, payload string")
        land_records(spark, records, scratch)
    assert [r["value"] for r in spark.read.text(f"{scratch}/events").collect()] == ['{"event_key": "9"}']


def test_pipeline_fetch_land_refresh_serve(spark, scratch):
    from playlens.plans import serving
    from playlens.plans.refresh import refresh_from_raw
    fake = FakeApi({"m1": _events("m1", 130), "m2": _events("m2", 4, "2026-03-07")})
    _run(spark, scratch, fake, ["m1", "m2"])
    counts = {r[0]: r[1] for r in refresh_from_raw(
        spark, f"{scratch}/raw", f"{scratch}/gold", f"{scratch}/staging",
        layout="lines").collect()}
    assert counts == {"media_meta": 2, "daily_stats": 2, "play_events": 134, "dim_media": 2,
                      "dim_visitor": 7, "fact_visitor_events": 134,
                      "fact_media_engagement_daily": 2}
    names = serving.register_views(spark, f"{scratch}/gold", database="pipeline_test",
                                   location=f"{scratch}/db")
    summary = spark.sql("SELECT d.channel, sum(f.play_count_daily) AS plays "
                        "FROM pipeline_test.fact_media_engagement_daily f "
                        "JOIN pipeline_test.dim_media d USING (media_id) GROUP BY d.channel")
    assert [tuple(r) for r in summary.collect()] == [("Facebook", 4)]
    assert len(names) == 4


def test_two_landings_equal_one(spark, scratch, odd_dir):
    from playlens.sources import tables
    staged = tables.api_responses(spark, odd_dir)
    cut = staged.select(F.percentile_approx("run_at", 0.5)).first()[0]
    ingest.land_runs(spark, staged.where(F.col("run_at") <= cut), f"{scratch}/two")
    ingest.land_runs(spark, staged.where(F.col("run_at") > cut), f"{scratch}/two")
    ingest.land_runs(spark, staged, f"{scratch}/one")
    for reader in (ingest.landed_events, ingest.landed_stats, ingest.landed_media):
        a = sorted(map(repr, reader(spark, f"{scratch}/two").collect()))
        b = sorted(map(repr, reader(spark, f"{scratch}/one").collect()))
        assert a == b
    inv_a = ingest.landed_inventory(spark, f"{scratch}/two").collect()
    inv_b = ingest.landed_inventory(spark, f"{scratch}/one").collect()
    assert sorted(map(repr, inv_a)) == sorted(map(repr, inv_b))
