"""Cleaning, repairing and listing raw data, and the daily job, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playlens import jobs, session
from playlens.operators import repair
from playlens.plans import ingest, scheduled
from playlens.sinks.gold import gold_scan
from playlens.sources import tables
from playlens.sources.replay import replay_responses

EVENT = "event_key string, media_id string, visitor_key string, received_at string, percent_viewed double, embed_url string"


def test_every_event_row_is_clean_or_quarantined(spark):
    # Made-up events: one sent three times, one without a media id, one without a time.
    rows = [("a", "m", "v", "2026-03-01T23:00:00-05:00", 0.2, "u"), ("a", "m", "v", "2026-03-02", 0.7, None),
            ("a", "m", None, "2026-03-03 01:00:00", float("nan"), "u"), ("b", None, "v", "2026-03-01", 0.1, None),
            ("c", "m", "v", "2026-02-30", 1.0, None), ("d", None, None, "", None, None), ("e", "m", None, "2026-3-1", None, "")]
    for copies in (1, 3):
        events = spark.createDataFrame(rows[::-1] + rows * copies, EVENT)
        clean, unusable = repair.clean_play_events(events)
        assert {tuple(r) for r in clean.collect()} == {
            ("a", "m", "v", dt.datetime(2026, 3, 2), dt.date(2026, 3, 2), 0.7, None),
            ("e", "m", None, dt.datetime(2026, 3, 1), dt.date(2026, 3, 1), None, "")}
        assert {(r.event_key, r.reason) for r in unusable.collect()} == {
            ("b", "no media id"), ("c", "no time"), ("d", "no media id, no time")}
        assert unusable.count() == 3 * (1 + copies)


def _ok_requests(root, dataset):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"SELECT run_at, media_id, window_start, window_end, page, outcome, body FROM '{root}/api_responses.parquet' "
                       f"WHERE dataset = '{dataset}' ORDER BY response_id").fetchall()
    requests, failed = defaultdict(dict), set()
    for run, media, start, end, page, outcome, body in rows:
        try:
            records = json.loads(body or "") if outcome == "ok" else []
        except ValueError:
            records = None
        if outcome == "failed" or not isinstance(records, list):
            failed.add((run, media))
        requests[run, media].setdefault(page, (start, end, records))
    return {k: v for k, v in requests.items() if k not in failed}


def _day(text):
    try:
        return str(dt.date.fromisoformat(text[:10])) if isinstance(text, str) and len(text) >= 10 else None
    except ValueError:
        return None


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_repaired_days_hold_what_was_lost_and_stay_so(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    written = defaultdict(lambda: defaultdict(list))
    whole = set()
    for (run, media), pages in _ok_requests(root, "events").items():
        for start, end, records in pages.values():
            for record in records:
                day = _day(record.get("received_at"))
                written[media, day][run].append(record.get("event_key"))
                if day and str(start) <= day <= str(end):
                    whole.add((media, day, run))
    want = set()
    for (media, day), runs in written.items():
        full = [run for run in runs if (media, day, run) in whole]
        base, gained = max(full) if full else min(runs), 0
        for run in runs:
            if base <= run < max(runs):
                later = {key for other in runs if other > run for key in runs[other]}
                gained += sum(key is None or key not in later for key in runs[run])
        if gained:
            want.add((media, day, len(runs[max(runs)]), gained))

    raw_root = jobs._replay(spark, root, "events")
    staged = tables.api_responses(spark, root)
    before = Counter(map(tuple, ingest.landed_events(spark, raw_root).select("media_id", "date", "event_key").collect()))
    assert {tuple(r) for r in ingest.repair_event_days(spark, staged, raw_root).collect()} == want
    after = Counter(map(tuple, ingest.landed_events(spark, raw_root).select("media_id", "date", "event_key").collect()))
    assert before <= after and (after - before).total() == sum(w[3] for w in want)
    assert ingest.repair_event_days(spark, staged, raw_root).isEmpty()


def test_field_inventory_of_awkward_payloads(spark):
    # Made-up bodies: nested and dotted names, changing types, and some that are no records.
    first, second = dt.datetime(2026, 3, 1, 8), dt.datetime(2026, 3, 2, 8, 0, 0, 5)
    bodies = [(first, "events", "ok", '[{"a": 1, "b": {"c": null, "d": {"e": true}}}, 5, {"a": "x", "b.c": null, "l": [{"z": 1}]}]'),
              (second, "events", "ok", '[{"a": 1.5e3, "b": {"c": null}, "b.c": null}]'), (second, "events", "ok", '[{"a": 1'),
              (second, "events", "failed", '[{"q": 1}]'), (second, "events", "ok", '{"q": 1}'), (first, "events", "ok", None),
              (first, "metadata", "ok", '{"a": {}}'), (first, "metadata", "ok", '[{"q": 1}]')]
    found = repair.payload_field_inventory(spark.createDataFrame(bodies, "run_at timestamp, dataset string, outcome string, body string"))
    assert {tuple(r) for r in found.collect()} == {
        ("events", "a", "number", 2, first, second), ("events", "a", "string", 1, first, first), ("events", "b", "object", 2, first, second),
        ("events", "b.c", "null", 3, first, second), ("events", "b.d", "object", 1, first, first), ("events", "b.d.e", "boolean", 1, first, first),
        ("events", "l", "array", 1, first, first), ("metadata", "a", "object", 1, first, first)}


# --- the daily job --------------------------------------------------------------

DAY = dt.date(2026, 3, 30)
REPLY = "window_start date, window_end date, media_id string, dataset string, page int, attempt int, http_status int, error string, body string"


def _replies(events_status):
    """Made-up replies for one medium: its statistics come at the third try, its events with the given status."""
    start = dt.date(2026, 3, 29)
    stats = [{"date": "2026-03-29", "load_count": 10, "play_count": 5, "hours_watched": 1.0}]
    event = [{"event_key": "new", "media_id": "m", "visitor_key": "v2", "received_at": "2026-03-29T10:00:00Z", "percent_viewed": 0.5}]
    rows = [("metadata", 1, 200, None, {"hashed_id": "m", "name": "t"}), ("stats_by_date", 1, None, "timeout", None),
            ("stats_by_date", 2, 503, None, None), ("stats_by_date", 3, 200, None, stats), ("events", 1, events_status, None, event)]
    return [(start, DAY, "m", name, 1, attempt, status, error, body and json.dumps(body)) for name, attempt, status, error, body in rows]


@pytest.mark.parametrize("status", [200, 404])
def test_gold_and_cursor_wait_for_a_complete_run(spark, status):
    base = session.scratch_path(spark, "test-daily")
    cursor = spark.createDataFrame([(dt.datetime(2026, 3, 29, 8), "2026-03-28\n")], "committed_at timestamp, last_date string")
    cursor.write.parquet(f"{base}/cursor")
    events = [("old", "m", "v1", "2026-03-29T01:00:00Z", 1.0, None), ("kept", "m", "v1", "2026-03-28T01:00:00Z", 1.0, None)]
    history = {
        "media_meta": spark.createDataFrame([("m", "old title", 60.0, None, None)], tables.TABLE_SCHEMAS["media_meta"]),
        "daily_stats": spark.createDataFrame([("m", "2026-03-29", 4, 1, 0.1), ("m", "2026-03-28", 2, 1, 0.1)], tables.TABLE_SCHEMAS["daily_stats"]),
        "play_events": spark.createDataFrame([(*e, None, None, None, None, None) for e in events], tables.TABLE_SCHEMAS["play_events"]),
    }
    tracked = spark.createDataFrame([("m",), ("m",)], "media_id string")
    replies = spark.createDataFrame(_replies(status), REPLY)
    done = scheduled.scheduled_refresh(spark, tracked, cursor, lambda plan: replay_responses(plan, replies), history,
                                       f"{base}/raw", f"{base}/gold", f"{base}/cursor", str(DAY))
    last = spark.read.parquet(f"{base}/cursor").agg(F.max_by("last_date", "committed_at")).first()[0]
    landed = spark.read.text(f"{base}/raw/stats_by_date").count()
    assert landed == 1 and done == (status == 200)
    if not done:
        assert last == "2026-03-28\n"
        return
    assert last == "2026-03-29"
    daily = {str(r.date): tuple(r)[2:] for r in gold_scan(spark, f"{base}/gold", "fact_media_engagement_daily").collect()}
    assert daily == {"2026-03-29": (10, 5, 1, 0.5, 1.0, 0.5), "2026-03-28": (2, 1, 1, 0.5, 0.1, 1.0)}
    assert {r.event_key for r in gold_scan(spark, f"{base}/gold", "fact_visitor_events").collect()} == {"new", "kept"}
    assert [r.title for r in gold_scan(spark, f"{base}/gold", "dim_media").collect()] == ["t"]


def test_replayed_requests_follow_the_retry_and_paging_rules(spark):
    # Made-up replies: a full first page, a failing second one, and a page that no client asks for.
    start, page = dt.date(2026, 3, 2), json.dumps([{}] * 100)
    rows = [(start, DAY, "m", "events", 1, 1, 429, None, None), (start, DAY, "m", "events", 1, 2, 200, None, page),
            *((start, DAY, "m", "events", 2, i, None, "connection", None) for i in range(1, 5)), (start, DAY, "m", "events", 3, 1, 200, None, "[]")]
    plan = spark.createDataFrame([(dt.datetime(2026, 3, 30, 8), media, "events", start, DAY) for media in ("m", "unknown")],
                                 "run_at timestamp, media_id string, dataset string, window_start date, window_end date")
    found = replay_responses(plan, spark.createDataFrame(rows, REPLY)).collect()
    assert {(r.media_id, r.page, r.attempts, r.http_status, r.outcome) for r in found} == {
        ("m", 1, 2, 200, "ok"), ("m", 2, 3, None, "failed"), ("unknown", 1, 3, None, "failed")}
