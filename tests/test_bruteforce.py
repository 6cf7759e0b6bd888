"""Jobs without an SQL statement checked against plain-Python brute force.

Connected components, sessions and the approximate reports are compared
with exact answers computed in Python from the same rows, on the odd
tables (nulls, repeated rows and keys) and on small made-up rows.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from playlens.functions import parse_instant
from playlens.operators import approx, visitors
from playlens.sources import tables


def _components_python(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v, ip in rows:
        a, b = find(("v", v)), find(("i", ip))
        if a != b:
            parent[a] = b
    members = defaultdict(set)
    for v, ip in rows:
        members[find(("v", v))].update({("v", v), ("i", ip)})
    out = {}
    for group in members.values():
        vs = sorted(k for t, k in group if t == "v")
        ips = {k for t, k in group if t == "i"}
        for v in vs:
            out[v] = (vs[0], len(vs), len(ips))
    return out


def test_ip_components_made_up_chain(spark):
    # A chain v1-ipA-v2-ipB-v3 plus an island and rows with NULLs.
    rows = [("v3", "ipB"), ("v2", "ipB"), ("v2", "ipA"), ("v1", "ipA"), ("v9", "ipZ"),
            ("v9", "ipZ"), (None, "ipA"), ("v8", None)]
    df = spark.createDataFrame(rows, "visitor_key string, ip string")
    got = {r[0]: tuple(r[1:]) for r in visitors.visitor_ip_components(df).collect()}
    want = _components_python([r for r in rows if r[0] and r[1]])
    assert got == want


def test_ip_components_odd_tables(spark, odd_dir):
    ev = tables.play_events(spark, odd_dir)
    got = {r[0]: tuple(r[1:]) for r in visitors.visitor_ip_components(ev).collect()}
    rows = [(r[0], r[1]) for r in ev.select("visitor_key", "ip").collect() if r[0] and r[1]]
    assert got == _components_python(rows)


def _sessions_python(rows, gap_s=1800):
    by_v = defaultdict(list)
    for v, ts, media, pv in rows:
        by_v[v].append((ts, media, pv))
    out = set()
    for v, items in by_v.items():
        items.sort(key=lambda x: x[0])
        cur = [items[0]]
        for it in items[1:]:
            if (it[0] - cur[-1][0]).total_seconds() > gap_s:
                out.add(_summary(v, cur))
                cur = [it]
            else:
                cur.append(it)
        out.add(_summary(v, cur))
    return out


def _summary(v, items):
    pvs = [p for _, _, p in items if p is not None]
    avg = round(sum(pvs) / len(pvs), 9) if pvs else None
    return (v, items[0][0], items[-1][0], len(items), len({m for _, m, _ in items if m}), avg)


def test_sessions_match_brute_force(spark, odd_dir):
    ev = tables.play_events(spark, odd_dir)
    got = {(r[0], r[1], r[2], r[3], r[4], None if r[5] is None else round(r[5], 9))
           for r in visitors.visitor_sessions(ev).collect()}
    rows = [tuple(r) for r in ev.select("visitor_key", parse_instant("received_at"), "media_id",
                                        "percent_viewed").collect() if r[0] and r[1]]
    assert got == _sessions_python(rows)


def test_session_gap_boundary(spark):
    # Made-up plays: exactly 30 minutes apart stays one session, 30:01 splits.
    rows = [("v1", "m", "2026-03-01T10:00:00Z", 0.5), ("v1", "m", "2026-03-01T10:30:00Z", 0.5),
            ("v1", "m", "2026-03-01T11:00:01Z", 0.5), ("v1", "m", "2026-03-01T11:00:01Z", 0.5)]
    df = spark.createDataFrame(rows, "visitor_key string, media_id string, received_at string, "
                                     "percent_viewed double")
    got = sorted((r["events"],) for r in visitors.visitor_sessions(df).collect())
    assert got == [(2,), (2,)]


def test_approx_daily_visitors_within_bound(spark, sf001):
    from playlens.operators.daily import daily_event_audience
    ev = tables.play_events(spark, sf001)
    truth = {(r["media_id"], r["date"]): r["visitors"]
             for r in daily_event_audience(ev).collect()}
    for r in approx.approx_daily_visitors(ev).collect():
        t = truth[(r["media_id"], r["date"])]
        if t == 0:
            assert r["visitors_approx"] == 0
        else:
            assert abs(r["visitors_approx"] - t) <= 0.05 * t


def test_approx_quantiles_within_rank_bound(spark, sf001):
    ev = tables.play_events(spark, sf001)
    values = defaultdict(list)
    for m, p in ev.select("media_id", "percent_viewed").collect():
        if m is not None and p is not None:
            values[m].append(p)
    for r in approx.approx_watch_share_quantiles(ev).collect():
        vals = sorted(values[r["media_id"]])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            rank = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            allowed = vals[max(0, rank - 1 - slack): rank + slack]
            assert got in allowed or math.isclose(got, vals[rank - 1], rel_tol=0.05)


def test_approx_heavy_hitters_bounds(spark, odd_dir):
    ev = tables.play_events(spark, odd_dir)
    counts = defaultdict(lambda: defaultdict(int))
    for m, u in ev.select("media_id", "embed_url").collect():
        if m is not None:
            counts[m][u] += 1
    got = {(r[0], r[1]): r[2] for r in approx.approx_top_embed_urls(ev).collect()}
    for m, pages in counts.items():
        n = sum(pages.values())
        for u, c in pages.items():
            if c >= 0.10 * n:
                assert (m, u) in got and abs(got[(m, u)] - c) <= 0.01 * n
            if c < 0.09 * n:
                assert (m, u) not in got


@pytest.mark.parametrize("parts", [1, 7])
def test_components_do_not_depend_on_partitioning(spark, odd_dir, parts):
    ev = tables.play_events(spark, odd_dir)
    base = sorted(map(tuple, visitors.visitor_ip_components(ev).collect()))
    again = sorted(map(tuple, visitors.visitor_ip_components(ev.repartition(parts)).collect()))
    assert base == again
