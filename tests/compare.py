"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

TABLES = ("play_events", "media_meta", "daily_stats", "api_responses", "tracked_media",
          "ingest_cursor")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same_rows(spark_df, root: str, sql: str, ordered: bool = False) -> int:
    """Assert the job's rows equal the SQL's rows; returns the row count."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    return assert_rows_close(s_rows, d_rows, ordered)


def assert_frames_close(df_a, df_b) -> int:
    """Assert two frames hold the same rows, floats compared with a tolerance."""
    assert df_a.columns == df_b.columns
    return assert_rows_close([tuple(r) for r in df_a.collect()],
                             [tuple(r) for r in df_b.collect()])


def assert_rows_close(s_rows, d_rows, ordered: bool = False) -> int:
    s_norm = [tuple(_norm(v) for v in r) for r in s_rows]
    d_norm = [tuple(_norm(v) for v in r) for r in d_rows]
    assert len(s_norm) == len(d_norm), f"{len(s_norm)} job rows vs {len(d_norm)} SQL rows"
    if ordered:
        for a, b in zip(s_norm, d_norm):
            assert _close(a, b), f"row differs: job {a} vs SQL {b}"
        return len(s_norm)
    groups_s, groups_d = _groups(s_norm), _groups(d_norm)
    only_s = [k for k in groups_s if k not in groups_d][:5]
    only_d = [k for k in groups_d if k not in groups_s][:5]
    assert not only_s and not only_d, f"only in job: {only_s}; only in SQL: {only_d}"
    for key, rows_s in groups_s.items():
        rows_d = groups_d[key]
        assert len(rows_s) == len(rows_d), f"{key}: {len(rows_s)} vs {len(rows_d)} rows"
        for a, b in zip(sorted(rows_s, key=_sort_key), sorted(rows_d, key=_sort_key)):
            assert _close(a, b), f"row differs: job {a} vs SQL {b}"
    return len(s_norm)


def _strip_floats(v):
    if isinstance(v, float):
        return "<float>"
    if isinstance(v, tuple):
        return tuple(_strip_floats(x) for x in v)
    return v


def _groups(rows):
    out: dict = {}
    for r in rows:
        out.setdefault(_strip_floats(r), []).append(r)
    return out


def _sort_key(r):
    return repr([(x is None, x if isinstance(x, float) else 0.0) for x in _flat(r)])


def _flat(v):
    if isinstance(v, tuple):
        for x in v:
            yield from _flat(x)
    else:
        yield v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
