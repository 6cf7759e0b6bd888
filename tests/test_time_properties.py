"""Property tests: Spark's time readers against a plain-Python reading of the rules.

Strings are generated around the accepted shapes (one- or two-digit month
and day, 'T' or space, fractions, zones, padding) and just outside them
(impossible days and hours, wrong separators, day/month/year order).
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playlens.functions import landing_day, parse_day, parse_instant

WS = st.sampled_from(["", " ", "  ", "\t", "\n"])


@st.composite
def time_texts(draw):
    y = draw(st.integers(1990, 2030))
    m = draw(st.integers(0, 13))
    d = draw(st.integers(0, 32))
    md = draw(st.sampled_from(["%d", "%02d"]))
    day = f"{y}-{md % m}-{md % d}"
    kind = draw(st.sampled_from(["day", "instant", "junk", "dmy"]))
    if kind == "day":
        text = day
    elif kind == "dmy":
        text = f"{d:02d}/{m:02d}/{y} 04:34:41"
    else:
        h, mi, s = draw(st.integers(0, 25)), draw(st.integers(0, 60)), draw(st.integers(0, 60))
        sep = draw(st.sampled_from(["T", " ", "t", "_"]))
        frac = draw(st.sampled_from(["", ".5", ".123", ".123456", ".1234567"]))
        zone = draw(st.sampled_from(["", "Z", "+00:00", "-05:00", "+05:30", "+5:30", "UTC"]))
        text = f"{day}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}"
        if kind == "junk":
            text = text + draw(st.sampled_from(["x", "", " junk"]))
    return draw(WS) + text + draw(WS)


def _real_date(y, m, d):
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def python_day(text):
    t = text.strip()
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})([T ].*)?", t, re.S)
    return _real_date(*m.groups()[:3]) if m else None


def python_instant(text):
    t = text.strip()
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?"
                     r"(Z|[+-]\d{2}:\d{2})?", t)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    day = _real_date(y, mo, d)
    if day is None or int(h) > 23 or int(mi) > 59 or int(s) > 59:
        return None
    micros = int((frac or ".0")[1:7].ljust(6, "0"))
    value = dt.datetime(day.year, day.month, day.day, int(h), int(mi), int(s), micros)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


def python_landing(text):
    head = text[:10]
    return head if re.fullmatch(r"\d{4}-\d{2}-\d{2}", head) and _real_date(
        head[:4], head[5:7], head[8:10]) else None


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(time_texts(), min_size=300, max_size=300))
def test_readers_match_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_instant("t").alias("i"), parse_day("t").alias("d"),
                     landing_day("t").alias("l")).collect()
    for r in rows:
        assert r["i"] == python_instant(r["t"]), r["t"]
        assert r["d"] == python_day(r["t"]), r["t"]
        assert r["l"] == python_landing(r["t"]), r["t"]
