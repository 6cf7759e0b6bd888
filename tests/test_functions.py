"""Column functions: time parsing, day reading, rounding, channel rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from playlens.functions import (classify_channel, is_valid_instant, iso_day_text, landing_day,
                                parse_day, parse_instant, play_rate, watch_time_hours)


def _one(spark, expr, value, typ="string"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_parse_instant_shapes(spark):
    cases = {
        "2026-03-10T23:30:00-05:00": dt.datetime(2026, 3, 11, 4, 30),
        "2026-03-10T10:00:00.5+05:30": dt.datetime(2026, 3, 10, 4, 30, 0, 500000),
        "2026-03-10T10:00:00Z": dt.datetime(2026, 3, 10, 10, 0),
        "2026-03-10T10:00:00.123Z": dt.datetime(2026, 3, 10, 10, 0, 0, 123000),
        "2026-02-12 13:29:44": dt.datetime(2026, 2, 12, 13, 29, 44),
        "  2026-3-7T01:02:03+00:00\n": dt.datetime(2026, 3, 7, 1, 2, 3),
        "2026-03-10T25:00:00Z": None,
        "2026-02-30T00:00:00Z": None,
        "09/03/2026 04:34:41": None,
        "not available": None,
        "": None,
        None: None,
    }
    for text, want in cases.items():
        assert _one(spark, parse_instant, text) == want, text


def test_parse_day_ignores_offset(spark):
    assert _one(spark, parse_day, "2026-03-10T23:30:00-05:00") == dt.date(2026, 3, 10)
    assert _one(spark, parse_day, "2026-3-7") == dt.date(2026, 3, 7)
    assert _one(spark, parse_day, " 2026-03-07T00:00:00 ") == dt.date(2026, 3, 7)
    assert _one(spark, parse_day, "2026-03-07 junk") == dt.date(2026, 3, 7)
    assert _one(spark, parse_day, "2026-02-30") is None
    assert _one(spark, parse_day, "23/01/2026 06:35:59") is None
    assert _one(spark, parse_day, "") is None


def test_landing_day_is_strict(spark):
    assert _one(spark, landing_day, "2026-03-10T23:30:00-05:00") == "2026-03-10"
    assert _one(spark, landing_day, "2026-3-7 01:00:00") is None
    assert _one(spark, landing_day, "2026-02-30T00:00:00Z") is None
    assert _one(spark, landing_day, None) is None
    assert _one(spark, iso_day_text, "2026-03-07T00:00:00") is None
    assert _one(spark, iso_day_text, "2026-03-07") == "2026-03-07"


def test_quality_instant_rule_accepts_day_alone(spark):
    assert _one(spark, is_valid_instant, "2026-03-07") is True
    assert _one(spark, is_valid_instant, "") is False
    assert _one(spark, is_valid_instant, "2026-03-07T1:00:00") is False


def test_play_rate_rounds_half_up_on_decimal_value(spark):
    df = spark.createDataFrame([(57, 800), (2, 3), (0, 0), (5, None), (9, 4)],
                               "p bigint, l bigint")
    got = [r[0] for r in df.select(play_rate("p", "l")).collect()]
    assert got == [0.0713, 0.6667, None, None, 2.25]


def test_watch_time_hours(spark):
    df = spark.createDataFrame([(0.5, 1800.0), (0.25, 3600.0), (None, 10.0), (1.2, 3600.0)],
                               "s double, d double")
    got = [r[0] for r in df.select(watch_time_hours("s", "d")).collect()]
    assert got == [0.25, 0.25, None, 1.2]


def test_classify_channel_rules(spark):
    # Made-up titles covering case, both channels, look-alike letters and NULL.
    titles = {
        "Promo Facebook Paid Ads": "Facebook",
        "Promo Youtube Paid Ads": "YouTube",
        "youtube cut for FACEBOOK": "Facebook",
        "  Vakin  YOUTUBE shorts ": "YouTube",
        "Ｆａｃｅｂｏｏｋ full width": "Unknown",
        "Facеbook with a Cyrillic e": "Unknown",
        "YоuTube with a Cyrillic o": "Unknown",
        "Face book split": "Unknown",
        "Webinar replay": "Unknown",
        None: "Unknown",
    }
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = {r["t"]: r["c"] for r in df.select("t", classify_channel("t").alias("c")).collect()}
    assert got == titles


def test_path_and_json_helpers(spark):
    from playlens.functions import extract_path_value, json_serialize, json_records
    df = spark.createDataFrame(
        [("file:/t/stats_by_date/media_id=0012/date=None/part-0.json",), ("/t/other/x.json",)],
        "p string")
    got = [r[0] for r in df.select(extract_path_value(F.col("p"), "media_id")).collect()]
    assert got == ["0012", ""]
    row = spark.createDataFrame([(1, None)], "a int, b string").select(
        json_serialize("a", "b").alias("j")).first()
    assert row["j"] == '{"a":1,"b":null}'
    arr = spark.createDataFrame([('[{"x": 1, "extra": {"y": 2}}, {"x": 2}]',)], "b string")
    assert arr.select(F.size(json_records(F.col("b")))).first()[0] == 2
