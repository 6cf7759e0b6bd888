"""The two halves of the daily engagement fact and the window filter."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions import parse_day, play_rate


def daily_play_rate(daily_stats: DataFrame) -> DataFrame:
    """Per statistics record: typed date, counts, hours and rounded play rate.

    Every record is kept, zero-load days included (their rate is NULL).
    """
    return daily_stats.select(
        "media_id",
        parse_day("date").alias("date"),
        F.col("load_count").alias("load_count_daily"),
        F.col("play_count").alias("play_count_daily"),
        F.col("hours_watched").alias("total_watch_time_hrs_daily"),
        play_rate("play_count", "load_count").alias("play_rate"),
    )


def daily_event_audience(play_events: DataFrame) -> DataFrame:
    """Per (media_id, event day): rows, distinct visitors, mean share watched.

    The event day is the day written at the start of received_at, offsets
    ignored. NULL media ids and days are groups of their own.
    """
    return (play_events
            .select("media_id", parse_day("received_at").alias("date"), "visitor_key",
                    "percent_viewed")
            .groupBy("media_id", "date")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("visitor_key").alias("visitors"),
                 F.avg("percent_viewed").alias("avg_watched")))


MEDIA_BUCKETS = 32


def media_bucket(media_id: Column) -> Column:
    """Folder number of a media in trees that keep several media in one folder."""
    return F.pmod(F.xxhash64(media_id), F.lit(MEDIA_BUCKETS)).cast("int")


def filter_window(stats: DataFrame, media_ids: DataFrame | Iterable[str], start: str,
                  end: str, day_col: str = "date", media_col: str = "media_id") -> DataFrame:
    """Rows of chosen media whose day lies in [start, end].

    Over a tree partitioned by media_id and date both predicates touch only
    partition columns, so the scan prunes partitions: the date predicate
    statically, the media set dynamically when it comes from a table. A tree
    partitioned by ``media_bucket`` instead is pruned by the buckets of the media.
    """
    day = parse_day(day_col)
    in_range: Column = day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    out = stats.where(in_range)
    if isinstance(media_ids, DataFrame):
        # Spark prunes by a table's keys only where that table is filtered; this keeps every id.
        keys = (media_ids.where(F.col(media_col) >= F.lit(""))
                .select(F.col(media_col).alias("_media")).distinct())
        same = out[media_col] == keys["_media"]
        if "media_bucket" in out.columns:
            keys = keys.withColumn("_bucket", media_bucket(F.col("_media")))
            same = same & (out["media_bucket"] == keys["_bucket"])
        out = out.join(keys, same, "left_semi")
    else:
        media_ids = list(media_ids)
        out = out.where(F.col(media_col).isin(media_ids))
        if "media_bucket" in out.columns:
            out = out.where(F.col("media_bucket").isin([media_bucket(F.lit(m)) for m in media_ids]))
    return out.drop("media_bucket")
