"""Channel and media performance reports over daily statistics.

All reports aggregate to a small grain (channel, day, week or media) with
partial aggregation before any shuffle. The media lookup they join is one
row per media; adaptive execution broadcasts it when its measured size
allows and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions import parse_day, play_rate, safe_ratio, week_start


def channel_summary(fact_daily: DataFrame, media: DataFrame) -> DataFrame:
    """Per ad channel: active days, plays, loads, mean daily rate, watch hours.

    ``fact_daily`` needs media_id, date, play_count_daily, load_count_daily,
    play_rate and total_watch_time_hrs_daily; ``media`` needs media_id and
    channel. Facts of media without a media row drop out. The mean is over
    the already rounded daily rates.
    """
    joined = fact_daily.join(media.select("media_id", "channel"), "media_id", "inner")
    return (joined.groupBy("channel")
            .agg(F.count_distinct("date").alias("active_days"),
                 F.sum("play_count_daily").alias("total_plays"),
                 F.sum("load_count_daily").alias("total_loads"),
                 F.round(F.avg("play_rate"), 4).alias("avg_play_rate"),
                 F.round(F.sum("total_watch_time_hrs_daily"), 2).alias("total_watch_hrs")))


def stats_with_channel(daily_stats: DataFrame, media: DataFrame) -> DataFrame:
    """Statistics rows with a readable day, joined to their media's channel."""
    stats = (daily_stats
             .select("media_id", parse_day("date").alias("date"), "load_count",
                     "play_count", "hours_watched")
             .where(F.col("date").isNotNull()))
    return stats.join(media.select("media_id", "channel"), "media_id", "inner")


def channel_daily_trend(daily_stats: DataFrame, media: DataFrame) -> DataFrame:
    """Per channel and day: media, loads, plays, watch hours, unrounded play rate."""
    return (stats_with_channel(daily_stats, media)
            .groupBy("channel", "date")
            .agg(F.count_distinct("media_id").alias("media"),
                 F.sum("load_count").alias("loads"),
                 F.sum("play_count").alias("plays"),
                 F.sum("hours_watched").alias("watch_hrs"))
            .withColumn("play_rate", safe_ratio(F.col("plays"), F.col("loads"))))


def weekly_channel_plays(daily_stats: DataFrame, media: DataFrame) -> DataFrame:
    """Per channel and Monday-based week: plays, loads and change on last week.

    The previous week is found with an equi-join on (channel, week - 7 days)
    over the already aggregated weeks, not with a window.
    """
    weekly = (stats_with_channel(daily_stats, media)
              .withColumn("week_start", week_start("date"))
              .groupBy("channel", "week_start")
              .agg(F.sum("play_count").alias("plays"), F.sum("load_count").alias("loads")))
    prev = weekly.select("channel", F.date_add("week_start", 7).alias("week_start"),
                         F.col("plays").alias("prev_week_plays"))
    return (weekly.join(prev, ["channel", "week_start"], "left")
            .select("channel", "week_start", "plays", "loads", "prev_week_plays",
                    (F.col("plays") - F.col("prev_week_plays")).alias("change")))


def channel_watch_share_daily(daily_stats: DataFrame, media: DataFrame) -> DataFrame:
    """Each channel's share of the day's API watch hours."""
    per = (stats_with_channel(daily_stats, media)
           .groupBy("date", "channel")
           .agg(F.sum("hours_watched").alias("watch_hrs")))
    totals = per.groupBy("date").agg(F.sum("watch_hrs").alias("_total"))
    return (per.join(totals, "date")
            .select("date", "channel", "watch_hrs",
                    safe_ratio(F.col("watch_hrs"), F.col("_total")).alias("share")))


def top_media_by_watch_time(daily_stats: DataFrame, media: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` media with the most API watch hours in each channel.

    Ranking runs over one row per media; the rank filter lets Spark apply a
    per-partition group limit before the shuffle by channel.
    """
    hours = (daily_stats.groupBy("media_id")
             .agg(F.sum("hours_watched").alias("watch_hrs"))
             .where(F.col("watch_hrs").isNotNull()))
    ranked = hours.join(media.select("media_id", "title", "channel"), "media_id", "inner")
    w = Window.partitionBy("channel").orderBy(F.desc("watch_hrs"), F.asc("media_id"))
    return (ranked.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("channel", F.col("rank").cast("int").alias("rank"), "media_id", "title",
                    "watch_hrs"))


def media_performance_summary(daily_stats: DataFrame, play_events: DataFrame,
                              media: DataFrame) -> DataFrame:
    """One scorecard row per media seen in statistics or events."""
    stats = (daily_stats.where(F.col("media_id").isNotNull())
             .groupBy("media_id")
             .agg(F.count_distinct(parse_day("date")).alias("stat_days"),
                  F.sum("load_count").alias("loads"),
                  F.sum("play_count").alias("plays"),
                  F.sum("hours_watched").alias("watch_hrs")))
    events = (play_events.where(F.col("media_id").isNotNull())
              .groupBy("media_id")
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count_distinct("visitor_key").alias("visitors"),
                   F.avg("percent_viewed").alias("avg_watched")))
    both = stats.join(events, "media_id", "full")
    return (both.join(media.select("media_id", "title", "channel"), "media_id", "left")
            .select("media_id", "title", "channel",
                    F.coalesce("stat_days", F.lit(0)).alias("stat_days"),
                    "loads", "plays", "watch_hrs",
                    safe_ratio(F.col("plays"), F.col("loads")).alias("play_rate"),
                    F.coalesce("events", F.lit(0)).alias("events"),
                    F.coalesce("visitors", F.lit(0)).alias("visitors"),
                    "avg_watched"))


def rolling_7day_play_rate(daily_stats: DataFrame, days: int = 7) -> DataFrame:
    """Rolling loads, plays and play rate over the last ``days`` calendar days.

    Rows are first reduced to one per media and day; the range window then
    runs over at most one row per calendar day of each media.
    """
    per_day = (daily_stats
               .select("media_id", parse_day("date").alias("date"), "load_count",
                       "play_count")
               .where(F.col("date").isNotNull())
               .groupBy("media_id", "date")
               .agg(F.sum("load_count").alias("_loads"), F.sum("play_count").alias("_plays")))
    day_no = F.datediff("date", F.lit("1970-01-01").cast("date"))
    w = (Window.partitionBy("media_id").orderBy(day_no)
         .rangeBetween(-(days - 1), 0))
    out = per_day.select(
        "media_id", "date",
        F.sum("_loads").over(w).alias("loads_7d"),
        F.sum("_plays").over(w).alias("plays_7d"),
    )
    return out.withColumn("play_rate_7d", safe_ratio(F.col("plays_7d"), F.col("loads_7d")))


def completion_funnel(play_events: DataFrame) -> DataFrame:
    """Per media: plays reaching a quarter, half, three quarters and all."""
    pv = F.col("percent_viewed")
    return (play_events.where(F.col("media_id").isNotNull())
            .groupBy("media_id")
            .agg(F.count(pv).alias("plays"),
                 F.count_if(pv > 0).alias("started"),
                 F.count_if(pv >= 0.25).alias("reached_25"),
                 F.count_if(pv >= 0.5).alias("reached_50"),
                 F.count_if(pv >= 0.75).alias("reached_75"),
                 F.count_if(pv >= 1.0).alias("reached_100")))


def watched_share_histogram(play_events: DataFrame) -> DataFrame:
    """Share watched per media in ten-percent bins; 1.0 and above in bin 10."""
    pv = F.col("percent_viewed")
    counted = play_events.where(F.col("media_id").isNotNull() & pv.isNotNull())
    binned = counted.select(
        "media_id",
        F.when(pv >= 1.0, F.lit(10)).otherwise((pv * 10.0).try_cast("int")).alias("bin"))
    per_bin = binned.groupBy("media_id", "bin").agg(F.count(F.lit(1)).alias("events"))
    of_media = F.sum("events").over(Window.partitionBy("media_id"))
    return per_bin.select("media_id", F.col("bin").cast("int").alias("bin"), "events",
                          (F.col("events") / of_media).alias("share"))


__all__ = [
    "channel_daily_trend", "channel_summary", "channel_watch_share_daily", "completion_funnel",
    "media_performance_summary", "play_rate", "rolling_7day_play_rate", "stats_with_channel",
    "top_media_by_watch_time", "watched_share_histogram", "weekly_channel_plays",
]


def media_launch_week(play_events: DataFrame, media: DataFrame, days: int = 7) -> DataFrame:
    """Each media's first ``days`` days after upload: plays, visitors, mean share.

    The upload day is the UTC day of created_at; a play counts when its
    event day lies from the upload day to ``days - 1`` days later. Media
    without a readable creation time are left out; media without plays in
    the period report 0. Plays are dealt by media and visitor after the join,
    which lets Spark split a media with very many plays.
    """
    launched = (media.where(F.col("created_at").isNotNull())
                .select("media_id", "title", "channel",
                        F.to_date("created_at").alias("upload_day")))
    ev = (play_events.select("media_id", "visitor_key", "percent_viewed",
                             parse_day("received_at").alias("_day"))
          .join(launched.select("media_id", "upload_day"), "media_id", "inner")
          .where(F.col("_day").between(F.col("upload_day"),
                                       F.date_add("upload_day", days - 1)))
          .repartition("media_id", "visitor_key"))
    per = (ev.groupBy("media_id")
           .agg(F.count(F.lit(1)).alias("events"),
                F.count_distinct("visitor_key").alias("visitors"),
                F.avg("percent_viewed").alias("avg_watched")))
    return (launched.join(per, "media_id", "left")
            .select("media_id", "title", "channel", "upload_day",
                    F.coalesce("events", F.lit(0)).alias("events"),
                    F.coalesce("visitors", F.lit(0)).alias("visitors"), "avg_watched"))
