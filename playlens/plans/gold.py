"""The gold star schema: two dimensions and two facts.

Each builder is a pure DataFrame function of the raw datasets (metadata
records, daily statistics records, play event records). Joins are left to
Catalyst and adaptive execution: a lookup side is broadcast only when its
measured size is under the session's broadcast threshold, otherwise the
join shuffles and skewed partitions (the few media that own most events)
are split at runtime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions import classify_channel, parse_day, parse_instant, parse_instant_or_day, watch_time_hours
from playlens.operators.daily import daily_event_audience, daily_play_rate
from playlens.operators.dedup import keep_greatest
from playlens.operators.urls import top_embed_url


def project_media(raw_media: DataFrame) -> DataFrame:
    """Metadata records renamed to the model's columns."""
    return raw_media.select(
        F.col("hashed_id").alias("media_id"),
        F.col("name").alias("title"),
        F.col("duration").alias("duration_secs"),
        parse_instant_or_day("created").alias("created_at"),
    )


def media_records(raw_media: DataFrame) -> DataFrame:
    """One metadata row per media: the greatest (created_at, title, duration)."""
    return keep_greatest(project_media(raw_media), "media_id",
                         ["created_at", "title", "duration_secs"],
                         ["title", "duration_secs", "created_at"])


def media_channels(raw_media: DataFrame) -> DataFrame:
    """media_id, title, duration_secs and channel, without the events scan."""
    return (media_records(raw_media)
            .select("media_id", "title", "duration_secs",
                    classify_channel("title").alias("channel")))


def dim_media(raw_media: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Media dimension with ad channel and most frequent embed page."""
    media = media_records(raw_media).withColumn("channel", classify_channel("title"))
    urls = top_embed_url(raw_events).select("media_id", "embed_url")
    return (media.join(urls, "media_id", "left")
            .select("media_id", "title", "duration_secs", "created_at", "channel",
                    "embed_url"))


def dim_visitor(raw_events: DataFrame) -> DataFrame:
    """Visitor dimension: address, location and device of the latest event."""
    df = raw_events.select(
        F.col("visitor_key").alias("visitor_id"),
        parse_instant("received_at").alias("_ts"), "event_key", "received_at",
        F.col("ip").alias("ip_address"), "country", "region", "city",
        F.col("user_agent_details.browser").alias("browser"),
        F.col("user_agent_details.platform").alias("platform"),
        F.col("user_agent_details.mobile").alias("is_mobile"),
    )
    fields = ["ip_address", "country", "region", "city", "browser", "platform", "is_mobile"]
    # Copies of one event tie on (time, key); the remaining columns make the
    # choice total, so the result never depends on input order.
    return keep_greatest(df, "visitor_id", ["_ts", "event_key", "received_at", *fields], fields)


def fact_visitor_events(raw_events: DataFrame, durations: DataFrame) -> DataFrame:
    """One row per play with its instant, day and watch time in hours.

    ``durations`` is any frame with unique media_id and duration_secs
    (``dim_media`` or ``media_records``); events of unknown media keep a
    NULL watch time.
    """
    ev = raw_events.select(
        "media_id", "event_key",
        F.col("visitor_key").alias("visitor_id"),
        parse_instant("received_at").alias("received_at"),
        parse_day("received_at").alias("date"),
        F.col("percent_viewed").alias("watched_percent_visitor"),
        F.col("embed_url").alias("url"),
    )
    lookup = durations.select("media_id", "duration_secs")
    return (ev.join(lookup, "media_id", "left")
            .select("media_id", "event_key", "visitor_id", "received_at", "date",
                    "watched_percent_visitor", "url",
                    watch_time_hours("watched_percent_visitor", "duration_secs")
                    .alias("total_watch_time_hrs_visitor")))


def fact_media_engagement_daily(raw_stats: DataFrame, raw_events: DataFrame) -> DataFrame:
    """One row per statistics record, with the day's audience from events.

    Events are aggregated to the (media_id, day) grain before the join, so
    the join sees one row per media-day on the event side and the stats
    records decide which rows exist.
    """
    stats = daily_play_rate(raw_stats)
    audience = (daily_event_audience(raw_events)
                .where(F.col("media_id").isNotNull() & F.col("date").isNotNull())
                .select("media_id", "date",
                        F.col("visitors").alias("visitor_count_daily"),
                        F.col("avg_watched").alias("avg_watched_percent_daily")))
    return (stats.join(audience, ["media_id", "date"], "left")
            .select("media_id", "date", "load_count_daily", "play_count_daily",
                    "visitor_count_daily", "play_rate", "total_watch_time_hrs_daily",
                    "avg_watched_percent_daily"))


def build_gold(raw_media: DataFrame, raw_stats: DataFrame,
               raw_events: DataFrame) -> dict[str, DataFrame]:
    """All four gold tables from the three raw datasets."""
    media = dim_media(raw_media, raw_events)
    return {
        "dim_media": media,
        "dim_visitor": dim_visitor(raw_events),
        "fact_visitor_events": fact_visitor_events(raw_events, media_records(raw_media)),
        "fact_media_engagement_daily": fact_media_engagement_daily(raw_stats, raw_events),
    }
