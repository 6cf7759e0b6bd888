"""Audience breakdowns of play events: geography, device, hour, page.

Each is one grouped aggregation with map-side partial aggregation; shares
of all events divide by a scalar subquery over the same scan, evaluated
once, instead of a join or a driver-side count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions import parse_instant, strip_ws


def _audience_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("events"),
            F.count_distinct("visitor_key").alias("visitors")]


def total_rows(df: DataFrame) -> Column:
    """Row count of ``df`` as a scalar subquery column."""
    return df.select(F.count(F.lit(1))).scalar()


def audience_by_country(play_events: DataFrame) -> DataFrame:
    """Events, visitors, mean share watched and share of events per country."""
    total = total_rows(play_events)
    return (play_events.groupBy("country")
            .agg(*_audience_aggs(), F.avg("percent_viewed").alias("avg_watched"))
            .withColumn("share_of_events", F.col("events") / total))


def audience_by_location(play_events: DataFrame) -> DataFrame:
    """Events, visitors and mean share watched per (country, region, city)."""
    return (play_events.groupBy("country", "region", "city")
            .agg(*_audience_aggs(), F.avg("percent_viewed").alias("avg_watched")))


def device_mix(play_events: DataFrame, media: DataFrame) -> DataFrame:
    """Mobile versus desktop plays per channel, with share of the channel's events."""
    joined = (play_events.select("media_id", "visitor_key", "percent_viewed",
                                 F.col("user_agent_details.mobile").alias("is_mobile"))
              .join(media.select("media_id", "channel"), "media_id", "inner"))
    per = (joined.groupBy("channel", "is_mobile")
           .agg(*_audience_aggs(), F.avg("percent_viewed").alias("avg_watched")))
    totals = per.groupBy("channel").agg(F.sum("events").alias("_channel_events"))
    return (per.join(totals, "channel")
            .select("channel", "is_mobile", "events", "visitors", "avg_watched",
                    (F.col("events") / F.col("_channel_events")).alias("share")))


def browser_platform_mix(play_events: DataFrame) -> DataFrame:
    """Events, visitors and mobile plays per (browser, platform)."""
    total = total_rows(play_events)
    return (play_events
            .select("visitor_key",
                    F.col("user_agent_details.browser").alias("browser"),
                    F.col("user_agent_details.platform").alias("platform"),
                    F.col("user_agent_details.mobile").alias("_mobile"))
            .groupBy("browser", "platform")
            .agg(*_audience_aggs(), F.count_if(F.col("_mobile")).alias("mobile_events"))
            .withColumn("share", F.col("events") / total))


def hourly_engagement(play_events: DataFrame) -> DataFrame:
    """Events, visitors and mean share watched per UTC hour of day."""
    ts = parse_instant("received_at")
    return (play_events.select(F.hour(ts).alias("hour_utc"), "visitor_key", "percent_viewed")
            .where(F.col("hour_utc").isNotNull())
            .groupBy("hour_utc")
            .agg(*_audience_aggs(), F.avg("percent_viewed").alias("avg_watched"))
            .select(F.col("hour_utc").cast("int").alias("hour_utc"), "events", "visitors",
                    "avg_watched"))


def embed_page_performance(play_events: DataFrame) -> DataFrame:
    """Per embed page: events, media shown, visitors, mean share watched."""
    return (play_events.groupBy("embed_url")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("media_id").alias("media"),
                 F.count_distinct("visitor_key").alias("visitors"),
                 F.avg("percent_viewed").alias("avg_watched")))


# Host of an absolute URL: after the scheme, up to the first '/', '?', '#' or ':'.
URL_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)"


def embed_domain_performance(play_events: DataFrame) -> DataFrame:
    """Per embedding site (URL host, lower case): plays, pages, media, visitors, mean share.

    Page URLs of one site differ in case, trailing slashes and query
    strings; the host groups them into the site that placed the player.
    Rows without a URL or without a recognisable host form the NULL group.
    """
    host = F.lower(F.regexp_extract("embed_url", URL_HOST_PATTERN, 1))
    return (play_events
            .withColumn("site", F.when(host != "", host))
            .groupBy("site")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("embed_url").alias("pages"),
                 F.count_distinct("media_id").alias("media"),
                 F.count_distinct("visitor_key").alias("visitors"),
                 F.avg("percent_viewed").alias("avg_watched")))


def channel_audience_overlap(play_events: DataFrame, media: DataFrame) -> DataFrame:
    """Visitors by the set of ad channels they watched, e.g. ``Facebook+YouTube``.

    Works over distinct (visitor, channel) pairs, at most one per channel
    for each visitor, so a heavy visitor adds a handful of rows, not its
    plays. Events of media without metadata and NULL visitors are left out.
    """
    ev = (play_events.where(F.col("visitor_key").isNotNull())
          .select("visitor_key", "media_id")
          .join(media.select("media_id", "channel"), "media_id", "inner"))
    per_channel = (ev.groupBy("visitor_key", "channel")
                   .agg(F.count(F.lit(1)).alias("_events")))
    per_visitor = (per_channel.groupBy("visitor_key")
                   .agg(F.array_join(F.array_sort(F.collect_list("channel")), "+")
                        .alias("channels"),
                        F.sum("_events").alias("_events")))
    return (per_visitor.groupBy("channels")
            .agg(F.count(F.lit(1)).alias("visitors"), F.sum("_events").alias("events")))


CAMPAIGN_TAGS = ("utm_source", "utm_medium", "utm_campaign")


def _decoded(value: Column) -> Column:
    """Percent-decoded text; what is no valid encoding of UTF-8 text stays as written."""
    # Bytes that are no UTF-8 decode to U+FFFD, which a value may also hold rightly.
    probe = F.try_url_decode(F.regexp_replace(value, "(?i)%EF%BF%BD|\ufffd", "x"))
    broken = value.rlike("%(?![0-9A-Fa-f]{2})") | probe.contains("\ufffd")
    return F.when(broken, value).otherwise(F.try_url_decode(value))


def _campaign_tag(params: Column, tag: str) -> Column:
    """The first value of a query parameter that isn't empty, cleaned; NULL without one."""
    own = F.filter(params, lambda p: F.lower(p).startswith(f"{tag}="))
    values = F.transform(own, lambda p: F.lower(strip_ws(_decoded(F.substring(p, len(tag) + 2, 2**31 - 1)))))
    return F.get(F.filter(values, lambda v: v != ""), 0)


def campaign_performance(play_events: DataFrame) -> DataFrame:
    """Plays, media, visitors and mean share watched per advertising campaign.

    A campaign is the combination of tags in the page address's query; plays
    without any are a group of their own.
    """
    params = F.split(F.regexp_extract("embed_url", r"^[^?#]*\?([^#]*)", 1), "&")
    return (play_events.select("media_id", "visitor_key", "percent_viewed",
                               *[_campaign_tag(params, tag).alias(tag) for tag in CAMPAIGN_TAGS])
            .groupBy(*CAMPAIGN_TAGS)
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("media_id").alias("media"),
                 F.count_distinct("visitor_key").alias("visitors"), F.avg("percent_viewed").alias("avg_watched")))
