"""Visitor behaviour: activity, retention, sessions, conflicts, linkage.

Any per-visitor step that needs order works on a reduced table whose size
per visitor is bounded by the time span, not by the number of plays: the
distinct (visitor, day) or (visitor, week) pairs, or the 30-minute buckets
of the session rule. Plays themselves only meet partial aggregates, so a
crawler key holding a large share of all rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions import parse_day, parse_instant, watch_time_hours_raw, week_start
from playlens.operators.audience import total_rows


def visitor_activity(play_events: DataFrame, durations: DataFrame) -> DataFrame:
    """Per visitor: plays, media, active days, first/last seen, watch hours."""
    ev = (play_events.where(F.col("visitor_key").isNotNull())
          .select("visitor_key", "media_id", "percent_viewed",
                  parse_day("received_at").alias("_day"),
                  parse_instant("received_at").alias("_ts"))
          .join(durations.select("media_id", "duration_secs"), "media_id", "left"))
    return (ev.groupBy("visitor_key")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("media_id").alias("media"),
                 F.count_distinct("_day").alias("active_days"),
                 F.min("_ts").alias("first_seen"),
                 F.max("_ts").alias("last_seen"),
                 F.sum(watch_time_hours_raw("percent_viewed", "duration_secs"))
                 .alias("watch_hrs")))


def visitor_days(play_events: DataFrame) -> DataFrame:
    """Distinct (visitor_key, event day) pairs with both parts present."""
    return (play_events
            .select("visitor_key", parse_day("received_at").alias("date"))
            .where(F.col("visitor_key").isNotNull() & F.col("date").isNotNull())
            .distinct())


def new_vs_returning_daily(play_events: DataFrame) -> DataFrame:
    """Per event day: active, first-time and returning visitors."""
    pairs = visitor_days(play_events)
    active = pairs.groupBy("date").agg(F.count(F.lit(1)).alias("active_visitors"))
    first = (pairs.groupBy("visitor_key").agg(F.min("date").alias("date"))
             .groupBy("date").agg(F.count(F.lit(1)).alias("new_visitors")))
    return (active.join(first, "date", "left")
            .select("date", "active_visitors",
                    F.coalesce("new_visitors", F.lit(0)).alias("new_visitors"))
            .withColumn("returning_visitors",
                        F.col("active_visitors") - F.col("new_visitors")))


def visitor_weekly_cohorts(play_events: DataFrame) -> DataFrame:
    """Weekly retention by the Monday-based week of each visitor's first play."""
    weeks = (visitor_days(play_events)
             .select("visitor_key", week_start("date").alias("week"))
             .distinct())
    cohort = weeks.groupBy("visitor_key").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (weeks.join(cohort, "visitor_key")
              .select("cohort_week",
                      (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .groupBy("cohort_week", "week_offset")
              .agg(F.count(F.lit(1)).alias("active_visitors")))
    return (active.join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", "cohort_size", "active_visitors",
                    (F.col("active_visitors") / F.col("cohort_size")).alias("retention")))


def top_visitors(play_events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` visitors with the most plays and their share of all plays.

    The top-k is a ``TakeOrderedAndProject`` (per-partition top-k, then a
    merge of k rows per partition); the rank is numbered over those k rows.
    """
    total = total_rows(play_events)
    per = (play_events.where(F.col("visitor_key").isNotNull())
           .groupBy("visitor_key")
           .agg(F.count(F.lit(1)).alias("events"),
                F.count_distinct("media_id").alias("media")))
    top = per.orderBy(F.desc("events"), F.asc("visitor_key")).limit(k)
    w = Window.orderBy(F.desc("events"), F.asc("visitor_key"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "visitor_key",
                      "events", "media", (F.col("events") / total).alias("share"))


def visitor_conflicts(play_events: DataFrame) -> DataFrame:
    """Visitors reporting more than one address, location or device."""
    uad = F.col("user_agent_details")
    per = (play_events.where(F.col("visitor_key").isNotNull())
           .groupBy("visitor_key")
           .agg(F.count(F.lit(1)).alias("events"),
                F.count_distinct("ip").alias("ips"),
                F.count_distinct(F.struct("country", "region", "city")).alias("locations"),
                F.count_distinct(F.struct(uad.isNull().alias("n"), uad.alias("d")))
                .alias("devices")))
    return (per.where((F.col("ips") > 1) | (F.col("locations") > 1) | (F.col("devices") > 1))
            .select("visitor_key", "events", "ips", "locations", "devices"))


def visitor_sessions(play_events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions: maximal runs of a visitor's plays with gaps of at most ``gap``.

    Time is cut into buckets one gap wide. Two plays in one bucket are less
    than a gap apart, so a session can only start at the first play of a
    bucket, and only if the previous bucket is empty or ended more than a
    gap earlier. One window over a visitor's buckets (at most one row per
    bucket of the time span) finds the starts from the previous bucket and
    labels sessions with a running max; plays then aggregate per session.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    plays = (play_events
             .select("visitor_key", "media_id", "percent_viewed",
                     parse_instant("received_at").alias("_ts"))
             .where(F.col("visitor_key").isNotNull() & F.col("_ts").isNotNull())
             .withColumn("_bucket", F.floor(F.unix_micros("_ts") / F.lit(gap_us))))
    buckets = (plays.groupBy("visitor_key", "_bucket")
               .agg(F.min("_ts").alias("_first"), F.max("_ts").alias("_last")))
    by_bucket = Window.partitionBy("visitor_key").orderBy("_bucket")
    prev_bucket = F.lag("_bucket").over(by_bucket)
    prev_last = F.lag("_last").over(by_bucket)
    starts = buckets.withColumn(
        "_is_start",
        prev_bucket.isNull() | (prev_bucket != F.col("_bucket") - 1)
        | ((F.unix_micros("_first") - F.unix_micros(prev_last)) > gap_us))
    running = by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labels = starts.select("visitor_key", "_bucket",
                           F.max(F.when(F.col("_is_start"), F.col("_bucket"))).over(running)
                           .alias("_session"))
    return (plays.join(labels, ["visitor_key", "_bucket"])
            .groupBy("visitor_key", "_session")
            .agg(F.min("_ts").alias("session_start"), F.max("_ts").alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_distinct("media_id").alias("media"),
                 F.avg("percent_viewed").alias("avg_watched"))
            .drop("_session"))


def visitor_ip_components(play_events: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Connected components of the visitor-IP graph, labelled by min visitor key.

    Labels are visitor keys. Each round takes, for every IP, the smallest
    label of its visitors, gives every visitor the smallest label of its
    IPs, and then jumps each label to its own label's label, which roughly
    halves the remaining distance. Labels only ever decrease, so the rounds
    end; they stop when no label changes (one small action per round). Each
    round's labels are checkpointed to the shared checkpoint folder so the
    lineage stays short and a lost executor only repeats one round.
    """
    edges = (play_events.select("visitor_key", "ip")
             .where(F.col("visitor_key").isNotNull() & F.col("ip").isNotNull())
             .distinct())
    if checkpoint:
        from playlens.session import checkpoint_root

        checkpoint_root(play_events.sparkSession)
        edges = edges.checkpoint()
    labels = edges.select("visitor_key").distinct().withColumn("label", F.col("visitor_key"))
    while True:
        ip_label = (edges.join(labels, "visitor_key")
                    .groupBy("ip").agg(F.min("label").alias("_ip_label")))
        offered = (edges.join(ip_label, "ip")
                   .groupBy("visitor_key").agg(F.min("_ip_label").alias("_offered")))
        moved = (labels.join(offered, "visitor_key", "left")
                 .select("visitor_key",
                         F.least("label", F.coalesce("_offered", "label")).alias("label")))
        hop = moved.select(F.col("visitor_key").alias("_via"), F.col("label").alias("_hop"))
        jumped = (moved.join(hop, moved["label"] == hop["_via"], "left")
                  .select("visitor_key",
                          F.least("label", F.coalesce("_hop", "label")).alias("label")))
        if checkpoint:
            jumped = jumped.checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), "visitor_key")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_visitors"))
    ips = (edges.join(labels, "visitor_key").groupBy("label")
           .agg(F.count_distinct("ip").alias("component_ips")))
    return (labels.join(sizes, "label").join(ips, "label")
            .select("visitor_key", F.col("label").alias("component_id"),
                    "component_visitors", "component_ips"))


def visitor_frequency_distribution(play_events: DataFrame) -> DataFrame:
    """How many visitors played 1, 2, 3, ... times, with their plays.

    The frequency curve that ad frequency caps are set from. Plays are
    reduced to one count per visitor (a partial aggregate) before the
    second grouping, so a crawler key is one row.
    """
    per = (play_events.where(F.col("visitor_key").isNotNull())
           .groupBy("visitor_key").agg(F.count(F.lit(1)).alias("plays")))
    return (per.groupBy("plays")
            .agg(F.count(F.lit(1)).alias("visitors"), F.sum("plays").alias("events")))
