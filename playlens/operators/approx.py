"""Approximate audience statistics with Spark's mergeable sketches.

``theta_sketch_agg`` (distinct counts) and ``percentile_approx``
(Greenwald-Khanna summaries) both merge partial sketches across partitions,
so no exact distinct set or sorted group is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions import parse_day

# log2 of the values a distinct-count sketch keeps. Groups below that size are
# counted exactly; above it one standard deviation is 0.8%, so the required 5%
# bound sits at six of them. A group's sketch takes 128 KiB at most.
SKETCH_LOG_SIZE = 14
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_visitors(play_events: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Estimated distinct visitors and exact rows per media and event day."""
    key = F.concat(F.lit("v"), "visitor_key")  # sketches skip empty text
    visitors = F.theta_sketch_estimate(F.theta_sketch_agg(key, log_size))
    return (play_events.groupBy("media_id", parse_day("received_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.coalesce(visitors, F.lit(0)).cast("double").alias("visitors_approx")))


def approx_watch_share_quantiles(play_events: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of share watched per media."""
    pv = F.col("percent_viewed")
    q = F.percentile_approx(pv, [0.5, 0.9], accuracy)
    return (play_events.where(F.col("media_id").isNotNull() & pv.isNotNull())
            .groupBy("media_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("media_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_top_embed_urls(play_events: DataFrame, share: float = 0.10) -> DataFrame:
    """Embed pages carrying at least ``share`` of their media's events.

    Counts per (media, page) are a partial aggregate, so they are exact at
    no more cost than a sketch; a page qualifies against its media's total.
    """
    events = play_events.where(F.col("media_id").isNotNull())
    counts = events.groupBy("media_id", "embed_url").agg(F.count(F.lit(1)).alias("_cnt"))
    totals = counts.groupBy("media_id").agg(F.sum("_cnt").alias("_n"))
    return (counts.join(totals, "media_id")
            .where(F.col("_cnt") >= F.lit(share) * F.col("_n"))
            .select("media_id", "embed_url", F.col("_cnt").cast("double").alias("events_approx")))
