"""Embed-page counts and the most frequent page per media.

Counting by (media_id, embed_url) is a partial aggregate, so the hot media
is pre-aggregated on the map side. The top page is then picked with a
``min`` over an ordering struct (count descending, then URL ascending with
NULL last), again a partial aggregate: no sort and no per-media window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def embed_url_counts(play_events: DataFrame, ordered: bool = False) -> DataFrame:
    """Events per (media_id, embed_url); NULLs are groups of their own."""
    out = play_events.groupBy("media_id", "embed_url").agg(F.count(F.lit(1)).alias("events"))
    if ordered:
        out = out.orderBy(F.asc_nulls_last("media_id"), F.desc("events"),
                          F.asc_nulls_last("embed_url"))
    return out


def _best_page(counts: DataFrame) -> DataFrame:
    best = F.min(F.struct(
        (-F.col("events")).alias("neg_events"),
        F.col("embed_url").isNull().alias("url_is_null"),
        F.col("embed_url").alias("embed_url"),
    ))
    return counts.groupBy("media_id").agg(best.alias("_best"))


def top_embed_url(play_events: DataFrame, with_ties: bool = False) -> DataFrame:
    """Most frequent embed_url per non-NULL media_id.

    Ties go to the smallest URL by code point; NULL ranks after every URL
    on a tie but wins with a strictly higher count. With ``with_ties`` the
    result also carries ``tied``: another page has the same count.
    """
    counts = embed_url_counts(play_events.where(F.col("media_id").isNotNull()))
    best = _best_page(counts).select(
        "media_id",
        F.col("_best.embed_url").alias("embed_url"),
        (-F.col("_best.neg_events")).alias("events"),
    )
    if not with_ties:
        return best
    at_max = (counts.join(best.select("media_id", F.col("events").alias("_max")), "media_id")
              .where(F.col("events") == F.col("_max"))
              .groupBy("media_id").agg(F.count(F.lit(1)).alias("_pages_at_max")))
    return (best.join(at_max, "media_id", "left")
            .select("media_id", "embed_url", "events",
                    (F.col("_pages_at_max") > 1).alias("tied")))
