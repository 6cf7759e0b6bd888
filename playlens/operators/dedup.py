"""One row per key, chosen by a total order.

Both dimensions keep a whole row per key. The choice is a ``max_by`` over
an ordering struct, which Spark evaluates as a partial (map-side) aggregate:
a hot key such as a crawler visitor is reduced to one candidate per input
partition before the shuffle, and no group is ever collected into a task.
Struct ordering puts NULL fields lowest, and strings compare by code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions import parse_instant


def keep_greatest(df: DataFrame, key: str, order: list[str], keep: list[str],
                  count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    Returns ``key`` plus the ``keep`` columns of that row (and the group's
    row count as ``count_as`` when given).
    """
    row = F.struct(*[F.col(c) for c in keep])
    aggs = [F.max_by(row, F.struct(*[F.col(c) for c in order])).alias("_kept")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_kept.{c}").alias(c) for c in keep]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def dedup_media(media_meta: DataFrame) -> DataFrame:
    """One whole metadata row per hashed_id, with its number of copies.

    Kept row: greatest (created read as an instant, name, duration).
    """
    df = media_meta.select("hashed_id", "name", "duration", "created",
                           parse_instant("created").alias("created_at"))
    return keep_greatest(df, "hashed_id", ["created_at", "name", "duration", "created"],
                         ["name", "duration", "created", "created_at"], count_as="copies")


def dedup_visitors(play_events: DataFrame) -> DataFrame:
    """One whole event row per visitor_key (NULL keys form one row).

    Kept row: the latest by (received_at read as an instant, event_key).
    """
    df = play_events.select(
        "visitor_key", "event_key", "received_at", "ip", "country", "region", "city",
        "user_agent_details", parse_instant("received_at").alias("_ts"))
    kept = ["event_key", "received_at", "ip", "country", "region", "city", "user_agent_details"]
    # Rows tied on (time, key) should be copies; the other columns break
    # any remaining tie so the choice is total.
    return keep_greatest(df, "visitor_key", ["_ts", *kept], kept, count_as="events")
