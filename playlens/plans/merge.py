"""Upsert one date window of daily engagement into an existing table.

The target is stored partitioned by ``date``. A merge rebuilds the rows of
the window from that window's statistics and events only, then replaces
exactly the window's date partitions (dynamic partition overwrite): rows
outside the window are never rewritten, and merging the same window again
writes the same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions import parse_day
from playlens.plans.gold import fact_media_engagement_daily
from playlens.sinks.landing import overwrite_partitions
from playlens.sources.schemas import FACT_MEDIA_ENGAGEMENT_DAILY

FACT_COLUMNS = [f.name for f in FACT_MEDIA_ENGAGEMENT_DAILY.fields]


def write_daily_table(df: DataFrame, path: str) -> None:
    """Write daily engagement rows partitioned by date, replacing those dates."""
    overwrite_partitions(df.select(*FACT_COLUMNS), path, keys=["date"], fmt="parquet")


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    filled = F.coalesce(*[F.col(c).cast("string") for c in FACT_COLUMNS if c != "date"]).isNotNull()
    return (spark.read.schema(FACT_MEDIA_ENGAGEMENT_DAILY).parquet(path)
            .select(*FACT_COLUMNS).where(filled))


def window_rows(daily_stats: DataFrame, play_events: DataFrame, start: str,
                end: str, events_partitioned: bool = False) -> DataFrame:
    """Daily engagement rows of the statistics dated inside [start, end].

    With ``events_partitioned`` the events come from a raw tree whose
    ``date`` folder is the landing day. Where both are known the landing
    day equals the day read from received_at, so keeping folders that are
    NULL or inside the window is a superset that lets the scan skip every
    other day's files before the exact filter runs.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    stats = daily_stats.where(parse_day("date").between(lo, hi))
    events = play_events
    if events_partitioned:
        events = events.where(F.col("date").isNull()
                              | F.col("date").between(F.lit(start), F.lit(end)))
    events = events.where(parse_day("received_at").between(lo, hi))
    return fact_media_engagement_daily(stats, events)


def merge_daily_window(spark: SparkSession, table_path: str, daily_stats: DataFrame,
                       play_events: DataFrame, start: str, end: str,
                       events_partitioned: bool = False) -> DataFrame:
    """Replace the window's rows of the table at ``table_path``; return the table.

    Days of the window that have no statistics any more are replaced by a row
    of NULLs, which readers of the table leave out.
    """
    rows = window_rows(daily_stats, play_events, start, end, events_partitioned)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"))
    gone = days.join(rows.select("date").distinct(), "date", "left_anti")
    write_daily_table(rows.unionByName(gone, allowMissingColumns=True), table_path)
    return read_daily_table(spark, table_path)
