"""Data-quality checks and reconciliations over the raw datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions import (date_prefix, is_valid_instant, landing_day, parse_day,
                                parse_instant, watch_time_hours_raw)

# Validity rules of the quality report, by column name: a non-NULL value
# that breaks its rule counts as invalid. Columns without a rule have none.
QUALITY_RULES = {
    "received_at": lambda c: is_valid_instant(c),
    "created": lambda c: is_valid_instant(c),
    "date": lambda c: parse_day(c).isNotNull(),
    "percent_viewed": lambda c: c.between(0.0, 1.0),
    "load_count": lambda c: c >= 0,
    "play_count": lambda c: c >= 0,
    "hours_watched": lambda c: c >= 0,
}


def column_quality(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and invalid values of every column of one table.

    One pass over the table computes all counters; the single result row
    is then turned into one row per column.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for name in df.columns:
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"n_{name}"))
        rule = QUALITY_RULES.get(name)
        bad = F.count_if(c.isNotNull() & ~F.coalesce(rule(c), F.lit(False))) if rule else F.lit(0)
        aggs.append(bad.cast("bigint").alias(f"i_{name}"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 F.col(f"n_{name}").alias("null_values"),
                 F.col(f"i_{name}").alias("invalid_values"))
        for name in df.columns])
    return (wide.select(F.col("_rows"), F.explode(rows).alias("_c"))
            .select(F.lit(table_name).alias("table_name"), "_c.column_name",
                    F.col("_rows").alias("rows"), "_c.null_values", "_c.invalid_values"))


def raw_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Column quality of several tables, stacked."""
    out = None
    for name, df in tables.items():
        part = column_quality(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def orphan_events(play_events: DataFrame, media_meta: DataFrame,
                  daily_stats: DataFrame) -> DataFrame:
    """Events of media ids with no metadata: counts, day range, stats presence.

    Events are reduced to one row per media before the joins, so a media with
    very many plays is no hot join key.
    """
    known = media_meta.select(F.col("hashed_id").alias("media_id")).distinct()
    orphans = (play_events.select("media_id", parse_day("received_at").alias("_day"))
               .groupBy("media_id")
               .agg(F.count(F.lit(1)).alias("events"),
                    F.min("_day").alias("first_date"), F.max("_day").alias("last_date"))
               .join(known, "media_id", "left_anti"))
    in_stats = (daily_stats.select("media_id").distinct()
                .withColumn("_in_stats", F.lit(True)))
    return (orphans.join(in_stats, "media_id", "left")
            .select("media_id", "events", "first_date", "last_date",
                    F.coalesce("_in_stats", F.lit(False)).alias("in_stats")))


def duplicate_event_keys(play_events: DataFrame) -> DataFrame:
    """Event keys seen in two or more rows, with their number of versions."""
    whole_row = F.struct(*[F.col(c) for c in play_events.columns])
    return (play_events.groupBy("event_key")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole_row).alias("versions"))
            .where(F.col("rows") >= 2)
            .withColumn("conflicting", F.col("versions") > 1))


def _stats_days(daily_stats: DataFrame) -> DataFrame:
    return (daily_stats.select("media_id", parse_day("date").alias("date"), "load_count",
                               "play_count", "hours_watched")
            .where(F.col("media_id").isNotNull() & F.col("date").isNotNull()))


def _event_days(play_events: DataFrame) -> DataFrame:
    return (play_events.select("*", parse_day("received_at").alias("date"))
            .where(F.col("media_id").isNotNull() & F.col("date").isNotNull()))


def stats_event_coverage(daily_stats: DataFrame, play_events: DataFrame) -> DataFrame:
    """Media-days present in only one of statistics and events."""
    s = _stats_days(daily_stats).groupBy("media_id", "date").agg(
        F.count(F.lit(1)).alias("stats_rows"))
    e = _event_days(play_events).groupBy("media_id", "date").agg(
        F.count(F.lit(1)).alias("event_rows"))
    both = s.join(e, ["media_id", "date"], "full")
    return (both.where(F.col("stats_rows").isNull() | F.col("event_rows").isNull())
            .select("media_id", "date",
                    F.when(F.col("event_rows").isNull(), "stats_only")
                    .otherwise("events_only").alias("side"),
                    F.coalesce("stats_rows", F.lit(0)).alias("stats_rows"),
                    F.coalesce("event_rows", F.lit(0)).alias("event_rows")))


def watch_time_reconciliation(daily_stats: DataFrame, play_events: DataFrame,
                              durations: DataFrame) -> DataFrame:
    """API daily watch hours against hours summed from play events.

    A media has one duration, so its shares watched are summed per day first
    and only those sums meet the duration.
    """
    api = _stats_days(daily_stats).groupBy("media_id", "date").agg(
        F.sum("hours_watched").alias("api_hrs"))
    ev = (_event_days(play_events).groupBy("media_id", "date")
          .agg(F.sum("percent_viewed").alias("_views"))
          .join(durations.select("media_id", "duration_secs"), "media_id", "left")
          .select("media_id", "date",
                  watch_time_hours_raw("_views", "duration_secs").alias("event_hrs")))
    return (api.join(ev, ["media_id", "date"], "left")
            .select("media_id", "date", "api_hrs", "event_hrs",
                    (F.col("api_hrs") - F.col("event_hrs")).alias("diff_hrs")))


def play_count_reconciliation(daily_stats: DataFrame, play_events: DataFrame) -> DataFrame:
    """API daily plays against play events received."""
    api = _stats_days(daily_stats).groupBy("media_id", "date").agg(
        F.sum("play_count").alias("api_plays"))
    ev = (_event_days(play_events).groupBy("media_id", "date")
          .agg(F.count(F.lit(1)).alias("event_rows"),
               F.count_distinct("event_key").alias("event_keys")))
    return (api.join(ev, ["media_id", "date"], "left")
            .select("media_id", "date", "api_plays",
                    F.coalesce("event_rows", F.lit(0)).alias("event_rows"),
                    F.coalesce("event_keys", F.lit(0)).alias("event_keys"))
            .withColumn("diff", F.col("api_plays") - F.col("event_keys")))


def media_title_changes(media_meta: DataFrame) -> DataFrame:
    """Media whose metadata rows carry two or more distinct titles."""
    names = (media_meta.where(F.col("name").isNotNull())
             .select("hashed_id", "name").distinct()
             .groupBy("hashed_id")
             .agg(F.array_sort(F.collect_list("name")).alias("titles"),
                  F.count(F.lit(1)).alias("title_count"))
             .where(F.col("title_count") >= 2))
    rows = media_meta.groupBy("hashed_id").agg(F.count(F.lit(1)).alias("rows"))
    return names.join(rows, "hashed_id").select("hashed_id", "title_count", "titles", "rows")


def bucket_events_by_date(play_events: DataFrame) -> DataFrame:
    """Events per media and landing-day bucket (first 10 characters of received_at)."""
    return (play_events.select("media_id", "event_key", "received_at",
                               landing_day("received_at").alias("bucket"))
            .groupBy("media_id", "bucket")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("event_key").alias("distinct_event_keys"),
                 F.min("received_at").alias("min_received_at"),
                 F.max("received_at").alias("max_received_at")))


def event_time_parse(play_events: DataFrame) -> DataFrame:
    """Each event's time text typed: instant, written day, landing prefix."""
    return play_events.select("event_key", "received_at",
                              parse_instant("received_at").alias("ts"),
                              parse_day("received_at").alias("date"),
                              date_prefix("received_at").alias("prefix"))
