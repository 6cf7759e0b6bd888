"""Declared schemas: raw JSON records, input tables and gold tables.

Raw JSON is always read with these schemas. Inference would cost an extra
scan and depends on the data (a share column holding only 0 and 1 would be
read as an integer; a media id folder ``0012345678`` as a number).
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampType)

DEVICE = StructType([
    StructField("browser", StringType()),
    StructField("platform", StringType()),
    StructField("mobile", BooleanType()),
])

# One metadata object as the API returns it (the fields the model uses).
RAW_MEDIA = StructType([
    StructField("hashed_id", StringType()),
    StructField("name", StringType()),
    StructField("duration", DoubleType()),
    StructField("created", StringType()),
])

# One per-day statistics record; media_id comes from the folder.
RAW_STATS = StructType([
    StructField("date", StringType()),
    StructField("load_count", LongType()),
    StructField("play_count", LongType()),
    StructField("hours_watched", DoubleType()),
])

# One play event record.
RAW_EVENT = StructType([
    StructField("event_key", StringType()),
    StructField("media_id", StringType()),
    StructField("visitor_key", StringType()),
    StructField("received_at", StringType()),
    StructField("percent_viewed", DoubleType()),
    StructField("embed_url", StringType()),
    StructField("ip", StringType()),
    StructField("country", StringType()),
    StructField("region", StringType()),
    StructField("city", StringType()),
    StructField("user_agent_details", DEVICE),
])

# Partition columns of a landed raw tree, always read as text.
PARTITIONS = StructType([
    StructField("media_id", StringType()),
    StructField("date", StringType()),
])

RAW_EVENT_FIELDS = [f.name for f in RAW_EVENT.fields]

# Input tables of raw records, read with declared types.
TABLE_SCHEMAS = {
    "play_events": RAW_EVENT,
    "media_meta": StructType([*RAW_MEDIA, StructField("description", StringType())]),
    "daily_stats": StructType([StructField("media_id", StringType()), *RAW_STATS]),
}

# Columns of the others.
TABLE_COLUMNS = {
    "api_responses": ["response_id", "run_at", "window_start", "window_end", "media_id",
                      "dataset", "page", "attempts", "http_status", "outcome", "error",
                      "body", "fetched_at"],
    "canned_replies": ["window_start", "window_end", "media_id", "dataset", "page", "attempt",
                       "http_status", "error", "body"],
    "tracked_media": ["media_id", "label", "added_at"],
    "ingest_cursor": ["committed_at", "last_date"],
}

DIM_MEDIA = StructType([
    StructField("media_id", StringType()),
    StructField("title", StringType()),
    StructField("duration_secs", DoubleType()),
    StructField("created_at", TimestampType()),
    StructField("channel", StringType()),
    StructField("embed_url", StringType()),
])

DIM_VISITOR = StructType([
    StructField("visitor_id", StringType()),
    StructField("ip_address", StringType()),
    StructField("country", StringType()),
    StructField("region", StringType()),
    StructField("city", StringType()),
    StructField("browser", StringType()),
    StructField("platform", StringType()),
    StructField("is_mobile", BooleanType()),
])

FACT_VISITOR_EVENTS = StructType([
    StructField("media_id", StringType()),
    StructField("event_key", StringType()),
    StructField("visitor_id", StringType()),
    StructField("received_at", TimestampType()),
    StructField("date", DateType()),
    StructField("watched_percent_visitor", DoubleType()),
    StructField("url", StringType()),
    StructField("total_watch_time_hrs_visitor", DoubleType()),
])

FACT_MEDIA_ENGAGEMENT_DAILY = StructType([
    StructField("media_id", StringType()),
    StructField("date", DateType()),
    StructField("load_count_daily", LongType()),
    StructField("play_count_daily", LongType()),
    StructField("visitor_count_daily", LongType()),
    StructField("play_rate", DoubleType()),
    StructField("total_watch_time_hrs_daily", DoubleType()),
    StructField("avg_watched_percent_daily", DoubleType()),
])

GOLD_SCHEMAS = {
    "dim_media": DIM_MEDIA,
    "dim_visitor": DIM_VISITOR,
    "fact_visitor_events": FACT_VISITOR_EVENTS,
    "fact_media_engagement_daily": FACT_MEDIA_ENGAGEMENT_DAILY,
}

GOLD_TABLES = list(GOLD_SCHEMAS)
