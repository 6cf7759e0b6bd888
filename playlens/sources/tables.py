"""Input tables of a deployment, stored as Parquet under one root folder.

``root`` holds ``play_events``, ``media_meta``, ``daily_stats``,
``api_responses``, ``canned_replies``, ``tracked_media`` and ``ingest_cursor``, each as
``{root}/{name}.parquet``. Each reader selects the declared columns only, so
Parquet column pruning applies from the first operator on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.sources.schemas import TABLE_COLUMNS, TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared columns."""
    if name in TABLE_SCHEMAS:
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))
    df = spark.read.parquet(table_path(root, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def play_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "play_events")


def media_meta(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "media_meta")


def daily_stats(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_stats")


def api_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def tracked_media(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracked_media")


def ingest_cursor(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ingest_cursor")


def canned_replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "canned_replies")
