"""Gold refresh: rebuild all four tables from the whole raw history.

Raw JSON is row-oriented, so the refresh first converts each raw dataset
once into a columnar staging copy (Parquet in the shared checkpoint
folder). The four builders then read that copy with column pruning instead
of parsing the JSON four times, and the staging copy also cuts the lineage
should an executor be lost mid-refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.plans.gold import build_gold
from playlens.sinks.gold import gold_scan, write_gold
from playlens.sources.schemas import GOLD_TABLES

RAW_NAMES = ("media_meta", "daily_stats", "play_events")


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per frame, stacked."""
    out = None
    for name, df in frames.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def stage_columnar(spark: SparkSession, raw: dict[str, DataFrame], staging_root: str,
                   ) -> dict[str, DataFrame]:
    """Write each raw frame once as Parquet and return scans of the copies."""
    out = {}
    for name, df in raw.items():
        path = f"{staging_root.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def refresh_gold(spark: SparkSession, raw: dict[str, DataFrame], gold_root: str,
                 staging_root: str | None = None) -> DataFrame:
    """Rebuild and fully replace the four gold tables; return row counts.

    ``raw`` maps media_meta, daily_stats and play_events to frames with the
    raw record columns (from the raw tree readers, or columnar tables).
    With ``staging_root`` the raw frames are first staged as Parquet. The
    returned counts read the raw inputs and the gold tables as written.
    """
    if staging_root:
        raw = stage_columnar(spark, raw, staging_root)
    built = build_gold(raw["media_meta"], raw["daily_stats"], raw["play_events"])
    write_gold(built, gold_root)
    frames = {name: raw[name] for name in RAW_NAMES}
    frames.update({name: gold_scan(spark, gold_root, name) for name in GOLD_TABLES})
    return row_counts(frames)


def table_row_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Counts of the raw datasets and the four gold tables as built (not written)."""
    built = build_gold(raw["media_meta"], raw["daily_stats"], raw["play_events"])
    frames = {name: raw[name] for name in RAW_NAMES}
    frames.update(built)
    return row_counts(frames)


def refresh_from_raw(spark: SparkSession, raw_root: str, gold_root: str, staging_root: str,
                     layout: str = "auto") -> DataFrame:
    """Rebuild the gold tables from the landed raw trees under ``raw_root``.

    The three trees are read with their declared schemas (in either file
    layout, or the one given), staged once as Parquet under
    ``staging_root``, and the four tables are written under ``gold_root``.
    """
    from playlens.sources import raw as raw_trees

    raw = {
        "media_meta": raw_trees.raw_media_scan(spark, raw_root, layout=layout),
        "daily_stats": raw_trees.raw_stats_scan(spark, raw_root, layout=layout),
        "play_events": raw_trees.raw_events_scan(spark, raw_root, layout=layout)
        .drop("date"),
    }
    return refresh_gold(spark, raw, gold_root, staging_root=staging_root)
