"""Serving layer: a database of SQL views over the gold folders.

Views are defined with SQL text over ``parquet.`path```, so every query
lists the folder afresh and sees a later gold rewrite without being
registered again (a view captured from a DataFrame plan would not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.sinks.gold import gold_path
from playlens.sources.schemas import GOLD_TABLES

DEFAULT_DATABASE = "engagement_gold"


def _quote_path(path: str) -> str:
    return path.replace("`", "``")


def register_views(spark: SparkSession, gold_root: str, database: str = DEFAULT_DATABASE,
                   location: str | None = None,
                   tables: list[str] | None = None) -> list[str]:
    """Create the database if absent and (re)create one view per gold table."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    names = tables or GOLD_TABLES
    for name in names:
        path = _quote_path(gold_path(gold_root, name))
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS "
                  f"SELECT * FROM parquet.`{path}`")
    return list(names)


def list_views(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Permanent views of the database (temporary views left out)."""
    shown = spark.sql(f"SHOW VIEWS IN `{database}`")
    return (shown.where(~F.col("isTemporary"))
            .select(F.col("viewName").alias("view_name")))


def view_row_counts(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """Row count of each view, read through the view."""
    out = None
    for name in names:
        part = spark.sql(f"SELECT '{name}' AS view_name, COUNT(*) AS row_count "
                         f"FROM `{database}`.`{name}`")
        out = part if out is None else out.unionByName(part)
    return out


def preview(df: DataFrame, n: int, order_by: str | list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; by key order when given (a total order is checkable)."""
    if order_by is None:
        return df.limit(n)
    keys = [order_by] if isinstance(order_by, str) else order_by
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys]).limit(n)
