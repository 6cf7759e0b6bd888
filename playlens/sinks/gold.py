"""Gold tables: unpartitioned Parquet, each write a full replacement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from playlens.sources.schemas import GOLD_SCHEMAS


def gold_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def write_gold(tables: dict[str, DataFrame], root: str, parallel: bool = True) -> dict[str, str]:
    """Write each table to ``{root}/{name}``, replacing what was there.

    Columns are written in the declared gold order. With ``parallel`` the
    tables are written as concurrent Spark jobs, so one table's small or
    skewed stages do not leave the cluster idle while the others wait. Like
    any multi-table overwrite this is not atomic across tables.
    """
    def write(item: tuple[str, DataFrame]) -> tuple[str, str]:
        name, df = item
        cols = [f.name for f in GOLD_SCHEMAS[name].fields] if name in GOLD_SCHEMAS else df.columns
        path = gold_path(root, name)
        df.select(*cols).write.mode("overwrite").parquet(path)
        return name, path

    if not parallel or len(tables) < 2:
        return dict(map(write, tables.items()))
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        return dict(pool.map(write, tables.items()))


def gold_scan(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read every Parquet file under a gold table's folder."""
    return spark.read.parquet(gold_path(root, table))
