"""Idempotent table writes used by the streaming sinks.

A micro-batch may run again after a failure, with the same batch id and
the same rows. Every write here is therefore keyed so that running it
twice leaves the same files: per-batch outputs overwrite their own
``batch_id`` partition, and upserts rewrite whole partitions from the full
current values of the keys they touch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def write_partitions(df: DataFrame, path: str, keys: list[str]) -> None:
    """Replace exactly the partitions of ``keys`` present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def upsert_by_bucket(spark: SparkSession, updates: DataFrame, path: str, key: str,
                     schema: StructType, buckets: int) -> None:
    """Upsert rows by ``key`` into a table partitioned by a hash bucket of the key.

    Only the buckets holding updated keys are read and rewritten: their
    rows minus the updated keys, plus the updates. The updates carry each
    key's full current value, so a repeated upsert writes the same rows.
    NULL keys are one key.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    stored = StructType(list(schema.fields) + [StructField("_bucket", IntegerType())])
    upd = updates.withColumn("_bucket", bucket).persist()
    try:
        # One row per bucket: sent to every task, so that no task gathers a whole bucket to compare it.
        touched = F.broadcast(upd.select("_bucket").distinct())
        current = (read_or_empty(spark, path, stored)
                   .join(touched, "_bucket", "left_semi"))
        kept = current.join(upd.select(key, "_bucket"),
                            current[key].eqNullSafe(upd[key]) & (current["_bucket"] == upd["_bucket"]),
                            "left_anti")
        merged = kept.unionByName(upd.select(*kept.columns))
        # The rewritten buckets are staged first: the target cannot be read
        # and overwritten by the same job.
        staged = f"{path.rstrip('/')}_staging"
        write_partitions(merged, staged, ["_bucket"])
        write_partitions(read_or_empty(spark, staged, stored)
                         .join(touched, "_bucket", "left_semi"), path, ["_bucket"])
    finally:
        upd.unpersist()
