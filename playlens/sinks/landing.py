"""Landing raw records into partitioned JSON trees.

Records are written as JSON Lines text, one record's payload per line, to
``{root}/{dataset}/media_id=.../date=...``. Every write replaces only the
partitions it contains (dynamic partition overwrite), so a rerun of a run
replaces its own partitions with the same content and leaves all other
partitions untouched. A NULL date lands in Spark's NULL partition.

Which run landed each partition last is kept in an append-only landing log
(Parquet, ``{root}/_landing_log``), written after the data. The log is
what later readers use to say which run a landed record came from; the
payloads themselves stay exactly as the API sent them.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampType)

PARTITION_COLS = ["media_id", "date"]
DATASETS = ("metadata", "stats_by_date", "events")
LOG_DIR = "_landing_log"
LOG_SCHEMA = StructType([
    StructField("dataset", StringType()),
    StructField("media_id", StringType()),
    StructField("date", StringType()),
    StructField("run_at", TimestampType()),
    StructField("records", LongType()),
])
# Upper bound of records per written file, so a hot partition is split
# into several files instead of one very large one.
MAX_RECORDS_PER_FILE = 1_000_000
# On a local disk Hadoop starts a process for each file and folder whose permissions it sets,
# its checksum files included; these options do without the latter. Other stores ignore them.
WITHOUT_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
                          "fs.file.impl.disable.cache": "true"}


def dataset_path(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{dataset}"


def spread_folders(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deal rows to all tasks in ranges of their folder, for writing.

    Creating a folder and its file costs far more than a small row, so the
    number of tasks follows the cluster and not the bytes. Ranges keep a folder
    in one task or, if it holds many rows, in a few neighbouring ones.
    """
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                4 * spark.sparkContext.defaultParallelism)
    rest = [c for c in df.columns if c not in keys]
    return df.repartitionByRange(tasks, *keys, F.xxhash64(*rest))


def overwrite_partitions(df: DataFrame, path: str, keys: list[str] | None = None,
                         fmt: str = "text") -> None:
    """Write ``df`` partitioned by ``keys``, replacing only the partitions present.

    ``fmt`` is ``text`` (one payload column), ``json`` or ``parquet``. Text
    trees can have very many small folders, so their rows are dealt out first.
    """
    keys = keys or PARTITION_COLS
    if fmt == "text":
        df = spread_folders(df, keys)
    writer = (df.write.mode("overwrite").options(**WITHOUT_CHECKSUM_FILES)
              .option("partitionOverwriteMode", "dynamic")
              .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*keys))
    if fmt == "text":
        writer.text(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        writer.option("ignoreNullFields", "false").json(path)


def latest_run_records(records: DataFrame) -> DataFrame:
    """Keep, per (dataset, media_id, date) partition, only its latest run's records.

    Runs replace whole partitions, so after landing several runs in time
    order a partition holds exactly the records of the last run that wrote
    it. The winning run per partition is one small aggregate joined back
    (NULL dates compared as equal), not a window over the partition.
    """
    winners = (records.groupBy("dataset", "media_id", "date")
               .agg(F.max("run_at").alias("_win")))
    cond = ((records["dataset"] == winners["dataset"])
            & (records["media_id"] == winners["media_id"])
            & records["date"].eqNullSafe(winners["date"])
            & (records["run_at"] == winners["_win"]))
    return records.join(winners, cond, "left_semi")


def land_records(spark: SparkSession, records: DataFrame, root: str,
                 datasets: Sequence[str] = DATASETS) -> DataFrame:
    """Land records of one or more runs; returns the landing-log rows written.

    ``records`` has dataset, media_id, date, run_at and payload columns,
    as produced by ``operators.responses.landed_records``. Partitions that a
    later run already landed are left alone, so runs may come in any order
    and again. The data goes first, then the log: a stop in between is
    repaired by landing the same runs again.

    The resolved records are kept for the dataset writes (a lost
    executor's blocks are recomputed from the staged responses), which run
    as concurrent jobs. Each write deals its partitions out to all tasks, with
    about one file per small partition and a hot media-day split across several.
    """
    final = latest_run_records(records)
    owners = partition_owners(spark, root)
    newer = ((final["dataset"] == owners["dataset"]) & (final["media_id"] == owners["media_id"])
             & final["date"].eqNullSafe(owners["date"])
             & (owners["landed_run_at"] > final["run_at"]))
    final = final.join(owners, newer, "left_anti")
    final = final.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def write(dataset: str) -> None:
            part = (final.where(F.col("dataset") == dataset)
                    .select("payload", *PARTITION_COLS))
            overwrite_partitions(part, dataset_path(root, dataset))

        with ThreadPoolExecutor(max_workers=len(datasets)) as pool:
            list(pool.map(write, datasets))
        log = (final.groupBy("dataset", "media_id", "date", "run_at")
               .agg(F.count(F.lit(1)).alias("records")))
        log.write.mode("append").parquet(f"{root.rstrip('/')}/{LOG_DIR}")
    finally:
        final.unpersist()
    return landing_log(spark, root)


def landing_log(spark: SparkSession, root: str) -> DataFrame:
    """The landing log; an empty frame before the first landing."""
    path = f"{root.rstrip('/')}/{LOG_DIR}"
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def partition_owners(spark: SparkSession, root: str) -> DataFrame:
    """Per landed partition, the latest run that landed it."""
    return (landing_log(spark, root).groupBy("dataset", "media_id", "date")
            .agg(F.max("run_at").alias("landed_run_at")))
