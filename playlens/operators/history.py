"""Versions of media metadata over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions import classify_channel, is_json_object


def media_history(responses: DataFrame) -> DataFrame:
    """One row per version of a media's metadata and the time it was valid.

    Each run gives a media one state, that of its last usable metadata page.
    Equal states in a row are one version; a value that returns later begins a
    new one. Versions follow each other without gaps, the latest is open.
    """
    fields = "name string, duration double, created string, description string"
    pages = responses.where((F.col("dataset") == "metadata") & (F.col("outcome") == "ok") & is_json_object(F.col("body")))
    # At most one row per media and run remains to be ordered.
    states = (pages.withColumn("_state", F.from_json("body", fields)).groupBy("media_id", "run_at")
              .agg(F.max_by("_state", F.struct("fetched_at", "response_id")).alias("_state")))
    runs = Window.partitionBy("media_id").orderBy("run_at")
    changed = ~F.lag("_state").over(runs).eqNullSafe(F.col("_state"))
    versions = (states.withColumn("_changed", changed.cast("long")).withColumn("version", F.sum("_changed").over(runs))
                .groupBy("media_id", "version")
                .agg(F.any_value("_state").alias("_state"), F.min("run_at").alias("valid_from"), F.count("*").alias("runs")))
    following = F.lead("valid_from").over(Window.partitionBy("media_id").orderBy("version"))
    return versions.select("media_id", "version", F.col("_state.name").alias("title"), F.col("_state.duration").alias("duration_secs"),
                           "_state.created", "_state.description", classify_channel(F.col("_state.name")).alias("channel"),
                           "valid_from", following.alias("valid_to"), "runs")
