"""Drops lines that many documents share, keeping each in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.common import NO_ID, lower_ascii, on_texts
from playlens.session import checkpoint_root


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z lower-cased."""
    return lower_ascii(F.btrim(line, F.lit(" \t\n\x0b\f\r")))


@on_texts
def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Removes shared lines from ``text``; adds ``n_lines`` and ``n_dropped``.

    A key of at least ``min_chars`` characters found in ``min_docs`` or more
    documents loses all its lines except those of the smallest ``doc_id``
    holding it. Text is split at line feeds; a null text counts as one empty
    line and becomes empty. Rows that share a doc_id count as one document,
    and rows without one as a single document after all others. Every row and
    all other columns are returned.
    """
    checkpoint_root(docs.sparkSession)
    own = F.coalesce("doc_id", F.lit(NO_ID))
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    docs = docs.withColumns({"_id": own, "_text": F.xxhash64("text")})
    lines = docs.select("_id", "_text", F.posexplode(F.split("text", "\n", -1)).alias("_pos", "_line"))
    keyed = (lines.where(F.char_length("_line") >= min_chars).withColumn("_key", line_key(F.col("_line")))
             .where(F.char_length("_key") >= min_chars)
             # 128 bits: 64 would collide among the lines of a very large corpus.
             .select("_id", "_text", "_pos", F.xxhash64("_key").alias("_a"), F.xxhash64(F.lit(1), "_key").alias("_b")))
    # Two documents hold a key exactly when the smallest and largest id differ,
    # which needs no distinct count.
    shared = (F.min("_id") != F.max("_id")) if min_docs == 2 else (F.count_distinct("_id") >= min_docs)
    repeated = (keyed.groupBy("_a", "_b").agg(F.min("_id").alias("_keeper"), shared.alias("_shared"))
                # Read back, it is a plain join side, and Spark can split the rows of a frequent line.
                .where("_shared").drop("_shared").checkpoint())
    dropped = (keyed.join(repeated, ["_a", "_b"]).where("_id != _keeper")
               .groupBy("_id", "_text").agg(F.collect_set("_pos").alias("_drop")))
    drop = F.coalesce("_drop", F.array().cast("array<int>"))
    joined = docs.join(dropped, ["_id", "_text"], "left").withColumn("_drop", drop)
    # Lines are picked by position, which takes the same time for each, however many are dropped.
    # The one-element array makes Spark split the text once, not for every line.
    last = F.size(F.split("text", "\n", -1)) - 1
    stay = F.array_except(F.sequence(F.lit(0), last), "_drop")
    kept = F.get(F.transform(F.array(F.split("text", "\n", -1)), lambda lines: F.transform(stay, lambda i: F.get(lines, i))), 0)
    return (joined.withColumn("n_lines", F.size(F.split("text", "\n", -1)).cast("long"))
            .withColumn("n_dropped", F.size("_drop").cast("long"))
            .withColumn("text", F.when(F.size("_drop") == 0, F.col("text")).otherwise(F.array_join(kept, "\n")))
            .drop("_id", "_text", "_drop"))
