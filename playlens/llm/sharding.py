"""Reproducible shuffle of a table into shards of equal row counts.

Rows get gapless global numbers in a fixed order, and a keyed Feistel
permutation of the numbers decides shard and slot. Anyone who knows a row's
number, the number of rows and the key can compute where the row went.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.common import apart
from playlens.session import checkpoint_root

#: Longest walk from a number outside the table back into it. The permuted
#: range is at most 1 + 1/sqrt(rows) times the table, so longer walks don't
#: occur in practice; one would raise an error, not misplace a row.
MAX_WALK = 64


def number_rows(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Adds ``row_number`` (from 0, gapless, by ``order``) and returns the row count.

    Rows equal in all ``order`` columns are interchangeable and may be spread
    over several tasks. The numbered rows are checkpointed, because a second
    evaluation could number such rows differently.
    """
    checkpoint_root(rows.sparkSession)
    at = F.monotonically_increasing_id()
    spread = rows.withColumn("_tie", at).repartitionByRange(*order, "_tie").drop("_tie")
    placed = spread.sortWithinPartitions(*order).withColumn("_at", at).checkpoint()
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    total = sizes.agg(F.sum("_n")).first()[0] or 0
    # One row per partition of the line above: as many as the session's shuffle partitions.
    numbered = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
    position = F.col("_at").bitwiseAND((1 << 33) - 1)
    return numbered.withColumn("row_number", F.col("_start") + position).drop("_at", "_part", "_start"), total


def permuted(number: Column, total: int, key: int = 0, rounds: int = 6) -> Column:
    """Where a keyed permutation of 0..total-1 sends ``number``."""
    left = max(1, math.isqrt(max(total, 1) - 1) + 1)
    right = max(1, -(-total // left))

    def feistel(x: Column) -> Column:
        def mix(half: Column, other: Column, size: int, turn: Column) -> Column:
            return F.pmod(half + F.pmod(F.xxhash64(F.lit(key), turn, other), F.lit(size)), F.lit(size))

        def one(s: Column, turn: Column) -> Column:
            to_left = F.struct(mix(s.l, s.r, left, turn).alias("l"), s.r.alias("r"))
            to_right = F.struct(s.l.alias("l"), mix(s.r, s.l, right, turn).alias("r"))
            return F.when(turn % 2 == 0, to_left).otherwise(to_right)

        start = F.struct(F.floor(x / right).alias("l"), F.pmod(x, F.lit(right).cast("long")).alias("r"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, one, lambda s: s.l * right + s.r)

    walk = F.sequence(F.lit(1), F.lit(min(MAX_WALK, left * right - total + 1)))
    found = F.aggregate(walk, feistel(number), lambda x, _: F.when(x < total, x).otherwise(feistel(x)))
    return F.when(found < total, found).otherwise(F.raise_error(F.lit("walk too long: use another key")).cast("long"))


def assign_shards(rows: DataFrame, order: list[str], shards: int = 16, key: int = 0) -> DataFrame:
    """Adds ``row_number``, ``shard`` and ``slot``; shard sizes differ by one row at most.

    Slots count from 0 without gaps in every shard. Equal rows get a slot
    each. An empty table stays empty; fewer rows than shards leave some empty.
    """
    def place(rows: DataFrame) -> DataFrame:
        numbered, total = number_rows(rows, order)
        placed = numbered.withColumn("_place", permuted(F.col("row_number"), total, key))
        return (placed.withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
                .withColumn("slot", F.floor(F.col("_place") / shards)).drop("_place"))

    return apart(place, rows, order)
