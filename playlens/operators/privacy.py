"""Removing personal data from old play events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions import parse_day


def anonymise_old_events(play_events: DataFrame, run_date: str, secret: str, days: int = 30) -> DataFrame:
    """All rows; those more than ``days`` days old, or without a day, lose what identifies a person.

    Address, region and city go, and so does the part of the page address that can
    hold click ids. A visitor gets another pseudonym for each media and day,
    so daily audience figures stay and nobody can be followed further. Whoever
    knows ``secret`` can recompute pseudonyms: use a fresh one and don't keep it.
    """
    day = parse_day("received_at")
    old = F.coalesce(day < F.date_sub(F.lit(run_date).cast("date"), days), F.lit(True))
    # As JSON, different values and nulls can't run into each other.
    who = F.to_json(F.struct("visitor_key", "media_id", day.alias("day")), {"ignoreNullFields": "false"})
    inner = F.sha2(F.concat(F.lit(secret + "/inner/"), who), 256)
    pseudonym = F.concat(F.lit("anon-"), F.sha2(F.concat(F.lit(secret + "/outer/"), inner), 256))
    gone = F.lit(None).cast("string")
    new = {"ip": gone, "region": gone, "city": gone, "embed_url": F.regexp_extract("embed_url", "^[^?#]*", 0),
           "visitor_key": F.when(F.col("visitor_key").isNotNull(), pseudonym)}
    return play_events.select(*[F.when(old, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c)
                                for c in play_events.columns])
