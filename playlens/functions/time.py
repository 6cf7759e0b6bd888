"""Reading the API's time and date text.

The feed mixes shapes: ``...Z`` with and without fractions, ``+00:00``,
local offsets, zone-less ``yyyy-MM-dd HH:mm:ss`` and a few malformed
values. Every reader here gates the text with a strict pattern first and
then lets Spark's own cast do the calendar work, so an impossible day or
hour becomes NULL instead of an error, and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlens.functions.text import strip_ws

# An instant: yyyy-M-d, 'T' or a space, hh:mm:ss, an optional fraction and
# an optional zone (Z or +hh:mm / -hh:mm). No zone means UTC.
INSTANT_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
# The part of an instant that carries a zone.
ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"
# A day written at the start of a text: yyyy-M-d alone, or followed by 'T'
# or a space and anything.
DAY_PATTERN = r"(?s)^(\d{4}-\d{1,2}-\d{1,2})([T ].*)?$"
# A strict yyyy-MM-dd day, as used to name landing partitions.
ISO_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """Text to a UTC timestamp; NULL when the text is not an instant."""
    t = strip_ws(_col(c))
    zoned = F.when(t.rlike(ZONE_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(INSTANT_PATTERN), zoned.try_cast("timestamp"))


def parse_instant_or_day(c: Column | str) -> Column:
    """The same, where a day alone means its midnight."""
    t = strip_ws(_col(c))
    day = F.when(t.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), t.try_cast("date").cast("timestamp"))
    return F.coalesce(parse_instant(c), day)


def is_valid_instant(c: Column | str) -> Column:
    """Validity rule of the quality report: an instant, or a day alone."""
    t = strip_ws(_col(c))
    day_only = t.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$") & t.try_cast("date").isNotNull()
    return day_only | parse_instant(c).isNotNull()


def parse_day(c: Column | str) -> Column:
    """The day written at the start of the text, ignoring any offset."""
    t = strip_ws(_col(c))
    head = F.regexp_extract(t, DAY_PATTERN, 1)
    return F.when(t.rlike(DAY_PATTERN), head.try_cast("date"))


def landing_day(c: Column | str) -> Column:
    """First 10 characters when they name a real yyyy-MM-dd day, else NULL.

    This is the partition value raw files are landed under.
    """
    head = F.substring(_col(c), 1, 10)
    ok = head.rlike(ISO_DAY_PATTERN) & head.try_cast("date").isNotNull()
    return F.when(ok, head)


def iso_day_text(c: Column | str) -> Column:
    """The whole text when it is a real yyyy-MM-dd day, else NULL."""
    t = _col(c)
    ok = t.rlike(ISO_DAY_PATTERN) & t.try_cast("date").isNotNull()
    return F.when(ok, t)


def date_prefix(c: Column | str) -> Column:
    """First 10 characters of a text; NULL stays NULL."""
    return F.substring(_col(c), 1, 10)


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(day)).cast("date")
