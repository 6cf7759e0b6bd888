"""Engagement metrics as Column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlens.functions.text import contains_ignore_case

# Ad-channel rules: ordered (needle, channel) pairs tested against the
# upper-cased title; the first match wins, and titles matching none (or a
# NULL title) get the default.
CHANNEL_RULES: tuple[tuple[str, str], ...] = (
    ("FACEBOOK", "Facebook"),
    ("YOUTUBE", "YouTube"),
)
DEFAULT_CHANNEL = "Unknown"


def classify_channel(title: Column | str,
                     rules: Sequence[tuple[str, str]] = CHANNEL_RULES,
                     default: str = DEFAULT_CHANNEL) -> Column:
    """Ordered case-insensitive substring rules, first match winning."""
    t = F.col(title) if isinstance(title, str) else title
    expr = None
    for needle, channel in rules:
        cond = F.coalesce(contains_ignore_case(t, needle), F.lit(False))
        expr = F.when(cond, channel) if expr is None else expr.when(cond, channel)
    return F.lit(default) if expr is None else expr.otherwise(default)


def watch_time_hours(share: Column | str, secs: Column | str, places: int = 6) -> Column:
    """Hours watched: share x seconds / 3600, multiplied first, rounded half up."""
    s = F.col(share) if isinstance(share, str) else share
    d = F.col(secs) if isinstance(secs, str) else secs
    return F.round(s * d / F.lit(3600.0), places)


def watch_time_hours_raw(share: Column | str, secs: Column | str) -> Column:
    """Unrounded hours watched, for sums over many plays."""
    s = F.col(share) if isinstance(share, str) else share
    d = F.col(secs) if isinstance(secs, str) else secs
    return s * d / F.lit(3600.0)


def play_rate(plays: Column | str, loads: Column | str, places: int | None = 4) -> Column:
    """plays / loads, NULL on zero or NULL loads; rounded half up unless places is None."""
    p = F.col(plays) if isinstance(plays, str) else plays
    n = F.col(loads) if isinstance(loads, str) else loads
    rate = F.try_divide(p.cast("double"), n.cast("double"))
    rate = F.when(n != 0, rate)
    return rate if places is None else F.round(rate, places)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is NULL or 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
