"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def contains_ignore_case(c: Column, needle: str) -> Column:
    """Upper-case the text, then test for an upper-case substring."""
    return F.upper(c).contains(needle.upper())


def extract_path_value(path: Column, key: str) -> Column:
    """Text after ``key=`` up to the next slash; empty string on no match."""
    return F.regexp_extract(path, rf"{key}=([^/]*)", 1)
