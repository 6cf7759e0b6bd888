"""JSON payload helpers.

API bodies stay JSON text until they are needed; these expressions parse
them on the executors with Spark's JSON functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_array(body: Column) -> Column:
    """True for a complete JSON array, False otherwise (NULL body: False)."""
    return F.coalesce(F.json_array_length(body).isNotNull(), F.lit(False))


def is_json_object(body: Column) -> Column:
    """True for a complete JSON object, False otherwise (NULL body: False)."""
    return F.coalesce(F.json_object_keys(body).isNotNull(), F.lit(False))


def json_records(body: Column) -> Column:
    """A JSON array as an array of element texts; unknown fields stay in the text."""
    return F.from_json(body, "array<string>")


def json_field_or_default(payload: Column, key: str, default: Column) -> Column:
    """A top-level payload field as text, or a fallback when absent or null."""
    return F.coalesce(F.get_json_object(payload, f"$.{key}"), default)


def extra_fields(record: Column, known: list[str]) -> Column:
    """Sorted names of a JSON object's fields that are not in ``known``."""
    keys = F.coalesce(F.json_object_keys(record), F.array().cast("array<string>"))
    return F.array_sort(F.array_except(keys, F.array(*[F.lit(k) for k in known])))


def json_serialize(*cols: Column | str) -> Column:
    """Columns as one JSON object text (NULL fields kept as null)."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
