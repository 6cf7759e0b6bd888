"""Column expressions shared by all jobs; all run inside the JVM."""

from playlens.functions.json import (extra_fields, is_json_array, is_json_object,
                                     json_field_or_default, json_records, json_serialize)
from playlens.functions.metrics import (CHANNEL_RULES, DEFAULT_CHANNEL, classify_channel,
                                        play_rate, safe_ratio, watch_time_hours,
                                        watch_time_hours_raw)
from playlens.functions.text import contains_ignore_case, extract_path_value, strip_ws
from playlens.functions.time import (date_prefix, is_valid_instant, iso_day_text,
                                     landing_day, parse_day, parse_instant, parse_instant_or_day,
                                     week_start)

__all__ = [
    "CHANNEL_RULES", "DEFAULT_CHANNEL", "classify_channel", "contains_ignore_case",
    "date_prefix", "extra_fields", "extract_path_value", "is_json_array", "is_json_object",
    "is_valid_instant", "iso_day_text", "json_field_or_default", "json_records", "json_serialize",
    "landing_day", "parse_day", "parse_instant", "parse_instant_or_day", "play_rate", "safe_ratio",
    "strip_ws",
    "watch_time_hours", "watch_time_hours_raw", "week_start",
]
