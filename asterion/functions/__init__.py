"""Column expressions shared by readers and operators; all run inside the JVM."""

from asterion.functions.json import is_json_array, is_json_object, json_elements
from asterion.functions.text import default_language, empty_if_null
from asterion.functions.time import (
    INTERVALS,
    parse_iso_text,
    parse_iso_utc,
    period_start,
    previous_evening_cutoff,
    validate_interval,
)

__all__ = [
    "INTERVALS",
    "default_language",
    "empty_if_null",
    "is_json_array",
    "is_json_object",
    "json_elements",
    "parse_iso_text",
    "parse_iso_utc",
    "period_start",
    "previous_evening_cutoff",
    "validate_interval",
]
