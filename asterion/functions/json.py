"""Strict checks and typed fields of raw JSON text, evaluated by Spark's own JSON parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_whole_json(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value, with nothing after it."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON object (false for arrays, scalars, broken or trailing text)."""
    return is_whole_json(text) & F.json_object_keys(text).isNotNull()


def is_json_array(text: Column) -> Column:
    """True when ``text`` is one JSON array, including ``[]``, with nothing after it."""
    return is_whole_json(text) & F.json_array_length(text).isNotNull()


def json_value(text: Column) -> Column:
    """``text`` as a variant, or null when it is not exactly one JSON value."""
    return F.when(is_whole_json(text), F.try_parse_json(text))


def is_object(value: Column) -> Column:
    """True when a variant holds a JSON object."""
    return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()


def typed_field(value: Column, path: str, json_type: str, as_type: str) -> Column:
    """The field at ``path`` if it was written with ``json_type``, else null (numbers don't pass as text)."""
    field = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(field) == json_type, F.try_variant_get(value, path, as_type))


def text_field(value: Column, path: str) -> Column:
    """The field at ``path`` if it is a JSON string, else null."""
    return typed_field(value, path, "STRING", "string")


def json_elements(value: Column) -> Column:
    """The elements of a JSON array held by a variant, as variants."""
    return F.try_variant_get(value, "$", "array<variant>")
