"""Text defaults used by the project views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label for a repository whose main language is missing or empty.
DEFAULT_LANGUAGE = "Multiple Languages"


def default_language(language: Column) -> Column:
    """The language, or ``Multiple Languages`` when it is null or the empty string."""
    return F.coalesce(F.nullif(language, F.lit("")), F.lit(DEFAULT_LANGUAGE))


def empty_if_null(text: Column) -> Column:
    """Read a missing description as the empty string."""
    return F.coalesce(text, F.lit(""))
