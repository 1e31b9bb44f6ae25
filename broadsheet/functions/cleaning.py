"""Normalise raw headlines and bodies to plain ASCII text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    nullif,
    regexp_like,
    regexp_replace,
    substr,
)

# Extract format rules: characters to remove, placeholder for a missing title, and maximum body length.
UNWANTED_CHARACTERS = "[^a-zA-Z0-9 \n]"
MISSING_TITLE = "N/A"
MAX_BODY_CHARS = 32766


def empty_as_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def remove_unwanted_characters(
    text: Column | str, unwanted: str = UNWANTED_CHARACTERS
) -> Column:
    """Remove matches of ``unwanted``: by default, all but ASCII letters, digits, spaces and line feeds.

    No separator is inserted, so "well-known" becomes "wellknown".
    """
    return regexp_replace(text, unwanted, "")


def clean_title(title: Column | str, unwanted: str = UNWANTED_CHARACTERS) -> Column:
    """Clean the title without trimming it. Only a null title is replaced with the placeholder."""
    return coalesce(remove_unwanted_characters(title, unwanted), lit(MISSING_TITLE))


def clean_body(body: Column | str, unwanted: str = UNWANTED_CHARACTERS) -> Column:
    """Clean the body and trim leading and trailing spaces and line feeds."""
    return btrim(remove_unwanted_characters(body, unwanted), lit(" \n"))


def cut_body(body: Column | str, max_chars: int | None = MAX_BODY_CHARS) -> Column:
    """Truncate a cleaned body to ``max_chars``, by default the extract format's limit. ``None`` means no limit."""
    return substr(body, lit(1), None if max_chars is None else lit(max_chars))


def survives_cleaning(body: Column | str) -> Column:
    """Check whether a raw body is non-empty after cleaning. Cheap to filter on, as it stops at the first match."""
    return regexp_like(body, lit("[a-zA-Z0-9]"))
