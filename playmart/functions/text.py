"""Column expressions for cleaning and normalising names, titles and raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    octet_length,
    reflect,
    regexp_replace,
    trim,
    when,
)

JSON_WHITESPACE = " \t\r\n"


def is_blank(text: Column | str) -> Column:
    """Return whether `text` is empty or contains only spaces, tabs and line breaks."""
    return ltrim(text, lit(JSON_WHITESPACE)) == ""


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalise_text(col_name: str) -> Column:
    """Normalise a column to lowercase Unicode NFC, collapsing and trimming ASCII whitespace.

    Spark SQL has no Unicode normaliser, so non-ASCII text is passed to the ICU library that
    ships with Spark. Select the result into a column before joining or grouping on it.
    """
    return trim(
        regexp_replace(lower(_normalise_unicode(col_name, "compose")), r"\s+", " ")
    )


def fold_text(col_name: str) -> Column:
    """Lowercase a column, strip accents and apostrophes, and join its words with single spaces.

    Text without letters or digits is only trimmed, and blank text becomes null. As with
    `normalise_text`, select the result into a column before using it.
    """
    stripped = regexp_replace(
        lower(_normalise_unicode(col_name, "decompose")), r"[\p{M}'’]", ""
    )
    words = trim(regexp_replace(stripped, r"[^\p{L}\p{N}]+", " "))
    return coalesce(null_if_empty(words), null_if_empty(trim(col_name)))


def _normalise_unicode(col_name: str, method_name: str) -> Column:
    text = col(col_name)
    normalised = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit(method_name), text, lit(False)
    )
    return when(octet_length(text) > length(text), normalised).otherwise(text)
