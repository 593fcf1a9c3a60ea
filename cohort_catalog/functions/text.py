"""Text normalisation and tokenisation for search and matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    contains,
    expr,
    greatest,
    lit,
    regexp_extract_all,
    trim,
)


def lower(text: str | Column) -> Column:
    """Lowercase using Unicode rules. Spark's default `lower` uses the JVM locale, which may map `I` to a dotless i."""
    return collate(F.lower(collate(text, "UNICODE")), "UTF8_BINARY")


def words(text: str | Column) -> Column:
    """Split text into lowercase alphanumeric tokens. Returns null for null input."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def mentions(term: str, *columns: str) -> Column:
    """Check whether any column, cast to string, contains the literal term. Case-insensitive and never null."""
    search_term = lower(lit(term))
    matches = [
        contains(lower(col(column).cast("string")), search_term) for column in columns
    ]
    return greatest(*matches, lit(False))


def normalize_name(name: str) -> Column:
    """Normalise a name to Unicode NFC, then trim and lowercase it."""
    # Spark has no function for Unicode normalisation, but it ships the ICU library for its collations.
    composed = expr(
        f"IF({name} IS NULL, NULL, java_method('com.ibm.icu.text.Normalizer', 'compose', {name}, false))"
    )
    return lower(trim(composed))


def format_code(column: str) -> Column:
    """Format a code or flag as a string for reports, replacing null with 'unknown'."""
    return coalesce(col(column).cast("string"), lit("unknown"))
