"""Column expressions over document text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

WHITE_SPACE = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null input returns an empty array."""
    return array_remove(split(null_to_empty(text), f"[{WHITE_SPACE}]"), "")


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("long")


def split_lines(text: Column | str) -> Column:
    return split(null_to_empty(text), "\n")


def has_word(text: Column) -> Column:
    return text.rlike(f"[^{WHITE_SPACE}]")


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def draw(text: Column | str) -> Column:
    """Hash the text to a value in [0, 1) for deterministic sampling of training rows."""
    return pmod(xxhash64(text), lit(2**52)) / 2**52


def document_key() -> Column:
    """Build a join key from `doc_id` and a hash of `text` that handles null and duplicate ids.

    Keys sort by id, nulls last. Rows that match on both columns are treated as the same document.
    """
    return struct(
        isnull("doc_id").alias("no_id"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
