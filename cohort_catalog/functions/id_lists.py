"""Column expressions for building and parsing comma-separated id lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat_ws,
    lit,
    nullif,
    sort_array,
    split,
)


def collect_sorted_ids(column: str | Column) -> Column:
    """Aggregate distinct non-null values into a sorted array, deduplicating before the shuffle."""
    return sort_array(collect_set(column))


def format_id_set(ids: Column) -> Column:
    """Format ids in the published list format, which is sorted lexicographically: '1,10,2'."""
    return array_join(sort_array(ids.cast("array<string>")), ",")


def concat_ids(*columns: str) -> Column:
    """Concatenate non-null ids in column order, keeping duplicates. Returns an empty string if all are null."""
    return concat_ws(",", *(col(column).cast("string") for column in columns))


def split_id_list(column: str) -> Column:
    """Split a comma-separated id list into an array of strings. Returns null for an empty string."""
    return split(nullif(column, lit("")), ",")
