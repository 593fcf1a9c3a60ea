"""Relational operators that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_by: str | None = None,
) -> DataFrame:
    """Join `lookup_df` to `df`, whose join keys may be heavily skewed, including toward null.

    Adaptive query execution (AQE) broadcasts a small `lookup_df` and otherwise splits skewed partitions,
    but only when both sides come directly from a shuffle. A table that was just grouped by the join key
    would skip its shuffle, so one is forced. If the last key is mostly null, set `nulls_by` to a
    column whose hash salts those rows across tasks, regardless of the session's settings.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup_df = _forget_partitioning(lookup_df, keys[-1])
    if nulls_by is None:
        return df.join(lookup_df, keys, how)
    salted = df.withColumn(
        "_salt", when(isnull(keys[-1]), F.hash(nulls_by)).otherwise(0)
    )
    # A plain literal would be constant-folded into a filter and would not count as a join key.
    return salted.join(
        lookup_df.withColumn("_salt", explode(array(lit(0)))), [*keys, "_salt"], how
    ).drop("_salt")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per non-null key, preserving nulls in other columns and dropping the `order_by` columns.

    Map-side partial aggregation means a hot key contributes only one row per task to the shuffle.
    """
    value_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    first_row = min_by(
        struct(*value_cols), struct(*order_by) if len(order_by) > 1 else order_by[0]
    )
    return (
        drop_null_keys(df, *keys)
        .groupBy(*keys)
        .agg(first_row.alias("_first"))
        .select(*keys, "_first.*")
    )


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any of `keys`. Unlike `dropna`, this is pushed down to the scan."""
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct combinations of `keys` that contain no nulls."""
    return drop_null_keys(df.select(*keys), *keys).distinct()


def count_per_key(
    df: DataFrame, *keys: str | Column, name: str = "n_rows"
) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias(name))


def unpivot_roles(
    df: DataFrame, id_cols: Sequence[str], **columns: Sequence[str]
) -> DataFrame:
    """Unpivot columns that hold the same attribute in different roles into rows, in a single scan.

    `unpivot_roles(df, ["id"], name=("main", "other"))` returns `id, role, name`, with role 0 for
    the value of `main` and role 1 for the value of `other`.
    """
    roles = list(zip(*columns.values()))
    stack_args = ", ".join(
        f"{role}, {', '.join(source_cols)}" for role, source_cols in enumerate(roles)
    )
    return df.selectExpr(
        *id_cols, f"stack({len(roles)}, {stack_args}) AS (role, {', '.join(columns)})"
    )


def nest_children(parents: DataFrame, key: str, *children: DataFrame) -> DataFrame:
    """Add one array column per child DataFrame to `parents`, which must be unique by `key`.

    Each child has `key` and one value column. The array takes that column's name and holds its distinct
    non-null values in ascending order; it is empty, never null, if there are none. All arrays are built
    in one shuffle. Orphan rows are dropped first, so only values that appear in the result are collected.
    """
    all_children = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), children
    )
    value_cols = [column for column in all_children.columns if column != key]
    matched = _forget_partitioning(
        lookup(all_children, parents.select(key), key, "left_semi"), key
    )
    arrays = matched.groupBy(key).agg(
        *(sort_array(collect_set(name)).alias(name) for name in value_cols)
    )
    return parents.join(arrays, key, "left").withColumns(
        {name: coalesce(name, array()) for name in value_cols}
    )


def _forget_partitioning(df: DataFrame, key: str) -> DataFrame:
    """Wrap `key` in a no-op expression so that Spark no longer treats the rows as partitioned by it."""
    return df.withColumn(key, expr(f"IF({key} IS NULL, NULL, {key})"))
