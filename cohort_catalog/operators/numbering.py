"""Assign consecutive row numbers without shuffling a table, or one of its groups, into a single partition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, lit, row_number, split

from cohort_catalog.operators.frames import local_lookup, materialize_with_metrics
from cohort_catalog.operators.relational import count_per_key


def number_rows(
    df: DataFrame, order_by: Sequence[str], name: str = "id", within: Sequence[str] = ()
) -> DataFrame:
    """Prepend a consecutive, 0-based row number ordered by `order_by`, which must have no ties.

    Rows are range-partitioned, so a skewed value in the leading columns is still spread over many
    tasks. Each partition is numbered independently, then offset by the sizes of the preceding
    partitions. The sorted rows are checkpointed first, because range bounds are sampled and would
    differ if recomputed.

    Numbering restarts for each value of the non-null `within` columns. Use them for a few large
    groups, such as releases or files: one count per partition and group is collected to the driver.
    """
    sorted_df = df.orderBy(*within, *order_by).selectExpr(
        "*",
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    )
    indexed, metrics = materialize_with_metrics(sorted_df, last_range=F.max("_range"))
    if within:
        keys = [*within, "_range"]
        schema = ", ".join(
            f"{col} {dtype}"
            for col, dtype in [*indexed.select(keys).dtypes, ("_shift", "bigint")]
        )
        offsets = [
            (*segment_key, offset)
            for segment_key, offset in _compute_range_offsets(indexed, within).items()
        ]
        indexed, offset = indexed.join(
            local_lookup(df.sparkSession, offsets, schema), keys
        ), F.col("_shift")
    elif metrics["last_range"]:
        range_offsets = _compute_range_offsets(indexed, ())
        offsets_csv = ",".join(
            str(range_offsets.get((range_id,), 0))
            for range_id in range(metrics["last_range"] + 1)
        )
        offset = get(split(lit(offsets_csv), ",").cast("array<bigint>"), "_range")
    else:
        offset = lit(0)
    return indexed.select((F.col("_serial") + offset).alias(name), *df.columns)


def number_in_blocks(
    df: DataFrame,
    block: Column,
    order_by: Sequence[str],
    name: str,
    within: Sequence[str],
) -> DataFrame:
    """Like `number_rows`, for rows in blocks of bounded size, such as file splits, whose order matches `order_by`.

    The blocks replace range partitions, so nothing is sampled, checkpointed or collected. Only the per-block counts
    are shuffled to a single task. `df` is read twice and must assign each row to the same block both times.
    """
    blocked_df = df.withColumn("_block", block)
    keys = [*within, "_block"]
    block_offset = F.sum("_size").over(
        Window.partitionBy(*within).orderBy("_block")
    ) - F.col("_size")
    offsets = count_per_key(blocked_df, *keys, name="_size").select(
        *keys, block_offset.alias("_before")
    )
    row_index = row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1
    return blocked_df.join(offsets, keys).select(
        (F.col("_before") + row_index).alias(name), *df.columns
    )


def _compute_range_offsets(df: DataFrame, within: Sequence[str]) -> dict[tuple, int]:
    """Compute the offset to add to `_serial` for each combination of group and range partition."""
    segments = df.groupBy(*within, "_range").agg(
        F.min("_serial").alias("first"), count("*")
    )
    running_counts: Counter[tuple] = Counter()
    offsets = {}
    for *group, range_id, first_serial, n_rows in sorted(
        segments.collect(), key=lambda row: row["first"]
    ):
        offsets[*group, range_id] = running_counts[tuple(group)] - first_serial
        running_counts[tuple(group)] += n_rows
    return offsets
