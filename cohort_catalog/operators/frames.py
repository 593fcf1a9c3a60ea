"""Helpers for creating, combining and materializing DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohort_catalog.storage import Location, get_shared_folder, new_workspace

MAX_BROADCAST_BYTES = 64 * 2**20
PASSES_PER_TABLE = 4


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, so it is computed once and survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Materialize as Parquet so downstream plans see the actual size; a checkpoint inherits its plan's estimate."""
    return write_table(frame, new_workspace(frame.sparkSession, "step"))


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return table-level metrics observed in the same pass."""
    return _store_with_metrics(materialize, frame, metrics)


def materialize_table_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    return _store_with_metrics(materialize_as_table, frame, metrics)


def materialize_pass(
    frame: DataFrame, iteration: int, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize_with_metrics`, for one pass of an iterative algorithm. `iteration` starts at 1.

    Every self-join squares the size estimate, until the number is so large that query planning stalls.
    The slower `materialize_as_table` is therefore used every few passes to reset the estimate.
    """
    return _store_with_metrics(
        materialize if iteration % PASSES_PER_TABLE else materialize_as_table,
        frame,
        metrics,
    )


def local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as settings or a file listing."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow(rows, struct_type), struct_type)


def local_lookup(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Like `local_table`, for use in joins: broadcast if its measured size allows, otherwise shuffled."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = _to_arrow(rows, struct_type)
    lookup_df = spark.createDataFrame(arrow_table, struct_type)
    return (
        broadcast(lookup_df) if arrow_table.nbytes <= MAX_BROADCAST_BYTES else lookup_df
    )


def write_table(frame: DataFrame, folder: Location) -> DataFrame:
    """Write a DataFrame as Parquet to a new folder and read it back."""
    frame.write.parquet(str(folder))
    return frame.sparkSession.read.schema(frame.schema).parquet(folder.pattern)


def stored_table(
    spark: SparkSession, folders: Sequence[Location], schema: str
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none yet."""
    if not folders:
        return local_table(spark, [], schema)
    return spark.read.schema(schema).parquet(*(folder.pattern for folder in folders))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def union_with_labels(label_col: str, frames: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, prepending `label_col` with the name of each row's source."""
    return union_all(
        frame.select(lit(name).alias(label_col), "*") for name, frame in frames.items()
    )


def count_rows_per_frame(label_col: str, frames: dict[str, DataFrame]) -> DataFrame:
    """Count the rows of each named DataFrame as `n_rows` in a single job, including zero counts."""
    spark = next(iter(frames.values())).sparkSession
    ones = union_with_labels(
        label_col, {name: frame.selectExpr("1 AS n") for name, frame in frames.items()}
    )
    zeros = local_table(
        spark, [(name, 0) for name in frames], f"{label_col} string, n int"
    )
    return ones.union(zeros).groupBy(label_col).agg(F.sum("n").alias("n_rows"))


def _store_with_metrics(
    store_fn: Callable[[DataFrame], DataFrame],
    frame: DataFrame,
    metrics: dict[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    materialized = store_fn(
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, observation.get


def _to_arrow(rows: Iterable[Sequence[Any]], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
