"""DataFrame helpers for column selection, materialization, size estimation and distributed running totals."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextvars import ContextVar
from typing import Any, NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, spark_partition_id, struct
from pyspark.sql.types import DataType, StructType

from cohort_catalog.llm.text import document_key
from cohort_catalog.storage import Location, new_workspace

MAX_BROADCAST_BYTES = 32 * 2**20

_scratch_dir: ContextVar[Location | None] = ContextVar("scratch", default=None)

Stored = TypeVar("Stored")


class SizedTable(NamedTuple):
    """A materialized table and whether it is small enough to broadcast."""

    table: DataFrame
    is_small: bool


def select_exact_columns(
    frame: DataFrame, *names: str, whole_row: str | None = None
) -> DataFrame:
    """Select the first column that exactly matches each name, even if column names are duplicated or ambiguous.

    If `whole_row` is set, also nest all input columns in a struct of that name to avoid name collisions.
    """
    aliases = [f"_{i}" for i in range(len(frame.columns))]
    selected = [col(aliases[frame.columns.index(name)]).alias(name) for name in names]
    if whole_row:
        selected.append(
            struct(
                *(col(c).alias(name) for c, name in zip(aliases, frame.columns))
            ).alias(whole_row)
        )
    return frame.toDF(*aliases).select(*selected)


def with_document_key(documents: DataFrame) -> DataFrame:
    """Return each row's key as `document`, its `text`, and all input columns in the `row` struct."""
    return select_exact_columns(documents, "doc_id", "text", whole_row="row").select(
        document_key().alias("document"), "text", "row"
    )


def unpack(frame: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct created by `select_exact_columns`, adding or replacing the given columns."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return frame.select(row.alias("row")).select("row.*")


def write_compressed(frame: DataFrame, folder: Location) -> None:
    frame.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        str(folder), compression="zstd"
    )


def stored(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so that it is computed once and survives executor loss."""
    scratch = _scratch_dir.get()
    folder = (
        scratch.fresh("step")
        if scratch
        else new_workspace(frame.sparkSession, "corpus-step")
    )
    write_compressed(frame, folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder.pattern)


def materialize_with_metric(frame: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and return it with an aggregate computed in the same pass (0 if null)."""
    observation = Observation()
    table = stored(frame.observe(observation, metric.alias("metric")))
    return table, observation.get["metric"] or 0


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_metric(frame, count("*"))


def stored_sized(frame: DataFrame, payload_bytes: Column | int = 0) -> SizedTable:
    """Materialize a DataFrame and estimate its size. `payload_bytes` is the size of a row's strings and arrays."""
    table, n_bytes = materialize_with_metric(
        frame, F.sum(lit(_estimate_fixed_bytes(frame.schema)) + payload_bytes)
    )
    return SizedTable(table, n_bytes <= MAX_BROADCAST_BYTES)


def materialize_lookup(frame: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Materialize a lookup table, adding a broadcast hint if it is small enough."""
    table, is_small = stored_sized(frame, payload_bytes)
    return broadcast(table) if is_small else table


def materialize_with_cleanup(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    store: Callable[[DataFrame], Stored] = stored,
) -> Stored:
    """Materialize the result of `build`, then delete the intermediate tables it wrote with `stored`."""
    with new_workspace(spark, "corpus-scratch").staging() as scratch:
        token = _scratch_dir.set(scratch)
        try:
            result = build()
        finally:
            _scratch_dir.reset(token)
        return store(result)


def with_running_total(
    frame: DataFrame, order_by: Sequence[Column | str], amount: Column, name: str
) -> DataFrame:
    """Add the sum of `amount` over all preceding rows, sorted by `order_by`. Tied rows must be interchangeable.

    Rows are range-partitioned, then materialized because the partition bounds are sampled. Running sums are
    computed per partition; only the partition totals go through a single task and are broadcast.
    """
    partitioned = stored(
        frame.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = partitioned.groupBy("_range").agg(F.sum(amount).alias("_total"))
    offsets = totals.selectExpr(
        "_range", "sum(_total) OVER (ORDER BY _range) - _total AS _before"
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = col("_before") + F.sum(amount).over(window) - amount
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumn(name, running_total)
        .drop("_range", "_before")
    )


def _estimate_fixed_bytes(kind: DataType) -> int:
    """Estimate the size of a value in a broadcast table, excluding string and array contents."""
    return (
        24 + sum(_estimate_fixed_bytes(field.dataType) for field in kind)
        if isinstance(kind, StructType)
        else 8
    )
