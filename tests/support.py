"""Test helpers for comparing results regardless of row order."""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.classic import dataframe as classic

from cohort_catalog.expected import expected_sql
from cohort_catalog.storage import Location

# Disable post-shuffle partition coalescing and automatic broadcast joins so small tables behave like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each catalog table in `data_dir`."""
    connection = duckdb.connect()
    for path in [
        *Path(data_dir).glob("raw_*.parquet"),
        *Path(data_dir).glob("bucket_*.parquet"),
    ]:
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def frozen(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(map(frozen, value.values()))
    return tuple(map(frozen, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows: DataFrame | list) -> Counter:
    return Counter(map(frozen, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"


def assert_matches_sql(
    query: Callable, result_df: DataFrame, data_dir: Path | str
) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(expected_sql(query))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_tsv_rows(directory: Location) -> tuple[list[str], list[list[str]]]:
    """Read the header and rows from a directory of TSV files without using Spark."""
    parts = []
    for path in sorted(local_path(directory).glob("*.tsv")):
        with path.open(encoding="utf-8", newline="") as file:
            parts.append(list(csv.reader(file, delimiter="\t")))
    assert len({tuple(part[0]) for part in parts}) == 1
    return parts[0][0], [row for part in parts for row in part[1:]]


def as_cell(value: Any) -> str:
    """Format a value as a TSV field."""
    return (
        ""
        if value is None
        else str(value).lower() if isinstance(value, bool) else str(value)
    )


def local_path(location: Location) -> Path:
    return Path(str(location).removeprefix("file:"))


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame checkpointed, collected or written within the context."""
    plans = []

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args: Any) -> Any:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            classic.DataFrame,
            "checkpoint",
            with_plan_capture(classic.DataFrame.checkpoint),
        )
        patch.setattr(
            classic.DataFrame, "collect", with_plan_capture(classic.DataFrame.collect)
        )
        patch.setattr(
            classic.DataFrame,
            "write",
            property(with_plan_capture(classic.DataFrame.write.fget)),
        )
        yield plans
