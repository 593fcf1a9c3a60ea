"""A release as nine typed tables, the input to every builder and report."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohort_catalog.sources import layout
from cohort_catalog.sources.layout import SourceFile


def _table(source: SourceFile) -> cached_property[DataFrame]:
    return cached_property(lambda release: release._load(source))


class Release:
    """The nine source tables, each loaded lazily.

    Each table has its file's columns in lower case, plus `row_pos`, which increases in file order. No
    other constraints are assumed: nulls, duplicates and orphaned foreign keys may all occur. Order by
    `row_pos` but do not join on it, since for CSV files its values depend on each scan's input splits.

    With a `scope`, the tables contain multiple releases keyed by those columns, and the builders
    and checks process each release independently in a single pass.
    """

    def __init__(
        self,
        spark: SparkSession,
        load: Callable[[SourceFile], DataFrame],
        scope: Sequence[str] = (),
    ):
        self.spark = spark
        self.scope = tuple(scope)
        self._load = load

    agegroup = _table(layout.AGEGROUP)
    gender = _table(layout.GENDER)
    assessment = _table(layout.ASSESSMENT)
    variant = _table(layout.VARIANT)
    variable = _table(layout.VARIABLE)
    enumeration = _table(layout.ENUMERATION)
    whatwhen = _table(layout.WHATWHEN)
    who = _table(layout.WHO)
    whowhen = _table(layout.WHOWHEN)

    def replace(self, **tables: DataFrame) -> Release:
        """Return a copy of this release with the given tables replaced."""

        def load(source: SourceFile) -> DataFrame:
            return (
                tables[source.table]
                if source.table in tables
                else getattr(self, source.table)
            )

        return Release(self.spark, load, self.scope)


def parquet_release(spark: SparkSession, folder: str) -> Release:
    """Load a parsed release stored as one `raw_<name>.parquet` table per source file."""

    def load(source: SourceFile) -> DataFrame:
        return spark.read.schema(parquet_schema(source)).parquet(
            parquet_path(folder, source)
        )

    return Release(spark, load)


def parquet_path(folder: str, source: SourceFile) -> str:
    return f"{folder}/raw_{source.table}.parquet"


def parquet_schema(source: SourceFile) -> str:
    # Row order is irrelevant for variable-variant links, so that table does not store `row_pos`.
    position = {} if source is layout.WHATWHEN else {"row_pos": layout.NUMBER}
    return ", ".join(
        f"{column} {spark_type}"
        for column, spark_type in (position | source.columns).items()
    )
