"""Run jobs on a data folder's bucket and return their results. Output paths come from `resolve_output_folder`."""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohort_catalog.cohort.availability import (
    SUBSECTION_GRID_SCHEMA,
    build_subsection_grid,
)
from cohort_catalog.jobs.erasure import erase_departed
from cohort_catalog.jobs.refresh import Settings, refresh
from cohort_catalog.model import ENTITIES
from cohort_catalog.operators.frames import union_with_labels, local_table
from cohort_catalog.sources.bucket import Bucket
from cohort_catalog.sources.layout import SOURCE_FILES
from cohort_catalog.storage import Location, resolve_output_folder


def erase_departed_participants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the archive without departed participants, and count the records removed per file with participant ids."""
    return erase_departed(
        Bucket.from_parquet(spark, data_dir),
        resolve_output_folder(spark, "erased", output_dir),
    )


def _build_settings(
    spark: SparkSession, data_dir: str, output_dir: str | None, **overrides: Any
) -> Settings:
    root = resolve_output_folder(spark, "refresh", output_dir)
    return Settings(
        str(root / "source"),
        str(root / "target"),
        str(root / "catalog"),
        bucket_dir=data_dir,
        **overrides,
    )


def _create_empty_table(spark: SparkSession, entity: str) -> DataFrame:
    return local_table(
        spark,
        [],
        ", ".join(
            f"{field.name} {field.spark_type}" for field in ENTITIES[entity].written
        ),
    )
