"""Predefined reports on the releases and file contents of a data directory's bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from cohort_catalog.operators.frames import write_table
from cohort_catalog.operators.numbering import number_in_blocks
from cohort_catalog.plans.code_lists import variable_enum
from cohort_catalog.sources.bucket import Bucket
from cohort_catalog.sources.inventory import latest_releases, resolve_settings
from cohort_catalog.sources.layout import ENUMERATION, SOURCE_FILES, VARIABLE
from cohort_catalog.sources.store import LATEST
from cohort_catalog.storage import resolve_output_folder


def release_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve `latest` and three pinned names to releases. Pinned names must match exactly, not by prefix."""
    return resolve_settings(
        Bucket.from_parquet(spark, data_dir), [LATEST, "2023-12", "2023", "2025-01"]
    )


def release_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the last five releases by name, with their object and record counts."""
    return latest_releases(Bucket.from_parquet(spark, data_dir), 5)
