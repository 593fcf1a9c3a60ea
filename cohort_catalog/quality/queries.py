"""Predefined data quality reports for the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_catalog.quality import curation, dry_run
from cohort_catalog.sources.bucket import Bucket
from cohort_catalog.sources.csv_files import filter_complete_releases
from cohort_catalog.sources.release import parquet_release
from cohort_catalog.storage import resolve_output_folder


def validate_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count violations per rule for every complete release in the bucket, without publishing."""
    bucket = Bucket.from_parquet(spark, data_dir)
    files = bucket.open(filter_complete_releases(bucket.files()))
    return dry_run.validate_releases(
        files, resolve_output_folder(spark, "violations", output_dir)
    )


def reconcile_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts of both link files: kept, dropped, merged or duplicated by a join."""
    return curation.link_row_outcomes(parquet_release(spark, data_dir))


def subsection_link_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subsections where keeping the first row's link discards a different link."""
    return curation.hidden_links(parquet_release(spark, data_dir))


def name_spelling_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find section and subsection names that are duplicates after normalization."""
    return curation.find_spelling_conflicts(parquet_release(spark, data_dir))


def shared_option_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the variables that have the same answer options, so that their answers can be pooled."""
    return curation.find_shared_option_sets(parquet_release(spark, data_dir))


def _violations(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    return dry_run.release_violations(parquet_release(spark, data_dir), [rule]).drop(
        "rule"
    )
