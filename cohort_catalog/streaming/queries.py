"""Run each streaming job on all available data and return its table, stored under `resolve_output_folder`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from cohort_catalog.sources.bucket import Bucket
from cohort_catalog.sources.layout import VARIABLE, WHATWHEN, WHOWHEN
from cohort_catalog.sources.release import parquet_release
from cohort_catalog.storage import resolve_output_folder
from cohort_catalog.streaming.job import read_line_stream, read_row_stream
from cohort_catalog.streaming.links import AssessmentCounts, FactRekeying, VariantLists
from cohort_catalog.streaming.releases import CurrentVariables, FactLanding


def stream_rekey_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace private ids on incoming facts and quarantine those with no matching participant."""
    job = FactRekeying(
        resolve_output_folder(spark, "facts", output_dir),
        parquet_release(spark, data_dir),
    )
    return job.catch_up(read_row_stream(spark, data_dir, WHOWHEN)).table()


def stream_assessment_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count facts and distinct participants per assessment as facts arrive."""
    job = AssessmentCounts(
        resolve_output_folder(spark, "counts", output_dir),
        parquet_release(spark, data_dir),
    )
    return job.catch_up(read_row_stream(spark, data_dir, WHOWHEN)).table()


def stream_variant_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each variable's variant list as links arrive."""
    job = VariantLists(resolve_output_folder(spark, "lists", output_dir))
    return job.catch_up(read_row_stream(spark, data_dir, WHATWHEN)).table()
