"""Queries that compare the releases in a data folder's bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_catalog.history import crosswalks
from cohort_catalog.history.changes import VariableHistory, detect_variable_changes
from cohort_catalog.history.churn import compute_churn_per_variant
from cohort_catalog.sources.bucket import Bucket
from cohort_catalog.sources.layout import VARIABLE, WHO, WHOWHEN
from cohort_catalog.storage import resolve_output_folder


def release_diff_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of variables added, removed or changed in each release."""
    return detect_variable_changes(Bucket.from_parquet(spark, data_dir).read(VARIABLE))


def variable_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the releases in order into a new SCD Type 2 variable history table."""
    files = Bucket.from_parquet(spark, data_dir).read(VARIABLE)
    history = VariableHistory(resolve_output_folder(spark, "history", output_dir))
    for release_name in files.releases:
        history.merge(release_name, files.release(release_name))
    return history.table()


def subsection_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every older release's subsection ids to those of the latest."""
    return crosswalks.map_subsections_to_latest(
        Bucket.from_parquet(spark, data_dir).read(VARIABLE)
    )


def participant_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map participant numbers from the previous release to the latest."""
    return crosswalks.map_participants_to_latest(
        Bucket.from_parquet(spark, data_dir).read(WHO)
    )


def participation_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count participations retained, gained and lost per release and variant, separating out participant turnover."""
    return compute_churn_per_variant(
        Bucket.from_parquet(spark, data_dir).read(WHO, WHOWHEN)
    )
