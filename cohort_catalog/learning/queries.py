"""Fit and apply the models on the Parquet release in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohort_catalog.learning.followup import predict_followup_probabilities
from cohort_catalog.learning.sections import fit_section_model, suggest_sections
from cohort_catalog.sources.release import parquet_release
from cohort_catalog.storage import resolve_output_folder


def suggest_section(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest a section for each variable without one, and for a 20% holdout of the rest for evaluation."""
    role = expr(
        "CASE WHEN section_name IS NULL THEN 'unfiled' WHEN row_pos % 5 = 0 THEN 'test' ELSE 'train' END"
    )
    variables = parquet_release(spark, data_dir).variable.withColumn("role", role)
    model = fit_section_model(
        variables.filter("role = 'train'"),
        resolve_output_folder(spark, "section_model", output_dir),
    )
    return suggest_sections(
        model,
        variables.filter("role <> 'train'"),
        key=["row_pos", "variable_id", "role"],
    )


def followup_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each participant's probability of attending assessment 2A from 1A attendance, birth year and sub-cohorts."""
    return predict_followup_probabilities(
        parquet_release(spark, data_dir), baseline="1A", followup="2A"
    )
