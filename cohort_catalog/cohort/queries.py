"""Predefined participant counts over the Parquet release in a data folder. No query returns participant-level rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_sketch_estimate

from cohort_catalog.cohort import attendance, availability, counts, estimates
from cohort_catalog.cohort.participation import ALL_PARTICIPANTS_FILTER
from cohort_catalog.sources.release import parquet_release
from cohort_catalog.storage import resolve_output_folder


def count_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort sizes for filters on gender, age group, birth year and sub-cohort, individually and combined."""
    filters = {
        "women": "array_contains(gender_labels, 'female')",
        "middle_aged_1a": "arrays_overlap(age_group_at1a_labels, array('35-49', '50-69'))",
        "born_1960s": "date_of_birth BETWEEN 1960 AND 1969",
        "either_subcohort": "(subcohortgwas OR subcohortugli)",
    }
    cohort_filters = {
        "all": ALL_PARTICIPANTS_FILTER,
        **filters,
        "combined": " AND ".join(filters.values()),
    }
    return counts.count_cohort_participants(
        parquet_release(spark, data_dir), cohort_filters
    )


def count_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows and participants per variant, overall and for UGLI members born from 1950 to 1979."""
    cohort_filter = "subcohortugli AND date_of_birth BETWEEN 1950 AND 1979"
    return counts.compute_variant_counts(
        parquet_release(spark, data_dir), cohort_filter
    )


def cohort_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count participants per facet value, overall and for attendees of assessment 2A."""
    return counts.compute_facet_counts(parquet_release(spark, data_dir), ["2A"])


def cohort_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct participants by assessment, gender and baseline age group, with all subtotals."""
    return counts.build_participant_cube(parquet_release(spark, data_dir))


def disclosure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the group size distribution (k-anonymity) for increasingly detailed sets of published attributes."""
    basic_columns = ["gender", "date_of_birth"]
    age_columns = [*basic_columns, "age_group_at1a", "age_group_at2a", "age_group_at3a"]
    all_columns = [
        *age_columns,
        "subcohortgwas",
        "subcohortugli",
        "subcohortdeep",
        "subcohortdag3",
    ]
    return counts.compute_group_size_distribution(
        parquet_release(spark, data_dir),
        {"basic": basic_columns, "ages": age_columns, "full": all_columns},
    )


def participation_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count participants by the exact set of assessments they attended."""
    return attendance.count_attendance_patterns(parquet_release(spark, data_dir))


def assessment_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each pair of assessments, giving the sample size for a follow-up analysis."""
    return attendance.retention(parquet_release(spark, data_dir))


def variable_participant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of participants who were asked each variable."""
    return availability.count_participants_per_variable(
        parquet_release(spark, data_dir)
    )


def variable_assessment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members of the GWAS sub-cohort who were asked each variable in each assessment."""
    return availability.build_assessment_grid(
        parquet_release(spark, data_dir), "subcohortgwas"
    )


def complete_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete-case sample size for each subsection."""
    return availability.count_complete_cases(parquet_release(spark, data_dir))


def variant_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data volume of each variant, including those without variables or participants."""
    return availability.compute_variant_sizes(parquet_release(spark, data_dir))


def approx_participants_by_variant(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one HyperLogLog sketch per variant and use it to estimate the distinct participant count."""
    release = parquet_release(spark, data_dir)
    sketches = estimates.write_variant_sketches(
        release, resolve_output_folder(spark, "sketches", output_dir)
    )
    return sketches.select(
        "variant_id", hll_sketch_estimate("sketch").alias("approx_participants")
    )


def approx_participants_by_subsection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate how many participants were asked any variable in each subsection by merging variant sketches."""
    release = parquet_release(spark, data_dir)
    sketches = estimates.write_variant_sketches(
        release, resolve_output_folder(spark, "sketches", output_dir)
    )
    return estimates.estimate_participants_per_subsection(release, sketches)


def approx_variant_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the participants shared by each pair of variants, to show whether their data can be combined.

    An estimate would suffice, but exact bitmap counts are faster than sketch intersections.
    """
    return availability.count_variant_overlaps(parquet_release(spark, data_dir)).toDF(
        "variant_a", "variant_b", "approx_both"
    )


def approx_birth_year_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the birth year quartiles of each variant's participants."""
    return estimates.compute_birth_year_quantiles(
        parquet_release(spark, data_dir), {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
