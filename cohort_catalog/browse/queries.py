"""Predefined views and searches over the Parquet release in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_catalog.browse import families, filters, menu, search
from cohort_catalog.operators.frames import write_table
from cohort_catalog.sources.release import parquet_release
from cohort_catalog.storage import resolve_output_folder


def count_by_subsection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the variables in each subsection, in total and for assessment 2A."""
    return menu.count_variables_per_subsection(parquet_release(spark, data_dir), ["2A"])


def browse_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the browsing menu: each section with its subsections and their variable counts."""
    return menu.build_section_menu(parquet_release(spark, data_dir))


def lookup_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search every declared lookup column for four literal terms, ignoring case."""
    return search.search_lookup_columns(
        parquet_release(spark, data_dir), ["sleep", "café", "12", "_q1"]
    )


def faceted_variable_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variables in the three main waves that match "sleep", directly or through a subvariable."""
    return search.search_variables_in_assessments(
        parquet_release(spark, data_dir), "sleep", ["1A", "2A", "3A"]
    )


def ranked_variable_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring variables for each of four free-text queries."""
    queries = [
        "snoring during sleep",
        "fasting blood glucose",
        "coffee breakfast never",
        "shift work overtime",
    ]
    return search.rank_variables(parquet_release(spark, data_dir), queries).orderBy(
        "search", "rank"
    )


def variable_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each variable's root, flagging dangling parent references and cycles."""
    return families.resolve_variable_ancestry(parquet_release(spark, data_dir))


def variable_family_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each variable's descendants and the variants that include it or any descendant."""
    return families.aggregate_variable_families(parquet_release(spark, data_dir))


def subsection_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of subsections connected by shared variables."""
    return families.cluster_subsections(parquet_release(spark, data_dir))
