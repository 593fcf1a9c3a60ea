"""Intermediate results of the transform for the Parquet release in a data folder.

Use these to debug an output table by finding the step that dropped, merged or renumbered its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_catalog.functions.id_lists import concat_ids
from cohort_catalog.functions.text import lower
from cohort_catalog.operators.numbering import number_rows
from cohort_catalog.operators.relational import drop_null_keys
from cohort_catalog.plans import filing, participants, variables
from cohort_catalog.plans.catalog import with_computed_columns
from cohort_catalog.sources.release import parquet_release


def unpivoted_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each variable row into its primary filing (role 0) and its alternative filing (role 1)."""
    return filing.unpivot_filings(parquet_release(spark, data_dir), "row_pos")


def complete_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filings with both a section and a subsection. Only these become tree edges."""
    return drop_null_keys(
        unpivoted_filings(spark, data_dir), "section_name", "subsection_name"
    )


def distinct_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tree edges by name, before ids are resolved."""
    return filing.paths(parquet_release(spark, data_dir))


def sorted_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree edges with their `position` in the code-point order used to assign ids."""
    return number_rows(
        distinct_paths(spark, data_dir), ["section_name", "subsection_name"], "position"
    )


def paths_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree edges with their section and subsection names and resolved ids."""
    release = parquet_release(spark, data_dir)
    paths_df = filing.numbered_paths(
        release, filing.section(release), filing.subsection_ids(release)
    )
    return paths_df.select(
        "section_name", "subsection_name", "section_id", "subsection_id"
    )


def link_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every filing that has a subsection, with its candidate link, which may be null."""
    return filing.link_candidates(parquet_release(spark, data_dir))


def chosen_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first candidate link for each subsection."""
    return filing.subsection_links(parquet_release(spark, data_dir))


def subsection_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subsection names with consecutive ids assigned in sort order."""
    return filing.subsection_ids(parquet_release(spark, data_dir))


def memberships_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table rows with both the subsection name and id."""
    release = parquet_release(spark, data_dir)
    return filing.numbered_memberships(release, filing.subsection_ids(release))


def memberships_as_int32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the bridge table ids for an importer with 32-bit keys. Ids that overflow become null instead of wrapping."""
    return memberships_with_ids(spark, data_dir).selectExpr(
        "variable_id AS source_variable_id",
        "try_cast(subsection_id AS INT) AS subsection_id",
        "try_cast(variable_id AS INT) AS variable_id",
    )


def bridge_with_computed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table as published, including the subsection id as a string for grouped counts."""
    release = parquet_release(spark, data_dir)
    bridge_df = filing.subsection_variable(release, filing.subsection_ids(release))
    return with_computed_columns("subsection_variable", bridge_df)


def subsection_ids_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variable row with its primary and alternative subsection ids."""
    release = parquet_release(spark, data_dir)
    variables_df = variables.with_subsection_ids(
        release, filing.subsection_ids(release)
    )
    return variables_df.select(
        "row_pos", "variable_id", "subsection_id", "alt_subsection_id"
    )


def subsection_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variable row with its two subsection ids concatenated into one column."""
    subsections_col = concat_ids("subsection_id", "alt_subsection_id").alias(
        "subsections"
    )
    return subsection_ids_by_role(spark, data_dir).select(
        "row_pos", "variable_id", subsections_col
    )


def variant_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variant list for every variable id in the link file, including unknown ids."""
    return variables.variant_lists(parquet_release(spark, data_dir))


def variables_with_variant_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variable row with its variant list. Lists for unknown variables are dropped."""
    release = parquet_release(spark, data_dir)
    return variables.with_variants(release.variable, release).select(
        "row_pos", "variable_id", "variants"
    )


def renamed_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the participants with their published column names, before surrogate keys are assigned."""
    return participants.who(parquet_release(spark, data_dir).who)


def participant_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row position in the participant file to its consecutive surrogate key, `ll_nr`."""
    return participants.numbered_participants(parquet_release(spark, data_dir)).select(
        "row_pos", "ll_nr"
    )


def rekeyed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that match a participant, with `ll_nr` replacing the private id."""
    release = parquet_release(spark, data_dir)
    return participants.rekey_facts(
        release.whowhen, participants.numbered_participants(release)
    )


def fact_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched fact's generated id and its position in the source file."""
    release = parquet_release(spark, data_dir)
    facts_df = participants.numbered_facts(
        release, participants.numbered_participants(release)
    )
    return facts_df.select("id", "ll_nr", "row_pos")


def filing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the variable columns used to build the section, subsection, tree and bridge tables."""
    return filing.select_filing_columns(parquet_release(spark, data_dir))


def searchable_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variable's name and label with the Unicode lowercasing used for searches and gender names."""
    variables_df = parquet_release(spark, data_dir).variable
    return variables_df.select(
        "row_pos", lower("variable_name").alias("name"), lower("label").alias("label")
    )
