"""Build individual catalogue tables from the Parquet release in a data directory.

Each builder writes its table as TSV to the folder given by `resolve_output_folder` and returns the DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_catalog.operators.frames import union_with_labels, materialize
from cohort_catalog.plans import code_lists, filing, participants, variables
from cohort_catalog.plans.catalog import select_published_columns, with_generated_key
from cohort_catalog.session import map_concurrently, run_concurrently
from cohort_catalog.sinks.tsv import write_tsv
from cohort_catalog.sources.release import parquet_release
from cohort_catalog.storage import resolve_output_folder


def build_age_group(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the age group code list referenced by participants."""
    return _write_entity(
        "age_group", code_lists.age_group(parquet_release(spark, data_dir)), output_dir
    )


def build_gender_group(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the gender code list referenced by participants, with lowercase names."""
    return _write_entity(
        "gender_group",
        code_lists.gender_group(parquet_release(spark, data_dir)),
        output_dir,
    )


def build_assessment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the code list of study waves and modules referenced by variants."""
    return _write_entity(
        "assessment",
        code_lists.assessment(parquet_release(spark, data_dir)),
        output_dir,
    )


def build_code_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three code lists separately and return their union as `entity, id, name`."""
    builders = {
        "age_group": build_age_group,
        "gender_group": build_gender_group,
        "assessment": build_assessment,
    }
    tables = map_concurrently(
        spark, lambda builder: builder(spark, data_dir, output_dir), builders.values()
    )
    return union_with_labels("entity", dict(zip(builders, tables)))


def build_variant(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the variant table: one row per version of a form or visit, with its assessment."""
    return _write_entity(
        "variant", code_lists.variant(parquet_release(spark, data_dir)), output_dir
    )


def build_variable_enum(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the answer options table, preserving labels exactly as stored."""
    return _write_entity(
        "variable_enum",
        code_lists.variable_enum(parquet_release(spark, data_dir)),
        output_dir,
    )


def build_section(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the section dimension that groups variables, with IDs assigned in name order."""
    return _write_entity(
        "section", filing.section(parquet_release(spark, data_dir)), output_dir
    )


def build_sub_section(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the subsection dimension, with IDs in name order and the link from each subsection's first row."""
    return _write_entity(
        "sub_section", filing.sub_section(parquet_release(spark, data_dir)), output_dir
    )


def build_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the section-to-subsection edges of the catalogue's navigation tree."""
    release = parquet_release(spark, data_dir)
    dimensions = run_concurrently(
        spark, lambda: filing.section(release), lambda: filing.subsection_ids(release)
    )
    return _write_entity("tree", filing.tree(release, *dimensions), output_dir)


def build_subsection_variable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the bridge table linking subsections to the variables assigned to them in either role."""
    release = parquet_release(spark, data_dir)
    bridge_df = filing.subsection_variable(release, filing.subsection_ids(release))
    return _write_entity("subsection_variable", bridge_df, output_dir)


def build_variable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the variable table, including each variable's variant list and subsection IDs."""
    release = parquet_release(spark, data_dir)
    table = select_published_columns(
        "variable", variables.variable(release, filing.subsection_ids(release))
    )
    return _write_entity("variable", materialize(table), output_dir)


def build_who(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the participant dimension, replacing private IDs with surrogate keys based on source row position."""
    participants_df = participants.numbered_participants(
        parquet_release(spark, data_dir), *participants.PUBLISHED_NAMES
    )
    return _write_entity("who", participants.who(participants_df), output_dir)


def build_who_when(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the participant-variant fact table, numbered by participant and excluding private IDs."""
    release = parquet_release(spark, data_dir)
    facts_df = participants.numbered_facts(
        release, participants.numbered_participants(release)
    )
    return _write_entity("who_when", facts_df, output_dir)


def auto_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answer options with the generated string key their table declares, without writing output."""
    options_df = code_lists.variable_enum(parquet_release(spark, data_dir))
    return with_generated_key("variable_enum", options_df).select(
        "row_pos", "id", "variable", "code"
    )


def _write_entity(entity: str, table: DataFrame, output_dir: str | None) -> DataFrame:
    table = select_published_columns(entity, table)
    write_tsv(table, resolve_output_folder(table.sparkSession, entity, output_dir))
    return table
