"""Transforms for variables and the variants and assessments they appear in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohort_catalog.functions.id_lists import (
    concat_ids,
    format_id_set,
    collect_sorted_ids,
)
from cohort_catalog.operators.relational import (
    distinct_keys,
    drop_null_keys,
    first_per_key,
    lookup,
)
from cohort_catalog.plans.filing import with_dimension_id
from cohort_catalog.sources.release import Release


def variable(release: Release, subsections_df: DataFrame) -> DataFrame:
    """Build the variable table: one row per source row, with its variant id and subsection id lists."""
    variables_df = with_subsection_ids(release, subsections_df)
    enriched_df = with_variants(variables_df, release).withColumn(
        "subsections", concat_ids("subsection_id", "alt_subsection_id")
    )
    return rename_variable_columns(enriched_df)


def rename_variable_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"variable_id": "id", "variable_name": "name"})


def with_subsection_ids(release: Release, subsections_df: DataFrame) -> DataFrame:
    primary_df = with_dimension_id(
        release.variable,
        subsections_df,
        "subsection_name",
        "subsection_id",
        release.scope,
        "row_pos",
    )
    return with_dimension_id(
        primary_df,
        subsections_df,
        "alt_subsection_name",
        "alt_subsection_id",
        release.scope,
        "row_pos",
    )


def with_variants(df: DataFrame, release: Release) -> DataFrame:
    """Add the `variants` list for each row's `variable_id`, or null if it has no variants."""
    return lookup(df, variant_lists(release), [*release.scope, "variable_id"])


def variant_lists(release: Release) -> DataFrame:
    return (
        variant_sets(release)
        .withColumn("variants", format_id_set(col("variant_ids")))
        .drop("variant_ids")
    )


def variant_sets(release: Release) -> DataFrame:
    """Collect distinct `variant_ids` in ascending order per linked `variable_id`, including unknown variables."""
    links_df = drop_null_keys(release.whatwhen, "variable_id", "variant_id")
    return links_df.groupBy(*release.scope, "variable_id").agg(
        collect_sorted_ids("variant_id").alias("variant_ids")
    )


def variable_ids(release: Release) -> DataFrame:
    return distinct_keys(release.variable, "variable_id")


def links(release: Release) -> DataFrame:
    """Return the distinct `variable_id, variant_id` pairs, without checking referential integrity."""
    return distinct_keys(release.whatwhen, *release.scope, "variable_id", "variant_id")


def deduplicate_variables(release: Release, *columns: str) -> DataFrame:
    """Keep the first row per `variable_id`, selecting the given column expressions."""
    variables_df = release.variable.selectExpr(
        *release.scope, "variable_id", "row_pos", *columns
    )
    return first_per_key(variables_df, [*release.scope, "variable_id"], ["row_pos"])


def deduplicate_variants(release: Release) -> DataFrame:
    """Keep the first row per `variant_id`, with its `variant_name` and `assessment_id`."""
    variants_df = release.variant.selectExpr(
        "variant_id", "row_pos", "name AS variant_name", "assessment_id"
    )
    return first_per_key(variants_df, ["variant_id"], ["row_pos"])


def variant_assessments(release: Release) -> DataFrame:
    """Return the distinct `variant_id, assessment_id` pairs. A duplicated variant may have multiple assessments."""
    return distinct_keys(release.variant, "variant_id", "assessment_id")


def variants_for_assessments(
    release: Release, assessment_names: Sequence[str]
) -> DataFrame:
    """Return the distinct `variant_id`s of the given assessments, matched by exact name."""
    assessments_df = release.assessment.filter(col("name").isin(*assessment_names))
    return distinct_keys(
        release.variant.join(assessments_df, "assessment_id", "left_semi"), "variant_id"
    )
