"""Exact sample sizes: participant counts per variable and per subsection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from cohort_catalog.cohort.participation import (
    ALL_PARTICIPANTS_FILTER,
    facts,
    count_participants_per_id,
    with_variants,
)
from cohort_catalog.functions.id_lists import collect_sorted_ids
from cohort_catalog.operators.coverage import (
    count_members_with_all,
    count_members_with_any,
    count_pairwise_overlaps,
)
from cohort_catalog.operators.frames import materialize, materialize_as_table
from cohort_catalog.operators.relational import (
    count_per_key,
    distinct_keys,
    drop_null_keys,
    lookup,
)
from cohort_catalog.plans import filing, variables
from cohort_catalog.sources.release import Release

SUBSECTION_GRID_SCHEMA = """
    subsection_id bigint, assessment_id bigint, subsection_name string, assessment_name string,
    n_variables bigint, variant_ids array<bigint>, n_participants bigint
"""


def count_participants_per_variable(release: Release) -> DataFrame:
    """Return each variable's `n_variants` and the distinct `n_participants` in at least one of those variants."""
    variant_sets = materialize(
        variables.variable_ids(release).join(
            variables.variant_sets(release), "variable_id", "left"
        )
    )
    participants = _get_participant_variant_sets(
        release, _materialize_variable_variants(release)
    ).selectExpr("0L AS group", "items")
    return _with_participant_counts(
        variant_sets.withColumn("group", expr("0L")), participants
    ).selectExpr(
        "variable_id",
        "CAST(coalesce(array_size(variant_ids), 0) AS BIGINT) AS n_variants",
        "n_participants",
    )


def build_assessment_grid(release: Release, cohort_filter: str) -> DataFrame:
    """Return `variant_ids` and the cohort's `n_participants` in any of them, per linked variable and assessment."""
    assessment_links = lookup(
        release.whatwhen, variables.variant_assessments(release), "variant_id", "inner"
    )
    grid = assessment_links.groupBy("variable_id", "assessment_id").agg(
        collect_sorted_ids("variant_id").alias("variant_ids")
    )
    grid = materialize(grid.join(variables.variable_ids(release), "variable_id"))
    return _with_assessment_participant_counts(release, grid, cohort_filter)


def build_subsection_grid(wide_bridge: DataFrame, release: Release) -> DataFrame:
    """Return `n_variables, variant_ids` and `n_participants` in any variant, per linked subsection and assessment."""
    exploded_variants = wide_bridge.selectExpr(
        "subsection_id", "subsection_name", "variable_id", "inline(variants)"
    )
    grid = (
        drop_null_keys(exploded_variants, "assessment_id")
        .groupBy("subsection_id", "assessment_id", "subsection_name")
        .agg(
            count_distinct("variable_id").alias("n_variables"),
            collect_sorted_ids("id").alias("variant_ids"),
        )
    )
    grid_with_counts = _with_assessment_participant_counts(
        release, materialize(grid), ALL_PARTICIPANTS_FILTER
    )
    assessment_names = release.assessment.selectExpr(
        "assessment_id", "name AS assessment_name"
    )
    return lookup(grid_with_counts, assessment_names, "assessment_id").select(
        "subsection_id",
        "assessment_id",
        "subsection_name",
        "assessment_name",
        "n_variables",
        "variant_ids",
        "n_participants",
    )


def count_complete_cases(release: Release) -> DataFrame:
    """Per subsection, count variables with a variant (`n_variables`) and participants asked all of them (`n_complete`)."""
    subsection_variables = materialize(
        lookup(
            filing.memberships(release),
            variables.variant_sets(release),
            "variable_id",
            "inner",
        )
    )
    variant_sets = subsection_variables.selectExpr(
        "subsection_name AS key", "variant_ids AS items"
    )
    complete_counts = count_members_with_all(
        _get_participant_variant_sets(release, _materialize_variable_variants(release)),
        variant_sets,
    )
    variable_counts = count_per_key(
        subsection_variables, "subsection_name", name="n_variables"
    )
    return variable_counts.join(
        complete_counts.toDF("subsection_name", "n_complete"), "subsection_name"
    )


def compute_variant_sizes(release: Release) -> DataFrame:
    """Count each known variant's variables and participants. Their product, `n_cells`, is its maximum answer count."""
    valid_links = variables.links(release).join(
        variables.variable_ids(release), "variable_id"
    )
    participation = (
        facts(release)
        .distinct()
        .join(count_participants_per_id(release), "participant_id")
    )
    variant_counts = (
        variables.deduplicate_variants(release)
        .join(
            count_per_key(valid_links, "variant_id", name="n_variables"),
            "variant_id",
            "left",
        )
        .join(
            participation.groupBy("variant_id").agg(
                F.sum("n_participants").alias("n_participants")
            ),
            "variant_id",
            "left",
        )
        .fillna(0, ["n_variables", "n_participants"])
    )
    return variant_counts.drop("variant_name").withColumn(
        "n_cells", expr("n_variables * n_participants")
    )


def count_variant_overlaps(release: Release) -> DataFrame:
    """Count shared participants for each pair of known variants that have participants: `low, high, n_both`."""
    return count_pairwise_overlaps(
        _get_participant_variant_sets(release, release.variant)
    ).select("low", "high", "n_both")


def _get_participant_variant_sets(release: Release, variants: DataFrame) -> DataFrame:
    """Return each participant's variant ids as `items`, limited to `variants`. Other ids would only widen the bitmaps."""
    filtered_facts = lookup(release.whowhen, variants, "variant_id", "left_semi")
    return with_variants(release.replace(whowhen=filtered_facts)).selectExpr(
        "variant_ids AS items"
    )


def _materialize_variable_variants(release: Release) -> DataFrame:
    """Materialize the variant ids in `whatwhen`, so Spark sees a small table and joins without shuffling the facts."""
    return materialize_as_table(distinct_keys(release.whatwhen, "variant_id"))


def _with_assessment_participant_counts(
    release: Release, grid: DataFrame, cohort_filter: str
) -> DataFrame:
    """Add `n_participants`, comparing each grid row only with the few distinct variant sets in its assessment."""
    participation = lookup(
        facts(release), variables.variant_assessments(release), "variant_id", "inner"
    )
    variant_sets = participation.groupBy("participant_id", "assessment_id").agg(
        collect_sorted_ids("variant_id").alias("items")
    )
    participants = lookup(
        release.who.filter(cohort_filter), variant_sets, "participant_id", "inner"
    )
    keyed_dfs = (
        df.withColumn("group", col("assessment_id")) for df in (grid, participants)
    )
    return _with_participant_counts(*keyed_dfs).select(*grid.columns, "n_participants")


def _with_participant_counts(df: DataFrame, participants: DataFrame) -> DataFrame:
    """Add `n_participants` for each row's `group, variant_ids`. The count is computed once per distinct set."""
    variant_sets = df.filter("variant_ids IS NOT NULL").selectExpr(
        "group", "variant_ids AS items"
    )
    counts = count_members_with_any(participants, variant_sets).toDF(
        "group", "variant_ids", "n_participants"
    )
    return lookup(df, counts, ["group", "variant_ids"]).fillna(0, "n_participants")
