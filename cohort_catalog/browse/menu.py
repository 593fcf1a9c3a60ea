"""The browsing menu: sections, their subsections, and variable counts for each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from cohort_catalog.operators.frames import materialize
from cohort_catalog.operators.relational import (
    count_per_key,
    distinct_keys,
    lookup,
    nest_children,
)
from cohort_catalog.operators.skew import salted_join
from cohort_catalog.plans import filing, variables
from cohort_catalog.plans.catalog import with_computed_columns
from cohort_catalog.session import run_concurrently
from cohort_catalog.sources.release import Release


def build_section_menu(release: Release) -> DataFrame:
    """Return each section's `id, name`, nested `subsections` with variable counts, and distinct `n_variables`."""
    sections, subsections = run_concurrently(
        release.spark,
        lambda: filing.section(release),
        lambda: filing.sub_section(release),
    )
    memberships = filing.memberships(release)
    paths = filing.paths(release)

    counts = count_per_key(memberships, "subsection_name", name="n_variables")
    entries = subsections.withColumn("subsection_name", col("name")).join(
        counts, "subsection_name", "left"
    )
    children = lookup(paths, entries, "subsection_name").selectExpr(
        "section_name AS name",
        "struct(id, name, wiki, coalesce(n_variables, 0) AS n_variables) AS subsections",
    )
    menu = nest_children(sections, "name", children).join(
        _count_variables_per_section(memberships, paths), "name", "left"
    )
    return menu.selectExpr(
        "id", "name", "subsections", "coalesce(n_variables, 0) AS n_variables"
    )


def count_variables_per_subsection(
    release: Release, assessments: Sequence[str]
) -> DataFrame:
    """Count variables per non-empty subsection, in total (`n_variables`) and in `assessments` (`n_matching`)."""
    selected_links = lookup(
        release.whatwhen,
        variables.variants_for_assessments(release, assessments),
        "variant_id",
        "left_semi",
    )
    matching_variables = distinct_keys(selected_links, "variable_id").withColumn(
        "matches", lit(True)
    )
    counts = (
        lookup(filing.memberships(release), matching_variables, "variable_id")
        .groupBy("subsection_name")
        .agg(count("*").alias("n_variables"), count("matches").alias("n_matching"))
    )
    counts_with_ids = filing.with_dimension_id(
        counts, filing.subsection_ids(release), "subsection_name", "subsection_id"
    )
    return with_computed_columns("subsection_variable", counts_with_ids).selectExpr(
        "subsection_agg", "subsection_name AS name", "n_variables", "n_matching"
    )


def _count_variables_per_section(memberships: DataFrame, paths: DataFrame) -> DataFrame:
    """Return each section `name` with the distinct `n_variables` across its subsections.

    A large subsection belongs to many sections, so joining every variable would cause a large fan-out.
    Variables with the same one or two subsections are collapsed into one weighted representative first.
    """
    group_key_expr = "struct(min(subsection_name), max(subsection_name), IF(count(*) > 2, variable_id, NULL)) AS filed_as"
    variable_groups = (
        memberships.groupBy("variable_id").agg(expr(group_key_expr)).groupBy("filed_as")
    )
    representatives = variable_groups.agg(
        F.min("variable_id").alias("variable_id"), count("*").alias("n_alike")
    )
    weighted = materialize(
        memberships.join(representatives, "variable_id").select(
            "subsection_name", "variable_id", "n_alike"
        )
    )
    section_variables = salted_join(
        weighted, paths, ["subsection_name"], spread_by="variable_id"
    )
    deduplicated = section_variables.selectExpr(
        "section_name AS name", "variable_id", "n_alike"
    ).distinct()
    return deduplicated.groupBy("name").agg(F.sum("n_alike").alias("n_variables"))
