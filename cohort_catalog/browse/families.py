"""Graph queries over subvariable hierarchies and subsections that share variables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohort_catalog.operators.components import connected_components
from cohort_catalog.operators.hierarchy import find_roots, aggregate_subtrees
from cohort_catalog.operators.relational import (
    count_per_key,
    distinct_keys,
    lookup,
    unpivot_roles,
)
from cohort_catalog.plans.filing import SUBSECTION_ROLES
from cohort_catalog.plans.variables import deduplicate_variables
from cohort_catalog.sources.release import Release


def resolve_variable_ancestry(release: Release) -> DataFrame:
    """Return each variable's `root_id` and its `depth` in the hierarchy.

    `status` is 'rooted', 'dangling' if the root references an unknown parent, or 'loop' if the
    parent chain contains a cycle, in which case `root_id` and `depth` are null.
    """
    return find_roots(_get_parent_edges(release)).selectExpr(
        "node AS variable_id",
        "CASE WHEN top IS NULL THEN 'loop' WHEN top_parent IS NULL THEN 'rooted' ELSE 'dangling' END AS status",
        "top AS root_id",
        "depth",
    )


def aggregate_variable_families(release: Release) -> DataFrame:
    """Count each variable's descendants and the variants that include it or any descendant."""
    variable_variants = release.whatwhen.selectExpr(
        "variable_id AS node", "variant_id AS item"
    )
    totals = aggregate_subtrees(_get_parent_edges(release), variable_variants)
    return totals.selectExpr(
        "node AS variable_id", "n_descendants", "n_items AS n_variants"
    )


def cluster_subsections(release: Release) -> DataFrame:
    """Group subsections into connected components, linking two subsections when they share a variable."""
    nodes = distinct_keys(
        unpivot_roles(release.variable, [], node=SUBSECTION_ROLES), "node"
    )
    components = connected_components(
        nodes, release.variable.select(*SUBSECTION_ROLES).toDF("a", "b")
    )
    with_sizes = lookup(
        components,
        count_per_key(components, "component", name="cluster_size"),
        "component",
    )
    return with_sizes.selectExpr(
        "node AS subsection_name", "component AS cluster_name", "cluster_size"
    )


def _get_parent_edges(release: Release) -> DataFrame:
    return deduplicate_variables(release, "subvariable_of").toDF("node", "parent")
