"""Section and subsection dimensions and their bridge tables, derived from how variables are categorized.

A variable has a primary filing (a section and subsection) and optionally an alternative one. Names are matched
exactly, and ids are assigned in code-point order from 0, so adding a name shifts every subsequent id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohort_catalog.operators.numbering import number_rows
from cohort_catalog.operators.relational import (
    distinct_keys,
    drop_null_keys,
    first_per_key,
    lookup,
    unpivot_roles,
)
from cohort_catalog.sources.release import Release

SECTION_ROLES = ("section_name", "alt_section_name")
SUBSECTION_ROLES = ("subsection_name", "alt_subsection_name")


def select_filing_columns(release: Release) -> DataFrame:
    """Select the columns of the variable file that this module needs."""
    columns = [
        "row_pos",
        "variable_id",
        *SECTION_ROLES,
        *SUBSECTION_ROLES,
        "wiki_hyperlink",
    ]
    return release.variable.select(*release.scope, *columns)


def unpivot_filings(release: Release, *id_cols: str) -> DataFrame:
    """Unpivot both filings of each row to `role, section_name, subsection_name`, never pairing names across roles."""
    roles = {"section_name": SECTION_ROLES, "subsection_name": SUBSECTION_ROLES}
    return unpivot_roles(release.variable, [*release.scope, *id_cols], **roles)


def section(release: Release) -> DataFrame:
    return _numbered_names(release, SECTION_ROLES)


def subsection_ids(release: Release) -> DataFrame:
    """Return the `id, name` columns of `sub_section`, for callers that do not need the wiki link."""
    return _numbered_names(release, SUBSECTION_ROLES)


def link_candidates(release: Release) -> DataFrame:
    id_cols = [*release.scope, "row_pos", "wiki_hyperlink AS wiki"]
    return drop_null_keys(
        unpivot_roles(release.variable, id_cols, name=SUBSECTION_ROLES), "name"
    )


def subsection_links(release: Release) -> DataFrame:
    """Return each subsection `name` with its first row's `wiki` link, even if null. Primary filings take priority."""
    return first_per_key(
        link_candidates(release), [*release.scope, "name"], ["role", "row_pos"]
    )


def sub_section(release: Release) -> DataFrame:
    return number_rows(subsection_links(release), ["name"], within=release.scope)


def paths(release: Release) -> DataFrame:
    """Return the distinct `section_name, subsection_name` pairs in which neither is null."""
    return distinct_keys(
        unpivot_filings(release), *release.scope, "section_name", "subsection_name"
    )


def numbered_paths(
    release: Release, sections: DataFrame, subsections: DataFrame
) -> DataFrame:
    """Return `paths` with `section_id` and `subsection_id` looked up by name."""
    with_section_id = with_dimension_id(
        paths(release), sections, "section_name", "section_id", release.scope
    )
    return with_dimension_id(
        with_section_id, subsections, "subsection_name", "subsection_id", release.scope
    )


def tree(release: Release, sections: DataFrame, subsections: DataFrame) -> DataFrame:
    """Build the many-to-many edges from sections to subsections."""
    order_by = ["section_id", "subsection_id"]
    edges = numbered_paths(release, sections, subsections).select(
        *release.scope, *order_by
    )
    return number_rows(edges, order_by, within=release.scope)


def memberships(release: Release) -> DataFrame:
    """Return the distinct `subsection_name, variable_id` pairs across both roles and all rows of a variable."""
    unpivoted = unpivot_roles(
        release.variable,
        [*release.scope, "variable_id"],
        subsection_name=SUBSECTION_ROLES,
    )
    return distinct_keys(unpivoted, *release.scope, "subsection_name", "variable_id")


def numbered_memberships(release: Release, subsections: DataFrame) -> DataFrame:
    return with_dimension_id(
        memberships(release),
        subsections,
        "subsection_name",
        "subsection_id",
        release.scope,
    )


def subsection_variable(release: Release, subsections: DataFrame) -> DataFrame:
    """Build the bridge table between subsections and their variables."""
    order_by = ["subsection_id", "variable_id"]
    bridge = numbered_memberships(release, subsections).select(
        *release.scope, *order_by
    )
    return number_rows(bridge, order_by, within=release.scope)


def with_dimension_id(
    df: DataFrame,
    dim: DataFrame,
    name_col: str,
    id_col: str,
    scope: tuple[str, ...] = (),
    nulls_by: str | None = None,
) -> DataFrame:
    """Look up `name_col` in a dimension table and add its id as `id_col`, or null if there is no match."""
    id_lookup = dim.selectExpr(*scope, f"name AS {name_col}", f"id AS {id_col}")
    return lookup(df, id_lookup, [*scope, name_col], nulls_by=nulls_by)


def _numbered_names(release: Release, roles: tuple[str, str]) -> DataFrame:
    names = distinct_keys(
        unpivot_roles(release.variable, release.scope, name=roles),
        *release.scope,
        "name",
    )
    return number_rows(names, ["name"], within=release.scope)
