"""Filter predicates for the stored wide bridge table, which denormalizes two levels of references to avoid joins."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    contains,
    exists,
    explode,
    forall,
    lit,
    when,
)

from cohort_catalog.functions.text import lower, mentions
from cohort_catalog.operators.relational import distinct_keys
from cohort_catalog.sources.release import Release

VariantPredicate = Callable[[Column], Column]


def apply_named_filters(
    wide_bridge: DataFrame, filters: Mapping[str, Column]
) -> DataFrame:
    """Return each row once per matching `filter_name`, evaluating all filters in a single scan."""
    matched_filters = array_compact(
        array(*(when(condition, name) for name, condition in filters.items()))
    )
    output_columns = [
        "id",
        "subsection_id",
        "subsection_name",
        "variable_id",
        "variable_name",
    ]
    return wide_bridge.select(
        explode(matched_filters).alias("filter_name"), *output_columns
    )


def has_variant(*predicates: VariantPredicate) -> Column:
    """Check whether any single variant of the variable satisfies all predicates."""
    return exists(
        "variants",
        lambda variant: forall(
            array(*(pred(variant) for pred in predicates)), lambda x: x
        ),
    )


def in_assessments(release: Release, names: Sequence[str]) -> VariantPredicate:
    """Build a predicate matching variants by exact assessment name. Only the assessment ids are collected."""
    id_rows = distinct_keys(
        release.assessment.filter(col("name").isin(*names)), "assessment_id"
    ).collect()
    return lambda variant: variant["assessment_id"].isin(
        [row.assessment_id for row in id_rows]
    )


def variant_name_contains(term: str) -> VariantPredicate:
    return lambda variant: contains(lower(variant["name"]), lower(lit(term)))


def parent_name_contains(term: str) -> Column:
    return mentions(term, "parent_name")


def has_option(label: str) -> Column:
    """Check whether any answer option's English label equals `label`, ignoring case."""
    return exists(
        "option_labels", lambda option_label: lower(option_label) == lower(lit(label))
    )
