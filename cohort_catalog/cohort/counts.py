"""Aggregate counts for users without access to participant-level data. Filters use the source column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from cohort_catalog.cohort.participation import facts, with_assessments
from cohort_catalog.functions.text import format_code
from cohort_catalog.operators.relational import count_per_key, distinct_keys, lookup
from cohort_catalog.plans import code_lists
from cohort_catalog.plans.participants import PUBLISHED_NAMES
from cohort_catalog.plans.variables import variants_for_assessments
from cohort_catalog.sources.release import Release

ALL = "all"

_CODED_COLUMNS = {
    "gender": code_lists.gender_group,
    "age_group_at1a": code_lists.age_group,
    "age_group_at2a": code_lists.age_group,
    "age_group_at3a": code_lists.age_group,
}


def count_cohort_participants(
    release: Release, cohort_filters: dict[str, str]
) -> DataFrame:
    """Return `n_participants` for each named `cohort`, defined by a SQL condition, in a single scan.

    For gender and the age groups, a condition can also reference `<column>_labels`, which holds
    the catalogue labels for the participant's code.
    """
    participants = release.who
    for column, code_list in _CODED_COLUMNS.items():
        if any(
            f"{column}_labels" in condition for condition in cohort_filters.values()
        ):
            codes = code_list(release).groupBy(col("id").alias(column))
            participants = lookup(
                participants,
                codes.agg(collect_set("name").alias(f"{column}_labels")),
                column,
            )
    count_exprs = [
        struct(
            lit(name).alias("cohort"), count_if(expr(condition)).alias("n_participants")
        )
        for name, condition in cohort_filters.items()
    ]
    return participants.agg(array(*count_exprs).alias("sizes")).select(inline("sizes"))


def compute_variant_counts(release: Release, cohort_filter: str) -> DataFrame:
    """Count fact rows and distinct participants per variant, overall and for those matching `cohort_filter`."""
    counts_per_id = release.who.groupBy("participant_id").agg(
        count("*").alias("n_all"), count_if(expr(cohort_filter)).alias("n_in_cohort")
    )
    fact_counts = count_per_key(
        facts(release), "participant_id", "variant_id", name="n_times"
    )
    return (
        fact_counts.join(counts_per_id, "participant_id")
        .groupBy("variant_id")
        .agg(
            expr("sum(n_times * n_all) AS n_rows"),
            expr("sum(n_all) AS n_participants"),
            expr("sum(n_times * n_in_cohort) AS n_cohort_rows"),
            expr("sum(n_in_cohort) AS n_cohort_participants"),
        )
    )


def compute_facet_counts(release: Release, assessments: Sequence[str]) -> DataFrame:
    """Return the total `n_participants` per `facet, value`, and the `n_selected` who attended any of `assessments`."""
    selected_facts = lookup(
        facts(release),
        variants_for_assessments(release, assessments),
        "variant_id",
        "left_semi",
    )
    selected_ids = distinct_keys(selected_facts, "participant_id").withColumn(
        "selected", lit(True)
    )
    profile_counts = (
        lookup(release.who, selected_ids, "participant_id")
        .groupBy(*PUBLISHED_NAMES)
        .agg(count("*").alias("n_participants"), count("selected").alias("n_selected"))
    )
    count_columns = ["n_participants", "n_selected"]
    formatted = profile_counts.select(
        *count_columns, *(format_code(facet).alias(facet) for facet in PUBLISHED_NAMES)
    )
    unpivoted = formatted.unpivot(
        count_columns, list(PUBLISHED_NAMES), "facet", "value"
    )
    return unpivoted.groupBy("facet", "value").agg(
        *(F.sum(column).alias(column) for column in count_columns)
    )


def build_participant_cube(release: Release) -> DataFrame:
    """Count distinct attendees by `assessment`, `gender` and baseline `age_group`, labelling subtotals 'all'.

    Each attendee is counted once per assessment and once under 'all', so plain sums give distinct counts.
    """
    attendees = with_assessments(release).filter("size(assessment_ids) > 0")
    exploded_counts = count_per_key(
        attendees, "assessment_ids", "gender", "age_group_at1a"
    ).select(
        explode(array_append(col("assessment_ids").cast("array<string>"), ALL)).alias(
            "assessment"
        ),
        format_code("gender").alias("gender"),
        format_code("age_group_at1a").alias("age_group"),
        "n_rows",
    )
    grouping_sets = [
        ["assessment", *dims]
        for dims in ([], ["gender"], ["age_group"], ["gender", "age_group"])
    ]
    groups = exploded_counts.groupingSets(
        grouping_sets, "assessment", "gender", "age_group"
    )
    return groups.agg(F.sum("n_rows").alias("n_participants")).fillna(ALL)


def compute_group_size_distribution(
    release: Release, views: dict[str, Sequence[str]]
) -> DataFrame:
    """Group participants by each view's columns (quasi-identifiers) and count the groups of each size.

    A participant in a group of size one can be singled out from aggregate counts alone.
    """
    columns = list(dict.fromkeys(column for view in views.values() for column in view))
    dtypes = dict(release.who.dtypes)
    masked_structs = [
        struct(
            lit(name).alias("view_name"),
            *(
                expr(
                    column
                    if column in view
                    else f"CAST(NULL AS {dtypes[column]}) AS {column}"
                )
                for column in columns
            ),
        )
        for name, view in views.items()
    ]
    masked_counts = count_per_key(release.who, *columns).select(
        "n_rows", inline(array(*masked_structs))
    )
    group_sizes = masked_counts.groupBy("view_name", *columns).agg(
        F.sum("n_rows").alias("group_size")
    )
    distribution = count_per_key(
        group_sizes, "view_name", "group_size", name="n_groups"
    )
    return distribution.withColumn("n_participants", expr("group_size * n_groups"))
