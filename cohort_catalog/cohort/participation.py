"""Participation facts, pre-aggregated before the join to the participant table.

Aggregating by participant id first limits skew. Variants and assessments are small code lists, so each
task emits just one short array per id, even for a hot key with a third of all fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, collect_set

from cohort_catalog.functions.id_lists import collect_sorted_ids
from cohort_catalog.operators.relational import count_per_key, drop_null_keys, lookup
from cohort_catalog.plans.variables import variant_assessments
from cohort_catalog.sources.release import Release

ALL_PARTICIPANTS_FILTER = "true"


def facts(release: Release) -> DataFrame:
    return drop_null_keys(release.whowhen, "participant_id", "variant_id").select(
        "participant_id", "variant_id"
    )


def count_participants_per_id(release: Release, *group_keys: str) -> DataFrame:
    """Return `n_participants` for each combination of non-null source id and `group_keys`."""
    return count_per_key(
        drop_null_keys(release.who, "participant_id"),
        "participant_id",
        *group_keys,
        name="n_participants",
    )


def with_variants(
    release: Release, cohort_filter: str | Column = ALL_PARTICIPANTS_FILTER
) -> DataFrame:
    """Return the cohort's participants who have at least one variant, with their distinct `variant_ids`."""
    variant_sets = (
        facts(release)
        .groupBy("participant_id")
        .agg(collect_set("variant_id").alias("variant_ids"))
    )
    return lookup(
        release.who.filter(cohort_filter), variant_sets, "participant_id", "inner"
    )


def with_assessments(release: Release) -> DataFrame:
    """Return all participants with the `assessment_ids` they attended, sorted ascending and possibly empty."""
    attendance = lookup(
        facts(release), variant_assessments(release), "variant_id", "inner"
    )
    assessment_sets = attendance.groupBy("participant_id").agg(
        collect_sorted_ids("assessment_id").alias("assessment_ids")
    )
    participants = lookup(release.who, assessment_sets, "participant_id")
    return participants.withColumn(
        "assessment_ids", coalesce("assessment_ids", array())
    )
