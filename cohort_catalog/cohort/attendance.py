"""Attendance patterns and participant retention across assessments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohort_catalog.cohort.participation import with_assessments
from cohort_catalog.operators.coverage import count_pairwise_overlaps
from cohort_catalog.operators.relational import count_per_key
from cohort_catalog.sources.release import Release


def count_attendance_patterns(release: Release) -> DataFrame:
    """Count participants by the exact set of assessments attended: `pattern, n_assessments, n_participants`."""
    return count_per_key(
        with_assessments(release), "assessment_ids", name="n_participants"
    ).selectExpr(
        "array_join(CAST(assessment_ids AS ARRAY<STRING>), ',') AS pattern",
        "size(assessment_ids) AS n_assessments",
        "n_participants",
    )


def retention(release: Release) -> DataFrame:
    """For each ordered pair of attended assessments, compute the fraction of the first's attendees also at the second."""
    overlaps = count_pairwise_overlaps(
        with_assessments(release).selectExpr("assessment_ids AS items")
    )
    ordered_pairs = overlaps.selectExpr(
        "stack(2, low, high, n_low, high, low, n_high) AS (from_assessment_id, to_assessment_id, n_from)",
        "n_both",
    )
    return ordered_pairs.withColumn("retention", col("n_both") / col("n_from"))
