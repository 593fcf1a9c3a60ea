"""Participation churn between releases, which a full refresh of the catalogue does not expose."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, lag, lead

from cohort_catalog.operators.frames import local_lookup
from cohort_catalog.operators.relational import distinct_keys, lookup
from cohort_catalog.sources.csv_files import CsvFiles
from cohort_catalog.sources.layout import WHO, WHOWHEN

OUTCOMES = ("kept", "joined", "added", "left", "removed")


def compute_churn_per_variant(files: CsvFiles) -> DataFrame:
    """Count the participations with each of the `OUTCOMES`, per `release` and `variant_id`.

    A participation is a (member, variant) pair in a release. Relative to the previous release, it is
    `kept` (in both), `joined` (new member), `added` (new for an existing member), `left` (the member left)
    or `removed` (dropped for a remaining member). Only releases with both source files are included.
    All are compared in one pass. Each window partition holds one member or one participation, with at
    most one row per release.
    """
    releases_per_source = [
        {file.release for file in files.files if file.source is source}
        for source in (WHO, WHOWHEN)
    ]
    release_names = sorted(set.intersection(*releases_per_source))
    releases = files.of_releases(release_names).side_by_side()
    adjacent_releases = zip(
        release_names, [None, *release_names], [*release_names[1:], None]
    )
    release_order = local_lookup(
        files.spark, adjacent_releases, "release string, previous string, next string"
    )

    def add_presence_flags(df: DataFrame, prefix: str, *key_cols: str) -> DataFrame:
        window = Window.partitionBy(*key_cols).orderBy("release")
        return (
            distinct_keys(df, "release", *key_cols)
            .join(release_order, "release")
            .withColumns(
                {
                    f"{prefix}_before": lag("release")
                    .over(window)
                    .eqNullSafe(col("previous")),
                    f"{prefix}_after": lead("release")
                    .over(window)
                    .eqNullSafe(col("next")),
                }
            )
        )

    members = add_presence_flags(releases.who, "member", "participant_id").drop(
        "previous", "next"
    )
    facts = add_presence_flags(releases.whowhen, "fact", "participant_id", "variant_id")
    outcomes = lookup(
        facts, members, ["release", "participant_id"], "inner"
    ).selectExpr(
        "variant_id",
        """stack(2,
               release, CASE WHEN previous IS NULL THEN NULL WHEN NOT member_before THEN 'joined'
                             WHEN fact_before THEN 'kept' ELSE 'added' END,
               next, CASE WHEN NOT member_after THEN 'left' WHEN NOT fact_after THEN 'removed' END
           ) AS (release, outcome)""",
    )
    counts = (
        count_if(col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in OUTCOMES
    )
    return (
        outcomes.filter("outcome IS NOT NULL")
        .groupBy("release", "variant_id")
        .agg(*counts)
    )
