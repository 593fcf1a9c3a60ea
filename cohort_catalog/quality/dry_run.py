"""Validate a release from its source tables, without building or publishing it."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cohort_catalog.operators.frames import local_table, write_table
from cohort_catalog.operators.relational import (
    count_per_key,
    distinct_keys,
    drop_null_keys,
    lookup,
)
from cohort_catalog.plans.catalog import build_row_level_entities
from cohort_catalog.quality.rules import TABLE_RULES, TYPES, violations
from cohort_catalog.sources.csv_files import CsvFiles
from cohort_catalog.sources.faults import misfits
from cohort_catalog.sources.release import Release
from cohort_catalog.storage import Location


def release_violations(
    release: Release, rules: Collection[str] = TABLE_RULES
) -> DataFrame:
    """Return what `violations` would report for the release's built tables.

    Generated ids and references to them are valid by construction, and skipping them avoids every
    sort in the build. In the two large link tables, only rows with a null or unknown variant can
    violate a rule, so only those rows are joined further.
    """
    scope = release.scope
    known_variants_df = distinct_keys(release.variant, *scope, "variant_id")

    def find_unmatched_links(links_df: DataFrame, parent_key: str) -> DataFrame:
        return lookup(
            links_df.select(*scope, parent_key, "variant_id"),
            known_variants_df,
            known_variants_df.columns,
            "left_anti",
        )

    unmatched_counts_df = _count_join_fanout(
        find_unmatched_links(release.whatwhen, "variable_id").distinct(),
        release.variable,
        "variable_id",
        scope,
    )
    tables = [
        *build_row_level_entities(release).items(),
        (
            "variable",
            unmatched_counts_df.selectExpr(
                *scope, "CAST(variant_id AS STRING) AS variants", "copies"
            ),
        ),
        (
            "who_when",
            _count_join_fanout(
                find_unmatched_links(release.whowhen, "participant_id"),
                release.who,
                "participant_id",
                scope,
            ),
        ),
    ]
    return violations(tables, rules, scope)


def validate_releases(files: CsvFiles, report_folder: Location) -> DataFrame:
    """Check all five rules on every release in `files`, and write each violation to `report_folder`.

    Returns `release, rule, n_violations`, including a zero count for each rule that passes.
    """
    type_violations_df = misfits(files).selectExpr(
        "release",
        "file AS entity",
        "column_name AS attribute",
        f"'{TYPES}' AS rule",
        "value",
        "n_rows",
    )
    rule_violations_df = release_violations(files.side_by_side()).withColumn(
        "value", col("value").cast("string")
    )
    report_df = write_table(
        type_violations_df.unionByName(rule_violations_df), report_folder
    ).select("release", "rule", "n_rows")

    zero_counts = [
        (release, rule, 0)
        for release in files.releases
        for rule in (TYPES, *TABLE_RULES)
    ]
    counts_df = report_df.union(
        local_table(
            files.spark, zero_counts, "release string, rule string, n_rows bigint"
        )
    )
    return counts_df.groupBy("release", "rule").agg(
        F.sum("n_rows").alias("n_violations")
    )


def _count_join_fanout(
    links_df: DataFrame, parent_df: DataFrame, join_key: str, scope: tuple[str, ...]
) -> DataFrame:
    """Count the rows per `variant_id`, as `copies`, that joining the links to their parent table would produce."""
    parent_counts_df = count_per_key(
        drop_null_keys(parent_df, join_key), *scope, join_key, name="n_owners"
    )
    joined_df = count_per_key(links_df, *scope, join_key, "variant_id").join(
        parent_counts_df, [*scope, join_key]
    )
    return joined_df.groupBy(*scope, "variant_id").agg(
        expr("sum(n_rows * n_owners) AS copies")
    )
