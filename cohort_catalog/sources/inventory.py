"""Inspect a release store's contents before a refresh. Buckets and folders produce the same results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, forall, lit, struct

from cohort_catalog.operators.frames import local_table
from cohort_catalog.operators.relational import count_per_key, nest_children
from cohort_catalog.sources.faults import layout_findings
from cohort_catalog.sources.folder import SourceFolder
from cohort_catalog.sources.store import LATEST, ReleaseStore


def resolve_settings(store: ReleaseStore, settings: Sequence[str]) -> DataFrame:
    """Resolve each release setting to `setting, release, n_objects`. `release` is null if there is no match."""
    object_counts_df = count_per_key(store.objects, "release", name="n_objects")
    latest_df = (
        object_counts_df.orderBy(desc("release"))
        .limit(1)
        .withColumn("setting", lit(LATEST))
    )
    pinned_df = object_counts_df.filter(col("release") != LATEST).withColumn(
        "setting", col("release")
    )
    settings_df = local_table(store.spark, zip(settings), "setting string")
    return settings_df.join(latest_df.union(pinned_df), "setting", "left").fillna(
        0, "n_objects"
    )


def latest_releases(
    store: ReleaseStore, limit: int | None, *aggregations: Column
) -> DataFrame:
    """Summarize the latest releases by name as `release, place, n_objects`, any `aggregations` and `n_records`.

    Returns up to `limit` releases (all if None), with `place` 1 the latest. Records of other releases are not read.
    """
    objects_df = store.objects
    object_rows = objects_df.select("release", "object_key", "header_line").collect()
    release_names = sorted({row.release for row in object_rows}, reverse=True)[:limit]
    ranks_df = local_table(
        store.spark, enumerate(release_names, 1), "place int, release string"
    )
    non_empty_keys = [
        row.object_key
        for row in object_rows
        if row.release in release_names and row.header_line is not None
    ]
    records_df = store.records_of(non_empty_keys)
    record_counts_df = objects_df.join(
        count_per_key(records_df, "object_key"), "object_key", "left"
    ).join(ranks_df, "release")
    n_records = expr("coalesce(sum(n_rows), 0) AS n_records")
    return record_counts_df.groupBy("release", "place").agg(
        count("*").alias("n_objects"), *aggregations, n_records
    )


def release_report(folder: SourceFolder) -> DataFrame:
    """Report the rank (`place`), sizes, layout `findings` and `complete` flag for each release in a folder."""
    sizes_df = latest_releases(folder, None, F.sum("n_bytes").alias("n_bytes"))
    findings_df = layout_findings(folder).select(
        "release", struct("file", "column_name", "finding").alias("findings")
    )
    is_complete = forall(
        "findings", lambda finding: finding["finding"] == "extra_column"
    )
    return nest_children(sizes_df, "release", findings_df).withColumn(
        "complete", is_complete
    )
