"""Rewrite the release archive to erase participants who have left the study."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring_index

from cohort_catalog.functions import cells
from cohort_catalog.jobs.download import copy_objects, describe_copies
from cohort_catalog.operators.frames import (
    local_lookup,
    materialize,
    materialize_with_metrics,
)
from cohort_catalog.operators.relational import drop_null_keys
from cohort_catalog.operators.skew import salted_join
from cohort_catalog.sources.bucket import Bucket
from cohort_catalog.sources.layout import WHO
from cohort_catalog.storage import Location

ID_COLUMN = "PARTICIPANT_ID"


def erase_departed(bucket: Bucket, root: Location) -> DataFrame:
    """Copy every object to the new folder `root`, excluding the records of departed participants.

    A participant has departed if their id appears in any release's participant file but not in the latest
    release that has participants. Every object with the id column in its header is filtered, including
    unexpected file copies and records with too many fields. Returns `object_key, n_removed, n_kept, n_bytes`
    for these objects. The source bucket is not modified, and the copy contains no list of erased ids.
    """
    if root.entries():
        raise FileExistsError(
            f"{root} may hold records of participants who have left since it was written"
        )
    id_index_expr = f"int(array_position({cells.split_fields('header_line')}, '{ID_COLUMN}') - 1) AS place"
    id_indexes = dict(
        bucket.all_objects.selectExpr("object_key", id_index_expr)
        .filter("place >= 0")
        .collect()
    )
    id_index_lookup = local_lookup(
        bucket.spark, id_indexes.items(), "object_key string, place int"
    )
    id_cell_expr = f"IF(trim(record_text) = '', NULL, get({cells.split_fields('record_text')}, place)) AS cell"
    with_ids = (
        bucket.records_of(id_indexes)
        .join(id_index_lookup, "object_key")
        .selectExpr("*", id_cell_expr)
    )
    with_ids = with_ids.selectExpr(
        *bucket.records.columns, f"{cells.to_text('cell', WHO.marks)} AS participant_id"
    )

    participant_files = [key for key in id_indexes if key.partition("/")[2] == WHO.name]
    departed = _find_departed_participants(
        with_ids.filter(col("object_key").isin(participant_files))
    )
    flagged = salted_join(with_ids, departed, ["participant_id"], "record_pos", "left")
    flagged = materialize(flagged.drop("participant_id"))
    retained = flagged.filter("departed IS NULL").drop("departed")
    without_ids = bucket.records.filter(~col("object_key").isin(*id_indexes))
    copies = copy_objects(
        Bucket(bucket.all_objects, retained.unionByName(without_ids)),
        bucket.all_objects,
        root,
    )

    copy_stats = describe_copies(
        bucket.spark, [copy for copy in copies if copy.object_key in id_indexes]
    )
    removed_counts = flagged.groupBy("object_key").agg(
        count("departed").alias("n_removed")
    )
    return copy_stats.join(removed_counts, "object_key", "left").selectExpr(
        "object_key",
        "coalesce(n_removed, 0) AS n_removed",
        "n_records AS n_kept",
        "n_bytes",
    )


def _find_departed_participants(members: DataFrame) -> DataFrame:
    last_seen = F.max(substring_index("object_key", "/", 1)).alias("last_seen")
    participants = (
        drop_null_keys(members, "participant_id")
        .groupBy("participant_id")
        .agg(last_seen)
    )
    participants, metrics = materialize_with_metrics(
        participants, latest=F.max("last_seen")
    )
    return participants.filter(col("last_seen") != metrics["latest"]).selectExpr(
        "participant_id", "true AS departed"
    )
