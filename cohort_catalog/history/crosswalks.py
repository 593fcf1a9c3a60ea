"""Crosswalks for generated ids, which are positional and shift whenever the data changes between releases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cohort_catalog.operators.relational import drop_null_keys
from cohort_catalog.plans.filing import subsection_ids
from cohort_catalog.plans.participants import numbered_participants
from cohort_catalog.sources.csv_files import CsvFiles


def map_subsections_to_latest(files: CsvFiles) -> DataFrame:
    """Map each older release's subsections to their ids in the latest release: `release, id, name, latest_id`."""
    subsections = subsection_ids(files.side_by_side())
    is_latest = col("release").isin(files.releases[-1:])
    latest = subsections.filter(is_latest).selectExpr("name", "id AS latest_id")
    return (
        subsections.filter(~is_latest)
        .join(latest, "name", "left")
        .select("release", "id", "name", "latest_id")
    )


def map_participants_to_latest(files: CsvFiles) -> DataFrame:
    """Map participant numbers between the last two releases: `old_ll_nr, new_ll_nr, status`.

    Participant ids are omitted from the output. For a duplicated id, the lowest number is used.
    """
    release_pair = files.releases[-2:] if len(files.releases) > 1 else []
    participants = numbered_participants(files.of_releases(release_pair).side_by_side())
    is_latest = col("release").isin(release_pair[-1:])
    crosswalk = (
        drop_null_keys(participants, "participant_id")
        .groupBy("participant_id")
        .agg(
            F.min(when(~is_latest, col("ll_nr"))).alias("old_ll_nr"),
            F.min(when(is_latest, col("ll_nr"))).alias("new_ll_nr"),
        )
    )
    return crosswalk.selectExpr(
        "old_ll_nr",
        "new_ll_nr",
        """CASE WHEN old_ll_nr IS NULL THEN 'joined'
                WHEN new_ll_nr IS NULL THEN 'left'
                WHEN old_ll_nr = new_ll_nr THEN 'same'
                ELSE 'moved'
           END AS status""",
    )
