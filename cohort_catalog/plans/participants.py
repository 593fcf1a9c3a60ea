"""Participant and fact tables, with private source ids replaced by surrogate keys based on file position.

This is pseudonymization, not anonymization: anyone with the source file can reverse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohort_catalog.operators.frames import materialize
from cohort_catalog.operators.numbering import number_rows
from cohort_catalog.operators.relational import drop_null_keys
from cohort_catalog.operators.skew import salted_join
from cohort_catalog.sources.release import Release

# Maps each participant attribute's source column to its published name.
PUBLISHED_NAMES = {
    "gender": "gender_group",
    "age_group_at1a": "age_group_at_1a",
    "age_group_at2a": "age_group_at_2a",
    "age_group_at3a": "age_group_at_3a",
    "date_of_birth": "year_of_birth",
    "subcohortgwas": "subcohortgwas_group",
    "subcohortugli": "subcohortugli_group",
    "subcohortdeep": "subcohortdeep_group",
    "subcohortdag3": "subcohortdag3_group",
}


def numbered_participants(release: Release, *columns: str) -> DataFrame:
    """Return every source row with `ll_nr` and `columns`. Never publish this: it still contains `participant_id`."""
    participants = release.who.select(
        *release.scope, "row_pos", "participant_id", *columns
    )
    return number_rows(participants, ["row_pos"], "ll_nr", within=release.scope)


def who(participants: DataFrame) -> DataFrame:
    return participants.drop("participant_id").withColumnsRenamed(PUBLISHED_NAMES)


def rekey_facts(
    facts: DataFrame, participants: DataFrame, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Replace `participant_id` with `ll_nr`. Unmatched facts are dropped; duplicate ids produce one row per match."""
    keys = [*scope, "participant_id"]
    matched = salted_join(
        drop_null_keys(facts, *keys),
        participants.select(*keys, "ll_nr"),
        keys,
        spread_by="row_pos",
    )
    return matched.drop("participant_id")


def numbered_facts(release: Release, participants: DataFrame) -> DataFrame:
    """Build the `who_when` table, numbering facts in order of participant and then their own `row_pos`."""
    # Materialize first, or sampling for the sort would run the join a second time.
    facts = materialize(rekey_facts(release.whowhen, participants, release.scope))
    return number_rows(facts, ["ll_nr", "row_pos"], within=release.scope)
