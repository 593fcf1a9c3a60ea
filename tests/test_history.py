"""Test the persisted variable history (SCD Type 2)."""

import pytest

from cohort_catalog.history.changes import VariableHistory
from cohort_catalog.operators.frames import local_table
from cohort_catalog.sources.release import Release, parquet_schema
from tests.support import assert_same_rows


def make_release(spark, names_by_id):
    rows = [
        (row_pos, variable_id, name)
        for row_pos, (variable_id, name) in enumerate(names_by_id.items())
    ]
    return Release(
        spark, lambda source: local_table(spark, rows, parquet_schema(source))
    )


def test_merge_opens_and_closes_versions_and_is_idempotent(spark, work):
    releases = {
        "r1": {1: "a", 2: None, 3: "c"},
        "r2": {1: "changed", 2: None},
        "r3": {1: "changed", 2: None, 3: "c"},
    }
    for release_name in ["r1", "r2", "r2", "r3", "r1", "r3"]:
        VariableHistory(work).merge(
            release_name, make_release(spark, releases[release_name])
        )
    assert_same_rows(
        VariableHistory(work)
        .table()
        .select("variable_id", "valid_from", "valid_to", "name"),
        [
            (1, "r1", "r2", "a"),
            (1, "r2", None, "changed"),
            (2, "r1", None, None),
            (3, "r1", "r2", "c"),
            (3, "r3", None, "c"),
        ],
    )
    with pytest.raises(ValueError, match="comes before r3"):
        VariableHistory(work).merge("r2b", make_release(spark, {}))
