"""Test TSV exports and non-destructive directory replacement."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from cohort_catalog.model import ENTITIES
from cohort_catalog.operators.frames import local_table
from cohort_catalog.plans import queries
from cohort_catalog.sinks.tsv import export_tsv, read_export
from cohort_catalog.storage import CHECKPOINT_SETTING, new_workspace
from tests import awkward
from tests.support import as_cell, assert_same_rows, local_path, settings, read_tsv_rows

VALUES = (
    st.none()
    | st.text()
    | st.text('\t\r\n"\\ #\0﻿ a')
    | st.sampled_from([*awkward.TEXTS, "NA"])
)


@given(
    st.lists(
        st.tuples(VALUES, st.none() | st.integers(-(2**63), 2**63 - 1), VALUES),
        min_size=60,
    )
)
def test_values_round_trip_through_tsv(spark, work, rows):
    rows += [(None, None, None), (" ", None, " "), ("x" * 100_000, 1, "")]
    path = export_tsv(local_table(spark, rows, "a string, n bigint, b string"), work)
    assert_same_rows(read_export(work), [(a or None, n, b or None) for a, n, b in rows])
    assert_same_rows(
        read_tsv_rows(path)[1],
        [["" if value is None else str(value) for value in row] for row in rows],
    )


def test_export_replaces_previous_export_only_on_success(spark, work):
    export_tsv(spark.range(3), work)
    export_tsv(spark.range(5, 7), work)
    with pytest.raises(PySparkException):
        export_tsv(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id"),
            work,
        )
    assert_same_rows(read_export(work), [(5,), (6,)])


def test_staging_cleanup_removes_only_leftover_staged_files(work, tmp_path):
    (tmp_path / "theirs").write_text("kept")
    with work.staging() as staging:
        (staging / "wanted").write_text("moved")
        (staging / "unwanted").write_text("left")
        (staging / "wanted").move_to(work / "wanted")
        with pytest.raises(FileExistsError):
            (staging / "unwanted").move_to(work / "theirs")
    assert {path.name: path.read_text() for path in tmp_path.glob("[!.]*")} == {
        "theirs": "kept",
        "wanted": "moved",
    }


def test_workspaces_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {CHECKPOINT_SETTING: tmp_path}):
            first, second = (local_path(new_workspace(spark, "run")) for _ in range(2))
    assert first != second and first.is_relative_to(tmp_path)


@pytest.mark.parametrize("entity", ENTITIES)
def test_built_table_is_written_to_output_dir(spark, awkward_dir, work, entity):
    df = getattr(queries, f"build_{entity}")(spark, awkward_dir, str(work))
    header, rows = read_tsv_rows(work / entity)
    assert header == ENTITIES[entity].columns
    assert_same_rows(rows, [list(map(as_cell, row)) for row in df.collect()])


def test_code_lists_are_written_to_separate_dirs(spark, awkward_dir, work):
    combined_rows = queries.build_code_lists(spark, awkward_dir, str(work)).collect()
    written_rows = [
        (entity, *row)
        for entity, path in work.subfolders().items()
        for row in read_tsv_rows(path)[1]
    ]
    assert_same_rows(written_rows, [list(map(as_cell, row)) for row in combined_rows])
