"""Test resuming a multi-stage run after a failure."""

import pytest

from cohort_catalog.llm.stages import run_stages, read_stage_row_counts
from cohort_catalog.operators.frames import write_table
from tests.support import assert_same_rows


def even(rows):
    return rows.filter("id % 2 = 0")


def low(rows):
    return rows.filter("id < 10")


def failing_midway(rows):
    return rows.selectExpr("IF(id = 50, raise_error('stopped midway'), id) AS id")


def not_to_be_run(rows):
    pytest.fail("a finished stage was run again")


@pytest.fixture
def numbers(spark, work):
    return write_table(spark.range(100, numPartitions=4), work / "numbers")


def test_failed_run_resumes_after_last_completed_stage(numbers, work):
    run_dir = work / "run [1]"
    with pytest.raises(Exception, match="stopped midway"):
        run_stages(numbers, [("even", even), ("low", failing_midway)], run_dir)
    assert read_stage_row_counts(run_dir) == {"even": 50}

    for last_stage in (low, not_to_be_run):
        result_df = run_stages(
            numbers, [("even", not_to_be_run), ("low", last_stage)], run_dir
        )
        assert_same_rows(result_df, [(0,), (2,), (4,), (6,), (8,)])
    assert list(read_stage_row_counts(run_dir).items()) == [("even", 50), ("low", 5)]


def test_resume_rejects_different_input_or_stages(spark, numbers, work):
    run_stages(numbers, [("even", even)], work / "run")
    other_df = write_table(spark.range(7), work / "others")
    for input_df, stages in [
        (other_df, [("even", even)]),
        (numbers, [("low", low), ("even", even)]),
    ]:
        with pytest.raises(ValueError, match="choose a new folder"):
            run_stages(input_df, stages, work / "run")
    assert read_stage_row_counts(work / "run") == {"even": 50}
