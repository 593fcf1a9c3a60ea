"""Test that streaming results match single-batch results across micro-batches, a crash and late-arriving data."""

import pytest
from pyspark.errors import StreamingQueryException
from cohort_catalog.sources.layout import VARIABLE, WHATWHEN, WHOWHEN
from cohort_catalog.sources.release import parquet_release
from cohort_catalog.streaming import queries
from cohort_catalog.streaming.job import read_row_stream
from cohort_catalog.streaming.links import AssessmentCounts, FactRekeying, VariantLists
from tests import awkward
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    final_plan,
    settings,
)


def crash_after_second_batch(job, stream):
    """Fail after the second batch is written but before Spark commits it to the checkpoint, forcing a replay."""
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("the job was killed")

    job.apply = apply_and_crash
    with pytest.raises(StreamingQueryException, match="the job was killed"):
        job.catch_up(stream)


@pytest.mark.parametrize(
    ("query", "file", "make_job"),
    [
        (queries.stream_rekey_facts, WHOWHEN, FactRekeying),
        (queries.stream_assessment_counts, WHOWHEN, AssessmentCounts),
        (
            queries.stream_variant_lists,
            WHATWHEN,
            lambda job_dir, release: VariantLists(job_dir),
        ),
    ],
)
def test_row_streams_resume_without_data_loss_or_duplicates(
    spark, awkward_dir, work, tmp_path, query, file, make_job
):
    release = parquet_release(spark, awkward_dir)
    rows = getattr(release, file.table).collect()

    def write_and_stream(*parts):
        for part in parts:
            table = f"raw_{file.table}"
            awkward.write_rows(
                tmp_path / f"{table}.parquet" / f"{part}.parquet", table, rows[part::4]
            )
        return read_row_stream(spark, str(tmp_path), file, files_per_batch=1)

    crash_after_second_batch(make_job(work / "job", release), write_and_stream(0, 1, 2))
    job = (
        make_job(work / "job", release)
        .catch_up(write_and_stream(3))
        .catch_up(write_and_stream())
    )
    assert_matches_sql(query, job.table(), awkward_dir)
    if isinstance(job, FactRekeying):
        unmatched_df = release.whowhen.join(release.who, "participant_id", "left_anti")
        assert_same_rows(job.quarantine(), unmatched_df.select(release.whowhen.columns))
        assert (
            "participant_id"
            not in spark.read.parquet(str(job.folder / "facts")).columns
        )


@pytest.mark.parametrize(
    ("query", "file", "make_job", "step"),
    [
        (
            queries.stream_assessment_counts,
            WHOWHEN,
            AssessmentCounts,
            lambda job, batch_df: job.visits(batch_df, 99),
        ),
        (
            queries.stream_variant_lists,
            WHATWHEN,
            lambda job_dir, release: VariantLists(job_dir),
            VariantLists.merged,
        ),
    ],
)
def test_state_is_not_shuffled_after_twenty_batches_with_replay(
    spark, awkward_dir, work, tmp_path, query, file, make_job, step
):
    release = parquet_release(spark, awkward_dir)
    table = f"raw_{file.table}"
    rows = getattr(release, file.table).collect()
    for part in range(20):
        awkward.write_rows(
            tmp_path / f"{table}.parquet" / f"{part}.parquet", table, rows[part::20]
        )
    stream = read_row_stream(spark, str(tmp_path), file, files_per_batch=1)
    crash_after_second_batch(make_job(work / "the job", release), stream)
    job = make_job(work / "the job", release).catch_up(stream)
    assert_matches_sql(query, job.table(), awkward_dir)

    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": 13}):
        plan = final_plan(step(job, getattr(release, file.table))).splitlines()
    state_scan_indices = [i for i, line in enumerate(plan) if "Bucketed: true" in line]
    assert len(state_scan_indices) == (2 if file is WHOWHEN else 1)
    for scan_index in state_scan_indices:
        assert " Sort " in next(
            line
            for line in reversed(plan[:scan_index])
            if " Sort " in line or "Exchange" in line
        )
