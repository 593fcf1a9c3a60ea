"""Reports on the published catalogue must agree with the same reports on its source files."""

import pytest
from cohort_catalog.cli import main
from cohort_catalog.cohort.queries import count_cohort
from tests.support import assert_matches_sql


def test_cli_lists_and_runs_predefined_queries(spark, sample_dir, tmp_path, capsys):
    assert main(["list"]) == 0 and "count_cohort" in capsys.readouterr().out
    assert (
        main(
            ["query", "count_cohort", sample_dir, "--output", str(tmp_path / "result")]
        )
        == 0
    )
    assert_matches_sql(
        count_cohort, spark.read.parquet(str(tmp_path / "result")), sample_dir
    )
