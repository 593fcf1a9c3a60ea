"""Test sketch-based cardinality estimates against exact counts."""

import pytest

from cohort_catalog.cohort import queries
from tests.support import connect_duckdb

PARTICIPATION_CTE = """
    WITH done AS (
        SELECT DISTINCT p.row_pos, variant_id FROM raw_who p JOIN raw_whowhen USING (participant_id)
        WHERE variant_id IS NOT NULL
    )
"""


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_counts(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(PARTICIPATION_CTE + sql).fetchall()


def assert_within_five_percent(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    for key, count in exact_counts.items():
        assert abs(estimates[key] - count) <= max(0.05 * count, 2) and (
            estimates[key] > 0
        ) == (count > 0), key


def test_participants_per_variant(spark, folder):
    estimates = dict(queries.approx_participants_by_variant(spark, folder).collect())
    assert_within_five_percent(
        estimates,
        dict(
            query_exact_counts(
                folder, "SELECT variant_id, count(*) FROM done GROUP BY ALL"
            )
        ),
    )


def test_participants_per_subsection(spark, folder):
    counts_sql = """
        SELECT name, count(DISTINCT row_pos)
        FROM (SELECT DISTINCT unnest([subsection_name, alt_subsection_name]) AS name, variant_id
              FROM raw_variable LEFT JOIN raw_whatwhen USING (variable_id))
        LEFT JOIN done USING (variant_id) WHERE name IS NOT NULL GROUP BY name
    """
    estimates = dict(queries.approx_participants_by_subsection(spark, folder).collect())
    assert_within_five_percent(estimates, dict(query_exact_counts(folder, counts_sql)))


def test_overlap_error_is_within_three_percent_of_union_size(spark, folder):
    participants_sql = "SELECT variant_id, list(row_pos) FROM done SEMI JOIN raw_variant USING (variant_id) GROUP BY ALL"
    participants = {
        variant_id: set(positions)
        for variant_id, positions in query_exact_counts(folder, participants_sql)
    }
    estimates = queries.approx_variant_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (a, b) for a in participants for b in participants if a < b
    )
    for a, b, estimate in estimates:
        overlap = len(participants[a] & participants[b])
        assert estimate >= 0 and abs(estimate - overlap) <= max(
            0.03 * (len(participants[a]) + len(participants[b]) - overlap), 2
        )
