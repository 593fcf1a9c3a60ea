"""Test each built-in query against its reference SQL on realistic, edge-case and empty tables.

Queries on the edge-case tables run with Spark settings that simulate large data.
"""

import re
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from cohort_catalog.expected import has_expected_sql
from cohort_catalog.ready_made import discover_queries
from tests import awkward
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, recorded_plans

QUERIES_WITH_EXPECTED_SQL = [
    query for query in discover_queries().values() if has_expected_sql(query)
]
QUERIES_WITHOUT_EXPECTED_SQL = [
    query for query in discover_queries().values() if not has_expected_sql(query)
]

UNSCALABLE_PLAN_PATTERNS = {
    "a join without keys": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a row-at-a-time Python function": r"BatchEvalPython",
    "a window over a whole table": r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
}


@pytest.fixture(scope="module")
def plans():
    with recorded_plans() as captured_plans:
        yield captured_plans


@pytest.fixture(scope="module")
def comparisons(request, spark, plans):
    """Start the selected comparisons concurrently before their tests, since one small query leaves most cores idle."""
    large_data_spark = spark.newSession()
    edge_case_dir = request.getfixturevalue("awkward_dir")
    for setting in LARGE_DATA_SETTINGS.items():
        large_data_spark.conf.set(*setting)

    def run_comparison(query, data_dir):
        assert_matches_sql(
            query,
            query(large_data_spark if data_dir == edge_case_dir else spark, data_dir),
            data_dir,
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.obj is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (params["query"], params["tables"]): pool.submit(
            run_comparison, params["query"], request.getfixturevalue(params["tables"])
        )
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_its_sql(comparisons, query, tables):
    comparisons[query, tables].result()


@pytest.mark.parametrize("step", UNSCALABLE_PLAN_PATTERNS)
def test_plans_contain_no_unscalable_operators(comparisons, plans, step):
    wait(comparisons.values())
    assert [
        plan for plan in plans if re.search(UNSCALABLE_PLAN_PATTERNS[step], plan)
    ] == []


def test_patterns_detect_unscalable_operators(spark):
    df = spark.range(9)
    spark.udf.register("same", lambda value: value, "long")
    unscalable_dfs = [
        df.crossJoin(df),
        df.selectExpr("same(id)"),
        df.selectExpr("rank() OVER (ORDER BY -id)"),
    ]
    for pattern, unscalable_df in zip(
        UNSCALABLE_PLAN_PATTERNS.values(), unscalable_dfs
    ):
        assert re.search(
            pattern, unscalable_df._jdf.queryExecution().executedPlan().toString()
        )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_EXPECTED_SQL)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
