from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from cohort_catalog.llm import frames
from tests.support import settings


@pytest.fixture
def too_large_to_broadcast(spark, monkeypatch) -> Iterator[None]:
    """Disable the broadcast thresholds so every lookup uses its large-corpus code path."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def without_python(monkeypatch) -> Iterator[None]:
    """Fail the test if the physical plan of any written or collected DataFrame has a Python UDF or a keyless join."""
    plans = []

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(DataFrame, "collect", with_plan_capture(DataFrame.collect))
    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_capture(DataFrame.write.fget))
    )
    yield
    assert plans
    assert not re.findall(
        r"EvalPython|InArrow|InPandas|CartesianProduct|NestedLoopJoin", "".join(plans)
    )
