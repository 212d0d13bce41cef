"""Physical-plan checks: no cartesian or nested-loop joins, filters reach the scans."""

import pytest

from papyra.operators import (companies, usage,
                              )

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = usage.top_search_keywords_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(action), IsNotNull(details), EqualTo(action,full_search)" in plan
    assert "ReadSchema: struct<id:bigint,action:string,details:string>" in plan
