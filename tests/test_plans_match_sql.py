"""Tests that every plan with a reference SQL query returns the same rows as that query."""

import pytest

from changeflow.plans import discover_plans, has_plain_sql, read_plain_sql
from changeflow.session import session_settings
from tests.helpers import SETTINGS_BY_LAKE, assert_matches_sql, run_cases_in_parallel

PLANS = discover_plans()


@pytest.fixture(scope="module", params=SETTINGS_BY_LAKE)
def comparisons(request, spark):
    lake_dir = request.getfixturevalue(request.param)
    with session_settings(spark, SETTINGS_BY_LAKE[request.param]):
        return run_cases_in_parallel(
            request,
            lambda name: assert_matches_sql(
                PLANS[name](spark, lake_dir), read_plain_sql(name), lake_dir
            ),
        )


@pytest.mark.parametrize("name", [name for name in PLANS if has_plain_sql(name)])
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()
