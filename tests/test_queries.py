"""Tests comparing each query with its reference SQL on typical, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from halfstar.queries.registry import all_queries
from tests.support import assert_same_rows, get_physical_plan, run_sql

QUERIES = all_queries()
SESSIONS = {
    "small_data": "spark",
    "awkward_data": "spark_at_scale",
    "empty_data": "spark",
}
EMPTY_INPUT_ROW_COUNTS = {
    "approx_activity_quantiles": 5,
    "bootstrap_error_interval": 1,
    "joint_full_model": 2,
    "search_best_lambda": 1,
}


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def outcomes(request):
    """Run the selected cases concurrently, since a single query on tables this small leaves most cores idle."""

    def run_query(name, session, folder):
        result = QUERIES[name](session, folder)
        return result.toArrow(), get_physical_plan(result)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query,
            case["name"],
            request.getfixturevalue(SESSIONS[case["data"]]),
            request.getfixturevalue(case["data"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
@pytest.mark.parametrize("data", SESSIONS)
def test_query_matches_reference_sql(name, data, outcomes, request):
    result, plan = outcomes[name, data].result()
    assert_same_rows(
        result, run_sql(request.getfixturevalue(data), get_reference_sql(name))
    )
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
