"""Compare each built-in query with the DuckDB reference SQL named after it."""

import pkgutil
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tableaudit import queries
from tests.comparison import assert_same_rows, duckdb_rows, spark_rows
from tests.helpers import physical_plan

# Allowed (relative, absolute) error of approximate distinct counts against the exact count.
ESTIMATE_TOLERANCES = {
    "profile_approx_distinct": (0.2, 2),
    "profile_daily_batches": (0.3, 4),
    "profile_incremental": (0.05, 2),
}


def get_query_sql_pairs() -> list:
    pairs = []
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name.endswith("_sql") and module_info.name != "shared_sql":
            query_module = import_module(
                f"{queries.__name__}.{module_info.name.removesuffix('_sql')}"
            )
            for constant_name, sql in vars(
                import_module(f"{queries.__name__}.{module_info.name}")
            ).items():
                if constant_name.endswith("_SQL"):
                    query_name = constant_name.removesuffix("_SQL").lower()
                    pairs.append(
                        pytest.param(
                            getattr(query_module, query_name), sql, id=query_name
                        )
                    )
    return pairs


@pytest.fixture(scope="module")
def outcomes(request, spark, sf_dir) -> dict[Callable, Future]:
    """Run the selected queries concurrently, since query planning dominates runtime at this data size."""

    def run_query(query: Callable, sql: str) -> tuple:
        result_df = query(spark, sf_dir)
        return result_df, spark_rows(result_df), duckdb_rows(sf_dir, sql)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            case["query"]: pool.submit(run_query, **case) for case in selected_cases
        }


@pytest.mark.parametrize(("query", "sql"), get_query_sql_pairs())
def test_query_matches_reference_sql(outcomes, query, sql):
    result_df, actual, expected = outcomes[query].result()
    plan = physical_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
        if node in plan
    ]

    assert expected, sql
    if query.__name__ in ESTIMATE_TOLERANCES:
        rtol, atol = ESTIMATE_TOLERANCES[query.__name__]
        group = result_df.columns[0]
        exact = {
            (row[group], row["column_name"]): row.pop("exact_distinct")
            for row in expected
        }
        for row in actual:
            assert row["approx_distinct"] == pytest.approx(
                exact[row[group], row["column_name"]], rel=rtol, abs=atol
            )
    assert_same_rows(actual, expected)
