"""Compare each query's result with its reference SQL."""

import importlib
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from quotabook.queries import streams
from quotabook.queries.catalog import all_queries
from tests import settings
from tests.comparing import assert_same_rows, run_sql

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
# Streaming queries run against the edge-case tables in their own tests, which also cover stops and restarts.
BATCH_QUERIES = [
    name for name in STATEMENTS if QUERIES[name].__module__ != streams.__name__
]


def run_queries(spark, data_dir: str, query_names: Iterable[str]) -> dict[str, Future]:
    """Return a future of each query's rows and physical plan.

    Queries run concurrently because a single query leaves most cores idle on tables this small.
    """

    def run_query(name: str) -> tuple[pa.Table, str]:
        result_df = QUERIES[name](spark, data_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name) for name in reversed(list(query_names))
        }


@pytest.fixture(scope="module")
def on_sample_tables(spark, sample_folder) -> dict[str, Future]:
    return run_queries(spark, sample_folder, STATEMENTS)


@pytest.fixture(scope="module")
def on_unruly_tables(spark, unruly_folder) -> dict[str, Future]:
    with settings.applied(
        spark, settings.LARGE_DATA_SETTINGS | settings.NON_UTC_SETTINGS
    ):
        return run_queries(spark, unruly_folder, BATCH_QUERIES)


def check(future: Future, reference_sql: str, data_dir: str) -> None:
    (actual, physical_plan), expected = future.result(), run_sql(
        reference_sql, data_dir
    )
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    for slow_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert slow_operator not in physical_plan


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_sample_tables(on_sample_tables, sample_folder, name):
    check(on_sample_tables[name], STATEMENTS[name], sample_folder)


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_query_matches_sql_on_edge_case_tables(on_unruly_tables, unruly_folder, name):
    check(on_unruly_tables[name], STATEMENTS[name], unruly_folder)
