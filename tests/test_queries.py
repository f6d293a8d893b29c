"""Tests for every query on sample, edge-case and empty data, against reference SQL if available."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from quietshelf.cli import available_queries
from quietshelf.plans import sql
from quietshelf.storage import scratch
from tests.support import (
    assert_same_rows,
    executed_plan,
    query_expected_result,
    write_tables,
)

QUERIES = available_queries()

# Summation order can change how this report's standard deviation rounds to two decimals.
ROUNDED_QUERIES = {"uk_publisher_performance"}

# Operators that do not scale: Cartesian joins and per-row Python execution.
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def descending_sort_key(column):
    return lambda row: (row[column] is None, -(row[column] or 0))


EXPECTED_SORT_ORDERS = {
    "master_dataset": descending_sort_key("engagement_score"),
    "uk_publisher_performance": descending_sort_key("avg_engagement"),
    "publisher_performance": descending_sort_key("avg_engagement"),
    "hidden_gems": descending_sort_key("bc_rating"),
    "hidden_gems_feed": descending_sort_key("community_rating"),
    "age_group_preferences": descending_sort_key("avg_rating"),
    "gem_confidence": descending_sort_key("rating_floor"),
    "rating_gap_favorites": lambda row: (row.favored_by, -abs(row.rating_difference)),
    "rating_histogram": lambda row: row.book_rating,
}


@pytest.fixture(scope="module")
def folders(samples, awkward_dir, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {
        "sample": str(samples / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Start the selected cases concurrently up front, since Spark is mostly idle on small tables.

    Captures the physical plans of all intermediate tables and of the final result.
    """
    original_store = scratch._store
    thread_state = threading.local()

    def recording_store(df, *args):
        getattr(thread_state, "plans", []).append(executed_plan(df))
        return original_store(df, *args)

    def run_query(dataset, query_name):
        thread_state.plans = []
        df = QUERIES[query_name](spark.newSession(), folders[dataset])
        return (
            df.columns,
            df.collect(),
            "\n".join([*thread_state.plans, executed_plan(df)]),
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [(params["tables"], params["name"]) for params in selected]
    pool = ThreadPoolExecutor(4)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "_store", recording_store)
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_result_and_plan(outcomes, folders, tables, name):
    columns, rows, plan = outcomes[tables, name].result()
    assert not [operator for operator in FORBIDDEN_PLAN_NODES if operator in plan]
    assert rows or tables == "empty"

    if sql.has_statement(name):
        expected = query_expected_result(folders[tables], name)
        assert columns == expected.columns
        assert_same_rows(
            rows, expected.fetchall(), 0.0101 if name in ROUNDED_QUERIES else 1e-9
        )

    if name in EXPECTED_SORT_ORDERS:
        sort_keys = list(map(EXPECTED_SORT_ORDERS[name], rows))
        assert sort_keys == sorted(sort_keys)
