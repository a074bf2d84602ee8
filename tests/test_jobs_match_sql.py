"""Check that every job with a reference SQL query returns the same columns and rows as that query.

Each job runs on realistic, edge-case and empty datasets. The edge-case dataset runs with broadcast
joins disabled and in a different session time zone.
"""

import importlib
import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from dockcast.plans.catalog import JOBS
from tests.support import (
    DST_TIMEZONE_CONF,
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_same_rows,
)


def _load_sql_query(name: str) -> str | None:
    module_name = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


SQL_QUERIES = {name: _load_sql_query(name) for name in JOBS if _load_sql_query(name)}

CASES = [
    (name, dataset)
    for name in JOBS
    for dataset in ("small", "awkward", "empty")
    if name in SQL_QUERIES
]
CASES += [(name, "empty") for name in JOBS if name not in SQL_QUERIES]


def check(session: SparkSession, name: str, folder: str) -> None:
    result_df = JOBS[name](session, folder)
    if name in SQL_QUERIES:
        assert_matches_sql(result_df, folder, SQL_QUERIES[name])
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def checks(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases in a thread pool, since small jobs spend most of their time waiting."""
    edge_case_session = spark.newSession()
    for key, value in (NO_BROADCAST_CONF | DST_TIMEZONE_CONF).items():
        edge_case_session.conf.set(key, value)
    selected_cases = [
        test.callspec.params["case"]
        for test in request.session.items
        if test.function is test_job
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, dataset): pool.submit(
            check,
            edge_case_session if dataset == "awkward" else spark,
            name,
            request.getfixturevalue(dataset),
        )
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job(checks, case):
    checks[case].result()


@pytest.mark.parametrize(
    "other",
    [[], [(1, 0.5)] * 2, [(1, 0.500001)], [(1, None)], [(2, 0.5)], [(1, float("nan"))]],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 0.5)], other)
