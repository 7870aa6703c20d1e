"""Concurrent execution of parametrised test cases, since small queries are latency-bound."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from matchform.plans import tables
from matchform.plans.inputs import Query

# These queries overwrite the same catalog tables, so they must run serially.
_CATALOG_QUERIES = (
    tables.build_all_tables,
    tables.publish_exported_tables,
    tables.run_sql,
)


def prefetch_query_results(
    request: pytest.FixtureRequest, action: Callable[[Query], object]
) -> Iterator[dict[Query, Future]]:
    """Submit ``action`` for the ``query`` of each test using the calling fixture; yield futures."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    queries = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(4) as parallel_pool, ThreadPoolExecutor(1) as serial_pool:
        yield {
            query: (serial_pool if query in _CATALOG_QUERIES else parallel_pool).submit(
                action, query
            )
            for query in queries
        }
