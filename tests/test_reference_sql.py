"""Check every query that has reference SQL against it, on generated, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tagscope.plans.catalog import get_all_queries
from tests.support import assert_matches_sql, get_reference_sql

QUERIES = {
    name: query for name, query in get_all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, any_dir):
    """Yield a future per selected comparison. They run concurrently because each alone leaves most cores idle."""

    def compare_with_reference(query) -> None:
        assert_matches_sql(query(spark, any_dir), get_reference_sql(query), any_dir)

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(compare_with_reference, query)
        for name, query in QUERIES.items()
        if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
