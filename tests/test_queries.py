"""Check each catalog query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.sql_check import assert_matches_sql
from tillstream.plans.catalog import all_queries
from tillstream.plans.statements import load_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if load_sql(query)
}
MAX_CONCURRENT_QUERIES = 4


@pytest.fixture(scope="module", params=["awkward_dir", "empty_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Map each selected query to a future. Queries run concurrently because a small job leaves most cores idle."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in dict.fromkeys(selected_queries)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL.values(), ids=list(QUERIES_WITH_SQL))
def test_query_matches_reference_sql(query, data_dir, results):
    assert_matches_sql(results[query].result(), query, data_dir)
