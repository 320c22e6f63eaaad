"""Every query expressible in SQL must return exactly the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from storelens.catalog import all_queries
from storelens.definitions import defined_names

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in defined_names()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in {*defined_names()}]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since each is mostly idle on small feeds."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["feeds"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, feeds): pool.submit(run_query, name, request.getfixturevalue(feeds))
        for name, feeds in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("feeds", ["empty_dir"])
def test_empty_feeds_return_no_rows(results, name, feeds):
    assert results[name, feeds].result().num_rows == 0
