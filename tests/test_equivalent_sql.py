"""Check each query that has a SQL equivalent against the result of that SQL in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from matchledger.catalog import all_queries
from matchledger.operators.joins import BROADCAST_ROWS
from matchledger.operators.ordered import MIN_BLOCK_ROWS_CONF
from matchledger.sources.ranges import PART_ROWS_CONF
from matchledger.sql import equivalent_sql
from tests.awkward import generate_edge_case_tables, write_data_folder
from tests.compare import assert_same_table, run_sql

QUERIES = {
    name: query for name, query in all_queries().items() if equivalent_sql(query)
}


@pytest.fixture(scope="module", params=["sf0.001", "awkward"])
def data_dir(request, spark, data_root, tmp_path_factory) -> Iterator[str]:
    """Yield the data path. Edge-case runs split or salt skewed keys and use small partitions."""
    if request.param == "awkward":
        thresholds = {MIN_BLOCK_ROWS_CONF: 8, PART_ROWS_CONF: 8, BROADCAST_ROWS: 0}
        for conf_key, row_count in thresholds.items():
            spark.conf.set(conf_key, row_count)
        yield write_data_folder(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        )
        for conf_key in thresholds:
            spark.conf.unset(conf_key)
    else:
        yield str(data_root / request.param)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def compare_with_sql(name: str) -> None:
        query = QUERIES[name]
        assert_same_table(
            query(spark, data_dir), run_sql(equivalent_sql(query), data_dir)
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(compare_with_sql, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()
