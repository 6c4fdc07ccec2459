"""Test that text queries expressible in SQL match their equivalent SQL run in DuckDB."""

import pytest

from matchledger.llm import queries
from matchledger.sql import equivalent_sql
from tests.compare import assert_same_table, run_sql


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.near_duplicates]
)
def test_query_matches_equivalent_sql(spark, data_root, query):
    data_dir = str(data_root / "sf0.01")
    assert_same_table(query(spark, data_dir), run_sql(equivalent_sql(query), data_dir))
