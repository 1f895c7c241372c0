import pytest

from crawlgraph.cli import discover_queries


@pytest.mark.parametrize("name", sorted(discover_queries()))
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert discover_queries()[name](spark, empty_dir).collect() == []
