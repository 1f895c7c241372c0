"""Check that each query with a reference SQL file returns the same result as running that file in DuckDB."""

from pathlib import Path

import duckdb
import pytest

import crawlgraph
from crawlgraph.cli import discover_queries
from crawlgraph.sources.tables import TABLE_SCHEMAS, table_path
from tests.helpers import assert_same_rows

SQL_FILES = {
    path.stem: path for path in Path(crawlgraph.__file__).parent.glob("*/sql/*.sql")
}


def run_sql(name, data_dir):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        result = connection.execute(SQL_FILES[name].read_text("utf-8"))
        return [column[0] for column in result.description], result.fetchall()


@pytest.mark.parametrize("name", sorted(SQL_FILES.keys() & discover_queries().keys()))
def test_query_matches_reference_sql(spark, store_dir, name):
    result_df = discover_queries()[name](spark, store_dir)
    expected_columns, expected_rows = run_sql(name, store_dir)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)
