"""Test built-in queries against reference SQL on typical and edge-case data, and on empty input."""

from __future__ import annotations

import pytest

from idcohort.catalog import discover_queries
from tests.comparison import assert_matches_sql, sql_file

QUERIES = list(discover_queries().values())
QUERIES_WITH_SQL = [query for query in QUERIES if sql_file(query).exists()]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), sql_file(query).read_text(), tables)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcasts(
    spark, configure, odd_tables, query
):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    result = query(spark, odd_tables)
    assert_matches_sql(result, sql_file(query).read_text(), odd_tables)


@pytest.mark.parametrize("query", QUERIES)
def test_returns_no_rows_for_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
