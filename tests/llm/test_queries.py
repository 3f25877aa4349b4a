"""Tests for the built-in corpus queries against their reference SQL and on empty tables."""

import inspect

import pytest

from idcohort.dataset import Dataset
from idcohort.llm import queries
from tests.comparison import assert_matches_sql, sql_file

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tables, tmp_path_factory):
    source_dataset = Dataset(spark, tables)
    empty_dataset = Dataset(spark, str(tmp_path_factory.mktemp("corpus")))
    for name in ("documents", "embeddings", "pages", "benchmark"):
        source_dataset.table(name).limit(0).write.parquet(empty_dataset.path(name))
    return empty_dataset.folder


@pytest.mark.parametrize(
    "query", [query for query in QUERIES if sql_file(query).exists()]
)
def test_matches_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), sql_file(query).read_text(), tables)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_produces_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
