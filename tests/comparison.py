"""Helpers for comparing a query's result with its reference SQL, executed in DuckDB."""

from __future__ import annotations

import inspect
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from idcohort.catalog import Query


def sql_file(query: Query) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL with each table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _to_rows(run_sql(sql, data_dir))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match, ignoring row order but counting duplicates."""
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result_df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(_to_rows(result_df.toArrow()), _to_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_equal, actual_row, expected_row)
        ), (actual_row, expected_row)


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple[str, str]:
    exact_values = [
        value for value in row if not isinstance(value, float) and value is not None
    ]
    return repr(exact_values), repr(tuple(row))


def _equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
