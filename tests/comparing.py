"""Helpers for comparing results as multisets, against each other or their SQL statements."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from isotick.sources.archive import TABLE_SCHEMAS
from isotick.statements import load_statement

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert rows match in any order, counting duplicates, with float tolerance and NaN == NaN."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            is_equal
        ), f"{actual_row} != {expected_row}, of {len(actual_rows)} and {len(expected_rows)} rows"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def open_database(archive_dir: str):
    """Open an in-process DuckDB connection with a view for each table in the archive."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        if (path := Path(archive_dir, f"{table_name}.parquet")).exists():
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{path}')"
            )
    return connection


def get_statement_rows(name: str, archive_dir: str) -> list[tuple]:
    with open_database(archive_dir) as connection:
        return connection.sql(load_statement(name)).fetchall()


def get_statement_columns(name: str, archive_dir: str) -> list[tuple[str, str]]:
    with open_database(archive_dir) as connection:
        schema_rows = connection.execute(f"DESCRIBE {load_statement(name)}").fetchall()
    types = [(column, data_type.lower()) for column, data_type, *_ in schema_rows]
    return [
        (column, SPARK_TYPE_NAMES.get(data_type, data_type))
        for column, data_type in types
    ]


def run_query(query: str, archive_dir: str, *dependencies: str) -> list[tuple]:
    """Run a query against the archive's tables and the statements named in ``dependencies``."""
    with open_database(archive_dir) as connection:
        for name in dependencies:
            connection.execute(f"CREATE TABLE {name} AS {load_statement(name)}")
        return connection.sql(query).fetchall()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_matches_statement(actual: DataFrame, name: str, archive_dir: str) -> int:
    """Assert the schema and rows match the SQL statement ``name``, and return the row count."""
    assert actual.dtypes == get_statement_columns(name, archive_dir)
    expected = get_statement_rows(name, archive_dir)
    assert_same_rows(actual, expected)
    return len(expected)


def run_queries_concurrently(
    request, query_runner: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``query_runner`` for the query of each selected test that uses the calling fixture.

    On small tables, Spark scheduling overhead dominates, so several queries run concurrently.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(query_runner, name) for name in names}


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float values first, so that rounding errors cannot reorder keyed rows."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(None if isinstance(value, float) else [value]) for value in row
        ]
        float_values = [value for value in row if isinstance(value, float)]
        return exact_values, [
            (1, 0.0) if math.isnan(value) else (0, value) for value in float_values
        ]

    return sorted(map(tuple, rows), key=sort_key)
