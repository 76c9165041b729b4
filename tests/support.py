"""Helpers for building inputs and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb

from finpanel.catalog import all_queries
from finpanel.session import map_concurrently


class QueryResults:
    """Runs queries concurrently; a lookup returns the query's Arrow table or raises its error."""

    def __init__(self, spark, data_dir, names, queries=None):
        queries = queries or all_queries()

        def run_query(name):
            try:
                return queries[name](spark, data_dir).toArrow()
            except Exception as error:
                return error

        self.data_dir = data_dir
        self._outcomes = dict(
            zip(names, map_concurrently(spark, run_query, names), strict=True)
        )

    def __getitem__(self, name):
        if isinstance(self._outcomes[name], Exception):
            raise self._outcomes[name]
        return self._outcomes[name]


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_tuples(table):
    """Return the rows of a DataFrame or an Arrow table as plain tuples, preserving order."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual, expected):
    """Assert two lists of tuples match in any order, with 1e-9 relative tolerance for floats."""

    def sort_key(row):
        exact = [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        floats = [
            (value is None, float(f"{value or 0:.7g}"))
            for value in row
            if _is_float(value)
        ]
        return exact, floats

    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert all(
            _is_close(*pair) for pair in zip(left, right, strict=True)
        ), f"{left} != {right}"


def _is_float(value):
    return value is None or isinstance(value, float)


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as text."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
