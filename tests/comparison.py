"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(folder: str, sql: str) -> list[dict]:
    """Run `sql` in DuckDB against the Parquet tables in `folder` and return the rows as dicts."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so optimisations based on them are incorrect for columns containing NaN.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for table in Path(folder).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        names = [column[0] for column in result.description]
        return [dict(zip(names, row)) for row in result.fetchall()]


def spark_rows(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match on the columns of `expected`, ignoring order and comparing floats with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}, such as {actual[:10]}"
    if not expected:
        return
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=lambda name: name in float_columns)

    def sort_rows(rows: list[dict]) -> list[list]:
        return sorted(([row[name] for name in columns] for row in rows), key=_sort_key)

    for left, right in zip(sort_rows(actual), sort_rows(expected)):
        assert _values_equal(
            left, right
        ), f"{dict(zip(columns, left))} instead of {dict(zip(columns, right))}"


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    if isinstance(value, dict):
        return (1, [(key, _sort_key(item)) for key, item in sorted(value.items())])
    return (1, list(map(_sort_key, value)) if isinstance(value, list) else value)


def _values_equal(left: object, right: object) -> bool:
    if type(left) is not type(right):
        return False
    if isinstance(left, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, dict):
        return left.keys() == right.keys() and all(
            _values_equal(left[key], right[key]) for key in left
        )
    return left == right
