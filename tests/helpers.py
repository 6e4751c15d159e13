"""Shared test helpers."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime

from pyspark.sql import DataFrame

from tableaudit.session import settings
from tests.comparison import assert_same_rows, spark_rows

NAN, INF = math.nan, math.inf


def march_datetime(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, minute)


def assert_rows(df: DataFrame, columns: str, *expected: tuple) -> None:
    """Assert that `df` has exactly the `expected` rows in the comma-separated `columns`, ignoring row order."""
    names = [name.strip() for name in columns.split(",")]
    assert_same_rows(
        spark_rows(df), [dict(zip(names, row, strict=True)) for row in expected]
    )


def assert_same_table(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_same_rows(spark_rows(actual), spark_rows(expected))


def assert_proportion(count: int, total: int, probability: float) -> None:
    """Assert that `count` is within five standard deviations of its expected value for `total` independent trials."""
    assert abs(count - total * probability) <= 5 * math.sqrt(total * probability) + 1


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout, settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "999"}
    ):
        df.explain()
    return stdout.getvalue()
