"""Small helpers for building DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableaudit.functions.fields import is_nested
from tableaudit.functions.sql import literal, quote


def aggregate_by(
    df: DataFrame, by: Sequence[str] = (), /, **aggregations: str
) -> DataFrame:
    """Group by the `by` columns and compute one named SQL aggregate per keyword argument."""
    return df.groupBy(*map(quote, by)).agg(
        *(F.expr(f"{sql} AS {quote(name)}") for name, sql in aggregations.items())
    )


def with_sql_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace one column per keyword argument. Each SQL expression is evaluated against the input columns."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is safe to suffix: no column in `dfs` starts with it, ignoring case."""
    existing_names = [name.lower() for df in dfs for name in df.columns]
    while any(name.startswith(base_name.lower()) for name in existing_names):
        base_name = f"_{base_name}"
    return base_name


def row_hash_sql(df: DataFrame) -> str:
    """Return SQL for a row hash. Nested columns are excluded because maps and variants can't be hashed."""
    scalar_fields = [field for field in df.schema if not is_nested(field)]
    return (
        f"xxhash64({', '.join(['0', *(quote(field.name) for field in scalar_fields)])})"
    )


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames, prepending a `label_column` that holds the name of each row's source."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {quote(label_column)}", "*")
        for name, df in dfs.items()
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as ledger entries. Uses Arrow, so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
