"""Column statistics for tables of any schema."""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DecimalType, StructField

from tableaudit.functions.fields import is_integer, is_nested, is_numeric, is_text
from tableaudit.functions.numbers import (
    finite_or_null,
    is_integral_text,
    is_numeric_text,
)
from tableaudit.functions.sql import is_in, literal, quote, record, count_where
from tableaudit.operators.frames import with_sql_columns, aggregate_by, union_all
from tableaudit.operators.pieces import BucketedRows
from tableaudit.schemas import WHOLE_TABLE

# Value classes used for type inference. Ties between class counts are broken in this order.
VALUE_CLASSES = ("String", "Integral", "Fractional", "Boolean")
CLASS_METRIC_PREFIX = "Histogram.abs."

# Map each statistic to its metric name in a stored profile, for all columns and for numeric columns respectively.
COLUMN_METRICS = {
    "completeness": "Completeness",
    "approx_distinct": "ApproxCountDistinct",
    "n_unknown": "Histogram.abs.Unknown",
    "n_integral": "Histogram.abs.Integral",
    "n_fractional": "Histogram.abs.Fractional",
    "n_boolean": "Histogram.abs.Boolean",
    "n_string": "Histogram.abs.String",
}
NUMERIC_METRICS = {"minimum": "Minimum", "maximum": "Maximum", "mean": "Mean"}

# Wider tables are profiled in column batches, one scan per batch, to keep the generated code small.
COLUMNS_PER_SCAN = 24
# 2^14 HyperLogLog registers estimate a distinct count with a standard error below 1%.
SKETCH_PRECISION = 14
_DIGEST_LENGTH = 64


def compute_column_statistics(
    df: DataFrame, statistics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `column_name` and the requested `statistics` for each `by` group and non-grouping column of `df`.

    All columns: row_count, non_null_rows, completeness, approx_distinct, distinct_sketch and the value class counts
    n_unknown (nulls), n_integral, n_fractional, n_boolean and n_string.
    Numeric columns (null for other types): minimum, maximum, mean, total, stddev and, excluding NaN and
    infinities, finite_values, finite_mean and finite_stddev.
    """
    batch_dfs = []
    for fields in batched(
        (field for field in df.schema if field.name not in by), COLUMNS_PER_SCAN
    ):
        structs_sql = ", ".join(_statistics_sql(field, statistics) for field in fields)
        batch_dfs.append(
            aggregate_by(df, by, _columns=f"array({structs_sql})").selectExpr(
                *map(quote, by), "inline(_columns)"
            )
        )
    return union_all(batch_dfs)


def profile_table(df: DataFrame) -> DataFrame:
    """Return the profile in its storage format: column_name, metric_name and metric_value, with Size under '*'."""

    def metric_sql(column_name: str, name: str, statistic: str, condition: str) -> str:
        value = f"double({statistic})"
        return record(
            column_name=column_name,
            metric_name=literal(name),
            metric_value=value,
            applies=condition,
        )

    numeric_filter = is_in(
        "column_name", [field.name for field in df.schema if is_numeric(field)]
    )
    metrics = [
        metric_sql(
            literal(WHOLE_TABLE),
            "Size",
            "row_count",
            f"column_name = {literal(df.columns[0])}",
        )
    ]
    metrics += [
        metric_sql("column_name", name, key, f"{key} IS NOT NULL")
        for key, name in COLUMN_METRICS.items()
    ]
    metrics += [
        metric_sql("column_name", name, key, numeric_filter)
        for key, name in NUMERIC_METRICS.items()
    ]
    stats_df = compute_column_statistics(
        df, ["row_count", *COLUMN_METRICS, *NUMERIC_METRICS]
    )
    return (
        stats_df.selectExpr(f"inline(array({', '.join(metrics)}))")
        .filter("applies")
        .drop("applies")
    )


def exact_profile(df: DataFrame) -> DataFrame:
    """Return a profile with exact distinct counts (null for nested columns). An empty table yields no rows."""
    profile_df = compute_column_statistics(
        df, ["row_count", "completeness", *NUMERIC_METRICS]
    ).filter("row_count > 0")
    return profile_df.join(
        compute_frequency_statistics(df), "column_name", "left"
    ).select(
        "column_name", "row_count", "completeness", "distinct_count", *NUMERIC_METRICS
    )


def spread(df: DataFrame) -> DataFrame:
    """Return the mean and population standard deviation of each numeric column's finite values."""
    stats_df = compute_column_statistics(
        df, ["finite_values", "non_finite_values", "finite_mean", "finite_stddev"]
    )
    return stats_df.filter("finite_values IS NOT NULL").withColumnsRenamed(
        {"finite_mean": "mean", "finite_stddev": "stddev"}
    )


def inferred_types(df: DataFrame) -> DataFrame:
    """Infer each string column's type from its most common value class, and count the values of other classes."""
    text_columns = [field.name for field in df.schema if is_text(field)]
    count_columns = {name: f"n_{name.lower()}" for name in VALUE_CLASSES}
    stats_df = compute_column_statistics(
        df.select(*map(quote, text_columns)) if text_columns else df,
        ["non_null_rows", *count_columns.values()],
    )
    return stats_df.filter(is_in("column_name", text_columns)).selectExpr(
        "column_name",
        f"{majority_class_sql(count_columns)} AS inferred_type",
        "non_null_rows",
        f"non_null_rows - greatest({', '.join(count_columns.values())}) AS off_type_rows",
    )


def majority_class_sql(count_exprs: Mapping[str, str]) -> str:
    """Build SQL that returns the most common value class, or 'Unknown' if no count is above 0."""
    max_count = f"greatest({', '.join(count_exprs.values())}, 0)"
    cases = " ".join(
        f"WHEN {count_exprs[name]} THEN {literal(name)}" for name in VALUE_CLASSES
    )
    return f"CASE {max_count} WHEN 0 THEN 'Unknown' {cases} END"


def compute_frequency_statistics(df: DataFrame) -> DataFrame:
    """Compute exact non_null_rows, distinct_count, once_values and max_repeats for each non-nested column.

    All columns share one scan and one aggregation: the table is unpivoted to one row per cell, with a value column
    per data type. Long strings are shuffled as SHA-256 digests, which cannot collide with the shorter, unhashed
    strings. Large tables are aggregated with `BucketedRows`, which bounds the number of values per task.
    """
    fields = [field for field in df.schema if not is_nested(field)]
    # Seed a zero count so that columns with no non-null values still appear in the output.
    counts_df = df.sparkSession.range(0, len(fields), 1, 1).selectExpr(
        "int(id) AS _column", "0L AS _rows"
    )
    if fields:
        bucketed = BucketedRows(df.select(*(quote(field.name) for field in fields)))
        unpivoted_df = _unpivot_values(bucketed, fields)
        value_counts_df = bucketed.add_up(
            unpivoted_df, unpivoted_df.drop(bucketed.column).columns, _rows="count(1)"
        )
        counts_df = counts_df.unionByName(value_counts_df.select("_column", "_rows"))
    frequencies_df = aggregate_by(
        counts_df,
        ["_column"],
        non_null_rows="sum(_rows)",
        distinct_count="count_if(_rows > 0)",
        once_values="count_if(_rows = 1)",
        max_repeats="max(_rows)",
    )
    names_sql = literal([field.name for field in fields])
    return frequencies_df.selectExpr(
        f"string({names_sql}[_column]) AS column_name", "* EXCEPT (_column)"
    )


def build_mergeable_summary(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a summary per group and column that `compute_cumulative_profile` can merge across groups."""
    return compute_column_statistics(
        df,
        [
            "row_count",
            "non_null_rows",
            "distinct_sketch",
            "minimum",
            "maximum",
            "total",
        ],
        by,
    )


def compute_cumulative_profile(summaries_df: DataFrame, date_column: str) -> DataFrame:
    """Compute each column's cumulative profile as of each day. A window partition holds one summary per day."""

    def cumulative_sql(aggregate: str) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        return f"{aggregate} OVER (PARTITION BY column_name ORDER BY {quote(date_column)} {frame})"

    return with_sql_columns(
        summaries_df,
        row_count=cumulative_sql("sum(row_count)"),
        completeness=f"{cumulative_sql('sum(non_null_rows)')} / {cumulative_sql('sum(row_count)')}",
        approx_distinct=f"hll_sketch_estimate({cumulative_sql('hll_union_agg(distinct_sketch)')})",
        minimum=cumulative_sql("min(minimum)"),
        maximum=cumulative_sql("max(maximum)"),
        mean=f"try_divide({cumulative_sql('sum(total)')}, {cumulative_sql('sum(non_null_rows)')})",
    ).select(
        quote(date_column),
        "column_name",
        "row_count",
        "completeness",
        "approx_distinct",
        *NUMERIC_METRICS,
    )


def _unpivot_values(bucketed: BucketedRows, fields: Sequence[StructField]) -> DataFrame:
    dtypes = list(dict.fromkeys(field.dataType.simpleString() for field in fields))
    stack_args = []
    for index, field in enumerate(fields):
        column = value = quote(field.name)
        if is_text(field):
            value = f"IF(octet_length({column}) < {_DIGEST_LENGTH}, {column}, sha2({column}, 256))"
        stack_args.append(f"IF({column} IS NULL, NULL, {index})")
        stack_args += [
            (
                value
                if dtype == field.dataType.simpleString()
                else f"CAST(NULL AS {dtype})"
            )
            for dtype in dtypes
        ]
    aliases = ", ".join(["_column", *(f"_slot{index}" for index in range(len(dtypes)))])
    stacked_df = bucketed.rows.selectExpr(
        bucketed.column, f"stack({len(fields)}, {', '.join(stack_args)}) AS ({aliases})"
    )
    return stacked_df.filter("_column IS NOT NULL")


def _statistics_sql(field: StructField, statistics: Sequence[str]) -> str:
    column = quote(field.name)
    as_double = f"double({column})"
    finite = finite_or_null(as_double)
    comparable = f"to_json({column})" if is_nested(field) else column
    common_exprs = {
        "row_count": "count(1)",
        "non_null_rows": f"count({column})",
        "completeness": f"try_divide(count({column}), count(1))",
        "approx_distinct": f"approx_count_distinct({comparable})",
        "distinct_sketch": f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({comparable})), {SKETCH_PRECISION})",
        "n_unknown": f"count(1) - count({column})",
        **_class_count_expressions(field),
    }
    numeric_exprs = {
        "minimum": f"min({as_double})",
        "maximum": f"max({as_double})",
        "mean": f"avg({as_double})",
        "total": f"sum({as_double})",
        "stddev": f"stddev_pop({as_double})",
        "finite_mean": f"avg({finite})",
        "finite_stddev": f"stddev_pop({finite})",
    }
    count_exprs = {
        "finite_values": f"count({finite})",
        "non_finite_values": f"count({column}) - count({finite})",
    }
    if not is_numeric(field):
        numeric_exprs = dict.fromkeys(numeric_exprs, "double(NULL)")
        count_exprs = dict.fromkeys(count_exprs, "bigint(NULL)")
    all_exprs = common_exprs | numeric_exprs | count_exprs
    return record(
        column_name=literal(field.name),
        **{name: all_exprs[name] for name in statistics},
    )


def _class_count_expressions(field: StructField) -> dict[str, str]:
    """Build SQL counts per value class: by value for strings, null for nested columns, and by data type otherwise."""
    column = quote(field.name)
    non_null_count = f"count({column})"
    count_names = [f"n_{name.lower()}" for name in VALUE_CLASSES]
    if is_nested(field):
        return dict.fromkeys(count_names, "bigint(NULL)")
    if is_text(field):
        integral_count = count_where(is_integral_text(column))
        numeric_count = count_where(is_numeric_text(column))
        boolean_count = count_where(f"{column} IN ('true', 'false')")
        return {
            "n_string": f"{non_null_count} - {numeric_count} - {boolean_count}",
            "n_integral": integral_count,
            "n_fractional": f"{numeric_count} - {integral_count}",
            "n_boolean": boolean_count,
        }
    if is_integer(field) or (
        isinstance(field.dataType, DecimalType) and field.dataType.scale == 0
    ):
        count_name = "n_integral"
    elif is_numeric(field):
        count_name = "n_fractional"
    else:
        count_name = (
            "n_boolean" if isinstance(field.dataType, BooleanType) else "n_string"
        )
    return dict.fromkeys(count_names, "0L") | {count_name: non_null_count}
