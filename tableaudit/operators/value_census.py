"""Counts violations of any number of bound and allowed-value rules from per-column value counts.

Rules are passed as DataFrame rows, so the number of data scans is independent of the number of rules.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableaudit.functions.sql import literal, quote
from tableaudit.operators.frames import with_sql_columns, aggregate_by
from tableaudit.operators.lookup import Lookup, get_rows_per_salt
from tableaudit.operators.ordering import with_row_number, over_earlier_rows
from tableaudit.session import materialize


def judge_bounds(df: DataFrame, columns: Sequence[str], bounds: DataFrame) -> DataFrame:
    """Evaluate `bounds` on the numeric `columns` of `df`, returning `total_rows` and `offending_rows` per rule.

    Each bound has a `rule_id`, a `column`, an inclusive `threshold` and `is_upper`. Nulls pass, and NaN is greater than
    any other value. Bounds are sorted together with the values: lower bounds before equal values, upper bounds after.
    """
    value_counts, totals = _count(df, columns, "double")
    thresholds = bounds.selectExpr(
        "rule_id", "column", "threshold AS value", "IF(is_upper, 1, -1) AS side"
    )
    combined = thresholds.unionByName(
        with_sql_columns(value_counts, side="0"), allowMissingColumns=True
    )
    ranked = with_row_number(
        materialize(combined), ["column", "value", "side", "rule_id"]
    )
    bucket_expr = f"position DIV {get_rows_per_salt(df.sparkSession)}"
    cumulative_counts = over_earlier_rows(
        ranked, ["column"], ["position"], "sum", "rows", "before", bucket_expr
    )
    violation_count_expr = "IF(side > 0, present_rows - coalesce(before, 0), coalesce(before, 0)) AS offending_rows"
    return totals.join(cumulative_counts.filter("side != 0")).selectExpr(
        "rule_id", "total_rows", violation_count_expr
    )


def judge_sets(df: DataFrame, columns: Sequence[str], sets: DataFrame) -> DataFrame:
    """Evaluate `sets` on string columns, like `judge_bounds`. Each set has a `rule_id`, `column` and `allowed_values`."""
    value_counts, totals = _count(df, columns, "string")
    allowed_values = sets.selectExpr(
        "rule_id", "column", "explode(array_distinct(allowed_values)) AS value"
    )
    allowed_value_counts = Lookup(value_counts, ["column", "value"]).join(
        allowed_values, "left"
    )
    valid_counts = totals.join(
        aggregate_by(
            allowed_value_counts, ["rule_id", "column"], rows="coalesce(sum(rows), 0)"
        )
    )
    return valid_counts.selectExpr(
        "rule_id", "total_rows", "present_rows - rows AS offending_rows"
    )


def _count(
    df: DataFrame, columns: Sequence[str], value_type: str
) -> tuple[DataFrame, Lookup]:
    """Return the `rows` count per `column` and non-null `value`, and a lookup of per-column totals.

    The lookup has `total_rows` and `present_rows` (the non-null count) for every column, even when they are 0.
    """
    stack_args = ", ".join(
        f"{literal(name)}, CAST({quote(name)} AS {value_type})" for name in columns
    )
    unpivoted = df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (column, value)")
    value_counts = materialize(
        aggregate_by(unpivoted, ["column", "value"], rows="count(1)")
    )
    zero_counts = df.sparkSession.range(1).selectExpr(
        f"explode({literal(list(columns))}) AS column", "0L AS rows"
    )
    totals = aggregate_by(
        value_counts.unionByName(zero_counts, allowMissingColumns=True),
        ["column"],
        total_rows="sum(rows)",
        present_rows="sum(IF(value IS NULL, 0, rows))",
    )
    return value_counts.filter("value IS NOT NULL"), Lookup(totals, ["column"])
