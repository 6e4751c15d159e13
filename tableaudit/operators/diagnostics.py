"""Finds the values, keys and rows that caused a check to fail."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.sql import matching_labels, literal, quote, record
from tableaudit.operators.checks import Check
from tableaudit.operators.frames import aggregate_by, union_all
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.profiling import compute_frequency_statistics
from tableaudit.session import materialize


def count_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the row count and the exact count of distinct non-null keys."""
    return aggregate_by(
        df,
        key_column=literal(key),
        total_rows="count(1)",
        distinct_keys=f"count(DISTINCT {quote(key)})",
    )


def build_uniqueness_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report, per column, the fraction of non-null values that occur exactly once and the highest value frequency."""
    return compute_frequency_statistics(df.select(*map(quote, columns))).selectExpr(
        "column_name",
        "non_null_rows",
        "once_values",
        "max_repeats",
        "try_divide(once_values, non_null_rows) AS uniqueness",
        "IF(max_repeats = 1, 'Success', 'Failure') AS status",
    )


def find_violating_values(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each value that violates a row-level check, as a string, with its row count and the rule's compliance."""
    check_structs = ", ".join(
        record(
            rule_id=literal(check.rule.rule_id),
            column_name=literal(check.column),
            _offends=f"coalesce({check.offence}, false)",
            bad_value=f"IF({check.offence}, string({quote(check.column)}), NULL)",
        )
        for check in _require_valid_checks(checks)
    )
    flagged_df = df.selectExpr(f"inline(array({check_structs}))")
    return _with_compliance(
        aggregate_by(flagged_df, flagged_df.columns, offending_rows="count(1)")
    )


def find_orphan_keys(
    df: DataFrame, checks: Sequence[Check], time_column: str
) -> DataFrame:
    """Return each orphan key, including null, with its row count, time range and the rule's compliance."""
    time_expr = quote(time_column)
    flagged_df = union_all(
        aggregate_by(
            df,
            [check.column],
            _rows="count(1)",
            _first=f"min({time_expr})",
            _last=f"max({time_expr})",
        )
        .join(
            check.parent_keys.selectExpr("*", "true AS _listed"), [check.column], "left"
        )
        .selectExpr(
            f"{literal(check.rule.rule_id)} AS rule_id",
            f"{literal(check.column)} AS column_name",
            "_listed IS NULL AS _offends",
            f"IF(_listed, NULL, {quote(check.column)}) AS key_value",
            "_rows",
            "_first",
            "_last",
        )
        for check in _require_valid_checks(checks)
    )
    return _with_compliance(
        aggregate_by(
            flagged_df,
            ["rule_id", "column_name", "_offends", "key_value"],
            offending_rows="sum(_rows)",
            first_seen="min(_first)",
            last_seen="max(_last)",
        )
    )


def find_duplicate_rows(
    df: DataFrame, key: str, ignoring: Sequence[str] = ()
) -> DataFrame:
    """Return every row with a duplicate non-null `key`, with the key's `occurrences` and number of distinct `versions`.

    Rows that differ only in the `ignoring` columns, such as a load timestamp, count as the same version.
    """
    duplicate_keys_df = aggregate_by(df, [key], occurrences="count(1)").filter(
        "occurrences > 1"
    )
    duplicates_df = materialize(Lookup(duplicate_keys_df, [key]).join(df))
    versions_df = aggregate_by(
        duplicates_df.drop(*ignoring).distinct(), [key], versions="count(1)"
    )
    return Lookup(versions_df, [key]).join(duplicates_df)


def find_row_problems(df: DataFrame, problems: Mapping[str, str]) -> DataFrame:
    """Return one row per input row and `problem` whose SQL condition it meets. Conditions may span multiple columns."""
    return df.selectExpr(f"explode({matching_labels(problems)}) AS problem", "*")


def _require_valid_checks(checks: Sequence[Check]) -> Sequence[Check]:
    if errors := [check.defect for check in checks if check.defect]:
        raise ValueError(" ".join(errors))
    return checks


def _with_compliance(groups_df: DataFrame) -> DataFrame:
    """Return the violating groups with their rule's compliance ratio.

    Compliant rows, one group per rule, only contribute to the ratio. The broadcast side has just one row per rule.
    """
    groups_df = materialize(groups_df)
    compliance_df = aggregate_by(
        groups_df,
        ["rule_id"],
        compliance="sum(IF(_offends, 0, offending_rows)) / sum(offending_rows)",
    )
    return (
        groups_df.filter("_offends")
        .drop("_offends")
        .join(F.broadcast(compliance_df), "rule_id")
    )
