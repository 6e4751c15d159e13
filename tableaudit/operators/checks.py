"""Evaluates data quality rules against a table, or against each group of its rows.

All row-level rules share one aggregation. Uniqueness and foreign-key rules pre-aggregate row counts by key, so
only the key column is shuffled and each task emits a single row for a hot key.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from typing import NamedTuple

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from tableaudit.functions.fields import (
    are_comparable,
    find_field,
    supports_equality,
    is_numeric,
    is_text,
)
from tableaudit.functions.sql import any_of, is_in, literal, quote, record, count_where
from tableaudit.operators.frames import (
    with_sql_columns,
    aggregate_by,
    union_all,
    union_labelled,
    unique_column_name,
)
from tableaudit.operators.lookup import Lookup
from tableaudit.rules import RULE_TYPES, Rule

MIN_MAX_TYPES = ("RANGE", "MIN_VALUE", "MAX_VALUE")
NUMERIC_TYPES = (*MIN_MAX_TYPES, "NON_NEGATIVE", "GREATER_OR_EQUAL", "LESS_OR_EQUAL")
TEXT_TYPES = ("PATTERN", "DOMAIN")
KEYED_TYPES = ("UNIQUENESS", "FOREIGN_KEY")

# Above this limit, the generated code for a single aggregation becomes too large to run efficiently.
CONSTRAINTS_PER_SCAN = 80


@dataclass
class Check:
    """A rule bound to a table, with its resolved column name or the error (`defect`) that prevents it from running."""

    rule: Rule
    column: str | None = None
    parent_keys: DataFrame | None = None
    defect: str | None = None

    @property
    def is_keyed(self) -> bool:
        return not self.defect and self.rule.rule_type in KEYED_TYPES

    @property
    def subject(self) -> tuple[str, ...]:
        """The key column and any parent reference. Keyed checks with the same subject share one computation."""
        rule = self.rule
        parent_ref = (
            (rule.referenced_table, rule.referenced_column)
            if rule.rule_type == "FOREIGN_KEY"
            else ()
        )
        return self.column, *map(str.lower, parent_ref)

    @property
    def bounds(self) -> tuple[float | None, float | None]:
        """The inclusive lower and upper bounds of a numeric rule."""
        rule = self.rule
        return {
            "RANGE": (rule.min_value, rule.max_value),
            "MIN_VALUE": (rule.min_value, None),
            "MAX_VALUE": (None, rule.max_value),
            "NON_NEGATIVE": (0, None),
            "GREATER_OR_EQUAL": (rule.threshold, None),
            "LESS_OR_EQUAL": (None, rule.threshold),
        }[rule.rule_type]

    @property
    def offence(self) -> str:
        """The SQL predicate matching rows that violate this rule. Only applies to valid, non-keyed checks.

        Nulls violate only completeness and pattern rules. NaN compares greater than every number.
        """
        if self.rule.rule_type == "SIZE_GREATER_THAN":
            return "false"
        column = quote(self.column)
        match self.rule.rule_type:
            case "COMPLETENESS":
                return f"{column} IS NULL"
            case "PATTERN":
                return f"{column} IS NULL OR {column} NOT RLIKE {literal(self.rule.pattern or '')}"
            case "DOMAIN":
                return f"NOT {is_in(column, self.rule.allowed_values)}"
        comparisons = zip("<>", self.bounds)
        return any_of(
            f"{column} {op} {literal(bound)}"
            for op, bound in comparisons
            if bound is not None
        )

    @cached_property
    def parent_lookup(self) -> Lookup:
        """A lookup of the parent table's keys, computed once and reused across batches."""
        return Lookup(self.parent_keys, [self.column])


class Constraint(NamedTuple):
    """The SQL aggregate expressions that produce one result of a check."""

    check: Check
    metric_name: str | None
    metric_value: str
    offending_rows: str
    passed: str


def bind_rules(
    df: DataFrame, rules: Iterable[Rule], parents: Mapping[str, DataFrame] | None = None
) -> list[Check]:
    """Resolve rules case-insensitively against the columns of `df` and the `parents` referenced by foreign keys."""
    parents = {name.upper(): parent_df for name, parent_df in (parents or {}).items()}
    return [_bind_rule(df, rule, parents) for rule in rules]


def group_by_subject(checks: Iterable[Check]) -> dict[tuple, list[Check]]:
    """Group the keyed checks by subject, skipping all other checks."""
    groups = defaultdict(list)
    for check in checks:
        if check.is_keyed:
            groups[check.subject].append(check)
    return groups


def check_table(
    df: DataFrame,
    rules: Iterable[Rule],
    parents: Mapping[str, DataFrame] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate `rules` against `df`. See `evaluate_checks` for the output columns."""
    return evaluate_checks(df, bind_rules(df, rules, parents), by)


def check_tables(
    tables: Mapping[str, DataFrame], rulesets: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Evaluate each table's rules and label the results with `table_name`. Foreign keys may reference any of `tables`."""
    results = {
        name: check_table(tables[name], rules, tables)
        for name, rules in rulesets.items()
    }
    return union_labelled(results, "table_name")


def evaluate_checks(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return one result per check and `by` group. A range yields one per bound, and an invalid rule yields one failure.

    Columns: `by`, rule_id, rule_type, column_name, level, metric_name, metric_value, total_rows, offending_rows,
    status and message. A metric with no input values is null and fails.
    """
    row_constraints = [
        constraint
        for check in checks
        if not check.is_keyed
        for constraint in _build_row_constraints(check)
    ]
    results = [
        evaluate_constraints(df, by, "count(1)", batch)
        for batch in batched(row_constraints, CONSTRAINTS_PER_SCAN)
    ]
    results += [
        _evaluate_keyed_checks(df, by, keyed_checks)
        for keyed_checks in group_by_subject(checks).values()
    ]
    if not results:
        return evaluate_checks(
            df, [Check(Rule("", "SIZE_GREATER_THAN", threshold=0))], by
        ).limit(0)
    return union_all(results)


def _bind_rule(df: DataFrame, rule: Rule, parents: Mapping[str, DataFrame]) -> Check:
    if rule.rule_type not in RULE_TYPES:
        return Check(rule, defect=f"Rule type {rule.rule_type} is not supported!")
    if invalid_params := rule.unusable_parameters():
        return Check(rule, defect=f"Rule has no valid {' and '.join(invalid_params)}!")
    if rule.rule_type == "SIZE_GREATER_THAN":
        return Check(rule)
    field = find_field(df.schema, rule.column)
    if field is None:
        return Check(rule, defect=f"Input data does not include column {rule.column}!")
    if not _is_type_compatible(rule, field):
        type_name = field.dataType.simpleString()
        return Check(
            rule,
            defect=f"{rule.rule_type} does not apply to column {rule.column} of type {type_name}!",
        )
    if (
        rule.rule_type == "PATTERN"
        and rule.pattern
        and not _is_valid_java_regex(df.sparkSession, rule.pattern)
    ):
        return Check(
            rule, defect=f"Pattern {rule.pattern} is not a valid regular expression!"
        )
    if rule.rule_type == "FOREIGN_KEY":
        return _bind_parent(rule, field, parents.get(rule.referenced_table.upper()))
    return Check(rule, field.name)


def _bind_parent(rule: Rule, field: StructField, parent_df: DataFrame | None) -> Check:
    if parent_df is None:
        return Check(
            rule, defect=f"Parent table {rule.referenced_table} is not available!"
        )
    parent_field = find_field(parent_df.schema, rule.referenced_column)
    if parent_field is None or not are_comparable(field, parent_field):
        error = f"{rule.referenced_table} has no column {rule.referenced_column} to compare {rule.column} with!"
        return Check(rule, defect=error)
    return Check(
        rule,
        field.name,
        parent_df.selectExpr(
            f"{quote(parent_field.name)} AS {quote(field.name)}"
        ).distinct(),
    )


def _is_type_compatible(rule: Rule, field: StructField) -> bool:
    if rule.rule_type in NUMERIC_TYPES:
        return is_numeric(field)
    if rule.rule_type in TEXT_TYPES:
        return is_text(field)
    return rule.rule_type not in KEYED_TYPES or supports_equality(field.dataType)


def _is_valid_java_regex(spark: SparkSession, pattern: str) -> bool:
    """Validate on the JVM, since Python's regex dialect differs. A bad pattern would fail every rule in the shared scan."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return False
    return True


def _build_row_constraints(check: Check) -> list[Constraint]:
    rule = check.rule
    if check.defect:
        return [Constraint(check, None, "NULL", "NULL", "false")]
    if rule.rule_type == "SIZE_GREATER_THAN":
        return [
            Constraint(
                check, "Size", "count(1)", "0", f"count(1) > {literal(rule.threshold)}"
            )
        ]
    column = quote(check.column)
    if rule.rule_type == "COMPLETENESS":
        return [
            build_ratio_constraint(
                check,
                "Completeness",
                "count(1)",
                f"count(1) - count({column})",
                rule.threshold,
            )
        ]
    if rule.rule_type not in MIN_MAX_TYPES:
        return [
            build_ratio_constraint(
                check, "Compliance", "count(1)", count_where(check.offence)
            )
        ]
    constraints = []
    for (metric_name, agg_func, op), bound in zip(
        [("Minimum", "min", "<"), ("Maximum", "max", ">")], check.bounds
    ):
        if bound is not None:
            value = f"{agg_func}({column})"
            out_of_bounds = f"{op} {literal(bound)}"
            constraints.append(
                Constraint(
                    check,
                    metric_name,
                    value,
                    count_where(f"{column} {out_of_bounds}"),
                    f"NOT {value} {out_of_bounds}",
                )
            )
    return constraints


def build_ratio_constraint(
    check: Check,
    metric_name: str,
    row_count: str,
    violation_count: str,
    threshold: float | None = None,
) -> Constraint:
    """Build a constraint on the ratio of compliant rows. A threshold of 1 compares counts to avoid rounding errors."""
    ratio = f"try_divide({row_count} - ({violation_count}), {row_count})"
    passed = (
        f"{row_count} > 0 AND {violation_count} = 0"
        if threshold in (None, 1)
        else f"{ratio} >= {literal(threshold)}"
    )
    return Constraint(check, metric_name, ratio, violation_count, passed)


def _evaluate_keyed_checks(
    df: DataFrame, by: Sequence[str], checks: Sequence[Check]
) -> DataFrame:
    check = checks[0]
    count_col = unique_column_name("_rows", df)
    matched_col = unique_column_name("_listed", df)

    def sum_counts(condition: str = "true") -> str:
        return f"coalesce(sum({count_col}) FILTER (WHERE {condition}), 0)"

    counts_df = aggregate_by(
        df, list(dict.fromkeys([*by, check.column])), **{count_col: "count(1)"}
    )
    if check.rule.rule_type == "FOREIGN_KEY":
        counts_df = counts_df.join(
            with_sql_columns(check.parent_keys, **{matched_col: "true"}),
            [check.column],
            "left",
        )
        metric = "Compliance", sum_counts(), sum_counts(f"{matched_col} IS NULL")
    else:
        not_null = f"{quote(check.column)} IS NOT NULL"
        metric = (
            "Uniqueness",
            sum_counts(not_null),
            sum_counts(f"{not_null} AND {count_col} > 1"),
        )
    return evaluate_constraints(
        counts_df,
        by,
        sum_counts(),
        [build_ratio_constraint(keyed_check, *metric) for keyed_check in checks],
    )


def evaluate_constraints(
    df: DataFrame, by: Sequence[str], total_rows: str, constraints: Sequence[Constraint]
) -> DataFrame:
    """Evaluate `constraints` in a single aggregation, returning one result per group and constraint."""
    result_structs = ", ".join(
        record(
            _value=f"double({constraint.metric_value})",
            _offending=f"bigint({constraint.offending_rows})",
            _passed=constraint.passed,
        )
        for constraint in constraints
    )
    labels = ", ".join(map(_label, constraints))
    group_cols = list(map(quote, by))
    return (
        aggregate_by(df, by, _total=total_rows, _outcomes=f"array({result_structs})")
        .selectExpr(
            *group_cols, "_total", "posexplode(_outcomes) AS (_index, _outcome)"
        )
        .selectExpr(
            *group_cols, "_total", "_outcome.*", f"array({labels})[_index] AS _label"
        )
        .selectExpr(
            *group_cols,
            *(
                f"_label.{name}"
                for name in (
                    "rule_id",
                    "rule_type",
                    "column_name",
                    "level",
                    "metric_name",
                )
            ),
            "_value AS metric_value",
            "_total AS total_rows",
            "_offending AS offending_rows",
            "IF(_passed, 'Success', 'Failure') AS status",
            """IF(_passed, '', coalesce(
                _label.defect,
                concat('Value: ', _value, ' does not meet the constraint requirement!'),
                'There are no values to measure!'
            )) AS message""",
        )
    )


def _label(constraint: Constraint) -> str:
    rule = constraint.check.rule
    metadata = {
        "rule_id": rule.rule_id,
        "rule_type": rule.rule_type,
        "column_name": rule.column,
        "level": rule.level,
        "metric_name": constraint.metric_name,
        "defect": constraint.check.defect,
    }
    return record(
        **{name: f"string({literal(value)})" for name, value in metadata.items()}
    )
