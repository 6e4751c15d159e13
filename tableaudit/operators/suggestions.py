"""Suggests rules by profiling a table, and proposes relaxed versions of failing rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableaudit.functions.fields import is_text
from tableaudit.functions.numbers import finite_or_null
from tableaudit.functions.rule_fields import canonical_level, canonical_type
from tableaudit.functions.sql import is_in, literal, quote, record
from tableaudit.operators.catalog import deserialize_rules
from tableaudit.operators.checks import MIN_MAX_TYPES, check_table
from tableaudit.operators.frames import with_sql_columns, aggregate_by, union_all
from tableaudit.operators.ordering import top_per_group
from tableaudit.operators.profiling import (
    compute_column_statistics,
    compute_frequency_statistics,
)
from tableaudit.rules import Rule

MIN_COMPLETENESS_PERCENT = 80
MAX_DOMAIN_VALUES = 10
SAMPLE_ROWS = 2000
DIGITS_PATTERN = "^[+-]?[0-9]+$"

_NULL_PARAMETERS = {
    "threshold": "double(NULL)",
    "min_value": "double(NULL)",
    "max_value": "double(NULL)",
    "allowed_values": "CAST(NULL AS array<string>)",
    "pattern": "string(NULL)",
}


def suggest_rules(df: DataFrame) -> DataFrame:
    """Suggest rules that currently pass on `df`, with one row per column and applicable rule type.

    Completeness, ranges and patterns are computed in a single scan. Uniqueness and domains are checked exactly on all
    rows, which requires a shuffle. A column skips that shuffle only if a sample of SAMPLE_ROWS rows already rules it
    out, by containing a duplicate (uniqueness) or more than MAX_DOMAIN_VALUES distinct values (domain).
    """
    required_stats = [
        "row_count",
        "non_null_rows",
        "n_integral",
        "non_finite_values",
        "minimum",
        "maximum",
    ]
    string_cols = [field.name for field in df.schema if is_text(field)]
    proposals = [
        _suggest_from_profile(
            compute_column_statistics(df, required_stats).filter("non_null_rows > 0"),
            is_in("column_name", string_cols),
        )
    ]
    sample_stats = compute_frequency_statistics(df.limit(SAMPLE_ROWS)).collect()
    if candidate_keys := [
        row.column_name for row in sample_stats if row.max_repeats <= 1
    ]:
        uniqueness_proposal = _proposal_sql(
            "UNIQUENESS", "max_repeats = 1", "ERROR", "No value repeats."
        )
        proposals.append(
            _explode_proposals(
                compute_frequency_statistics(df.select(*map(quote, candidate_keys))),
                uniqueness_proposal,
            )
        )
    low_cardinality_cols = {
        row.column_name
        for row in sample_stats
        if row.distinct_count <= MAX_DOMAIN_VALUES
    }
    if categorical_cols := [
        name for name in string_cols if name in low_cardinality_cols
    ]:
        proposals.append(_suggest_domain_rules(df, categorical_cols))
    return union_all(proposals)


def proposals_to_rules(proposals: DataFrame) -> list[Rule]:
    """Collect one table's proposals (at most six per column) to the driver as `Rule` objects."""
    return [
        Rule(
            f"{row.column_name}/{row.rule_type}",
            row.rule_type,
            row.column_name,
            row.level,
            **{name: row[name] for name in _NULL_PARAMETERS},
        )
        for row in proposals.collect()
    ]


def evaluate_on_holdout(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Check whether the rules suggested from `train_df` still pass on `holdout_df`."""
    return aggregate_by(
        check_table(holdout_df, proposals_to_rules(suggest_rules(train_df))),
        ["column_name", "rule_type"],
        tested_rows="max(total_rows)",
        offending_rows="sum(offending_rows)",
        status="IF(bool_and(status = 'Success'), 'Success', 'Failure')",
    )


def relax_rules(rules: DataFrame, failures: DataFrame) -> DataFrame:
    """Propose loosening each failed rule to the observed metric values, or else downgrading its severity."""

    def aggregate_metric_sql(agg_func: str, metric: str) -> str:
        return f"{agg_func}(IF(metric_name = {literal(metric)}, {finite_or_null('metric_value')}, NULL))"

    observed_metrics = aggregate_by(
        failures,
        ["rule_id"],
        least_share=aggregate_metric_sql("min", "Completeness"),
        least=aggregate_metric_sql("min", "Minimum"),
        greatest=aggregate_metric_sql("max", "Maximum"),
    )
    failed_rules = with_sql_columns(
        rules.join(observed_metrics, "rule_id"),
        kind=canonical_type("rule_type"),
        level=canonical_level("level"),
    )
    changes = with_sql_columns(
        failed_rules,
        new_threshold="IF(kind = 'COMPLETENESS' AND least_share < coalesce(threshold, 1), least_share, NULL)",
        new_min=f"IF({is_in('kind', MIN_MAX_TYPES)} AND least < min_value, least, NULL)",
        new_max=f"IF({is_in('kind', MIN_MAX_TYPES)} AND greatest > max_value, greatest, NULL)",
    )
    is_unchanged = "coalesce(new_threshold, new_min, new_max) IS NULL"
    return changes.selectExpr(
        "rule_id",
        "dataset_name",
        f"IF({is_unchanged}, 'downgrade', 'loosen') AS action",
        f"IF({is_unchanged} AND level = 'ERROR', 'WARNING', level) AS level",
        "coalesce(new_threshold, threshold) AS threshold",
        "coalesce(new_min, min_value) AS min_value",
        "coalesce(new_max, max_value) AS max_value",
    )


def suggestions_to_proposals(suggestions: DataFrame) -> DataFrame:
    """Convert `suggest_rules` output with an added `table_name` column into proposals for `RuleCatalog.adopt`."""
    return with_sql_columns(
        suggestions,
        source="'suggested'",
        proposal_id="concat_ws('.', table_name, column_name, rule_type)",
        dataset_name="upper(table_name)",
    ).drop("table_name")


def relaxed_rules_to_proposals(relaxed_rules: DataFrame, rules: DataFrame) -> DataFrame:
    """Convert `relax_rules` output into proposals for `RuleCatalog.adopt`, joining in the original rules' fields."""
    original_rules = deserialize_rules(rules).select(
        "rule_id", "rule_type", "column_name", "allowed_values", "pattern", "params"
    )
    return with_sql_columns(
        relaxed_rules.join(original_rules, "rule_id").withColumnRenamed(
            "rule_id", "proposal_id"
        ),
        source="'refined'",
        explanation="format_string('A softer version of rule %s, which failed in its latest run.', proposal_id)",
    )


def _suggest_from_profile(profile: DataFrame, is_text_column: str) -> DataFrame:
    completeness_percent = "non_null_rows * 100 DIV row_count"
    return _explode_proposals(
        profile,
        _proposal_sql(
            "COMPLETENESS",
            f"{completeness_percent} >= {MIN_COMPLETENESS_PERCENT}",
            "ERROR",
            "At least this share of the rows has a value.",
            threshold=f"({completeness_percent}) / 100D",
        ),
        _proposal_sql(
            "RANGE",
            "non_finite_values = 0",
            "WARNING",
            "These are the smallest and the largest value.",
            min_value="minimum",
            max_value="maximum",
        ),
        _proposal_sql(
            "NON_NEGATIVE",
            "non_finite_values = 0 AND minimum >= 0",
            "ERROR",
            "No value is negative.",
        ),
        _proposal_sql(
            "PATTERN",
            f"{is_text_column} AND n_integral = row_count",
            "WARNING",
            "Every value is a whole number written as text.",
            pattern=literal(DIGITS_PATTERN),
        ),
    )


def _suggest_domain_rules(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = df.unpivot([], list(map(quote, columns)), "column_name", "value")
    distinct_values = unpivoted.filter("value IS NOT NULL").distinct()
    # One value beyond MAX_DOMAIN_VALUES is enough to detect that a column exceeds the limit.
    capped_values = top_per_group(
        distinct_values, ["column_name"], "value", MAX_DOMAIN_VALUES + 1, "_rank"
    )
    return _explode_proposals(
        aggregate_by(
            capped_values, ["column_name"], seen="sort_array(collect_list(value))"
        ),
        _proposal_sql(
            "DOMAIN",
            f"size(seen) <= {MAX_DOMAIN_VALUES}",
            "WARNING",
            "Only these values occur.",
            allowed_values="seen",
        ),
    )


def _proposal_sql(
    rule_type: str, condition: str, level: str, explanation: str, **parameters: str
) -> str:
    return record(
        rule_type=literal(rule_type),
        **(_NULL_PARAMETERS | parameters),
        level=literal(level),
        explanation=literal(explanation),
        _holds=condition,
    )


def _explode_proposals(column_stats: DataFrame, *proposals: str) -> DataFrame:
    return (
        column_stats.selectExpr("column_name", f"inline(array({', '.join(proposals)}))")
        .filter("_holds")
        .drop("_holds")
    )
