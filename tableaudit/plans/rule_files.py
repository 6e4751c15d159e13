"""Runs multi-table rule files against the live tables, without recording a run."""

import json
from collections.abc import Mapping, Sequence
from pathlib import Path

import yaml
from pyspark.sql import DataFrame, Row, SparkSession

from tableaudit.functions.sql import is_in, literal
from tableaudit.operators.checks import (
    Check,
    bind_rules,
    evaluate_checks,
    build_ratio_constraint,
    evaluate_constraints,
)
from tableaudit.operators.frames import (
    with_sql_columns,
    create_local_dataframe,
    union_all,
)
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.rule_documents import (
    CONSTRAINT_TYPES,
    FOREIGN_KEY_CONSTRAINT,
    extract_config_constraints,
    parse_configs,
)
from tableaudit.operators.value_census import judge_bounds, judge_sets
from tableaudit.rules import CONFIG_CHECKS, Rule
from tableaudit.session import run_concurrently, map_concurrently, materialize
from tableaudit.sources.registry import Registry

_RULE_TYPES = {name: CONFIG_CHECKS[check] for check, name in CONSTRAINT_TYPES.items()}
_RULE_TYPES[FOREIGN_KEY_CONSTRAINT] = "FOREIGN_KEY"

# A check target is a rule on resolved columns, minus its threshold or allowed values, so the schemas bound their number.
_CHECK_TARGET_COLUMNS = ["dataset", "rule_type", "column", "parent", "parent_column"]
_RULE_TYPES_BY_EVALUATOR = {
    judge_bounds: ("GREATER_OR_EQUAL", "LESS_OR_EQUAL"),
    judge_sets: ("DOMAIN",),
}
_RESULT_COLUMNS = ["offending_rows", "metric_value", "status", "message"]


def read_rule_file(spark: SparkSession, path: str | Path) -> DataFrame:
    """Read a local YAML or JSON file as one document for `run_rule_files`, which rejects it if it can't be parsed."""
    try:
        body = json.dumps(yaml.safe_load(Path(path).read_text("utf-8")), default=str)
    except yaml.YAMLError:
        body = None
    return create_local_dataframe(
        spark, [{"doc_id": 0, "body": body}], "doc_id bigint, body string"
    )


def run_rule_files(registry: Registry, files: DataFrame) -> DataFrame:
    """Evaluate each valid file (`doc_id`, `body`) on the full tables, returning one verdict per rule and foreign key.

    An invalid file produces one 'Rejected' row with the reason, and none of its rules run. A rule is 'Skipped' unless
    its table and any parent are active datasets whose tables exist. Identical checks are deduplicated across files.
    Thresholds and allowed values are joined to value counts, so additional files never add table scans.
    """
    spark = registry.spark
    configs, tables = run_concurrently(
        spark,
        lambda: materialize(parse_configs(files, unique_ids=True)),
        lambda: registry.available(registry.active()),
    )
    constraints = materialize(
        _resolve_constraints(extract_config_constraints(configs), tables)
    )
    runnable_df = constraints.filter("message IS NULL").drop("status", "message")
    targets = (
        runnable_df.select("topic_id", *_CHECK_TARGET_COLUMNS).distinct().collect()
    )

    def evaluate_dataset(name: str) -> DataFrame:
        dataset_constraints = runnable_df.filter(f"dataset = {literal(name)}")
        return _evaluate_constraints(
            dataset_constraints,
            tables[name],
            [target for target in targets if target.dataset == name],
            tables,
        )

    evaluated_dfs = map_concurrently(
        spark, evaluate_dataset, sorted({target.dataset for target in targets})
    )
    unevaluated_df = with_sql_columns(
        constraints, offending_rows="bigint(NULL)", metric_value="double(NULL)"
    )
    rejected_df = configs.selectExpr(
        "doc_id", "'Rejected' AS status", "rejection AS message"
    )
    error_dfs = (
        df.filter("message IS NOT NULL") for df in (unevaluated_df, rejected_df)
    )
    results_df = union_all([*evaluated_dfs, *error_dfs], allow_missing=True)
    return results_df.select(
        "doc_id",
        "table_name",
        "rule_id",
        "severity",
        "constraint_type",
        "column_name",
        *_RESULT_COLUMNS,
    )


def _resolve_constraints(
    constraints: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add _CHECK_TARGET_COLUMNS, ids for the target and the full check, and a `message` if the check can't be run."""
    column_names = {
        name: {column.lower(): column for column in df.columns}
        for name, df in tables.items()
    }
    column_map_sql = (
        f"CAST({literal(column_names)} AS map<string, map<string, string>>)"
    )
    resolved_df = with_sql_columns(
        constraints,
        dataset="upper(table_name)",
        rule_type=f"{literal(_RULE_TYPES)}[constraint_type]",
        column=f"{column_map_sql}[upper(table_name)][lower(column_name)]",
        parent="upper(referenced_table)",
        parent_column=f"{column_map_sql}[upper(referenced_table)][lower(referenced_column)]",
        allowed_values="sort_array(array_compact(allowed_values))",
    )
    tables_available = " AND ".join(
        is_in(expr, list(tables)) for expr in ("dataset", "coalesce(parent, dataset)")
    )
    return with_sql_columns(
        resolved_df,
        topic_id=f"to_json(struct({', '.join(_CHECK_TARGET_COLUMNS)}))",
        question_id=f"sha2(to_json(struct({', '.join(_CHECK_TARGET_COLUMNS)}, threshold, allowed_values)), 256)",
        status=f"IF({tables_available}, 'Failure', 'Skipped')",
        message=f"""CASE
            WHEN NOT ({tables_available}) THEN 'A table is not available.'
            WHEN size(allowed_values) = 0 THEN 'Rule has no valid allowed_values!'
            WHEN column IS NULL THEN format_string('Input data does not include column %s!', column_name)
            WHEN parent IS NOT NULL AND parent_column IS NULL
                THEN format_string('%s has no column %s to compare %s with!', parent, referenced_column, column) END""",
    )


def _evaluate_constraints(
    constraints: DataFrame,
    df: DataFrame,
    targets: Sequence[Row],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Evaluate `constraints` on `df` and add _RESULT_COLUMNS. All but bound and domain checks share one result per target."""
    rules = (
        Rule(
            target_id,
            rule_type,
            column,
            threshold=1,
            allowed_values=("",),
            referenced_table=parent,
            referenced_column=key,
        )
        for target_id, _, rule_type, column, parent, key in targets
    )
    checks, evaluated_ids, verdicts = bind_rules(df, rules, parents), [], []
    check_params = constraints.selectExpr(
        "question_id AS rule_id",
        "topic_id",
        "column",
        "threshold",
        "rule_type = 'LESS_OR_EQUAL' AS is_upper",
        "allowed_values",
    )
    for evaluator, rule_types in _RULE_TYPES_BY_EVALUATOR.items():
        if valid_checks := [
            check
            for check in checks
            if check.rule.rule_type in rule_types and not check.defect
        ]:
            target_ids = [check.rule.rule_id for check in valid_checks]
            columns = sorted({check.column for check in valid_checks})
            verdicts.append(
                _verdicts(
                    evaluator(
                        df,
                        columns,
                        check_params.filter(is_in("topic_id", target_ids)).distinct(),
                    ),
                    valid_checks[0],
                )
            )
            evaluated_ids += target_ids
    verdicts.append(
        evaluate_checks(
            df, [check for check in checks if check.rule.rule_id not in evaluated_ids]
        )
    )
    results_df = union_all(
        verdict_df.selectExpr("rule_id AS answer_id", *_RESULT_COLUMNS)
        for verdict_df in verdicts
    )
    keyed_df = with_sql_columns(
        constraints,
        answer_id=f"IF({is_in('topic_id', evaluated_ids)}, question_id, topic_id)",
    )
    return Lookup(results_df, ["answer_id"]).join(keyed_df)


def _verdicts(counts: DataFrame, template_check: Check) -> DataFrame:
    compliance = build_ratio_constraint(
        template_check, "Compliance", "sum(total_rows)", "sum(offending_rows)"
    )
    check_counts = counts.withColumnRenamed("rule_id", "question")
    return with_sql_columns(
        evaluate_constraints(
            check_counts, ["question"], "sum(total_rows)", [compliance]
        ),
        rule_id="question",
    )
