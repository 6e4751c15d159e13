"""Query the catalog of datasets, rulesets and rules, and validate and deduplicate rules."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.json_text import json_fields, json_list
from tableaudit.functions.rule_fields import (
    canonical_level,
    canonical_type,
    default_ruleset_id,
    is_supported,
    lacks_parameter,
)
from tableaudit.functions.sql import (
    any_of,
    contains_term,
    first_non_null_by_key,
    matching_labels,
    literal,
    record,
)
from tableaudit.operators.column_matching import ColumnIndex
from tableaudit.operators.frames import with_sql_columns
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.ordering import first_per_group, with_row_number

# Deterministic id used to store a rule returned by `filter_new_rules`.
NEW_RULE_ID_SQL = "left(sha2(to_json(struct(doc_id, position, identity)), 256), 32)"

_LISTED_COLUMNS = [
    "rule_id",
    "dataset_name",
    "rule_type",
    "column_name",
    "level",
    "threshold",
    "min_value",
    "max_value",
    "allowed_values",
]


def get_active_datasets(datasets: DataFrame) -> DataFrame:
    """Return active datasets with their `position` in name order. A null `is_active` counts as inactive."""
    return with_row_number(
        datasets.filter("is_active").select("dataset_name"), ["dataset_name"]
    )


def search_datasets(datasets: DataFrame, term: str) -> DataFrame:
    """Return the names of datasets whose name or table name contains `term`, ignoring case."""
    predicate = (
        f"{contains_term('dataset_name', term)} OR {contains_term('object_name', term)}"
    )
    return datasets.filter(predicate).select("dataset_name")


def get_effective_rulesets(rulesets: DataFrame) -> DataFrame:
    """Return each dataset's highest-version active ruleset, breaking ties by greatest id."""
    effective_df = first_per_group(
        rulesets.filter("is_active"), ["dataset_name"], "version DESC, ruleset_id DESC"
    )
    return effective_df.select("dataset_name", "ruleset_id", "version")


def get_active_rules(rules: DataFrame, rulesets: DataFrame) -> DataFrame:
    """Return the rules of all active rulesets, regardless of version."""
    active_lookup = Lookup(
        rulesets.filter("is_active").select("ruleset_id", "version"), ["ruleset_id"]
    )
    return active_lookup.join(rules.select(*_LISTED_COLUMNS, "ruleset_id"))


def get_effective_rules(rules: DataFrame, rulesets: DataFrame) -> DataFrame:
    """Return the rules of each dataset's effective ruleset, with canonical types and levels."""
    effective_lookup = Lookup(
        get_effective_rulesets(rulesets), ["dataset_name", "ruleset_id"]
    )
    effective_df = effective_lookup.join(
        rules.select(*_LISTED_COLUMNS, "params_json", "ruleset_id")
    )
    return with_sql_columns(
        effective_df,
        rule_type=canonical_type("rule_type"),
        level=canonical_level("level"),
    )


def search_by_dataset(
    rules: DataFrame, rulesets: DataFrame, datasets: DataFrame, term: str
) -> DataFrame:
    """Return rules for the `search_datasets` matches, ranked by active rulesets first, then descending version."""
    matching_df = Lookup(search_datasets(datasets, term), ["dataset_name"]).join(
        rules, "left_semi"
    )
    version_lookup = Lookup(
        rulesets.select("ruleset_id", "version", "is_active"), ["ruleset_id"]
    )
    results_df = version_lookup.join(matching_df.select(*_LISTED_COLUMNS, "ruleset_id"))
    return with_row_number(
        results_df, [F.desc("is_active"), F.desc("version"), "rule_id"]
    ).select("position", *results_df.columns)


def search_by_terms(
    rules: DataFrame, rule_type: str, column: str, dataset: str
) -> DataFrame:
    """Return rules matching all three search terms, newest first. `dataset` may also match the column name."""
    results_df = rules.filter(
        f"{contains_term('rule_type', rule_type)} AND {contains_term('column_name', column)}"
        f" AND ({contains_term('dataset_name', dataset)} OR {contains_term('column_name', dataset)})"
    ).select(
        "rule_id",
        "dataset_name",
        "column_name",
        "rule_type",
        "threshold",
        "params_json",
        "level",
        "created_at",
    )
    return with_row_number(results_df, [F.desc("created_at"), "rule_id"]).select(
        "position", *results_df.columns
    )


def audit_rules(rules: DataFrame, columns: ColumnIndex) -> DataFrame:
    """Return one row for each `problem` that prevents a stored rule from running."""
    audited_df = with_problems(deserialize_rules(rules), columns)
    return audited_df.selectExpr(
        "rule_id",
        "explode(problems) AS problem",
        "dataset_name",
        "rule_type",
        "column_name",
    )


def with_problems(candidates: DataFrame, columns: ColumnIndex) -> DataFrame:
    """Add `problems`, a sorted array of the errors that would prevent each rule from running."""
    rule_type = canonical_type("rule_type")
    problems = {
        "missing_parameter": lacks_parameter(
            rule_type, _parameter_expressions(candidates)
        ),
        "unknown_column": f"{rule_type} IS DISTINCT FROM 'SIZE_GREATER_THAN' AND known_column IS NULL",
        "unsupported_type": f"NOT {is_supported(rule_type)}",
    }
    return with_sql_columns(
        columns.find(candidates), problems=matching_labels(problems)
    ).drop("column_key", "known_column")


def review_rules(
    candidates: DataFrame,
    columns: ColumnIndex,
    must_be_complete: bool = False,
    autocorrect: bool = True,
) -> DataFrame:
    """Validate canonical rules and correct misspelled columns, adding `is_healed`, `is_invalid` and `message`.

    A rule is invalid if its type is unsupported or its column can't be resolved. With `must_be_complete`, it is
    also invalid if a required column or parameter is missing, its threshold or range is invalid, or its parent
    column is unknown. If `autocorrect` is false, misspelled columns are not corrected.
    """
    errors = {
        f"NOT {is_supported('rule_type')}": "format_string('Rule type %s is not supported.', rule_type)",
        "is_misspelled AND resolved_column IS NULL": "format_string('Column %s does not exist.', column_name)",
    }
    if must_be_complete:
        errors[
            "rule_type != 'SIZE_GREATER_THAN' AND nullif(column_name, '') IS NULL"
        ] = "'No column is named.'"
        errors[lacks_parameter("rule_type", _parameter_expressions(candidates))] = (
            "'A parameter is missing.'"
        )
        errors["rule_type = 'COMPLETENESS' AND threshold NOT BETWEEN 0 AND 1"] = (
            "'The threshold is not a share.'"
        )
        errors["min_value > max_value"] = "'The range is empty.'"
        unknown_parent = "format_string('The parent %s.%s does not exist.', parent.dataset_name, parent.column_name)"
        errors[
            "rule_type = 'FOREIGN_KEY' AND parent.column_name IS NOT NULL AND NOT parent.is_known"
        ] = unknown_parent
        candidates = _with_parent(candidates, columns)
    is_corrected = "is_misspelled AND resolved_column IS NOT NULL"
    messages = errors | {
        is_corrected: "format_string('Column %s was read as %s.', column_name, resolved_column)"
    }
    return with_sql_columns(
        columns.resolve(candidates, autocorrect),
        column_name="coalesce(resolved_column, column_name)",
        is_healed=is_corrected,
        is_invalid=f"{any_of(errors)} IS TRUE",
        message=f"concat_ws(' ', {', '.join(f'IF({condition}, {message}, NULL)' for condition, message in messages.items())})",
    ).drop("is_misspelled", "resolved_column", "similarity", "parent")


def build_missing_default_rulesets(
    datasets: DataFrame, rulesets: DataFrame, created_by: str, now: datetime
) -> DataFrame:
    """Build an active default ruleset for each `dataset_name` in `datasets` whose default id doesn't exist yet."""
    names_df = datasets.selectExpr("upper(dataset_name) AS dataset_name").distinct()
    defaults_df = with_sql_columns(
        names_df, ruleset_id=default_ruleset_id("dataset_name")
    )
    return defaults_df.join(
        rulesets.select("ruleset_id"), "ruleset_id", "left_anti"
    ).selectExpr(
        "ruleset_id",
        "dataset_name",
        "1 AS version",
        "true AS is_active",
        "string(NULL) AS prompt_text",
        "concat('Default ruleset for ', dataset_name) AS description",
        f"{literal(created_by)} AS created_by",
        f"{literal(now)} AS created_at",
    )


def deserialize_rules(rules: DataFrame) -> DataFrame:
    """Convert stored rules to the candidate schema: `allowed_values` as an array, `params` as a map, and `pattern`."""
    parsed_df = with_sql_columns(
        rules,
        allowed_values=json_list("allowed_values"),
        params=json_fields("params_json"),
    )
    return with_sql_columns(parsed_df, pattern="params['pattern']")


def rule_identity_sql(candidates: DataFrame) -> str:
    """Return SQL for a rule's deduplication key: its dataset, type, column, level and parameters in canonical form.

    The key also includes the pattern if `candidates` has a `pattern` column, and a foreign key's parent if it has
    a `params` column.
    """
    key_fields = {
        "dataset_name": "upper(dataset_name)",
        "rule_type": canonical_type("rule_type"),
        "column_name": "nullif(lower(column_name), '')",
        "level": canonical_level("level"),
        "threshold": "threshold",
        "min_value": "min_value",
        "max_value": "max_value",
        "allowed_values": "IF(array_size(allowed_values) > 0, sort_array(allowed_values), NULL)",
    }
    if "pattern" in candidates.columns:
        key_fields["pattern"] = _pattern(candidates)
    if "params" in candidates.columns:
        parent_sql = "struct(upper(params['referenced_table']), lower(params['referenced_column']))"
        key_fields["parent"] = (
            f"IF({key_fields['rule_type']} = 'FOREIGN_KEY', {parent_sql}, NULL)"
        )
    return record(**key_fields)


def filter_new_rules(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop already stored candidates and deduplicate on `identity`, keeping the first by `doc_id` and `position`."""
    identity_sql = rule_identity_sql(candidates)
    stored_df = deserialize_rules(rules).selectExpr(f"{identity_sql} AS identity")
    combined_df = with_sql_columns(candidates, identity=identity_sql).unionByName(
        stored_df, allowMissingColumns=True
    )
    # Stored rules have a null doc_id, so they sort first and eliminate candidates with the same identity.
    return first_per_group(
        combined_df, ["identity"], "doc_id NULLS FIRST, position"
    ).filter("doc_id IS NOT NULL")


def to_stored_rules(new_rules: DataFrame, created_by: str, now: datetime) -> DataFrame:
    """Convert `filter_new_rules` output to the rules table schema, using each dataset's default ruleset."""
    return new_rules.selectExpr(
        f"{NEW_RULE_ID_SQL} AS rule_id",
        f"{default_ruleset_id('dataset_name')} AS ruleset_id",
        "dataset_name",
        "rule_type",
        "nullif(column_name, '') AS column_name",
        "level",
        "threshold",
        "min_value",
        "max_value",
        "IF(array_size(allowed_values) > 0, to_json(allowed_values), NULL) AS allowed_values",
        f"{parameters_json_sql(new_rules, created_by=literal(created_by))} AS params_json",
        f"{literal(now)} AS created_at",
    )


def parameters_json_sql(candidates: DataFrame, /, **extra_exprs: str) -> str:
    """Return SQL that merges pattern, explanation, `params` and `extra_exprs` into one JSON object, omitting nulls."""
    explanation = "explanation" if "explanation" in candidates.columns else "NULL"
    fields = {
        "pattern": _pattern(candidates),
        "explanation": explanation,
        **extra_exprs,
    }
    entries = f"map_entries(map({', '.join(f'{literal(name)}, string({sql})' for name, sql in fields.items())}))"
    if "params" in candidates.columns:
        entries = f"concat({entries}, coalesce(map_entries(params), array()))"
    return f"to_json({first_non_null_by_key(entries)})"


def _with_parent(candidates: DataFrame, columns: ColumnIndex) -> DataFrame:
    table, column = (
        _extra_parameter_sql(candidates, name)
        for name in ("referenced_table", "referenced_column")
    )
    parents_df = candidates.selectExpr(
        "struct(*) AS rule",
        f"upper({table}) AS dataset_name",
        f"{column} AS column_name",
    )
    parent_sql = "struct(dataset_name, column_name, known_column IS NOT NULL AS is_known) AS parent"
    return columns.find(parents_df).selectExpr("rule.*", parent_sql)


def _parameter_expressions(candidates: DataFrame) -> dict[str, str]:
    """Return SQL expressions for parameters that don't map directly to a column of the same name."""
    parent_params = {
        name: _extra_parameter_sql(candidates, name)
        for name in ("referenced_table", "referenced_column")
    }
    return {"allowed_values": "nullif(array_size(allowed_values), 0)", **parent_params}


def _extra_parameter_sql(candidates: DataFrame, name: str) -> str:
    return (
        f"params[{literal(name)}]" if "params" in candidates.columns else "string(NULL)"
    )


def _pattern(candidates: DataFrame) -> str:
    return f"coalesce({'pattern' if 'pattern' in candidates.columns else 'NULL'}, {_extra_parameter_sql(candidates, 'pattern')})"
