"""Parses raw rule documents into rows: authoring-log entries, assistant replies and multi-table configurations.

Invalid documents never fail a job. They are either skipped or returned with the reason in `rejection`.
"""

from pyspark.sql import DataFrame

from tableaudit.functions.json_text import (
    json_fields,
    json_list,
    extract_json_object,
    parse_json,
)
from tableaudit.functions.numbers import parse_number
from tableaudit.functions.rule_fields import (
    canonical_level,
    canonical_type,
    default_ruleset_id,
)
from tableaudit.functions.sql import first_non_null_by_key, is_in, literal, record
from tableaudit.operators.frames import with_sql_columns
from tableaudit.operators.ordering import top_per_group
from tableaudit.rules import (
    CONFIG_SEVERITIES,
    DEFAULT_FOREIGN_KEY_SEVERITY,
    DEFAULT_RULE_SEVERITY,
)

# Numeric fields are read as strings and cast later, since authors sometimes quote them.
LOG_ENTRY_SCHEMA = """struct<
    dataset string, prompt string,
    rules array<struct<
        type string, column string, level string, threshold string, min string, max string,
        allowed_values array<string>>>>"""

# Reply rules are read as maps, because some of their field names differ only in case.
REPLY_SCHEMA = "struct<rules array<map<string,string>>>"

CONFIG_SCHEMA = """struct<
    default_severity string,
    tables array<struct<
        name string,
        rules array<struct<
            id string, column string, check string, severity string, threshold string,
            allowed_values array<string>>>,
        foreign_keys array<struct<
            id string, local_column string, referenced_table string, referenced_column string,
            severity string>>>>>"""

# Aliases that replies use for each rule field, in order of precedence.
REPLY_FIELD_ALIASES = {
    "rule_type": ("ruleType", "RULE_TYPE", "type", "rule_type"),
    "column_name": ("column", "COLUMN_NAME", "column_name"),
    "level": ("level", "LEVEL"),
    "threshold": ("threshold",),
    "min_value": ("minValue", "min_value", "min", "MIN_VALUE"),
    "max_value": ("maxValue", "max_value", "max", "MAX_VALUE"),
    "allowed_values": ("allowedValues", "allowed_values", "ALLOWED_VALUES"),
    "pattern": ("pattern",),
    "explanation": ("explanation",),
}
# Keys that may hold a reply rule's extra parameters, in order of precedence.
EXTRA_PARAMETER_ALIASES = ("params_json", "params")

# Maps each configuration check to its exported constraint type.
CONSTRAINT_TYPES = {
    "not_null": "isComplete",
    "unique": "isUnique",
    "greater_or_equal": "isGreaterThanOrEqualTo",
    "less_or_equal": "isLessThanOrEqualTo",
    "in_set": "isContainedIn",
}
FOREIGN_KEY_CONSTRAINT = "foreignKey"

_IS_BOUND_CHECK = "r.check IN ('greater_or_equal', 'less_or_equal')"


def parse_log(documents: DataFrame) -> DataFrame:
    """Parse authoring-log lines that are JSON objects into doc_id, approved, received_at, dataset, prompt and rules."""
    parsed = _parse_json(documents.filter("kind = 'log'"), "body", LOG_ENTRY_SCHEMA)
    return parsed.filter("value IS NOT NULL").selectExpr(
        "doc_id",
        "approved",
        "received_at",
        "value.dataset",
        "value.prompt",
        "coalesce(value.rules, array()) AS rules",
    )


def parse_log_entries(documents: DataFrame) -> DataFrame:
    """Parse the authoring log, keeping only entries with a non-null dataset."""
    return parse_log(documents).filter("dataset IS NOT NULL")


def get_latest_entries(entries: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest `limit` log entries per dataset, ranked by `recency` (1 is the latest)."""
    return top_per_group(
        entries, ["dataset"], "received_at DESC, doc_id DESC", limit, "recency"
    )


def extract_log_rules(entries: DataFrame) -> DataFrame:
    """Explode log entries into one normalized row per rule."""
    return entries.selectExpr(
        "doc_id", "dataset", "posexplode(rules) AS (position, rule)"
    ).selectExpr(
        "doc_id",
        "position",
        "upper(dataset) AS dataset_name",
        f"{canonical_type('rule.type')} AS rule_type",
        "rule.column AS column_name",
        f"{canonical_level('rule.level')} AS level",
        f"{parse_number('rule.threshold')} AS threshold",
        f"{parse_number('rule.min')} AS min_value",
        f"{parse_number('rule.max')} AS max_value",
        "rule.allowed_values",
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replace each reply's body with `rules` and `rejection` columns. Text around the JSON is ignored."""
    rejection = f"""CASE
        WHEN dataset_name IS NULL THEN 'the reply names no dataset'
        WHEN value IS NULL THEN 'the reply holds no complete JSON object'
        WHEN value.rules IS NULL THEN 'the reply has no list of rules'
        WHEN exists(value.rules, rule -> {_coalesce_aliases_sql('rule_type')} IS NULL) THEN 'a rule has no type' END"""
    parsed = _parse_json(replies, extract_json_object("body"), REPLY_SCHEMA)
    validated = with_sql_columns(
        parsed,
        dataset_name="upper(dataset_name)",
        rules="value.rules",
        rejection=rejection,
    )
    return validated.drop("body", "value", "fits")


def extract_reply_rules(parsed_replies: DataFrame) -> DataFrame:
    """Explode accepted replies into one normalized row per rule.

    A rule's top-level `referenced_table` and `referenced_column` are merged into `params`.
    """
    rules = parsed_replies.filter("rejection IS NULL").selectExpr(
        "doc_id",
        "posexplode(rules) AS (position, rule)",
        "dataset_name",
        f"{default_ruleset_id('dataset_name')} AS ruleset_id",
    )
    reference_entries = "filter(map_entries(rule), field -> field.key IN ('referenced_table', 'referenced_column'))"
    params = first_non_null_by_key(
        f"concat(coalesce(map_entries(params), array()), {reference_entries})"
    )
    return with_sql_columns(with_rule_fields(rules), params=params).drop("rule")


def with_rule_fields(rules: DataFrame) -> DataFrame:
    """Add normalized columns from a reply's `rule` map, and its extra parameters as the `params` map."""
    return with_sql_columns(
        with_sql_columns(
            rules,
            **{field: _coalesce_aliases_sql(field) for field in REPLY_FIELD_ALIASES},
            params=_extra_parameters_sql(),
        ),
        rule_type=canonical_type("rule_type"),
        level=canonical_level("level"),
        allowed_values=json_list("allowed_values"),
        **{
            field: parse_number(field)
            for field in ("threshold", "min_value", "max_value")
        },
    )


def parse_calls(calls: DataFrame) -> DataFrame:
    """Replace each model call's `error` and `body` with its parsed `rules`, or a failure `reason` if there are none."""
    reason = """CASE
        WHEN error IS NOT NULL THEN coalesce(nullif(error, ''), 'the call failed')
        WHEN value IS NULL THEN 'the reply holds no complete JSON object'
        WHEN NOT fits OR exists(value.rules, rule -> rule IS NULL) THEN 'the rules are not a list of objects'
        WHEN coalesce(array_size(value.rules), 0) = 0 THEN 'the reply has no rules' END"""
    parsed = with_sql_columns(
        _parse_json(calls, extract_json_object("body"), REPLY_SCHEMA), reason=reason
    )
    return with_sql_columns(parsed, rules="IF(reason IS NULL, value.rules, NULL)").drop(
        "error", "body", "value", "fits"
    )


def parse_configs(configs: DataFrame, unique_ids: bool = False) -> DataFrame:
    """Parse and validate configurations, returning doc_id, default_severity, tables and rejection.

    With `unique_ids`, also reject configurations that have duplicate ids under the same table name.
    """

    def any_rule_sql(condition: str, array_field: str = "rules") -> str:
        return f"exists(value.tables, t -> exists(t.{array_field}, r -> {condition}))"

    def unknown_severity_sql(severity: str) -> str:
        return f"NOT {is_in(severity, CONFIG_SEVERITIES)}"

    foreign_key_fields = ("id", "local_column", "referenced_table", "referenced_column")
    rejection_conditions = {
        "the body is not a complete JSON object": "value IS NULL",
        "there is no list of tables": "value.tables IS NULL",
        "a list or an object is of another type": "NOT fits",
        "a table has no name": "exists(value.tables, t -> t.name IS NULL)",
        "a rule lacks its id, column or check": any_rule_sql(
            "r.id IS NULL OR r.column IS NULL OR r.check IS NULL"
        ),
        "a check is unknown": any_rule_sql(
            f"NOT {is_in('r.check', list(CONSTRAINT_TYPES))}"
        ),
        "a foreign key is incomplete": any_rule_sql(
            " OR ".join(f"r.{f} IS NULL" for f in foreign_key_fields), "foreign_keys"
        ),
        "the default severity is unknown": unknown_severity_sql(
            "value.default_severity"
        ),
        "a rule's severity is unknown": any_rule_sql(
            unknown_severity_sql("r.severity")
        ),
        "a foreign key's severity is unknown": any_rule_sql(
            unknown_severity_sql("r.severity"), "foreign_keys"
        ),
        "a bound has no threshold": any_rule_sql(
            f"{_IS_BOUND_CHECK} AND {parse_number('r.threshold')} IS NULL"
        ),
        "a set has no allowed values": any_rule_sql(
            "r.check = 'in_set' AND nvl(array_size(r.allowed_values), 0) = 0"
        ),
    }
    if unique_ids:
        constraint_ids = (
            "concat(nvl(t.rules.id, array()), nvl(t.foreign_keys.id, array()))"
        )
        qualified_ids = f"flatten(transform(value.tables, t -> transform({constraint_ids}, id -> array(t.name, id))))"
        rejection_conditions["an id occurs twice under one table"] = (
            f"size(array_distinct({qualified_ids})) < size({qualified_ids})"
        )
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(reason)}"
        for reason, condition in rejection_conditions.items()
    )
    return _parse_json(configs, "body", CONFIG_SCHEMA).selectExpr(
        "doc_id", "value.*", f"CASE {when_clauses} END AS rejection"
    )


def extract_config_constraints(parsed_configs: DataFrame) -> DataFrame:
    """Explode accepted configurations into one row per rule or foreign key, applying default severities."""
    rule = record(
        rule_id="r.id",
        severity=f"coalesce(r.severity, default_severity, {literal(DEFAULT_RULE_SEVERITY)})",
        constraint_type=f"{literal(CONSTRAINT_TYPES)}[r.check]",
        column_name="r.column",
        threshold=f"IF({_IS_BOUND_CHECK}, {parse_number('r.threshold')}, NULL)",
        allowed_values="IF(r.check = 'in_set', r.allowed_values, NULL)",
        referenced_table="string(NULL)",
        referenced_column="string(NULL)",
    )
    foreign_key = record(
        rule_id="r.id",
        severity=f"coalesce(r.severity, {literal(DEFAULT_FOREIGN_KEY_SEVERITY)})",
        constraint_type=literal(FOREIGN_KEY_CONSTRAINT),
        column_name="r.local_column",
        threshold="double(NULL)",
        allowed_values="CAST(NULL AS array<string>)",
        referenced_table="r.referenced_table",
        referenced_column="r.referenced_column",
    )
    constraints = f"""concat(
        coalesce(transform(t.rules, r -> {rule}), array()),
        coalesce(transform(t.foreign_keys, r -> {foreign_key}), array()))"""
    tables = parsed_configs.filter("rejection IS NULL").selectExpr(
        "doc_id", "default_severity", "explode(tables) AS t"
    )
    return tables.selectExpr("doc_id", "t.name AS table_name", f"inline({constraints})")


def _parse_json(documents: DataFrame, json_expr: str, schema: str) -> DataFrame:
    """Parse JSON into `value` and `fits` columns.

    Using a generator stops the optimizer from duplicating the parse in every downstream filter.
    """
    return documents.selectExpr("*", f"inline(array({parse_json(json_expr, schema)}))")


def _coalesce_aliases_sql(field: str) -> str:
    """Build SQL that reads `field` from the `rule` map, using the first alias whose value is not null, '' or '[]'."""
    values = [f"rule[{literal(alias)}]" for alias in REPLY_FIELD_ALIASES[field]]
    return f"CASE {' '.join(f"WHEN {value} NOT IN ('', '[]') THEN {value}" for value in values)} END"


def _extra_parameters_sql() -> str:
    """Build SQL that parses extra parameters from the first alias in `rule` that isn't an empty string or object."""
    values = [f"rule[{literal(alias)}]" for alias in EXTRA_PARAMETER_ALIASES]
    empty_pattern = literal(r"^(?:\{\s*\})?\z")
    return json_fields(
        f"CASE {' '.join(f'WHEN {value} NOT RLIKE {empty_pattern} THEN {value}' for value in values)} END"
    )
