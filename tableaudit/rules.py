"""The rule model and parsers for the supported ruleset formats."""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Self

# Supported rule types and their required parameters.
REQUIRED_PARAMETERS = {
    "COMPLETENESS": (),
    "UNIQUENESS": (),
    "RANGE": (),
    "MIN_VALUE": ("min_value",),
    "MAX_VALUE": ("max_value",),
    "NON_NEGATIVE": (),
    "GREATER_OR_EQUAL": ("threshold",),
    "LESS_OR_EQUAL": ("threshold",),
    "PATTERN": (),
    "DOMAIN": ("allowed_values",),
    "SIZE_GREATER_THAN": ("threshold",),
    "FOREIGN_KEY": ("referenced_table", "referenced_column"),
}
RULE_TYPES = tuple(REQUIRED_PARAMETERS)

# Uppercase aliases for rule types and severity levels.
TYPE_ALIASES = {
    "UNIQUE": "UNIQUENESS",
    "IS_UNIQUE": "UNIQUENESS",
    "REGEX": "PATTERN",
    "COMPLETENESS_THRESHOLD": "COMPLETENESS",
}
LEVEL_ALIASES = {"WARN": "WARNING"}
DEFAULT_LEVEL = "ERROR"

# Check names (mapped to rule types) and severities used in the multi-table config format.
CONFIG_CHECKS = {
    "not_null": "COMPLETENESS",
    "unique": "UNIQUENESS",
    "greater_or_equal": "GREATER_OR_EQUAL",
    "less_or_equal": "LESS_OR_EQUAL",
    "in_set": "DOMAIN",
}
CONFIG_SEVERITIES = ("error", "warning", "info")
DEFAULT_RULE_SEVERITY = "warning"
DEFAULT_FOREIGN_KEY_SEVERITY = "error"


@dataclass(frozen=True)
class Rule:
    """A data quality rule for a table. The type and level are normalized to their canonical names.

    An invalid rule, such as one with an unknown type, does not raise here. It is reported as a failed check.
    """

    rule_id: str
    rule_type: str
    column: str | None = None
    level: str | None = None
    threshold: float | None = None
    min_value: float | None = None
    max_value: float | None = None
    allowed_values: tuple[str, ...] | None = None
    pattern: str | None = None
    referenced_table: str | None = None
    referenced_column: str | None = None

    def __post_init__(self) -> None:
        rule_type = self.rule_type.upper()
        level = DEFAULT_LEVEL if self.level is None else self.level.upper()
        values = tuple(
            _as_text(value) for value in self.allowed_values or () if value is not None
        )
        object.__setattr__(self, "rule_type", TYPE_ALIASES.get(rule_type, rule_type))
        object.__setattr__(self, "level", LEVEL_ALIASES.get(level, level))
        object.__setattr__(self, "allowed_values", values or None)

    @classmethod
    def from_stored(cls, row: Mapping[str, Any]) -> Self:
        """Build a rule from a row of the rules table. Malformed JSON is treated as missing."""
        params = _read_json(row["params_json"], dict)
        return cls(
            rule_id=row["rule_id"],
            rule_type=row["rule_type"],
            column=row["column_name"],
            level=row["level"],
            threshold=row["threshold"],
            min_value=row["min_value"],
            max_value=row["max_value"],
            allowed_values=_read_json(row["allowed_values"], list),
            pattern=_as_text(params.get("pattern")),
            referenced_table=_as_text(params.get("referenced_table")),
            referenced_column=_as_text(params.get("referenced_column")),
        )

    def unusable_parameters(self) -> list[str]:
        """Return the names of parameters that are required but missing, or used by this rule but set to NaN."""
        required = REQUIRED_PARAMETERS[self.rule_type]
        optional = {
            "COMPLETENESS": ("threshold",),
            "RANGE": ("min_value", "max_value"),
        }.get(self.rule_type, ())
        values = {name: getattr(self, name) for name in required + optional}
        return [
            name
            for name, value in values.items()
            if (value is None and name in required)
            or (isinstance(value, float) and math.isnan(value))
        ]


def rules_from_config(config: Mapping[str, Any]) -> dict[str, list[Rule]]:
    """Parse a multi-table config, loaded from YAML or JSON, into rules keyed by table name.

    Raises a descriptive ValueError for a missing field, an unknown severity or a duplicate rule ID within a table.
    """
    try:
        rulesets = _parse_config_rulesets(config)
    except KeyError as error:
        raise ValueError(f"The configuration lacks a field {error}.") from None
    for table, rules in rulesets.items():
        for rule in rules:
            if rule.level.lower() not in CONFIG_SEVERITIES:
                raise ValueError(
                    f"Rule {rule.rule_id} of {table} has the unknown severity {rule.level.lower()}."
                )
        if len({rule.rule_id for rule in rules}) < len(rules):
            raise ValueError(f"An id occurs twice under {table}.")
    return rulesets


def _parse_config_rulesets(config: Mapping[str, Any]) -> dict[str, list[Rule]]:
    default_severity = config.get("default_severity") or DEFAULT_RULE_SEVERITY
    rulesets: dict[str, list[Rule]] = {}
    for table in config["tables"]:
        rules = rulesets.setdefault(table["name"], [])
        rules += [
            Rule(
                rule["id"],
                CONFIG_CHECKS.get(rule["check"], rule["check"]),
                rule["column"],
                rule.get("severity") or default_severity,
                threshold=(
                    None if rule["check"] == "not_null" else rule.get("threshold")
                ),
                allowed_values=rule.get("allowed_values"),
            )
            for rule in table.get("rules") or ()
        ]
        rules += [
            Rule(
                foreign_key["id"],
                "FOREIGN_KEY",
                foreign_key["local_column"],
                foreign_key.get("severity") or DEFAULT_FOREIGN_KEY_SEVERITY,
                referenced_table=foreign_key["referenced_table"],
                referenced_column=foreign_key["referenced_column"],
            )
            for foreign_key in table.get("foreign_keys") or ()
        ]
    return rulesets


def rules_from_constraints(document: Mapping[str, Any]) -> dict[str, list[Rule]]:
    """Parse a single-dataset constraint list, `{dataset, constraints: [...]}`, into rules with sequential IDs."""
    dataset = document["dataset"]
    return {
        dataset: [
            Rule(
                f"{dataset}-{index}",
                str(constraint.get("type")),
                constraint.get("column"),
                constraint.get("level"),
                threshold=constraint.get("threshold"),
                min_value=constraint.get("min"),
                max_value=constraint.get("max"),
                allowed_values=constraint.get("allowed_values"),
                pattern=constraint.get("pattern"),
            )
            for index, constraint in enumerate(document["constraints"], 1)
        ]
    }


def _read_json[T](text: str | None, expected_type: type[T]) -> T:
    try:
        value = json.loads(text or "")
    except ValueError:
        value = None
    return value if isinstance(value, expected_type) else expected_type()


def _as_text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)
