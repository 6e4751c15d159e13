"""SQL expressions for normalizing and validating the fields of rule tables."""

from collections.abc import Mapping

from tableaudit.functions.sql import is_in, literal
from tableaudit.rules import (
    DEFAULT_LEVEL,
    LEVEL_ALIASES,
    REQUIRED_PARAMETERS,
    RULE_TYPES,
    TYPE_ALIASES,
)

DEFAULT_RULESET_SUFFIX = "__DEFAULT"


def canonical_type(rule_type: str) -> str:
    return f"coalesce({literal(TYPE_ALIASES)}[upper({rule_type})], upper({rule_type}))"


def canonical_level(level: str) -> str:
    return f"coalesce({literal(LEVEL_ALIASES)}[upper({level})], upper({level}), {literal(DEFAULT_LEVEL)})"


def is_supported(rule_type: str) -> str:
    """Check whether a canonical rule type is supported. The result is never null."""
    return f"coalesce({is_in(rule_type, RULE_TYPES)}, false)"


def lacks_parameter(rule_type: str, overrides: Mapping[str, str]) -> str:
    """Check whether a rule is missing a parameter required by its canonical type.

    Each parameter is read from the column of the same name, unless `overrides` maps it to another expression.
    """
    cases = ["WHEN 'RANGE' THEN min_value IS NULL AND max_value IS NULL"]
    for name, parameters in REQUIRED_PARAMETERS.items():
        if parameters:
            any_missing = " OR ".join(
                f"{overrides.get(parameter, parameter)} IS NULL"
                for parameter in parameters
            )
            cases.append(f"WHEN {literal(name)} THEN {any_missing}")
    return f"CASE {rule_type} {' '.join(cases)} ELSE false END"


def default_ruleset_id(dataset_name: str) -> str:
    return f"concat(upper({dataset_name}), {literal(DEFAULT_RULESET_SUFFIX)})"
