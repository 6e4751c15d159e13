"""SQL expression builders. All identifiers and values from schemas, rules or callers are escaped here."""

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime

# Dollar signs are also escaped to prevent Spark's `${name}` variable substitution.
_SPECIAL_CHARACTERS = re.compile(r"[\\'$\x00-\x1f]")


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return f"({value})"
        case float():
            return f"double('{value}')"
        case str():
            return (
                "'"
                + _SPECIAL_CHARACTERS.sub(
                    lambda match: f"\\u{ord(match[0]):04x}", value
                )
                + "'"
            )
        case datetime():
            return f"TIMESTAMP_NTZ'{value.isoformat()}'"
        case date():
            return f"DATE'{value.isoformat()}'"
        case list() | tuple():
            return f"array({', '.join(map(literal, value))})"
        case Mapping():
            return f"map({', '.join(f'{literal(key)}, {literal(item)}' for key, item in value.items())})"
    raise TypeError(f"No SQL constant for a value of type {type(value).__name__}")


def record(**fields: str) -> str:
    """Build a struct with the given SQL expressions as its fields."""
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def let(body: str, /, **bindings: str) -> str:
    """Wrap `body` in bindings that are each evaluated once, in order. SQL can only bind names through lambdas."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def first_non_null_by_key(entries: str) -> str:
    """Build a map of each key to its first non-null value from an array of (key, value) `entries`."""
    first_entries = "filter(given, (entry, index) -> array_position(given.key, entry.key) = index + 1)"
    return let(
        f"map_from_entries({first_entries})",
        given=f"filter({entries}, entry -> entry.value IS NOT NULL)",
    )


def is_in(value: str, choices: list | tuple) -> str:
    """Build a predicate that checks whether `value` is one of the literals in `choices`."""
    return f"({value} IN ({', '.join(map(literal, choices))}))" if choices else "false"


def contains_term(text: str, term: str) -> str:
    """Build a case-insensitive substring predicate. `term` is matched literally, without wildcards."""
    return f"contains(lower({text}), lower({literal(term)}))"


def count_where(condition: str) -> str:
    """Count rows matching `condition`. Avoids `count_if`, which evaluates it twice and is slow with a regex."""
    return f"count(1) FILTER (WHERE {condition})"


def any_of(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(f'({condition})' for condition in conditions) or 'false'})"


def matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels whose condition is true, in order. Rows with no match skip array construction."""
    label_arrays = [
        f"IF({condition}, array({literal(label)}), array())"
        for label, condition in conditions.items()
    ]
    empty_array = "CAST(array() AS array<string>)"
    return f"IF({any_of(conditions.values())}, concat({', '.join([empty_array, *label_arrays])}), {empty_array})"
