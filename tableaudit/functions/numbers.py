"""SQL helpers for numeric values that may be null, NaN, infinite or stored as strings."""

from tableaudit.functions.sql import literal

# Patterns for integer and decimal strings. Anchored with `\z` because `$` would allow a trailing newline.
INTEGRAL_TEXT = r"^[+-]?[0-9]++\z"
NUMERIC_TEXT = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(number: str) -> str:
    """Check whether `number` is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"(abs({number}) < double('inf'))"


def finite_or_null(number: str) -> str:
    return f"IF({is_finite(number)}, {number}, NULL)"


def is_integral_text(text: str) -> str:
    return _matches_number(text, INTEGRAL_TEXT)


def is_numeric_text(text: str) -> str:
    return _matches_number(text, NUMERIC_TEXT)


def _matches_number(text: str, pattern: str) -> str:
    # Signs, the decimal point and digits sort between '+' and ':', so most non-numeric strings skip the regex.
    return f"({text} >= '+' AND {text} < ':' AND {text} RLIKE {literal(pattern)})"


def parse_number(text: str) -> str:
    """Parse `text` as a double, or null if it is not a finite number."""
    return f"IF({is_numeric_text(f'trim({text})')}, {finite_or_null(f'try_cast({text} AS double)')}, NULL)"
