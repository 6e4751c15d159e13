"""Strict parsing and lossless serialization of JSON in string columns."""

from tableaudit.functions.sql import let, literal, record

# Preserve null fields and microsecond timestamp precision.
LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_STRICT_JSON = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "misfit"}

# Matches a string literal, a bracket or separator, or a run of other characters.
_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},:]|[^"\[\]{},:]++'


def to_lossless_json(value: str) -> str:
    return f"to_json({value}, {literal(LOSSLESS_JSON)})"


def parse_json(text: str, schema: str) -> str:
    """Parse `text` into a struct with fields `value` and `fits`.

    `value` is null unless the text is exactly one complete JSON value. Parts whose type doesn't match `schema` are
    set to null and make `fits` false.

    `from_json` alone is too permissive: it ignores trailing content and treats a syntax error inside an object as a
    type mismatch. To detect both, a sentinel is appended and the text is parsed twice, once typed and once untyped.
    """
    options = literal(_STRICT_JSON)
    envelope_json = f"""concat('{{"value":', {text}, ',"complete":true}}')"""
    envelope_schema = literal(f"value {schema}, complete boolean, misfit string")
    well_formed = f"array_size(from_json(concat('[', {text}, ',0]'), 'array<string>', {options})) = 2"
    return let(
        record(
            value=f"IF(parsed.complete AND {well_formed}, parsed.value, NULL)",
            fits="parsed.misfit IS NULL",
        ),
        parsed=f"from_json({envelope_json}, {envelope_schema}, {options})",
    )


def json_list(text: str) -> str:
    """Parse `text` into an array of strings, or null if it is not a JSON array."""
    return f"{parse_json(text, 'array<string>')}.value"


def json_fields(text: str) -> str:
    """Parse `text` into a map of strings, or null if it is not a JSON object."""
    return f"{parse_json(text, 'map<string,string>')}.value"


def extract_json_object(text: str) -> str:
    """Extract the substring from the first opening brace to the last closing brace, dropping code fences and prose."""
    return f"regexp_extract({text}, {literal(r'(?s)^[^{]*+(\{.*\})')}, 1)"


def extract_raw_field(text: str, name: str) -> str:
    """Extract the top-level field `name` from a JSON object. Strings are decoded; other values are kept verbatim.

    Spark's parser normalizes numbers (1.50 becomes 1.5), so the value is sliced from the raw text. A single pass over
    the tokens tracks nesting to any depth and computes the value's offset and length.
    """
    colon_position = f"2 * array_position(map_keys(fields), {name}) - 1"
    is_separator = "(seen.depth = 1 AND token IN (':', ',', '}'))"
    next_state = record(
        depth="seen.depth + int(token IN ('{', '[')) - int(token IN ('}', ']'))",
        separators=f"seen.separators + int({is_separator})",
        before="seen.before + IF(seen.separators < colon, length(token), 0)",
        size=f"seen.size + IF(seen.separators = colon AND NOT {is_separator}, length(token), 0)",
    )
    tokens = f"regexp_extract_all({text}, {literal(_TOKEN)}, 0)"
    initial_state = record(depth="0", separators="0", before="0", size="0")
    raw_value = (
        f"btrim(substr({text}, seen.before + 1, seen.size), {literal(' \t\n\r')})"
    )
    value = let(
        f"IF(startswith(written, '\"'), fields[{name}], written)",
        colon=colon_position,
        written=f"aggregate({tokens}, {initial_state}, (seen, token) -> {next_state}, seen -> {raw_value})",
    )
    return let(f"IF(fields[{name}] IS NULL, NULL, {value})", fields=json_fields(text))
