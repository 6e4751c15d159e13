import json
from datetime import UTC, date, datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tableaudit.functions.draws import KeyedRandom
from tableaudit.functions.fields import type_to_sql
from tableaudit.functions.json_text import (
    extract_raw_field,
    json_fields,
    json_list,
    parse_json,
)
from tableaudit.functions.numbers import parse_number
from tableaudit.functions.sql import contains_term, matching_labels, literal, quote
from tableaudit.operators.batches import filter_batch, with_day
from tableaudit.operators.rule_documents import (
    CONFIG_SCHEMA,
    LOG_ENTRY_SCHEMA,
    REPLY_SCHEMA,
)
from tests.helpers import INF, assert_rows, march_datetime


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=20))
@example(
    [
        "it's",
        "\\d+\\",
        "\\u0041",
        "${env:HOME}",
        "'); DROP TABLE t; --",
        "a\\%b\\_",
        "\x00\n",
        ":name",
    ]
)
def test_literal_round_trips_strings(spark, texts):
    assert spark.sql(f"VALUES ({literal(texts)})").first()[0] == texts


def test_literal_round_trips_non_string_values(spark):
    values = (
        None,
        True,
        -(2**63),
        0.1,
        -INF,
        1e-320,
        date(2025, 3, 9),
        datetime(2025, 3, 9, 2, 30, 0, 1),
        {"a": [1]},
    )
    assert (
        tuple(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )


def test_quote_handles_special_characters(spark):
    name = "geo.lat `x` é"
    assert spark.range(1).toDF(name).selectExpr(quote(name)).columns == [name]


def test_type_to_sql_quotes_nested_field_names(spark):
    data_type = (
        spark.sql("SELECT array(map('k', named_struct('a b', 1.5)))").schema[0].dataType
    )
    assert (
        spark.sql(f"SELECT CAST(NULL AS {type_to_sql(data_type)})").dtypes[0][1]
        == data_type.simpleString()
    )


def test_contains_term_ignores_case_and_treats_wildcards_literally(table):
    names_df = table("name string", ("Old_SALE_id",), ("salexid",), (None,))
    assert_rows(
        names_df.filter(contains_term("name", "sale_id")), "name", ("Old_SALE_id",)
    )


def test_matching_labels_preserves_order_and_treats_null_as_false(table):
    labels_expr = matching_labels({"odd": "n % 2 = 1", "big": "n > 2"})
    labeled_df = table("n int", (2,), (3,), (4,), (None,)).selectExpr(
        "n", f"{labels_expr} AS labels"
    )
    assert_rows(
        labeled_df, "n, labels", (2, []), (3, ["odd", "big"]), (4, ["big"]), (None, [])
    )


def test_parse_number_accepts_only_plain_finite_numbers(table):
    cases = {
        "0": 0.0,
        " 0.9 ": 0.9,
        "-1e3": -1000.0,
        "NaN": None,
        "Infinity": None,
        "1e999": None,
        "1d": None,
        "": None,
    }
    parsed_df = table("text string", *zip(cases)).selectExpr(
        "text", f"{parse_number('text')} AS number"
    )
    assert_rows(parsed_df, "text, number", *cases.items())


def test_json_parsing_rejects_malformed_input_and_trailing_content(table):
    # Synthetic corrupt JSON.
    corrupt = [
        '{"a": 1} and more',
        '{"a": 1',
        "{'a': 1}",
        '{"a": 1}}',
        '{}, "b": {}',
        '["x"], "y"',
        "",
        None,
    ]
    json_df = table("text string", ('{"a": 1}',), (' ["x", 2] ',), *zip(corrupt))
    parsed_df = json_df.selectExpr(
        f"{json_fields('text')} AS fields", f"{json_list('text')} AS items"
    )
    assert_rows(
        parsed_df,
        "fields, items",
        ({"a": "1"}, None),
        (None, ["x", "2"]),
        *[(None, None)] * len(corrupt),
    )


@pytest.mark.parametrize(
    "schema",
    [LOG_ENTRY_SCHEMA, REPLY_SCHEMA, CONFIG_SCHEMA, "map<string,string>"],
    ids=["log", "reply", "config", "map"],
)
def test_parse_json_agrees_with_stdlib_on_validity_of_mutated_json(table, schema):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    # Mutate a synthetic document by truncating it or deleting one character at each position.
    rule = {
        "type": 'say "é"',
        "min": None,
        "threshold": -1.5,
        "allowed_values": ["a", None],
        "id": True,
    }
    document = json.dumps(
        {
            "dataset": "A",
            "rules": [rule, rule],
            "tables": [{"rules": [rule], "name": None}],
        }
    )
    variants = {
        text
        for i in range(len(document) + 1)
        for text in (document[:i], document[:i] + document[i + 1 :])
    }
    accepted_expr = f"{parse_json('text', schema)}.value IS NOT NULL AS accepted"
    result_df = table("text string", *zip(variants)).selectExpr("text", accepted_expr)
    assert_rows(
        result_df,
        "text, accepted",
        *((text, is_json_object(text)) for text in variants),
    )


def test_parse_json_preserves_other_fields_on_type_mismatch(table):
    invalid_rules = [
        "text",
        5,
        {"type": "x"},
        [5, {"type": "x"}],
        [[{"type": "x"}]],
        [{"allowed_values": {"a": [1]}}],
    ]
    json_df = table(
        "text string",
        *((json.dumps({"rules": rules, "dataset": "A"}),) for rules in invalid_rules),
    )
    parsed_df = json_df.selectExpr(
        f"inline(array({parse_json('text', LOG_ENTRY_SCHEMA)}))"
    )
    assert_rows(
        parsed_df.select("value.dataset", "fits"),
        "dataset, fits",
        *[("A", False)] * len(invalid_rules),
    )


def test_extract_raw_field_preserves_source_formatting(table):
    document = r'{"t": "a\n\"price\": 7, ]", "in": {"price": [1, "}"]}, "price" : 1.50, "geo.lat": 1e5, "é": true,'
    document += (
        ' "none": null, "blank": "", "long": "' + "x\\n" * 20_000 + '", "last": -0}'
    )
    cases = {
        "t": 'a\n"price": 7, ]',
        "in": '{"price": [1, "}"]}',
        "price": "1.50",
        "geo.lat": "1e5",
        "é": "true",
        "none": None,
        "blank": "",
        "last": "-0",
        "PRICE": None,
        None: None,
    }
    cases["deep"] = '[{"a": ' * 50 + "1.0" + "}]" * 50
    document = f'{{"deep": {cases["deep"]}, {document[1:]}'
    json_df = table(
        "text string, name string",
        *((document, name) for name in cases),
        ("[1]", "list"),
        ("{", "cut"),
    )
    values_df = json_df.selectExpr(
        "name", f"{extract_raw_field('text', 'name')} AS value"
    )
    assert_rows(values_df, "name, value", *cases.items(), ("list", None), ("cut", None))


@pytest.mark.parametrize(
    ("kind", "convert"),
    [
        ("timestamp_ntz", lambda ts: ts),
        ("timestamp", lambda ts: ts.replace(tzinfo=UTC)),
        ("date", datetime.date),
        ("string", str),
        ("bigint", lambda ts: int(ts.replace(tzinfo=UTC).timestamp() * 1000)),
    ],
)
def test_filter_batch_selects_utc_day_for_each_column_type(table, kind, convert):
    timestamps = [
        march_datetime(8, 23, 59),
        march_datetime(9),
        march_datetime(9, 23, 59),
        march_datetime(10),
    ]
    df = table(f"n int, at {kind}", *enumerate(map(convert, timestamps)), (4, None))
    day = date(2025, 3, 9)
    assert_rows(
        with_day(filter_batch(df, "AT", day), "at", "day"), "n, day", (1, day), (2, day)
    )


def test_keyed_random_rejects_invalid_probabilities():
    with pytest.raises(ValueError):
        KeyedRandom("id", 1).weighted("label", {"a": 0.7, "b": 0.4})
    with pytest.raises(ValueError):
        KeyedRandom("id", 1).chance("label", -0.1)
