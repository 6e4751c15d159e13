from datetime import date

import pytest

from tableaudit.operators import diagnostics
from tableaudit.operators.batches import filter_batch
from tableaudit.operators.checks import (
    CONSTRAINTS_PER_SCAN,
    bind_rules,
    check_table,
    evaluate_checks,
)
from tableaudit.queries.checks import STORE_RULES
from tableaudit.queries.retail import read, load_standard_rules
from tableaudit.operators.key_census import KeyCounts
from tableaudit.rules import Rule, rules_from_config, rules_from_constraints
from tests.helpers import NAN, assert_rows, assert_same_table, physical_plan

RESULT_COLUMNS = "rule_id, metric_name, metric_value, offending_rows, status"


def foreign_key(
    rule_id: str, column: str, parent: str = "parent", key: str = "id"
) -> Rule:
    return Rule(
        rule_id, "FOREIGN_KEY", column, referenced_table=parent, referenced_column=key
    )


def test_completeness_counts_empty_string_and_nan_as_present(table):
    df = table(
        "name string, amount double", ("", NAN), ("b", 1.0), ("c", 2.0), (None, 3.0)
    )
    rules = [
        Rule("all", "COMPLETENESS", "NAME"),
        Rule("exactly", "completeness_threshold", "name", threshold=0.75),
        Rule("zero", "COMPLETENESS", "name", threshold=0.0),
        Rule("nan", "COMPLETENESS", "amount"),
    ]
    assert_rows(
        check_table(df, rules),
        RESULT_COLUMNS,
        ("all", "Completeness", 0.75, 1, "Failure"),
        ("exactly", "Completeness", 0.75, 1, "Success"),
        ("zero", "Completeness", 0.75, 1, "Success"),
        ("nan", "Completeness", 1.0, 0, "Success"),
    )


def test_uniqueness_is_fraction_of_values_that_occur_once(table):
    df = table(
        "a string, b int, c int",
        ("x", 1, None),
        ("x", 2, None),
        ("X", None, None),
        ("x ", None, None),
    )
    rules = [Rule(column, "IS_UNIQUE", column) for column in "abc"]
    assert_rows(
        check_table(df, rules),
        RESULT_COLUMNS,
        ("a", "Uniqueness", 0.5, 2, "Failure"),
        ("b", "Uniqueness", 1.0, 0, "Success"),
        ("c", "Uniqueness", None, 0, "Failure"),
    )


@pytest.mark.parametrize("by", [[], ["day"]])
def test_uniqueness_from_key_counts_matches_direct_evaluation(table, by):
    df = table(
        "day int, id int",
        (1, 1),
        (1, 1),
        (1, 2),
        (2, 2),
        (2, None),
        (3, None),
        (None, 5),
        (None, 5),
    )
    checks = bind_rules(df, [Rule("id", "UNIQUENESS", "id")])
    assert_same_table(
        KeyCounts(df, checks, by).verdicts(), evaluate_checks(df, checks, by)
    )


def test_range_has_one_result_per_inclusive_bound_and_treats_nan_as_largest(table):
    df = table(
        "`net.amount` double, n decimal(5,1)",
        (0.0, None),
        (5.0, None),
        (NAN, None),
        (None, None),
    )
    rules = [
        Rule("both", "RANGE", "net.amount", min_value=0.0, max_value=5.0),
        Rule("neither", "RANGE", "net.amount"),
        Rule("floor", "MIN_VALUE", "net.amount", min_value=0.5, max_value=1.0),
        Rule("no values", "MAX_VALUE", "n", max_value=1.0),
    ]
    assert_rows(
        check_table(df, rules),
        RESULT_COLUMNS,
        ("both", "Minimum", 0.0, 0, "Success"),
        ("both", "Maximum", NAN, 1, "Failure"),
        ("floor", "Minimum", 0.0, 1, "Failure"),
        ("no values", "Maximum", None, 0, "Failure"),
    )


def test_null_is_compliant_except_for_pattern_and_foreign_key_rules(table):
    df = table("code string, n int", ("it's A1", 1), (None, None))
    rules = [
        Rule("domain", "DOMAIN", "code", allowed_values=("it's A1",)),
        Rule("sign", "NON_NEGATIVE", "n"),
        Rule("at least", "GREATER_OR_EQUAL", "n", threshold=1.0),
        Rule("at most", "LESS_OR_EQUAL", "n", threshold=1.0),
        Rule("anywhere", "REGEX", "code", pattern=r"\p{Lu}\d"),
        Rule("anything", "PATTERN", "code"),
        foreign_key("parent", "n", "PARENT", "ID"),
    ]
    results_df = check_table(
        df, rules, {"Parent": table("id bigint", (1,), (1,), (None,))}
    )
    passing = [(rule.rule_id, "Compliance", 1.0, 0, "Success") for rule in rules[:4]]
    assert_rows(
        results_df,
        RESULT_COLUMNS,
        *passing,
        *((rule.rule_id, "Compliance", 0.5, 1, "Failure") for rule in rules[4:]),
    )


def test_size_check_requires_row_count_strictly_above_threshold(spark):
    rules = [
        Rule(str(size), "SIZE_GREATER_THAN", threshold=size) for size in (2.0, 3.0)
    ]
    assert_rows(
        check_table(spark.range(3), rules),
        "rule_id, metric_value, status",
        ("2.0", 3.0, "Success"),
        ("3.0", 3.0, "Failure"),
    )


def test_message_reports_metric_on_failure_and_is_empty_on_success(table):
    df = table("amount double", (-10.0,), (100.5,), (200.0,))
    rules = [
        Rule("sign", "NON_NEGATIVE", "amount"),
        Rule("range", "RANGE", "amount", min_value=0.0, max_value=200.0),
    ]
    assert_rows(
        check_table(df, [*rules, Rule("absent", "UNIQUENESS", "Coupon")]),
        "message",
        ("Value: 0.6666666666666666 does not meet the constraint requirement!",),
        ("Value: -10.0 does not meet the constraint requirement!",),
        ("",),
        ("Input data does not include column Coupon!",),
    )


def test_each_invalid_rule_fails_once_without_blocking_valid_rules(table):
    df = table("name string, n int, tags map<string,int>", ("a", 1, None))
    invalid_rules = [
        Rule("type", "FRESHNESS", "n"),
        Rule("column", "RANGE", "nope"),
        Rule("no column", "COMPLETENESS"),
        Rule("text", "RANGE", "name", min_value=0.0, max_value=1.0),
        Rule("number", "PATTERN", "n", pattern="1"),
        Rule("map", "UNIQUENESS", "tags"),
        Rule("regex", "PATTERN", "name", pattern="([a-z]+"),
        Rule("python regex", "PATTERN", "name", pattern="(?P<word>a)"),
        Rule("bound", "MIN_VALUE", "n"),
        Rule("nan", "LESS_OR_EQUAL", "n", threshold=NAN),
        Rule("values", "DOMAIN", "name", allowed_values=()),
        Rule("unnamed parent", "FOREIGN_KEY", "n"),
        foreign_key("absent parent", "n", parent="nope"),
        foreign_key("absent key", "n", key="nope"),
        foreign_key("key type", "name"),
    ]
    results_df = check_table(
        df,
        [*invalid_rules, Rule("sound", "COMPLETENESS", "n")],
        {"parent": table("id int", (1,))},
    )
    failures = [(rule.rule_id, None, None, None, "Failure") for rule in invalid_rules]
    assert_rows(
        results_df,
        RESULT_COLUMNS,
        ("sound", "Completeness", 1.0, 0, "Success"),
        *failures,
    )


def test_empty_table_has_null_metrics_except_size(table):
    rules = [
        Rule("a", "COMPLETENESS", "n"),
        Rule("b", "UNIQUENESS", "n"),
        Rule("c", "NON_NEGATIVE", "n"),
        foreign_key("d", "n"),
    ]
    results_df = check_table(
        table("n int"),
        [*rules, Rule("e", "SIZE_GREATER_THAN", threshold=0.0)],
        {"parent": table("id int")},
    )
    assert_rows(
        results_df,
        "metric_value, total_rows, status",
        *[(None, 0, "Failure")] * 4,
        (0.0, 0, "Failure"),
    )


@pytest.mark.parametrize("count", [0, CONSTRAINTS_PER_SCAN + 1])
def test_ruleset_can_be_empty_or_span_multiple_scans(spark, count):
    rules = [
        Rule(str(bound), "GREATER_OR_EQUAL", "id", threshold=bound)
        for bound in range(count)
    ]
    assert_rows(
        check_table(spark.range(100), rules),
        "rule_id, offending_rows",
        *((str(n), n) for n in range(count)),
    )


def test_row_level_rules_share_one_scan_with_column_pruning_and_predicate_pushdown(
    spark, sf_dir
):
    batch_df = filter_batch(
        read(spark, sf_dir, "fact_sales"), "sale_timestamp", date(2025, 3, 14)
    )
    plan = physical_plan(check_table(batch_df, STORE_RULES))
    assert plan.count("FileScan") == 1
    assert (
        "GreaterThanOrEqual(sale_timestamp,2025-03-14T00:00), LessThan(sale_timestamp,2025-03-15T00:00)"
        in plan
    )
    assert "customer_id" not in plan


def test_rules_from_config_applies_default_severities():
    table_config = {
        "name": "t",
        "rules": [{"id": "a", "column": "x", "check": "not_null", "threshold": 0.5}],
        "foreign_keys": [
            {
                "id": "b",
                "local_column": "x",
                "referenced_table": "parent",
                "referenced_column": "id",
            }
        ],
    }
    assert rules_from_config({"tables": [table_config]}) == {
        "t": [Rule("a", "COMPLETENESS", "x", "WARN"), foreign_key("b", "x")]
    }
    assert [
        rule.level
        for rule in rules_from_config(
            {"default_severity": "info", "tables": [table_config]}
        )["t"]
    ] == ["INFO", "ERROR"]
    assert sum(map(len, load_standard_rules().values())) == 19


def test_rules_from_constraints_preserves_zero_bound():
    constraints = [
        {"type": "min_value", "column": "x", "min": 0},
        {"type": "domain", "column": "y", "allowed_values": [101]},
    ]
    assert rules_from_constraints({"dataset": "D", "constraints": constraints}) == {
        "D": [
            Rule("D-1", "MIN_VALUE", "x", min_value=0),
            Rule("D-2", "DOMAIN", "y", allowed_values=("101",)),
        ]
    }


def test_duplicate_key_version_counts_treat_null_and_nan_as_values(table, either_join):
    df = table(
        "id int, price double, loaded int",
        *[
            (1, NAN, 1),
            (1, NAN, 2),
            (2, None, 1),
            (2, None, 1),
            (2, 0.0, 1),
            (2, -0.0, 1),
            (3, 1.0, 1),
        ],
        *[(None, 1.0, 1)] * 2,
    )
    duplicates_df = diagnostics.find_duplicate_rows(df, "id", ignoring=["loaded"])
    assert_rows(
        duplicates_df, "id, occurrences, versions", *[(1, 2, 1)] * 2, *[(2, 4, 2)] * 4
    )
