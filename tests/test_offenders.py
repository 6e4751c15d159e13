import json
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

from tableaudit.operators.checks import bind_rules, evaluate_checks
from tableaudit.operators.key_census import KeyCounts
from tableaudit.operators.offenders import ViolationFinder
from tableaudit.operators.pieces import BUCKET_BYTES_SETTING
from tableaudit.rules import Rule
from tableaudit.session import settings
from tableaudit.sources.scratch import Scratch
from tests.helpers import NAN, assert_rows, assert_same_table, physical_plan

RULES = [
    Rule(
        "4-parent",
        "FOREIGN_KEY",
        "owner",
        referenced_table="owners",
        referenced_column="id",
    ),
    Rule("3-unique", "UNIQUENESS", "Name"),
    Rule("2-range", "RANGE", "amount", min_value=0.0, max_value=1000.0),
    Rule("1-null", "COMPLETENESS", "NAME", threshold=0.1),
    Rule("5-size", "SIZE_GREATER_THAN", threshold=99.0),
    Rule("6-broken", "COMPLETENESS", "nope"),
]


def people(table):
    df = table(
        "id int, name string, amount double, owner int",
        (1, "a", 0.0, 1),
        (2, "b", -10.0, 9),
        (2, "b", -10.0, 9),
        (10, None, NAN, 1),
        (9, None, None, None),
        (None, "c", 5000.0, 1),
    )
    return df, bind_rules(
        df, RULES, {"owners": table("id bigint", (1,), (1,), (None,))}
    )


def test_split_assigns_each_row_to_exactly_one_output(table, either_join):
    df, checks = people(table)
    valid_df, invalid_df = ViolationFinder(df, checks).split(Scratch())
    assert_rows(
        invalid_df,
        "id, rule_ids",
        *[(2, ["2-range", "3-unique", "4-parent"])] * 2,
        (10, ["1-null", "2-range"]),
        (9, ["1-null", "4-parent"]),
        (None, ["2-range"]),
    )
    assert_same_table(valid_df.union(invalid_df.drop("rule_ids")), df)


def test_sample_sorts_by_primary_key_in_original_data_type(table, either_join):
    assert_rows(
        ViolationFinder(*people(table))
        .sample("ID", limit=4)
        .filter("rule_id != '4-parent'"),
        "sample_no, primary_key, violation_msg",
        (1, "9", "NAME is NULL (COMPLETENESS breach)"),
        (2, "10", "NAME is NULL (COMPLETENESS breach)"),
        *(
            (n, key, "amount out of range [0.0, 1000.0]")
            for n, key in enumerate(["2", "2", "10", None], 1)
        ),
        (1, "2", "Name violates UNIQUENESS"),
        (2, "2", "Name violates UNIQUENESS"),
    )


def test_sample_limit_applies_per_rule_and_group_without_capping_counts(
    spark, either_join
):
    df = spark.range(0, 300, 1, 3).selectExpr(
        "id", "id % 2 AS day", "IF(id % 2 = 0, 0, id DIV 2) AS code"
    )
    finder = ViolationFinder(
        df, bind_rules(df, [Rule("code", "UNIQUENESS", "code")]), by=["day"]
    )
    assert_rows(
        finder.sample("id"),
        "day, primary_key",
        *((0, str(n)) for n in range(0, 200, 2)),
    )
    assert_rows(finder.counts(), "day, failed_rows", (0, 150), (1, 0))


def test_detects_duplicates_with_null_group_key(table, either_join):
    df = table("day int, id int", (None, 5), (None, 5), (1, 5))
    finder = ViolationFinder(
        df, bind_rules(df, [Rule("id", "UNIQUENESS", "id")]), by=["day"]
    )
    assert_rows(finder.counts(), "day, failed_rows", (None, 2), (1, 0))


def test_row_json_preserves_nulls_microseconds_and_special_column_names(table):
    df = table(
        "rule_id int, `a.b` string, at timestamp_ntz",
        (1, None, datetime(2025, 3, 9, 2, 30, 0, 7)),
    )
    violation = (
        ViolationFinder(df, bind_rules(df, [Rule("r", "COMPLETENESS", "a.b")]))
        .listing("rule_id")
        .first()
    )
    assert json.loads(violation.row_json) == {
        "rule_id": 1,
        "a.b": None,
        "at": "2025-03-09T02:30:00.000007",
    }


def test_equivalent_rules_are_evaluated_once_and_reported_per_id(table):
    df = table("id int", (1,), (1,))
    checks = bind_rules(df, [Rule("a", "UNIQUENESS", "id"), Rule("b", "UNIQUE", "ID")])
    flagged_df = ViolationFinder(df, checks).marked()
    results_df = evaluate_checks(df, checks)
    assert (
        physical_plan(flagged_df).count("HashJoin")
        == physical_plan(results_df).count("hashpartitioning")
        == 1
    )
    assert_rows(flagged_df, "rule_ids", *[(["a", "b"],)] * 2)
    assert_rows(results_df, "rule_id, offending_rows", ("a", 2), ("b", 2))


def test_empty_rule_list_produces_no_violations(spark):
    finder = ViolationFinder(spark.range(3), [])
    assert finder.sample("id").count() == 0
    assert_rows(finder.counts(), "failed_rows", (0,))


def test_foreign_key_check_avoids_child_shuffle_with_large_parent_and_few_orphans(
    spark,
):
    df = spark.range(1003).toDF("owner")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        _, orphans_df = ViolationFinder(
            df, bind_rules(df, RULES[:1], {"owners": spark.range(1000)})
        ).split(Scratch())
        assert "hashpartitioning" not in physical_plan(orphans_df)
        assert_rows(orphans_df, "owner", (1000,), (1001,), (1002,))


def test_preserves_input_columns_named_like_internal_columns(table, either_join):
    columns = ["_key", "_salt", "_pieces", "_listed", "_listed0", "_rows", "_rule"]
    columns += ["_offence_rule", "_census_cell", "part"]
    df = table(
        ", ".join(f"{column} string" for column in columns),
        *([value] * len(columns) for value in "abb"),
    )
    rules = [
        Rule("once", "UNIQUENESS", "_rows"),
        Rule(
            "known",
            "FOREIGN_KEY",
            "_listed",
            referenced_table="parents",
            referenced_column="_key",
        ),
    ]
    checks = bind_rules(df, rules, {"parents": df.filter("_key = 'a'")})
    valid_df, invalid_df = ViolationFinder(df, checks).split(Scratch())
    assert_same_table(valid_df.union(invalid_df.drop("rule_ids")), df)
    assert_rows(invalid_df, "_key, rule_ids", *[("b", ["known", "once"])] * 2)
    sample_rows = ViolationFinder(df, checks).sample("_key").collect()
    assert [json.loads(row.row_json) for row in sample_rows] == [
        dict.fromkeys(columns, "b")
    ] * 4
    assert_rows(
        evaluate_checks(df, checks),
        "rule_id, offending_rows",
        ("once", 2),
        ("known", 2),
    )


def test_evaluates_all_rules_with_duplicate_ids(table):
    df = table(
        "id int, a int, b int, c int", (1, None, 0, 0), (2, 0, None, 0), (3, 0, 0, None)
    )
    rules = [
        Rule(rule_id, "COMPLETENESS", column)
        for rule_id, column in (("r1", "a"), ("r1", "b"), ("r2", "c"))
    ]
    finder = ViolationFinder(df, bind_rules(df, rules))
    assert_rows(finder.marked(), "id, rule_ids", (1, ["r1"]), (2, ["r1"]), (3, ["r2"]))
    assert_rows(
        finder.sample("id"),
        "primary_key, rule_id",
        ("1", "r1"),
        ("2", "r1"),
        ("3", "r2"),
    )


def test_key_counts_results_match_evaluate_checks(table):
    df, checks = people(table)
    for group_columns in ([], ["owner"]):
        assert_same_table(
            KeyCounts(df, checks, group_columns).verdicts(),
            evaluate_checks(df, checks, group_columns),
        )


def test_shuffled_split_writes_partitioned_parquet_and_cleans_up(table, salted):
    with Scratch() as scratch:
        valid_df, invalid_df = ViolationFinder(*people(table)).split(scratch)
        assert all(
            "PartitionFilters: [isnotnull(part" in physical_plan(df)
            for df in (valid_df, invalid_df)
        )
        files = [Path(urlparse(file).path) for file in valid_df.inputFiles()]
        assert files and all(
            file.suffix == ".parquet" and file.exists() for file in files
        )
    assert not any(file.exists() for file in files)


def test_large_table_keys_are_counted_and_joined_in_small_partitions(
    spark, either_join
):
    df = spark.range(3000).selectExpr(
        "id % 3 AS day", "string(id % 2700) AS name", "nullif(id % 900, 7) AS owner"
    )
    checks = bind_rules(df, RULES[:2], {"owners": spark.range(600)})
    with settings(spark, {BUCKET_BYTES_SETTING: "6000"}):
        key_counts = KeyCounts(df, checks, ["day"])
        assert_same_table(key_counts.verdicts(), evaluate_checks(df, checks, ["day"]))
        invalid_counts = dict(
            ViolationFinder(df, checks, ["day"], key_counts).counts().collect()
        )
    assert key_counts.offending_keys(checks[1]).rdd.getNumPartitions() == 12
    invalid_ids = [
        row_id
        for row_id in range(3000)
        if row_id % 2700 < 300 or row_id % 900 >= 600 or row_id % 900 == 7
    ]
    assert invalid_counts == {
        day: sum(row_id % 3 == day for row_id in invalid_ids) for day in range(3)
    }
