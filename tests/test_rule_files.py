import json

import pytest

from tableaudit.operators.value_census import judge_bounds, judge_sets
from tableaudit.plans.rule_files import run_rule_files
from tableaudit.schemas import DATASETS
from tableaudit.sources.registry import Registry
from tests.helpers import INF, NAN, assert_rows

BOUNDS_SCHEMA = "rule_id string, column string, threshold double, is_upper boolean"
ALLOWED_VALUES_SCHEMA = "rule_id string, column string, allowed_values array<string>"


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd values", "no rows"])
def test_bounds_are_inclusive_and_nulls_pass(table, either_join, is_empty):
    rows = (
        []
        if is_empty
        else [(-0.0, "a"), (0.0, "a"), (1.0, "A"), (NAN, ""), (-INF, None), (None, "b")]
    )
    df = table("`a.b` double, value string", *rows)
    bounds_df = table(
        BOUNDS_SCHEMA,
        ("floor", "a.b", 0.0, False),
        ("cap", "a.b", 0.0, True),
        ("high", "a.b", 9.0, True),
    )
    allowed_values_df = table(
        ALLOWED_VALUES_SCHEMA,
        ("known", "value", ["a", "a", "z"]),
        ("none", "value", ["z"]),
    )
    expected_violation_counts = {"floor": 1, "cap": 2, "high": 1, "known": 3, "none": 5}
    assert_rows(
        judge_bounds(df, ["a.b"], bounds_df).union(
            judge_sets(df, ["value"], allowed_values_df)
        ),
        "rule_id, total_rows, offending_rows",
        *(
            (rule_id, len(rows), 0 if is_empty else count)
            for rule_id, count in expected_violation_counts.items()
        ),
    )


def test_evaluates_ten_thousand_bounds_in_single_scan(spark, table, store, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def make_config(threshold: int) -> str:
        rule = {
            "id": "floor",
            "column": "ID",
            "check": "greater_or_equal",
            "threshold": threshold,
        }
        return json.dumps({"tables": [{"name": "numbers", "rules": [rule]}]})

    store.write(
        table(
            DATASETS,
            {"dataset_name": "NUMBERS", "connection_name": "local", "is_active": True},
        ),
        DATASETS,
    )
    monkeypatch.setattr(
        Registry,
        "read",
        lambda *_: spark.range(5000).mapInArrow(count_rows_read, "id bigint"),
    )
    rule_files_df = table(
        "doc_id bigint, body string",
        *((bound, make_config(bound)) for bound in range(10_000)),
    )
    results_df = run_rule_files(Registry(store, {"local": store}), rule_files_df)
    assert_rows(
        results_df,
        "doc_id, offending_rows",
        *((bound, min(bound, 5000)) for bound in range(10_000)),
    )
    assert rows_read.value == 5000
