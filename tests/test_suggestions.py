import random
import statistics
from collections import defaultdict
from math import isfinite

import pytest

from tableaudit.operators import ranges, suggestions
from tableaudit.operators.checks import check_table
from tableaudit.queries import insights
from tableaudit.schemas import RULES
from tests.comparison import duckdb_rows
from tests.helpers import INF, NAN, assert_rows

CLIPPED_STATS_COLUMNS = "value_count, rounds, outliers, min_value, max_value, mean"


def clip(values: list[float]) -> tuple:
    remaining, iterations = values, 0
    while True:
        mean, max_deviation = (
            statistics.fmean(remaining),
            3 * statistics.pstdev(remaining) + 1e-6,
        )
        inliers = [value for value in remaining if abs(value - mean) <= max_deviation]
        if len(inliers) == len(remaining):
            return (
                len(values),
                iterations,
                len(values) - len(remaining),
                min(remaining),
                max(remaining),
                mean,
            )
        remaining, iterations = inliers, iterations + 1


def read_finite_amounts(sf_dir: str, group_key: str) -> dict[int | None, list[float]]:
    groups = defaultdict(list)
    for row in duckdb_rows(
        sf_dir,
        f"SELECT {group_key}, total_amount FROM fact_sales WHERE isfinite(total_amount)",
    ):
        groups[row[group_key]].append(row["total_amount"])
    return groups


def test_suggested_rules_match_data_profile_and_pass_on_source_data(spark):
    df = spark.range(200).selectExpr(
        "id - 1 AS `the.key`",
        "least(id, 198) AS almost_key",
        "IF(id = 0, double('nan'), 1) AS odd",
        "IF(id < 171, chr(97 + id % 10), NULL) AS `ten.values`",
        "IF(id < 159, chr(97 + id % 11), NULL) AS eleven",
        "lpad(id % 50, 4, '0') AS code",
        "array(id) AS list",
        "string(NULL) AS nothing",
    )
    proposals_df = suggestions.suggest_rules(df)
    completeness_rules = [
        (name, "COMPLETENESS", 1.0)
        for name in ("the.key", "almost_key", "odd", "code", "list")
    ]
    assert_rows(
        proposals_df,
        "column_name, rule_type, threshold",
        *completeness_rules,
        ("the.key", "UNIQUENESS", None),
        ("the.key", "RANGE", None),
        ("almost_key", "RANGE", None),
        ("almost_key", "NON_NEGATIVE", None),
        ("ten.values", "COMPLETENESS", 0.85),
        ("ten.values", "DOMAIN", None),
        ("code", "PATTERN", None),
    )
    assert_rows(
        check_table(df, suggestions.proposals_to_rules(proposals_df))
        .select("status")
        .distinct(),
        "status",
        ("Success",),
    )
    assert suggestions.suggest_rules(df.limit(0)).count() == 0


def test_holdout_rows_do_not_leak_into_suggested_rules(table):
    train_df = table("n int", (1,), (2,))
    holdout_df = table("n int", (-1,), (3,), (3,))
    assert_rows(
        suggestions.evaluate_on_holdout(train_df, holdout_df),
        "rule_type, offending_rows, status",
        *[
            ("COMPLETENESS", 0, "Success"),
            ("UNIQUENESS", 2, "Failure"),
            ("RANGE", 3, "Failure"),
            ("NON_NEGATIVE", 1, "Failure"),
        ],
    )
    assert_rows(
        suggestions.evaluate_on_holdout(train_df, holdout_df.limit(0)),
        "tested_rows, offending_rows, status",
        *[(0, 0, "Failure")] * 4,
    )


def test_relaxed_rule_is_never_stricter_than_original(table):
    rules_df = table(
        RULES,
        {"rule_id": "share", "rule_type": "completeness"},
        {
            "rule_id": "range",
            "rule_type": "RANGE",
            "level": "warn",
            "min_value": 0.0,
            "max_value": 9.0,
        },
        {"rule_id": "nan", "rule_type": "MAX_VALUE", "max_value": 9.0},
        {"rule_id": "info", "rule_type": "UNIQUENESS", "level": "info"},
        {"rule_id": "passing", "rule_type": "UNIQUENESS"},
    )
    failures_df = table(
        "rule_id string, metric_name string, metric_value double",
        *[
            ("share", "Completeness", 0.7),
            ("share", "Completeness", 0.6),
            ("range", "Minimum", -2.0),
            ("range", "Maximum", 5.0),
        ],
        *[("nan", "Maximum", NAN), ("info", "Uniqueness", 0.5)],
    )
    assert_rows(
        suggestions.relax_rules(rules_df, failures_df),
        "rule_id, action, level, threshold, min_value, max_value",
        ("share", "loosen", "ERROR", 0.6, None, None),
        ("range", "loosen", "WARNING", None, -2.0, 9.0),
        ("nan", "downgrade", "WARNING", None, None, 9.0),
        ("info", "downgrade", "INFO", None, None, None),
    )


@pytest.mark.parametrize("max_values_in_task", [0, 30, 1000])
def test_single_task_and_distributed_sigma_clipping_match(table, max_values_in_task):
    rng = random.Random(11)
    groups = {
        "one": [5.0, NAN, INF],
        "equal": [0.1] * 40,
        "exactly on the limit": [0.0] * 9 + [10.0],
        "ladder": [1.0] * 20 + [10.0**power for power in range(1, 6)],
        "too large to square": [*map(float, range(30)), 1e200, -1e308],
        None: [rng.lognormvariate(5, 1) for _ in range(300)],
    }
    df = table(
        "key string, x double",
        *((key, value) for key, values in groups.items() for value in values),
        ("none", None),
    )
    expected = [
        (key, *clip(list(filter(isfinite, values)))) for key, values in groups.items()
    ]
    assert_rows(
        ranges.compute_sigma_clipped_ranges(
            df, "key", "x", max_values_in_task=max_values_in_task
        ),
        f"key, {CLIPPED_STATS_COLUMNS}",
        *expected,
    )


def test_uniqueness_and_domain_suggestions_are_verified_on_full_dataset(spark):
    max_id = 3 * suggestions.SAMPLE_ROWS
    df = spark.range(0, max_id + 1, 1, 1).selectExpr(
        "id",
        f"id % {max_id} AS repeats_late",
        f"string(IF(id = {max_id}, 10, id % 10)) AS grows_late",
        "string(id % 10) AS ten",
    )
    proposals_df = suggestions.suggest_rules(df).filter(
        "rule_type IN ('UNIQUENESS', 'DOMAIN')"
    )
    assert_rows(
        proposals_df, "column_name, rule_type", ("id", "UNIQUENESS"), ("ten", "DOMAIN")
    )


def test_product_ranges_match_per_product_sigma_clipping(spark, sf_dir):
    expected = [
        (key, *clip(values))
        for key, values in read_finite_amounts(sf_dir, "product_id").items()
        if key is not None
    ]
    assert_rows(
        insights.suggest_range_clipped(spark, sf_dir),
        f"product_id, {CLIPPED_STATS_COLUMNS}",
        *expected,
    )


def test_percentile_bounds_are_observed_values_within_rank_tolerance(spark, sf_dir):
    groups = read_finite_amounts(sf_dir, "store_id")
    proposals = insights.suggest_range_quantiles(spark, sf_dir).collect()
    assert {row.store_id: row.value_count for row in proposals} == {
        key: len(values) for key, values in groups.items()
    }
    for row in proposals:
        values, n = sorted(groups[row.store_id]), row.value_count
        for bound, quantile in ((row.min_value, 0.01), (row.max_value, 0.99)):
            assert any(
                value == bound and abs(rank - quantile * n) <= 0.001 * n + 1
                for rank, value in enumerate(values, 1)
            )
        assert row.offending_rows == sum(
            not row.min_value <= value <= row.max_value for value in values
        )
