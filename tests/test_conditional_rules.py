import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from tableaudit.operators import conditional_rules
from tableaudit.operators.conditional_rules import (
    discover_conditional_rules,
    exceptions,
)
from tests.helpers import assert_rows

COLUMN_NAMES = ["cells", "id", "pay.ment", "size", "value"]
SCHEMA = ", ".join(f"`{name}` string" for name in COLUMN_NAMES)


def make_payment_rows() -> list[tuple]:
    """Generate rows where most web sales are paid by card and large kiosk sales have a null receipt."""
    rng, rows = random.Random(0), []
    for row_id in range(600):
        channel = rng.choice(["web", "kiosk", "", None])
        size = rng.choice("SML")
        payment = (
            "card"
            if channel == "web" and row_id % 40
            else rng.choice(["card", "cash", "it's free"])
        )
        receipt = (
            None
            if (channel, size) == ("kiosk", "L")
            else rng.choice(["paper", "mail", None])
        )
        rows.append((channel, str(row_id), payment, size, receipt))
    return rows + rows[:20]


def brute_force_conditional_rules(
    rows: list[tuple],
    min_support: Fraction,
    max_violation_rate: Fraction,
    max_conditions: int,
) -> list[tuple]:
    value_counts = defaultdict(Counter)
    for row in rows:
        items = list(zip(COLUMN_NAMES, row))
        for conditions in (
            itemset
            for size in range(max_conditions + 1)
            for itemset in combinations(items, size)
        ):
            for name, value in set(items) - set(conditions):
                value_counts[conditions, name][value] += 1
    valid_rules = {
        (conditions, name, value): (counts.total(), counts.total() - count)
        for (conditions, name), counts in value_counts.items()
        for value, count in counts.items()
        if counts.total() >= min_support * len(rows)
        and counts.total() - count <= max_violation_rate * counts.total()
    }
    return [
        (*map(list, zip(*conditions)), name, value, *stats)
        for (conditions, name, value), stats in valid_rules.items()
        if conditions
        and not any(
            set(antecedent) < set(conditions)
            for antecedent, *consequent in valid_rules
            if consequent == [name, value]
        )
    ]


@pytest.mark.parametrize(
    "support, share, width, buckets",
    [("0.05", "0.05", 2, 64), ("0.01", "0.3", 3, 0.02)],
)
def test_discovered_rules_match_brute_force_search(
    table, monkeypatch, support, share, width, buckets
):
    monkeypatch.setattr(conditional_rules, "_BUCKETS_PER_FREQUENT_VALUE", buckets)
    expected = brute_force_conditional_rules(
        make_payment_rows(), Fraction(support), Fraction(share), width
    )
    assert (["cells", "size"], ["kiosk", "L"], "value", None) in [
        rule[:4] for rule in expected
    ]
    rules_df = discover_conditional_rules(
        table(SCHEMA, *make_payment_rows()),
        float(support),
        float(share),
        width,
        min_rows=1,
    )
    rules_df = rules_df.selectExpr(
        "*", "conditions.column_name AS names", "conditions.value AS values"
    )
    assert_rows(
        rules_df,
        "names, values, column_name, value, matching_rows, violations",
        *expected,
    )


def test_exception_rows_match_violation_counts(table):
    sales_df = table(SCHEMA, *make_payment_rows())
    rules_df = discover_conditional_rules(sales_df, min_support=0.05)
    violation_counts = Counter(
        rule
        for row in exceptions(sales_df, rules_df).collect()
        for rule in row.broken_rules
    )
    assert violation_counts == Counter(
        {row.rule: row.violations for row in rules_df.collect()}
    )
    assert violation_counts["if cells = 'web' then pay.ment = 'card'"] > 0
    assert exceptions(sales_df, rules_df.limit(0)).collect() == []


def test_unique_ids_are_masked_before_shuffle(spark):
    df = spark.range(100_000).selectExpr("id", "id % 3 AS kind", "id % 3 = 0 AS flag")
    assert conditional_rules._mask_rare_values(df, df.columns, 6400, 950).count() == 3


def test_empty_table_or_single_eligible_column_yields_no_rules(table):
    assert discover_conditional_rules(table(SCHEMA)).collect() == []
    assert (
        discover_conditional_rules(
            table("a int, b double", *[(1, 1.0), (2, 2.0)] * 30)
        ).collect()
        == []
    )


def test_rules_require_minimum_matching_row_count(table):
    df = table("a int, b boolean", *[(1, True)] * 30, *[(2, None)] * 29)
    rules_df = discover_conditional_rules(df)
    assert_rows(
        rules_df,
        "rule",
        ("if a = '1' then b = 'true'",),
        ("if b = 'true' then a = '1'",),
    )
