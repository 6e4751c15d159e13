import random
from collections import Counter
from itertools import combinations

from tableaudit.operators import slices
from tableaudit.operators.checks import bind_rules
from tableaudit.operators.pieces import BUCKET_BYTES_SETTING
from tableaudit.operators.slices import explain_failures
from tableaudit.rules import Rule
from tableaudit.session import materialize_measuring, settings
from tests.helpers import assert_rows, march_datetime

SCHEMA = "shop int, `last` string, at timestamp_ntz, rows int, amount double"
ATTRIBUTES = {"shop": "SHOP", "kind": "last", "day": "at", "rows": "rows"}


def brute_force_top_slices(
    rule_id: str,
    rows: list[tuple],
    is_violation,
    excluded_index: int | None,
    limit: int,
) -> list[tuple]:
    row_counts = Counter()
    violation_counts = Counter()
    for row in rows:
        values = zip(ATTRIBUTES, [*row[:2], row[2] and row[2].date(), row[3]])
        conditions = [
            f"{name} is null" if value is None else f"{name}={value}"
            for name, value in values
        ]
        candidates = [
            condition
            for index, condition in enumerate(conditions)
            if index != excluded_index
        ]
        for slice_key in (
            subset
            for size in range(len(candidates) + 1)
            for subset in combinations(candidates, size)
        ):
            row_counts[slice_key] += 1
            violation_counts[slice_key] += is_violation(row)
    scores = {
        slice_key: violation_counts[slice_key] * row_counts[()]
        - size * violation_counts[()]
        for slice_key, size in row_counts.items()
    }
    ranked_slices = sorted(
        (slice_key for slice_key in scores if scores[slice_key] > 0),
        key=lambda k: (-scores[k], len(k), k),
    )
    return [
        (
            rule_id,
            rank,
            list(slice_key),
            row_counts[slice_key],
            violation_counts[slice_key],
            scores[slice_key] / len(rows),
        )
        for rank, slice_key in enumerate(ranked_slices[:limit], 1)
    ]


def test_top_slices_match_brute_force_cube_search(table, either_join):
    rng, rows = random.Random(0), []
    for i in range(900):
        shop = rng.randrange(12)
        kind = rng.choice(["a", "a ", "", None])
        day = rng.randrange(4)
        amount = (
            -1.0
            if (shop < 2 and kind is None and day == 2) or rng.random() < 0.02
            else 1.0
        )
        rows.append(
            (
                shop,
                kind,
                march_datetime(day, i % 24) if day else None,
                i % 2,
                amount if i else None,
            )
        )
    rules = [
        Rule("sign", "NON_NEGATIVE", "amount"),
        Rule("rare", "COMPLETENESS", "amount"),
        Rule("dated", "COMPLETENESS", "at"),
        Rule("never", "MAX_VALUE", "amount", max_value=9),
        Rule("always", "UNIQUENESS", "shop"),
        Rule("broken", "COMPLETENESS", "nothing"),
    ]
    sales_df = table(SCHEMA, *rows)
    assert_rows(
        explain_failures(sales_df, bind_rules(sales_df, rules), ATTRIBUTES, limit=7),
        "rule_id, rank, conditions, slice_rows, offending_rows, excess",
        *brute_force_top_slices("sign", rows, lambda row: row[4] == -1, None, 7),
        *brute_force_top_slices("rare", rows, lambda row: row[4] is None, None, 7),
        *brute_force_top_slices("dated", rows, lambda row: row[2] is None, 2, 7),
    )


def test_ties_prefer_fewer_conditions_and_empty_input_returns_no_slices(table):
    sales_df = table("b int, a int, amount int", (1, 1, -1), (2, 2, 1))
    rules = [Rule("sign", "NON_NEGATIVE", "amount")]
    slices_df = explain_failures(sales_df, bind_rules(sales_df, rules), ["b", "a"])
    assert_rows(
        slices_df,
        "rank, conditions, excess",
        (1, ["a=1"], 0.5),
        (2, ["b=1"], 0.5),
        (3, ["b=1", "a=1"], 0.5),
    )
    assert (
        explain_failures(
            sales_df.limit(0), bind_rules(sales_df, rules), ["a"]
        ).collect()
        == []
    )


def test_large_cube_search_is_split_across_partitions(
    spark, table, either_join, monkeypatch
):
    partition_counts = []

    def materialize_and_record_partitions(df, **metric_exprs):
        cells_df, metrics = materialize_measuring(df, **metric_exprs)
        partition_counts.append(cells_df.rdd.getNumPartitions())
        return cells_df, metrics

    monkeypatch.setattr(
        slices, "materialize_measuring", materialize_and_record_partitions
    )
    monkeypatch.setattr(slices, "_CELLS_PER_PIECE", 50)
    rows = [
        (
            n % 13,
            "abc"[n % 3],
            march_datetime(1 + n % 5),
            n % 2,
            -1.0 if n % 39 < 2 else 1.0,
        )
        for n in range(400)
    ]
    sales_df = table(SCHEMA, *rows)
    with settings(spark, {BUCKET_BYTES_SETTING: "3000"}):
        slices_df = explain_failures(
            sales_df,
            bind_rules(sales_df, [Rule("sign", "NON_NEGATIVE", "amount")]),
            ATTRIBUTES,
            3,
        )
    expected = brute_force_top_slices("sign", rows, lambda row: row[4] == -1, None, 3)
    assert_rows(
        slices_df,
        "rule_id, rank, conditions, slice_rows, offending_rows, excess",
        *expected,
    )
    assert len(partition_counts) > 1 and min(partition_counts[:2]) > 4
