import pytest

from tableaudit.operators import bloom
from tableaudit.operators.checks import bind_rules, evaluate_checks
from tableaudit.operators.key_census import KeyCounts
from tableaudit.rules import Rule
from tests.helpers import assert_rows, assert_same_table, physical_plan

RULES = [
    Rule(
        "known",
        "FOREIGN_KEY",
        "hash",
        referenced_table="parents",
        referenced_column="id",
    ),
    Rule("once", "UNIQUENESS", "hash"),
    Rule(
        "broken",
        "FOREIGN_KEY",
        "hash",
        referenced_table="nowhere",
        referenced_column="id",
    ),
]


@pytest.fixture
def batch(spark):
    """Return 2,000 matching keys, 500 orphan keys and 500 nulls, with a narrower type than the parent key."""
    return spark.range(3000).selectExpr("IF(id < 2500, int(id * 100), NULL) AS hash")


@pytest.mark.parametrize("blocks_per_shard", [2**19, 25])
def test_pruning_reduces_parent_keys_without_changing_check_results(
    spark, batch, monkeypatch, blocks_per_shard
):
    monkeypatch.setattr(bloom, "BLOCKS_PER_SHARD", blocks_per_shard)
    checks = bind_rules(batch, RULES, {"parents": spark.range(200_000)})
    pruned_checks = bloom.prune_parents(batch, checks, min_parent_bytes=0)
    assert 2000 <= pruned_checks[0].parent_keys.count() < 2000 + 200_000 / 100
    assert_same_table(
        KeyCounts(batch, pruned_checks).verdicts(), evaluate_checks(batch, checks)
    )
    assert_rows(evaluate_checks(batch, pruned_checks[:1]), "offending_rows", (1000,))


def test_bloom_filter_runs_before_parent_shuffle(spark, batch, monkeypatch):
    monkeypatch.setattr(bloom, "materialize", lambda df: df)
    plan = physical_plan(
        bloom.bloom_filter_keys(
            spark.range(999).selectExpr("id % 500 AS hash").distinct(), batch
        )
    )
    assert (
        plan.index("Exchange hashpartitioning(hash")
        < plan.index("BroadcastHashJoin")
        < plan.index("Range (0, 999")
    )


def test_pruning_skips_small_parents_and_drops_all_keys_for_empty_batch(spark, batch):
    checks = bind_rules(batch, RULES, {"parents": spark.range(10)})
    assert bloom.prune_parents(batch, checks) == checks
    assert bloom.prune_parents(batch.limit(0), checks, 0)[0].parent_keys.count() == 0
