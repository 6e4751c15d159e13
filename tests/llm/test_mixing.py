import math
from collections import Counter

import pytest

from tableaudit.llm.mixing import mix_sources, poisson_draw, compute_sampling_rates
from tableaudit.session import settings
from tests.helpers import assert_rows, assert_proportion, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    NO_COALESCE_CONF,
    preserves_other_columns,
    make_skewed_df,
)


@pytest.fixture(scope="module")
def skewed(spark):
    source_expr = "CASE WHEN id < 3000 THEN 'hot' WHEN id < 3900 THEN 'unwanted' END"
    return spark.range(4000).selectExpr(
        "id AS doc_id", "'some text' AS text", f"{source_expr} AS source"
    )


def test_draws_follow_poisson_distribution_even_for_large_mean(spark):
    draws = (
        spark.range(5000)
        .selectExpr(*(poisson_draw(mean, "id") for mean in ("0D", "1.5D")))
        .collect()
    )
    assert {row[0] for row in draws} == {0}
    counts = Counter(row[1] for row in draws)
    for k in range(7):
        assert_proportion(
            counts[k], len(draws), math.exp(-1.5) * 1.5**k / math.factorial(k)
        )
    large_mean_draws = spark.range(300).selectExpr(
        f"{poisson_draw('1000D', 'id')} AS n"
    )
    mean, variance = large_mean_draws.selectExpr("avg(n)", "var_pop(n)").first()
    assert mean == pytest.approx(1000, rel=0.01) and variance == pytest.approx(
        1000, rel=0.3
    )


def test_sources_reach_their_target_weights(skewed, either_join):
    mixed = mix_sources(skewed, {"hot": 1, None: 3, "absent": 5}, epochs=2)
    counts = Counter(row.source for row in mixed.collect())
    assert counts.keys() == {"hot", None}
    assert_proportion(counts["hot"], 8000, 0.25)
    assert_proportion(counts[None], 8000, 0.75)


def test_heavy_upsampling_is_distributed_across_partitions(table):
    docs = table(
        "doc_id bigint, text string, source string",
        (1, "x" * 3998, "large"),
        (2, "", "tiny"),
    )
    mixed = mix_sources(docs, {"large": 1, "tiny": 1})
    copies = sorted(row.copy for row in mixed.collect() if row.doc_id == 2)
    assert copies == list(range(len(copies))) and len(copies) == pytest.approx(
        2000, rel=0.1
    )
    assert "hashpartitioning(_draw" in physical_plan(mixed)


def test_hot_key_is_sorted_across_multiple_partitions(spark):
    with settings(spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "12"}):
        mixed = mix_sources(make_skewed_df(spark).where("doc_id = 1"), seed=1)
        partition_sizes = Counter(
            row.task
            for row in mixed.selectExpr("spark_partition_id() AS task").collect()
        )
    assert_proportion(partition_sizes.total(), 1000, 1)
    assert max(partition_sizes.values()) <= 250


def test_source_of_identical_rows_reaches_target_weight_across_seeds(spark):
    docs = make_skewed_df(spark).selectExpr(
        "doc_id", "text", "IF(doc_id = 1, 'same', 'varied') AS source"
    )
    for seed in range(3):
        assert_proportion(
            mix_sources(docs, {"same": 1, "varied": 1}, seed=seed)
            .where("doc_id = 1")
            .count(),
            1150,
            1,
        )


def test_default_weights_downsample_large_sources(skewed):
    rates = compute_sampling_rates(skewed.where("doc_id >= 3000"))
    assert_rows(
        rates, "source, size, rate", ("unwanted", 9000, 0.75 / 0.9), (None, 1000, 2.5)
    )
    with pytest.raises(ValueError):
        compute_sampling_rates(skewed, {"hot": -1})


def test_output_order_is_random_and_depends_only_on_seed(skewed):
    def collect_order(docs, seed):
        return [
            (row.doc_id, row.copy) for row in mix_sources(docs, seed=seed).collect()
        ]

    baseline = collect_order(skewed, 1)
    assert (
        baseline == collect_order(skewed.repartition(7), 1) != collect_order(skewed, 2)
    )
    assert len(set(baseline)) == len(baseline)
    assert_proportion(
        sum(a < b for a, b in zip(baseline, baseline[1:])), len(baseline), 0.5
    )


def test_mixes_edge_case_rows_without_python_udfs(odd_docs, no_docs):
    mixed = mix_sources(odd_docs, exponent=1, epochs=9)
    rows = mixed.collect()
    assert {row[:4] for row in rows} == {row[:4] for row in EDGE_CASE_ROWS}
    assert [row.copy for row in rows if row.doc_id == 4].count(0) == 2
    assert len({row.shuffle_key for row in rows}) == len(rows)
    assert preserves_other_columns(rows, "copy")
    assert not [
        node for node in ("Python", "Arrow", "Pandas") if node in physical_plan(mixed)
    ]
    assert mix_sources(no_docs).collect() == []
