from collections import Counter

import pytest

from tableaudit.llm.sharding import assign_shards, feistel_permute, write_shards
from tableaudit.session import settings
from tests.helpers import assert_same_table, assert_proportion
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    NO_COALESCE_CONF,
    preserves_other_columns,
    make_skewed_df,
)


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1025])
def test_cycle_walking_produces_invertible_permutation(spark, size):
    permuted_df = spark.range(size).selectExpr(
        "id", f"{feistel_permute('id', size, 3)} AS place"
    )
    rows = permuted_df.selectExpr(
        "*", f"{feistel_permute('place', size, 3, inverse=True)} AS back"
    ).collect()
    assert sorted(row.place for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permutation_scales_to_trillions_without_lookup_table(spark):
    size = 3 * 10**12
    permuted_df = spark.range(size - 100, size).selectExpr(
        "id", f"{feistel_permute('id', size)} AS place"
    )
    assert (
        permuted_df.filter(
            f"place < {size} AND {feistel_permute('place', size, inverse=True)} = id"
        ).count()
        == 100
    )


def test_shard_assignment_is_pseudorandom_and_deterministic_per_seed(spark):
    docs_df = spark.range(2000).selectExpr("id * id AS doc_id")
    sharded_df = assign_shards(docs_df, 7)
    assert_same_table(sharded_df, assign_shards(docs_df.repartition(5), 7))
    positions = [
        row.slot * 7 + row.shard for row in sharded_df.orderBy("doc_id").collect()
    ]
    assert sorted(positions) == list(range(2000))
    assert_proportion(
        sum(a < b for a, b in zip(positions, positions[1:])), len(positions), 0.5
    )
    assert sharded_df.intersect(assign_shards(docs_df, 7, seed=1)).count() < 10


def test_skewed_rows_are_numbered_across_multiple_partitions(spark):
    with settings(spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "12"}):
        rows = (
            assign_shards(make_skewed_df(spark), 7)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert sorted(row.slot * 7 + row.shard for row in rows) == list(range(3000))
    assert max(Counter(row.task for row in rows).values()) < 500


def test_write_shards_assigns_unique_slots_to_edge_case_rows(
    spark, odd_docs, no_docs, tmp_path
):
    write_shards(odd_docs, str(tmp_path / "shards"), 4)
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(row.slot * 4 + row.shard for row in rows) == list(
        range(len(EDGE_CASE_ROWS))
    )
    assert {row[:4] for row in rows} == {row[:4] for row in EDGE_CASE_ROWS}
    assert preserves_other_columns(rows, "shard")
    assert assign_shards(no_docs, 4).collect() == []
