import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tableaudit.operators.lookup import Lookup
from tableaudit.operators.ordering import (
    with_row_number,
    over_earlier_rows,
    top_per_group,
    top_rows,
)
from tableaudit.session import settings
from tests.helpers import assert_rows, assert_same_table, march_datetime, physical_plan

FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def test_salting_distributes_hot_key_from_single_partition(spark, table, salted):
    df = spark.range(0, 400, 1, 1).selectExpr("id", "7L AS key")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = Lookup(table("key bigint", (7,)), ["key"]).join(df)
        partition_sizes = (
            joined_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert len(partition_sizes) == 4 and max(size for _, size in partition_sizes) < 200


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_dataframe_join(spark, table, either_join, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN int(id) END AS key"
    df = spark.range(0, 90, 1, 6).selectExpr("id % 2 AS payload", key_expr)
    lookup_df = table(
        "key bigint, name string",
        (1, "hot"),
        (4, "cold"),
        (2**40, "unused"),
        (None, "null"),
    )
    expected_df = df.join(lookup_df, "key", how)
    joined_df = Lookup(lookup_df, ["key"]).join(df, how)
    assert_same_table(
        joined_df, expected_df.select("payload", *expected_df.drop("payload").columns)
    )


@pytest.mark.parametrize("hot_key", ["7L", "bigint(NULL)"])
def test_salting_distributes_identical_rows_across_partitions(
    spark, table, salted, hot_key
):
    df = spark.range(0, 1600, 1, 16).selectExpr(f"IF(id < 0, id, {hot_key}) AS key")
    with settings(spark, FIXED_PARTITIONS_CONF):
        joined_df = Lookup(table("key bigint, name string", (7, "hot")), ["key"]).join(
            df, "left"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id(), "name")
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 1600
    assert max(partition_sizes) <= 400


def test_broadcast_eligibility_depends_on_size_in_bytes(spark, table):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert Lookup(
            table("key int, text string", (1, "short")), ["key"]
        ).fits_broadcast
        assert not Lookup(
            table("key int, text string", (1, "long" * 300)), ["key"]
        ).fits_broadcast


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(9).selectExpr("id", "id % 2 AS parity"),
        ["parity"],
        "id DESC",
        2,
        "place",
    )
    assert_rows(top_df, "id, place", (8, 1), (6, 2), (7, 1), (5, 2))
    assert "Partial" in physical_plan(top_df).split("Exchange")[1]


def test_top_rows_are_ranked_in_sort_order(spark):
    assert_rows(
        top_rows(spark.range(0, 50, 1, 7), [F.desc("id")], 3, "place"),
        "place, id",
        (1, 49),
        (2, 48),
        (3, 47),
    )


@pytest.mark.parametrize("size", [0, 3, 500])
def test_row_numbers_are_consecutive_across_partitions(spark, size):
    with settings(spark, FIXED_PARTITIONS_CONF):
        numbered_df = with_row_number(spark.range(0, size, 1, 5), [F.desc("id")])
        assert_rows(
            numbered_df,
            "id, position",
            *((size - position, position) for position in range(1, size + 1)),
        )


@pytest.mark.parametrize("function", ["sum", "max"])
def test_running_aggregates_match_window_partitioned_by_series(table, function):
    rng = random.Random(5)
    # The timestamps cover the session time zone's DST gap and include many ties.
    df = table(
        "series string, at timestamp_ntz, n int, value bigint",
        *(
            (
                rng.choice(["a", "b", None]),
                march_datetime(8, 20) + timedelta(minutes=20 * rng.randrange(36)),
                n,
                rng.choice([None, n]),
            )
            for n in range(300)
        ),
    )
    window = "PARTITION BY series ORDER BY at, n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    assert_same_table(
        over_earlier_rows(df, ["series"], ["at", "n"], function, "value", "before"),
        df.selectExpr("*", f"{function}(value) OVER ({window}) AS before"),
    )
