"""Two-stage aggregation over high-cardinality keys, with per-task memory that doesn't grow with the table.

A plain aggregation keeps every key of its task in memory, and Spark sizes tasks by compressed bytes, so one task can
have tens of millions of keys. Large tables are therefore split into small buckets. Each bucket is pre-aggregated,
reducing a hot key to one row, and the partial sums are combined in as many tasks as there are buckets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableaudit.functions.sql import quote
from tableaudit.operators.frames import (
    with_sql_columns,
    row_hash_sql,
    aggregate_by,
    unique_column_name,
)

# Target bucket size, in bytes of the table as stored.
BUCKET_BYTES_SETTING = "spark.tableaudit.bytesPerPiece"
DEFAULT_BUCKET_BYTES = 4 * 2**20

# Below the minimum, bucketing isn't worth a shuffle. Above the maximum, buckets grow in size instead, since the
# number of shuffle blocks is quadratic in the bucket count.
_MIN_BUCKETS = 4
_MAX_BUCKETS = 10_000
_UNKNOWN_BYTES = 2**62


class BucketedRows:
    """The `rows` of `df` split into `count` buckets, with the bucket id in `column`. Small tables aren't repartitioned.

    `target_buckets` is the approximate bucket count, derived from the size of `df` by default.
    """

    def __init__(self, df: DataFrame, target_buckets: float | None = None) -> None:
        self.count = (
            piece_count(df)
            if target_buckets is None
            else _clamp_bucket_count(df, target_buckets)
        )
        self.column = unique_column_name("_piece", df)
        if self.count == 1:
            self.rows = with_sql_columns(df, **{self.column: "0"})
        else:
            bucket_sql = f"int(pmod(xxhash64({row_hash_sql(df)}, spark_partition_id()), {self.count}))"
            self.rows = with_sql_columns(
                df, **{self.column: bucket_sql}
            ).repartitionById(self.count, self.column)

    def add_up(
        self,
        cells: DataFrame,
        by: Sequence[str],
        partition_by: Sequence[str] = (),
        /,
        **aggregates: str,
    ) -> DataFrame:
        """Run a two-stage `aggregate_by` for counts and sums. `cells` must derive from `rows` and keep the bucket column.

        The result is partitioned by `partition_by`, a subset of `by` that defaults to all of its columns.
        """
        if self.count == 1:
            return aggregate_by(cells, by, **aggregates)
        partial_df = aggregate_by(cells, [self.column, *by], **aggregates).drop(
            self.column
        )
        repartitioned_df = partial_df.repartition(
            self.count, *map(quote, partition_by or by)
        )
        return aggregate_by(
            repartitioned_df, by, **{name: f"sum({quote(name)})" for name in aggregates}
        )


def piece_count(df: DataFrame) -> int:
    """Estimate the bucket count for `df` from plan statistics, without scanning it. Return 1 if its size is unknown.

    Spark estimates a join's size as the product of its inputs, and a checkpoint inherits that estimate, so the size is
    capped at the total size of the sources.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    sources = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() != "LogicalRDD"
    ]
    plan_size, *source_sizes = (
        int(str(node.stats().sizeInBytes())) for node in (plan, *sources)
    )
    estimated_bytes = min(
        plan_size, sum(size for size in source_sizes if size < _UNKNOWN_BYTES)
    )
    return _clamp_bucket_count(
        df,
        estimated_bytes
        / int(
            df.sparkSession.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        ),
    )


def shuffle_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    num_partitions: int,
) -> DataFrame:
    """Run a sort-merge join in `num_partitions` partitions, or let Spark choose the number if it is 1.

    The merge hint prevents Spark from broadcasting a side whose size it underestimates.
    """
    if num_partitions > 1:
        left_df, right_df = (
            side.repartition(num_partitions, *map(quote, keys))
            for side in (left_df, right_df)
        )
    return left_df.join(right_df.hint("merge"), list(keys), how)


def _clamp_bucket_count(df: DataFrame, target_buckets: float) -> int:
    if target_buckets < _MIN_BUCKETS:
        return 1
    return max(
        min(math.ceil(target_buckets), _MAX_BUCKETS),
        df.sparkSession.sparkContext.defaultParallelism,
    )
