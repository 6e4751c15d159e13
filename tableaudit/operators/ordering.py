"""Ranks, row numbers and running aggregates that avoid moving an entire table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.sql import literal, quote
from tableaudit.operators.frames import with_sql_columns, aggregate_by
from tableaudit.session import materialize

# `monotonically_increasing_id` stores a row's index within its partition in the lower 33 bits.
_PARTITION_ROW_INDEX_SQL = f"(monotonically_increasing_id() & {2**33 - 1})"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def top_per_group(
    df: DataFrame, by: Sequence[str], order: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows of each group by the SQL `order`, numbered from 1 in `rank_col`.

    Spark also applies limits up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000) before the shuffle, so
    a skewed group shuffles at most `limit` rows from each input partition.
    """
    window = f"PARTITION BY {', '.join(map(quote, by))} ORDER BY {order}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}").filter(
        f"{rank_col} <= {limit:d}"
    )


def first_per_group(df: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    return top_per_group(df, by, order, 1, "_rank").drop("_rank")


def top_rows(
    df: DataFrame, order: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows of the whole table, numbered from 1. Each task keeps only its local top rows."""
    top_df = df.orderBy(*order).limit(limit).coalesce(1).sortWithinPartitions(*order)
    return top_df.selectExpr(f"int({_PARTITION_ROW_INDEX_SQL} + 1) AS {rank_col}", "*")


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number in `order`, using a distributed sort and per-partition offsets."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        with_sql_columns(
            sorted_df, _range="spark_partition_id()", _index=_PARTITION_ROW_INDEX_SQL
        )
    )
    partition_sizes = dict(indexed_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=1,
        )
    )
    return indexed_df.withColumn(
        output_col, F.expr(f"{literal(offsets)}[_range] + _index")
    ).drop("_range", "_index")


def over_earlier_rows(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    function: str,
    value: str,
    name: str,
    piece: str | None = None,
) -> DataFrame:
    """Add the column `name`: the sum, min or max (`function`) of `value` over all preceding rows in the series.

    The first `order` column must be non-null. Each series is bucketed by the SQL expression `piece`, which must be
    non-decreasing in that column. By default, the column is treated as a timestamp and bucketed by hour. The series-wide
    window only processes per-bucket aggregates; each bucket then gets a carry-over row aggregating all earlier buckets.
    """
    first_order_col = quote(order[0])
    keys_sql = ", ".join(map(quote, series))
    bucketed_df = with_sql_columns(
        df,
        _piece=piece
        or f"unix_date(date({first_order_col})) * 24L + hour({first_order_col})",
        _value=value,
    )
    carryover_df = with_sql_columns(
        aggregate_by(bucketed_df, [*series, "_piece"], _value=f"{function}(_value)"),
        _value=f"{function}(_value) OVER (PARTITION BY {keys_sql} ORDER BY _piece {_PRECEDING_ROWS_FRAME})",
    )
    # Carry-over rows have nulls in the `order` columns, so they sort first.
    bucket_window = f"PARTITION BY {keys_sql}, _piece ORDER BY {', '.join(map(quote, order))} {_PRECEDING_ROWS_FRAME}"
    return (
        bucketed_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumn(name, F.expr(f"{function}(_value) OVER ({bucket_window})"))
        .filter(f"{first_order_col} IS NOT NULL")
        .drop("_piece", "_value")
    )
