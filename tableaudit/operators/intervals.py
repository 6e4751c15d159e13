"""Compute interval overlaps without a pairwise self-join, as 1,000 concurrent intervals form half a million pairs.

Overlap counts are running sums over start and end events, bucketed by time. An interval's longest overlap is with the
latest-ending interval that starts before it, the earliest-starting one that ends after it, one that encloses it, or
one that it encloses. The first two are running min/max aggregates, and the others are dominance queries on a grid of
equal-sized blocks. Skewed groups are split into as many buckets as needed, and cost is independent of interval length.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.fields import require_field
from tableaudit.functions.sql import quote
from tableaudit.functions.times import to_epoch_micros
from tableaudit.operators.frames import with_sql_columns, aggregate_by, union_all
from tableaudit.operators.lookup import Lookup, get_rows_per_salt
from tableaudit.operators.ordering import (
    with_row_number,
    over_earlier_rows,
    top_per_group,
)
from tableaudit.session import run_concurrently, materialize

_BUCKET_MICROSECONDS = 60_000_000
_INTERVAL_COLUMNS = ["series", "start", "end"]


def with_overlaps(
    df: DataFrame, key: str, by: Sequence[str], start: str, end: str
) -> DataFrame:
    """Add each row's `overlap_count` and longest overlap within its `by` group.

    Each row is the half-open interval [`start`, `end`), identified by a unique `key`. Overlaps must have a positive
    duration, so an empty interval or one with a null bound overlaps nothing. `longest_key` identifies the row with
    the longest overlap, with ties broken by smallest key, and `longest_overlap_us` is its duration in microseconds.
    Both are null if the row has no overlaps.
    """
    bound_exprs = (
        to_epoch_micros(require_field(df.schema, name)) for name in (start, end)
    )
    series_expr = f"struct({', '.join(['0', *map(quote, by)])})"
    rows_df = materialize(
        df.selectExpr("struct(*)", quote(key), series_expr, *bound_exprs).toDF(
            "row", "key", *_INTERVAL_COLUMNS
        )
    )
    valid_df = rows_df.filter("start < end").drop("row")
    # Deduplicate identical intervals. The two smallest keys are enough to match each row to one of its duplicates.
    top_keys_df = top_per_group(valid_df, _INTERVAL_COLUMNS, "key", 2, "rank")
    intervals_df = aggregate_by(
        top_keys_df,
        _INTERVAL_COLUMNS,
        key="min(key)",
        twin="max(IF(rank = 2, key, NULL))",
    )
    intervals_df = intervals_df.join(
        aggregate_by(valid_df, _INTERVAL_COLUMNS, copies="count(1)"), _INTERVAL_COLUMNS
    )
    # With these sort orders, an interval encloses exactly those with greater x and smaller y, all in the same series.
    intervals_df = _with_grid_coordinates(
        intervals_df,
        ["series", "start", F.desc("end")],
        ["series", "end", F.desc("start")],
    )

    partials_df = union_all(
        [_count_overlaps(intervals_df), _find_longest_overlaps(intervals_df)],
        allow_missing=True,
    )
    overlaps_df = aggregate_by(
        partials_df, ["x"], overlaps="sum(overlaps)", best="min(best)"
    )
    stats_df = intervals_df.withColumnRenamed("key", "first").join(overlaps_df, "x")
    duplicate_expr = "struct(start - end AS cost, IF(key = first, twin, first) AS key)"
    result_df = with_sql_columns(
        Lookup(stats_df, _INTERVAL_COLUMNS).join(rows_df, "left"),
        best=f"IF(twin IS NULL, best, least(best, {duplicate_expr}))",
    )
    return result_df.selectExpr(
        "row.*",
        "coalesce(overlaps - 1, 0) AS overlap_count",
        "best.key AS longest_key",
        "-best.cost AS longest_overlap_us",
    )


def _count_overlaps(intervals_df: DataFrame) -> DataFrame:
    """Return two rows per interval whose `overlaps` sum to the rows started before its end minus those ended by its start."""
    events_df = intervals_df.selectExpr(
        "series", "x", "copies", "stack(2, true, start, false, end) AS (opens, time)"
    )
    running_sum = partial(
        over_earlier_rows,
        series=["series"],
        order=["time", "opens", "x"],
        function="sum",
    )
    bucket_expr = f"time DIV {_BUCKET_MICROSECONDS}"
    started_df = running_sum(
        events_df, value="IF(opens, copies, 0)", name="overlaps", piece=bucket_expr
    ).filter("NOT opens")
    ended_df = running_sum(
        events_df, value="IF(opens, 0, -copies)", name="overlaps", piece=bucket_expr
    ).filter("opens")
    return started_df.union(ended_df).select("x", "overlaps")


def _find_longest_overlaps(intervals_df: DataFrame) -> DataFrame:
    """Return up to four kinds of longest-overlap candidate per interval.

    The minimum `best` holds the negated duration of the longest overlap and the other interval's key.
    """
    bucket_size = get_rows_per_salt(intervals_df.sparkSession)

    def find_one_sided_overlaps(
        order_expr: str, bound_expr: str, overlap_expr: str
    ) -> DataFrame:
        value_expr = f"struct({bound_expr} AS reach, key)"
        bucket_expr = f"place DIV {bucket_size}"
        running_min_df = over_earlier_rows(
            with_sql_columns(intervals_df, place=order_expr),
            ["series"],
            ["place"],
            "min",
            value_expr,
            "other",
            bucket_expr,
        )
        return running_min_df.filter("other IS NOT NULL").selectExpr(
            "x", f"-least({overlap_expr}, end - start) AS cost", "other.key"
        )

    enclosing_df, enclosed_df = run_concurrently(
        intervals_df.sparkSession,
        lambda: _find_min_cost_enclosing(
            intervals_df.selectExpr("x", "y", "0L AS cost", "key")
        ),
        lambda: _find_min_cost_enclosing(
            intervals_df.selectExpr("y AS x", "x AS y", "start - end AS cost", "key")
        ),
    )
    candidate_dfs = [
        find_one_sided_overlaps("x", "-end", "-other.reach - start"),
        find_one_sided_overlaps("-y", "start", "end - other.reach"),
        enclosing_df.join(intervals_df.drop("key"), "x").selectExpr(
            "x", "start - end AS cost", "key"
        ),
        enclosed_df.selectExpr("y AS x", "cost", "key"),
    ]
    return (
        union_all(candidate_dfs)
        .filter("cost < 0")
        .selectExpr("x", "struct(cost, key) AS best")
    )


def _with_grid_coordinates(df: DataFrame, x_order: list, y_order: list) -> DataFrame:
    return with_row_number(with_row_number(materialize(df), x_order, "x"), y_order, "y")


def _find_min_cost_enclosing(points_df: DataFrame) -> DataFrame:
    """Return (`cost`, `key`) candidates for each point, including the minimum over points with smaller x and greater y.

    Both axes are 1-based and split into blocks. Candidates come from three cases: an enclosing point is in the same
    x block, in the same y block, or in a grid cell that encloses the point's whole cell. The last case is the same
    problem on far fewer points and is solved recursively.
    """

    def find_min_in_block(block: pa.Table) -> pa.Table:
        """Divide and conquer on x: in descending y order, apply each left half's running minimum to its right half."""
        block = block.sort_by([("y", "descending")])
        count = len(block)
        cost_order = pc.sort_indices(
            block, [("cost", "ascending"), ("key", "ascending")]
        ).to_numpy()
        cost_ranks = np.argsort(cost_order)
        x_ranks = np.argsort(np.argsort(block["x"].to_numpy()))
        best_ranks = np.full(count, count)
        for level in range((count - 1).bit_length()):
            scan_order = np.argsort(x_ranks >> level + 1, kind="stable")
            is_right = x_ranks[scan_order] >> level & 1 == 1
            offsets = (x_ranks[scan_order] >> level + 1) * (count + 1)
            running_min = (
                np.minimum.accumulate(
                    np.where(is_right, count, cost_ranks[scan_order]) - offsets
                )
                + offsets
            )
            best_ranks[scan_order] = np.where(
                is_right,
                np.minimum(best_ranks[scan_order], running_min),
                best_ranks[scan_order],
            )
        enclosed = block.filter(best_ranks < count)
        enclosing = block.take(cost_order[best_ranks[best_ranks < count]])
        return pa.table(
            {
                "x": enclosed["x"],
                "y": enclosed["y"],
                "cost": enclosing["cost"],
                "key": enclosing["key"],
            }
        )

    num_points = points_df.count()
    block_size = max(
        get_rows_per_salt(points_df.sparkSession), 2 * math.isqrt(num_points) + 2
    )
    grid_df = with_sql_columns(
        points_df, column=f"(x - 1) DIV {block_size}", line=f"(y - 1) DIV {block_size}"
    )
    blocks_df = with_sql_columns(
        grid_df,
        block=(
            "explode(array(2 * column, 2 * line + 1))"
            if num_points > block_size
            else "column"
        ),
    )
    within_block_df = blocks_df.groupBy("block").applyInArrow(
        find_min_in_block, points_df.schema.toNullable()
    )
    if num_points <= block_size:
        return within_block_df
    cells_df = aggregate_by(
        grid_df, ["column", "line"], least="min(struct(cost, key))"
    ).select("column", "line", "least.*")
    cells_df = _with_grid_coordinates(cells_df, ["column", "line"], ["line", "column"])
    candidates_df = _find_min_cost_enclosing(cells_df.select(points_df.columns)).join(
        cells_df.select("x", "column", "line"), "x"
    )
    cross_block_df = Lookup(candidates_df.drop("x", "y"), ["column", "line"]).join(
        grid_df.drop("cost", "key")
    )
    return within_block_df.union(cross_block_df.select(points_df.columns))
