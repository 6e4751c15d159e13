"""Suggest per-group bounds that are robust to outliers. Null keys form their own group."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableaudit.functions.numbers import is_finite
from tableaudit.functions.sql import literal, quote
from tableaudit.operators.frames import with_sql_columns, aggregate_by, union_all
from tableaudit.operators.lookup import Lookup
from tableaudit.session import materialize

# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 10_000
# Groups with up to this many distinct values are clipped in a single task, using at most 8 MB of arrays each.
MAX_VALUES_IN_TASK = 500_000
# Prevents rounding errors from discarding a value that lies exactly on the clipping threshold.
CLIP_TOLERANCE = 1e-6


def compute_percentile_ranges(
    df: DataFrame, key: str, column: str, low: float = 0.01, high: float = 0.99
) -> DataFrame:
    """Compute approximate percentile bounds of the finite values per `key`, and the exact count outside them."""
    values_df = _select_finite_values(df, key, column)
    bounds_df = aggregate_by(
        values_df,
        ["_group"],
        bounds=f"percentile_approx(value, {literal([low, high])}, {PERCENTILE_ACCURACY})",
    ).selectExpr("_group", "bounds[0] AS min_value", "bounds[1] AS max_value")
    ranges_df = aggregate_by(
        Lookup(bounds_df, ["_group"]).join(values_df, null_safe=True),
        ["_group"],
        value_count="count(1)",
        min_value="max(min_value)",
        max_value="max(max_value)",
        offending_rows="count_if(value NOT BETWEEN min_value AND max_value)",
    )
    return ranges_df.withColumnRenamed("_group", key)


def compute_sigma_clipped_ranges(
    df: DataFrame,
    key: str,
    column: str,
    num_stddevs: float = 3.0,
    max_values_in_task: int = MAX_VALUES_IN_TASK,
) -> DataFrame:
    """Compute ranges per `key`, iteratively discarding values over `num_stddevs` standard deviations from the mean.

    Output columns: the key, value_count, rounds (iterations that discarded a value), outliers, min_value, max_value
    and mean. The table is scanned once to count rows per group and value. Most groups then run all iterations in one
    task. Groups with more than `max_values_in_task` distinct values run each iteration across the cluster instead.
    Each iteration first scales values down by a power of two, which is exact and keeps squares from overflowing.
    """
    if num_stddevs <= 1:
        raise ValueError(
            "Within one standard deviation, clipping can discard every value of a group."
        )
    values_df = materialize(
        aggregate_by(
            _select_finite_values(df, key, column),
            ["_group", "value"],
            weight="count(1)",
        )
    )
    sizes_df = aggregate_by(
        values_df,
        ["_group"],
        value_count="sum(weight)",
        is_large=f"count(1) > {max_values_in_task:d}",
    )
    large_groups = Lookup(sizes_df.filter("is_large").drop("is_large"), ["_group"])
    if large_groups.row_count:
        results = _sigma_clip_distributed(
            materialize(large_groups.join(values_df, null_safe=True)), num_stddevs
        )
        results.append(
            _sigma_clip_local(
                large_groups.join(values_df, "left_anti", null_safe=True), num_stddevs
            )
        )
    else:
        results = [_sigma_clip_local(values_df, num_stddevs)]
    ranges_df = with_sql_columns(union_all(results), outliers="value_count - kept")
    columns = ["value_count", "rounds", "outliers", "min_value", "max_value", "mean"]
    return ranges_df.selectExpr(f"_group AS {quote(key)}", *columns)


def _select_finite_values(df: DataFrame, key: str, column: str) -> DataFrame:
    value = f"double({quote(column)})"
    return df.filter(is_finite(value)).selectExpr(
        f"{quote(key)} AS _group", f"{value} AS value"
    )


def _sigma_clip_local(values_df: DataFrame, num_stddevs: float) -> DataFrame:
    """Sigma-clip all groups in each Arrow batch together, using flat arrays with a group index per value."""

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = batch["values"].value_parent_indices().to_numpy()
            values, weights = (
                batch[name].flatten().to_numpy() for name in ("values", "weights")
            )
            iterations = np.zeros(len(batch), np.int32)
            while True:
                inlier_counts = np.bincount(group_ids, weights)
                group_offsets = np.searchsorted(group_ids, np.arange(len(batch)))
                scale = np.ldexp(
                    1.0,
                    -np.frexp(np.maximum.reduceat(np.abs(values), group_offsets))[
                        1
                    ].clip(0),
                )
                scaled = values * scale[group_ids]
                mean = np.bincount(group_ids, weights * scaled) / inlier_counts
                distance = np.abs(scaled - mean[group_ids])
                stddev = np.sqrt(
                    np.bincount(group_ids, weights * distance**2) / inlier_counts
                )
                is_outlier = (
                    distance
                    > (num_stddevs * stddev + CLIP_TOLERANCE * scale)[group_ids]
                )
                if not is_outlier.any():
                    break
                iterations[np.unique(group_ids[is_outlier])] += 1
                group_ids = group_ids[~is_outlier]
                values = values[~is_outlier]
                weights = weights[~is_outlier]
            yield pa.record_batch(
                {
                    "_group": batch["_group"],
                    "value_count": batch["value_count"],
                    "kept": inlier_counts.astype(np.int64),
                    "rounds": iterations,
                    "min_value": np.minimum.reduceat(values, group_offsets),
                    "max_value": np.maximum.reduceat(values, group_offsets),
                    "mean": mean / scale,
                }
            )

    grouped_df = aggregate_by(
        values_df,
        ["_group"],
        value_count="sum(weight)",
        items="collect_list(struct(value, weight))",
    )
    arrays_df = grouped_df.selectExpr(
        "_group", "value_count", "items.value AS values", "items.weight AS weights"
    )
    stats_ddl = (
        "kept bigint, rounds int, min_value double, max_value double, mean double"
    )
    return arrays_df.mapInArrow(
        clip_batches, f"{grouped_df.drop('items').schema.toDDL()}, {stats_ddl}"
    )


def _sigma_clip_distributed(
    values_df: DataFrame, num_stddevs: float
) -> list[DataFrame]:
    """Sigma-clip large groups using distributed aggregations.

    A group's inliers always form an interval, so iterations pass on a few statistics per group rather than rows.
    """

    def is_inlier_sql(value: str) -> str:
        return f"abs({value} * scale - mean) <= {literal(num_stddevs)} * deviation + {literal(CLIP_TOLERANCE)} * scale"

    converged = f"({is_inlier_sql('min_value')} AND {is_inlier_sql('max_value')})"
    remaining_filter = f"NOT {converged} AND value BETWEEN min_value AND max_value AND {is_inlier_sql('value')}"
    results, remaining_df = [], values_df
    for iteration in count():
        scale = "pow(0.5D, ceil(log2(greatest(max(abs(value)), 1))))"
        mean = f"sum(weight * (value / {2**64}D)) / sum(weight) * ({2**64}D * {scale})"
        group_means = Lookup(
            aggregate_by(remaining_df, ["_group"], scale=scale, mean=mean), ["_group"]
        )
        moments_df = aggregate_by(
            group_means.join(remaining_df, null_safe=True),
            ["_group", "value_count", "scale", "mean"],
            kept="sum(weight)",
            rounds=str(iteration),
            min_value="min(value)",
            max_value="max(value)",
            deviation="sqrt(sum(weight * (value * scale - mean) * (value * scale - mean)) / sum(weight))",
        )
        group_stats = Lookup(
            moments_df,
            ["_group", "value_count"],
            unsettled=f"count_if(NOT {converged})",
        )
        results.append(
            with_sql_columns(
                group_stats.table.filter(converged), mean="mean / scale"
            ).drop("scale", "deviation")
        )
        if not group_stats.measured["unsettled"]:
            return results
        remaining_df = (
            group_stats.join(values_df, null_safe=True)
            .filter(remaining_filter)
            .select(values_df.columns)
        )
