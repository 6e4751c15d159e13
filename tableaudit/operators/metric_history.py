"""Queries over stored profiles. A snapshot is the set of a dataset's metrics that share a `run_ts`.

A snapshot may have been written twice, so all queries count duplicate rows only once.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tableaudit.functions.numbers import finite_or_null
from tableaudit.functions.sql import literal
from tableaudit.operators.frames import with_sql_columns, aggregate_by
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.ordering import over_earlier_rows, top_per_group
from tableaudit.operators.profiling import (
    CLASS_METRIC_PREFIX,
    COLUMN_METRICS,
    NUMERIC_METRICS,
    VALUE_CLASSES,
    majority_class_sql,
)
from tableaudit.schemas import WHOLE_TABLE

SERIES_KEYS = ["dataset_name", "column_name"]
DROP_THRESHOLD = 0.1

_SNAPSHOT_KEYS = ["dataset_name", "run_ts"]
_COLUMN_SNAPSHOT_KEYS = [*_SNAPSHOT_KEYS, "column_name"]
_IS_COLUMN_METRIC = f"column_name != {literal(WHOLE_TABLE)}"
_CLASS_METRICS = {
    f"n_{name.lower()}": CLASS_METRIC_PREFIX + name for name in VALUE_CLASSES
}
_INFERRED_TYPE_SQL = majority_class_sql(
    {name: f"n_{name.lower()}" for name in VALUE_CLASSES}
)


def get_latest_profiles(metrics: DataFrame) -> DataFrame:
    """Return the latest snapshot of each dataset, deduplicated."""
    return _filter_latest_snapshots(metrics).distinct()


def get_known_columns(metrics: DataFrame) -> DataFrame:
    """Return the columns in each dataset's latest snapshot as `column_key` (lowercase) and `known_column` (as stored)."""
    columns_df = with_sql_columns(
        _filter_latest_snapshots(metrics).filter(_IS_COLUMN_METRIC),
        column_key="lower(column_name)",
    )
    return aggregate_by(
        columns_df, ["dataset_name", "column_key"], known_column="min(column_name)"
    )


def group_metrics_by_column(metrics: DataFrame) -> DataFrame:
    """Collect `metrics` into one map per column and snapshot. Map size is bounded by the number of metric names."""
    deduplicated_df = aggregate_by(
        metrics,
        [*_COLUMN_SNAPSHOT_KEYS, "metric_name"],
        metric_value="max(metric_value)",
    )
    return aggregate_by(
        deduplicated_df,
        _COLUMN_SNAPSHOT_KEYS,
        metrics="map_from_entries(sort_array(collect_list(struct(metric_name, metric_value))))",
        metric_count="int(count(1))",
    )


def pivot_profiles(metrics: DataFrame) -> DataFrame:
    """Pivot to one row per column and snapshot, with the table's `row_count` and one column per metric."""
    row_counts_df = _pivot_metrics(
        metrics.filter(f"NOT {_IS_COLUMN_METRIC}"), {"row_count": "Size"}
    ).drop("column_name")
    profiles_df = _pivot_metrics(
        metrics.filter(_IS_COLUMN_METRIC), COLUMN_METRICS | NUMERIC_METRICS
    ).join(row_counts_df, _SNAPSHOT_KEYS, "left")
    count_cols = [
        "row_count",
        *(name for name in COLUMN_METRICS if name != "completeness"),
    ]
    return with_sql_columns(
        profiles_df, **{name: f"try_cast({name} AS bigint)" for name in count_cols}
    ).select(*SERIES_KEYS, "row_count", *COLUMN_METRICS, *NUMERIC_METRICS, "run_ts")


def build_profile_documents(metrics: DataFrame) -> DataFrame:
    """Serialize each dataset's latest snapshot to one JSON `document`, whose size scales with the column count."""
    columns_df = group_metrics_by_column(
        _nullify_non_finite(_filter_latest_snapshots(metrics).filter(_IS_COLUMN_METRIC))
    )
    sorted_entries_sql = (
        "sort_array(collect_list(struct(column_name, map_entries(metrics) AS entries)))"
    )
    columns_sql = f"transform({sorted_entries_sql}, c -> struct(c.column_name AS column, map_from_entries(c.entries) AS metrics))"
    return aggregate_by(
        columns_df,
        _SNAPSHOT_KEYS,
        column_count="int(count(1))",
        metric_count="int(sum(metric_count))",
        document=f"to_json(named_struct('dataset', dataset_name, 'columns', {columns_sql}))",
    )


def summarize_profiles(metrics: DataFrame) -> DataFrame:
    """Describe the inferred type, completeness and cardinality of each column in the latest snapshots."""
    metrics_by_alias = {
        "completeness": "Completeness",
        "distinct_values": "ApproxCountDistinct",
        **_CLASS_METRICS,
    }
    stats_df = _pivot_metrics(
        _nullify_non_finite(
            _filter_latest_snapshots(metrics).filter(_IS_COLUMN_METRIC)
        ),
        metrics_by_alias,
    ).selectExpr(
        *SERIES_KEYS,
        f"{_INFERRED_TYPE_SQL} AS inferred_type",
        "bround(completeness * 100, 2) AS non_null_pct",
        "try_cast(distinct_values AS bigint) AS approx_distinct",
    )
    completeness_sql = """CASE
        WHEN non_null_pct >= 99 THEN 'almost always present'
        WHEN non_null_pct >= 95 THEN 'mostly present'
        WHEN non_null_pct >= 80 THEN 'some missing values'
        WHEN non_null_pct IS NOT NULL THEN 'many missing values' END"""
    cardinality_sql = """CASE
        WHEN approx_distinct <= 10 THEN 'small set of categories'
        WHEN approx_distinct <= 100 THEN 'moderate variety'
        WHEN approx_distinct IS NOT NULL THEN 'high cardinality' END"""
    return with_sql_columns(
        stats_df, notes=f"concat_ws(', ', {completeness_sql}, {cardinality_sql})"
    )


def detect_schema_drift(metrics: DataFrame) -> DataFrame:
    """Return columns that were added, were removed or changed type between consecutive snapshots of a dataset."""
    types_df = _pivot_metrics(
        _nullify_non_finite(metrics.filter(_IS_COLUMN_METRIC)), _CLASS_METRICS
    ).selectExpr(*_COLUMN_SNAPSHOT_KEYS, f"{_INFERRED_TYPE_SQL} AS type")
    snapshots_df = metrics.select(_SNAPSHOT_KEYS).distinct()
    pairs_df = over_earlier_rows(
        snapshots_df, ["dataset_name"], ["run_ts"], "max", "run_ts", "previous_ts"
    )
    # Each snapshot is in at most two pairs: once as the old snapshot and once as the new one.
    unpivoted_df = pairs_df.filter("previous_ts IS NOT NULL").selectExpr(
        "dataset_name",
        "run_ts AS step_ts",
        "stack(2, previous_ts, false, run_ts, true) AS (run_ts, is_new)",
    )
    comparison_df = aggregate_by(
        types_df.join(unpivoted_df, _SNAPSHOT_KEYS),
        ["dataset_name", "step_ts", "column_name"],
        old_type="max(IF(is_new, NULL, type))",
        new_type="max(IF(is_new, type, NULL))",
    )
    drift_sql = """CASE
        WHEN old_type IS NULL THEN 'added'
        WHEN new_type IS NULL THEN 'removed'
        WHEN old_type != new_type AND 'Unknown' NOT IN (old_type, new_type) THEN 'retyped' END"""
    return comparison_df.selectExpr(
        "dataset_name",
        "step_ts AS run_ts",
        "column_name",
        f"{drift_sql} AS drift",
        "old_type",
        "new_type",
    ).filter("drift IS NOT NULL")


def filter_metric(metrics: DataFrame, metric: str) -> DataFrame:
    """Filter to one metric. Names of metrics written by the profiling job are case-insensitive."""
    canonical_names = {
        name.lower(): name
        for name in ("Size", *COLUMN_METRICS.values(), *NUMERIC_METRICS.values())
    }
    return metrics.filter(
        f"metric_name = {literal(canonical_names.get(metric.lower(), metric))}"
    )


def with_previous_point(points_df: DataFrame) -> DataFrame:
    """Add `previous`, a struct holding the preceding data point in the same series."""
    value_cols = [
        name for name in points_df.columns if name not in (*SERIES_KEYS, "run_ts")
    ]
    return over_earlier_rows(
        points_df,
        SERIES_KEYS,
        ["run_ts"],
        "max",
        f"struct(run_ts, {', '.join(value_cols)})",
        "previous",
    )


def is_drop_sql(previous: str, current: str, threshold: float) -> str:
    """Return a SQL predicate for an absolute drop of at least `threshold` from a positive value. False for null and NaN."""
    decrease_sql = f"{previous} - {current}"
    return f"coalesce({previous} > 0 AND {decrease_sql} >= {literal(threshold)} AND NOT isnan({decrease_sql}), false)"


def detect_latest_drops(
    metrics: DataFrame, metric: str = "Completeness", threshold: float = DROP_THRESHOLD
) -> DataFrame:
    """Return columns whose `metric` dropped by at least `threshold` between that column's last two data points."""
    points_df = aggregate_by(
        filter_metric(metrics, metric),
        [*SERIES_KEYS, "run_ts"],
        metric_value="max(metric_value)",
    )
    last_two_df = top_per_group(points_df, SERIES_KEYS, "run_ts DESC", 2, "age")
    pairs_df = aggregate_by(
        last_two_df,
        SERIES_KEYS,
        run_ts="max(run_ts)",
        previous_value="max(IF(age = 2, metric_value, NULL))",
        latest_value="max(IF(age = 1, metric_value, NULL))",
    )
    template = literal(
        "Anomaly: %s for '%s' dropped from %s to %s between the last two runs."
    )
    values_sql = ", ".join(
        f"replace(format_number({name}_value, '0.000'), '∞', 'inf')"
        for name in ("previous", "latest")
    )
    return with_sql_columns(
        pairs_df.filter(is_drop_sql("previous_value", "latest_value", threshold)),
        message=f"format_string({template}, {literal(metric.lower())}, column_name, {values_sql})",
    )


def _filter_latest_snapshots(metrics: DataFrame) -> DataFrame:
    latest_runs_df = aggregate_by(metrics, ["dataset_name"], run_ts="max(run_ts)")
    return Lookup(latest_runs_df, _SNAPSHOT_KEYS).join(metrics, "left_semi")


def _nullify_non_finite(metrics: DataFrame) -> DataFrame:
    return with_sql_columns(metrics, metric_value=finite_or_null("metric_value"))


def _pivot_metrics(
    metrics: DataFrame, metrics_by_alias: Mapping[str, str]
) -> DataFrame:
    aggregates = {
        alias: f"max(IF(metric_name = {literal(metric)}, metric_value, NULL))"
        for alias, metric in metrics_by_alias.items()
    }
    return aggregate_by(metrics, _COLUMN_SNAPSHOT_KEYS, **aggregates)
