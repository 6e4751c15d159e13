"""Streaming alerts on the history tables. Results are independent of batch boundaries and row order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tableaudit.functions.sql import is_in
from tableaudit.operators.frames import with_sql_columns, aggregate_by
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.metric_history import (
    DROP_THRESHOLD,
    SERIES_KEYS,
    is_drop_sql,
    filter_metric,
    with_previous_point,
)
from tableaudit.operators.ordering import first_per_group
from tableaudit.operators.run_history import FAILED
from tableaudit.session import materialize, materialize_measuring
from tableaudit.sources.keyed_table import KeyedTable
from tableaudit.sources.stores import FileStore
from tableaudit.streaming.io import MicroBatchTable, Trigger, start_stream

_POINT_KEY_COLUMNS = [*SERIES_KEYS, "run_ts"]
_POINT_SCHEMA = (
    "dataset_name string, column_name string, run_ts timestamp_ntz, metric_value double"
)
_LATEST_POINT_SCHEMA = f"{_POINT_SCHEMA}, first_ts timestamp_ntz, batch_id bigint"
# The last search window is effectively unbounded.
_SEARCH_WINDOWS_WEEKS = (2, 16, 128, 2**32)
_DROP_SCHEMA = """
    dataset_name string, column_name string, run_ts timestamp_ntz, previous_ts timestamp_ntz,
    previous_value double, metric_value double, fires boolean"""


class MetricDropMonitor:
    """Maintains a table of drops between consecutive points of a metric.

    A late point can fall between any two existing points, so the full history is needed. It is stored in a table
    rather than in streaming state, where each series would be a single unbounded value. Each batch evaluates only
    the pairs that include a new point, and retracts the alert for any pair that a new point splits.

    In-order points only need the latest point of their series, which is stored in a second table. Late points need
    their stored neighbours, so the surrounding weeks are searched first and the range widens only while a neighbour
    is missing. This keeps the cost of a batch independent of the length of the history.
    """

    def __init__(
        self,
        metrics: DataFrame,
        store: FileStore,
        name: str = "metric_drops",
        metric: str = "Completeness",
        threshold: float = DROP_THRESHOLD,
    ) -> None:
        self._stream = filter_metric(metrics, metric).select(
            *_POINT_KEY_COLUMNS, "metric_value"
        )
        self._threshold = threshold
        self._points = MicroBatchTable(
            store, f"{name}_points", f"{_POINT_SCHEMA}, week bigint", ("week",)
        )
        self._drops = MicroBatchTable(store, name, _DROP_SCHEMA)

    def start(self, trigger: Trigger = None) -> StreamingQuery:
        return start_stream(
            self._stream, self._revise, self._drops.store, self._drops.name, trigger
        )

    def read(self) -> DataFrame:
        return self._drops.current(_POINT_KEY_COLUMNS).filter("fires").drop("fires")

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        self._points.write(
            with_sql_columns(batch_df, week=_week_index_expr("run_ts")), batch_id
        )
        # Alternate between two latest-point tables so that a replayed batch reads the same input as before.
        store = self._drops.store
        latest_tables = [
            f"{self._drops.name}_last_{parity}" for parity in ("even", "odd")
        ]
        previous_latest = store.read_or_empty(
            latest_tables[(batch_id - 1) % 2], _LATEST_POINT_SCHEMA
        )
        known_points = with_sql_columns(
            batch_df, first_ts="run_ts", batch_id=f"{batch_id}L"
        ).unionByName(previous_latest)
        latest_expr = (
            "max_by(struct(run_ts, metric_value, batch_id), struct(run_ts, -batch_id))"
        )
        latest_points = aggregate_by(
            known_points, SERIES_KEYS, latest=latest_expr, first_ts="min(first_ts)"
        )
        store.write(
            latest_points.select(*SERIES_KEYS, "first_ts", "latest.*"),
            latest_tables[batch_id % 2],
            "overwrite",
        )

        is_new = f"batch_id = {batch_id}"
        time_ranges = aggregate_by(
            known_points,
            SERIES_KEYS,
            first_new=f"min(run_ts) FILTER (WHERE {is_new})",
            last_new=f"max(run_ts) FILTER (WHERE {is_new})",
            first_old=f"min(first_ts) FILTER (WHERE NOT {is_new})",
            last_old=f"max(run_ts) FILTER (WHERE NOT {is_new})",
        )
        week_bounds = {
            "low": f"min({_week_index_expr('first_new')})",
            "high": f"max({_week_index_expr('least(last_new, last_old)')})",
        }
        late_series = Lookup(
            time_ranges.filter("first_new < last_old"), SERIES_KEYS, **week_bounds
        )
        if late_series.row_count:
            known_points = known_points.unionByName(
                self._stored_around(late_series, batch_id), allowMissingColumns=True
            )
        points = aggregate_by(
            known_points,
            _POINT_KEY_COLUMNS,
            metric_value="max(metric_value)",
            is_new=f"min(batch_id) = {batch_id}",
        )
        pairs = with_sql_columns(
            with_previous_point(points).filter("is_new OR previous.is_new"),
            fires=is_drop_sql("previous.metric_value", "metric_value", self._threshold),
        )
        alert_updates = pairs.filter("fires OR NOT is_new").selectExpr(
            *_POINT_KEY_COLUMNS,
            "previous.run_ts AS previous_ts",
            "previous.metric_value AS previous_value",
            "metric_value",
            "fires",
        )
        self._drops.write(alert_updates, batch_id)

    def _stored_around(self, late_series: Lookup, batch_id: int) -> DataFrame:
        """Read enough weekly partitions of `late_series` to include any stored neighbours of the new points."""
        is_enclosed = "bool_or(run_ts <= greatest(first_new, first_old)) AND bool_or(run_ts >= least(last_new, last_old))"
        for margin_weeks in _SEARCH_WINDOWS_WEEKS:
            week_filter = f"week BETWEEN {late_series.measured['low'] - margin_weeks} AND {late_series.measured['high'] + margin_weeks}"
            points = materialize(
                late_series.join(
                    self._points.read().filter(
                        f"batch_id < {batch_id} AND {week_filter}"
                    )
                )
            )
            if (
                aggregate_by(points, SERIES_KEYS, enclosed=is_enclosed)
                .filter("enclosed")
                .count()
                == late_series.row_count
            ):
                break
        return points


class RunFailureAlerter:
    """Emits one alert per failed rule in a finished run, whether the run record or its verdicts arrive first.

    Both streams are deduplicated before the join, so duplicates reach neither the join state nor the table. State
    per run is proportional to its ruleset. There is no watermark because either side can be arbitrarily late.

    Alerts are upserted: if a run finishes again, its alerts are updated from the later run record but stay in the
    partition of their original batch and finish date. The join also matches each completion with the run's other
    completions, so a batch only reads stored alerts for runs that finish again, and only for their earlier finish
    dates.
    """

    def __init__(
        self,
        runs: DataFrame,
        verdicts: DataFrame,
        store: FileStore,
        name: str = "run_alerts",
    ) -> None:
        finished_runs = runs.filter("finished_at IS NOT NULL").selectExpr(
            "run_id", "dataset_name", "finished_at", "upper(status) AS run_status"
        )
        failures = verdicts.filter(FAILED).select("run_id", "rule_id")
        run_events = failures.unionByName(
            finished_runs.selectExpr("run_id", "finished_at AS other"),
            allowMissingColumns=True,
        )
        self._pairs = run_events.dropDuplicates().join(
            finished_runs.dropDuplicates(), "run_id"
        )
        schema = f"{self._pairs.drop('other').schema.toDDL()}, day_and_batch string"
        self._table = KeyedTable(store, name, schema, "run_id", "day_and_batch")

    def start(self, trigger: Trigger = None) -> StreamingQuery:
        return start_stream(
            self._pairs, self._upsert, self._table.store, self._table.name, trigger
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("day_and_batch")

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        is_rerun = "other != finished_at"
        pairs, stats = materialize_measuring(
            batch_df, days=f"collect_set(IF({is_rerun}, string(date(other)), NULL))"
        )
        partition_expr = f"concat(date(finished_at), '_{batch_id:012d}')"
        alerts = with_sql_columns(
            pairs.filter("other IS NULL").drop("other"), day_and_batch=partition_expr
        )
        if stats["days"]:
            existing_alerts = self._table.read().filter(
                is_in("split_part(day_and_batch, '_', 1)", stats["days"])
            )
            rerun_ids = Lookup(
                pairs.filter(is_rerun).select("run_id").distinct(), ["run_id"]
            )
            alerts = alerts.unionByName(rerun_ids.join(existing_alerts, "left_semi"))
        first_partition_expr = "min_by(day_and_batch, right(day_and_batch, 12)) OVER (PARTITION BY run_id, rule_id)"
        merged = with_sql_columns(alerts, day_and_batch=first_partition_expr)
        self._table.replace(
            first_per_group(merged, ["run_id", "rule_id"], "finished_at DESC")
        )


def _week_index_expr(timestamp_expr: str) -> str:
    return f"unix_date(date({timestamp_expr})) DIV 7"
