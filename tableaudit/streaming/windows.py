"""Windowed stream validation, with one final verdict per window and a side output for late rows.

Rows are assigned to windows by event time, but windows are closed by arrival time, since event timestamps can be
wrong. Spark uses a single event-time column for both. Each row therefore also emits a marker at its arrival time,
which advances the watermark without being counted, and only on-time rows are aggregated into their window.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableaudit.functions.fields import require_field, type_to_sql
from tableaudit.functions.sql import quote
from tableaudit.functions.times import EPOCH, from_epoch_micros, to_epoch_micros
from tableaudit.operators.checks import (
    bind_rules,
    build_ratio_constraint,
    evaluate_constraints,
)
from tableaudit.operators.frames import (
    with_sql_columns,
    create_local_dataframe,
    aggregate_by,
)
from tableaudit.rules import Rule
from tableaudit.session import run_concurrently, materialize_measuring
from tableaudit.sources.stores import FileStore
from tableaudit.streaming.io import (
    MicroBatchTable,
    Trigger,
    read_landing_stream,
    start_stream,
)

WINDOW = timedelta(hours=1)
ALLOWED_LATENESS = timedelta(hours=2)

_MICROSECOND = timedelta(microseconds=1)
_HEARTBEAT_SCHEMA = "arrival bigint"
# The maximum arrival time seen after and before a batch. The `before` value determines which windows the batch closes.
_WATERMARK_SCHEMA = "after bigint, before bigint"
_RESULT_SCHEMA = """
    window_start timestamp_ntz, on_time_rows bigint, distinct_keys bigint, rule_id string, level string,
    metric_name string, metric_value double, offending_rows bigint, status string"""


class WindowValidator:
    """Evaluates row-level rules once per tumbling `window` of `event_time`, `allowed_lateness` after the window ends.

    A row is 'misdated' if its event time or `arrival` time is null, or its event time is after its arrival. It is
    'late' if it arrived after its window closed. These rows are written in full to `<name>_diverted`, as are rows
    that the source delivers after their window's verdict, regardless of their arrival time. No rows are dropped.

    State holds one count per rule for each `key` in an open window, so it is distributed across all tasks even for
    high-volume windows. It is evicted when the verdict is emitted.
    """

    def __init__(
        self,
        stream: DataFrame,
        rules: Sequence[Rule],
        event_time: str,
        arrival: str,
        key: str,
        store: FileStore,
        name: str = "window_verdicts",
        window: timedelta = WINDOW,
        allowed_lateness: timedelta = ALLOWED_LATENESS,
    ) -> None:
        self.checks = bind_rules(stream, rules)
        if not rules or any(
            rule.rule_type in ("UNIQUENESS", "FOREIGN_KEY", "SIZE_GREATER_THAN")
            for rule in rules
        ):
            raise ValueError(
                "A window is judged by one or more rules that look at one row at a time."
            )
        if errors := [check.defect for check in self.checks if check.defect]:
            raise ValueError(" ".join(errors))
        self._store, self._name = store, name
        self._window = window // _MICROSECOND
        self._grace = allowed_lateness // _MICROSECOND
        self._offences = [f"offends{i}" for i in range(len(rules))]
        self._rows = self._classified(stream, event_time, arrival, key)
        diverted_schema = (
            f"window_start timestamp_ntz, kind string, row {type_to_sql(stream.schema)}"
        )
        self._verdicts = MicroBatchTable(store, name, _RESULT_SCHEMA)
        self._diverted = MicroBatchTable(store, f"{name}_diverted", diverted_schema)
        self._clocks = MicroBatchTable(store, f"{name}_clocks", _WATERMARK_SCHEMA)
        self._heartbeats = f"{name}_heartbeats"
        store.write(
            create_local_dataframe(store.spark, [], _HEARTBEAT_SCHEMA),
            self._heartbeats,
            "ignore",
        )

    def start(self, trigger: Trigger = None) -> StreamingQuery:
        heartbeats = read_landing_stream(
            self._store.spark, self._store.path(self._heartbeats), _HEARTBEAT_SCHEMA
        )
        events = self._rows.unionByName(heartbeats, allowMissingColumns=True)
        passthrough_df = events.select("start", "arrival", "kind", "row")
        output_df = self._closed_windows(events).unionByName(
            passthrough_df, allowMissingColumns=True
        )
        return start_stream(
            output_df, self._store_batch, self._store, self._name, trigger
        )

    def advance(self, now: datetime) -> None:
        """Write a heartbeat marking the input complete up to `now` (UTC), so an idle stream can close its windows."""
        heartbeat = {"arrival": (now - EPOCH) // _MICROSECOND}
        self._store.write(
            create_local_dataframe(self._store.spark, [heartbeat], _HEARTBEAT_SCHEMA),
            self._heartbeats,
        )

    def finish(self) -> None:
        """Process a stopped stream's backlog and close all windows. Any rows that arrive afterwards are late."""
        self.start().awaitTermination()
        self.advance(datetime.max)
        self.start().awaitTermination()

    def verdicts(self) -> DataFrame:
        """Return the pass rate of on-time rows per closed window and rule, with the `batch_id` that closed it."""
        return self._verdicts.read()

    def diverted(self) -> DataFrame:
        """Return each late or misdated `row`, with its `kind` and window start."""
        return self._diverted.read().drop("batch_id")

    def overview(self) -> DataFrame:
        """Return each window's row counts by kind and its worst metric and status ('Skipped' if it has no verdict)."""
        return aggregate_by(
            self.verdicts().unionByName(
                self.diverted().drop("row"), allowMissingColumns=True
            ),
            ["window_start"],
            on_time_rows="coalesce(max(on_time_rows), 0)",
            late_rows="count_if(kind = 'late')",
            misdated_rows="count_if(kind = 'misdated')",
            distinct_keys="coalesce(max(distinct_keys), 0)",
            metric_value="min(metric_value)",
            status="coalesce(min(status), 'Skipped')",
        )

    def _classified(
        self, stream: DataFrame, event_time: str, arrival: str, key: str
    ) -> DataFrame:
        """Tag each `row` with its `kind`, which is null for on-time rows. Times are in epoch microseconds."""
        event_field, arrival_field, key_field = (
            require_field(stream.schema, name) for name in (event_time, arrival, key)
        )
        events = stream.selectExpr(
            "struct(*) AS row",
            f"{to_epoch_micros(event_field)} AS event",
            f"{to_epoch_micros(arrival_field)} AS arrival",
            f"{quote(key_field.name)} AS key",
            *(
                f"{check.offence} AS {name}"
                for check, name in zip(self.checks, self._offences)
            ),
        )
        is_late = f"arrival >= start + {self._window + self._grace}"
        kind_expr = f"CASE WHEN (event <= arrival) IS NOT TRUE THEN 'misdated' WHEN {is_late} THEN 'late' END"
        return with_sql_columns(
            with_sql_columns(events, start=f"event - pmod(event, {self._window})"),
            kind=kind_expr,
        )

    def _closed_windows(self, events: DataFrame) -> DataFrame:
        """Count rows and violations per window and key, emitting them once the watermark passes the window."""
        with_markers = events.selectExpr(
            "*",
            "stack(2, false, arrival, true, IF(kind IS NULL, start, NULL)) AS (counts, time)",
        )
        timestamped_df = with_sql_columns(
            with_markers.filter("time IS NOT NULL"),
            time="timestamp_micros(time)",
            key="IF(counts, key, NULL)",
        )
        violation_counts = (
            F.expr(f"count_if(counts AND {name}) AS {name}") for name in self._offences
        )
        windows = (
            timestamped_df.withWatermark("time", f"{self._grace} microseconds")
            .groupBy(F.window("time", f"{self._window} microseconds"), "key")
            .agg(F.count_if("counts").alias("size"), *violation_counts)
        )
        return with_sql_columns(
            windows.filter("size > 0"), start="unix_micros(window.start)"
        ).drop("window")

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self._store.spark
        prev_max_arrival, late_cutoff = self._clocks.batch(batch_id - 1).first() or (
            self._grace,
            self._grace,
        )
        is_window_closed = f"start + {self._window + self._grace} <= {late_cutoff}"
        batch_df = with_sql_columns(
            batch_df,
            kind=f"coalesce(kind, IF(size IS NULL AND {is_window_closed}, 'late', NULL))",
        )
        output_df, stats = materialize_measuring(
            batch_df, "size > 0 OR kind IS NOT NULL", arrival="max(arrival)"
        )
        output_df = with_sql_columns(output_df, window_start=from_epoch_micros("start"))
        tables = {
            self._verdicts: self._judged(output_df.filter("size > 0")),
            self._diverted: output_df.filter("kind IS NOT NULL").select(
                "window_start", "kind", "row"
            ),
            self._clocks: create_local_dataframe(
                spark,
                [
                    {
                        "after": max(prev_max_arrival, stats["arrival"] or 0),
                        "before": prev_max_arrival,
                    }
                ],
                _WATERMARK_SCHEMA,
            ),
        }
        run_concurrently(
            spark, *(partial(table.write, df, batch_id) for table, df in tables.items())
        )

    def _judged(self, key_counts: DataFrame) -> DataFrame:
        sum_exprs = {name: f"sum({name})" for name in ("size", *self._offences)}
        windows = aggregate_by(
            key_counts, ["window_start"], distinct_keys="count(key)", **sum_exprs
        )
        constraints = [
            (
                build_ratio_constraint(
                    check,
                    "Completeness",
                    "sum(size)",
                    sum_exprs[name],
                    check.rule.threshold,
                )
                if check.rule.rule_type == "COMPLETENESS"
                else build_ratio_constraint(
                    check, "Compliance", "sum(size)", sum_exprs[name]
                )
            )
            for check, name in zip(self.checks, self._offences)
        ]
        verdicts = evaluate_constraints(
            windows, ["window_start", "distinct_keys"], "sum(size)", constraints
        )
        return verdicts.withColumnRenamed("total_rows", "on_time_rows").drop(
            "rule_type", "column_name", "message"
        )
