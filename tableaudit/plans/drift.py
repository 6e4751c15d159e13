"""Drift detection job: summarise each daily load once, then compare it with prior days using only the summaries."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tableaudit.functions.fields import is_numeric, require_field
from tableaudit.functions.sql import literal
from tableaudit.operators.batches import filter_batch, with_day
from tableaudit.operators.distributions import (
    BASELINE_DAYS,
    FREQUENCIES_SCHEMA,
    TOTALS_SCHEMA,
    count_values,
    drift,
    compute_rolling_quantiles,
    sketch_numeric_columns,
)
from tableaudit.operators.frames import aggregate_by, unique_column_name
from tableaudit.operators.lookup import Lookup
from tableaudit.session import map_concurrently, materialize
from tableaudit.sources.stores import FileStore


@dataclass(frozen=True)
class DriftMonitor:
    """Monitors `columns` of an incrementally loaded table for drift. The load day is the UTC date of `load_column`.

    Summaries are stored in `<name>_totals` and `<name>_frequencies`, partitioned by day, so a daily run reads only
    that day's rows and a week of summaries regardless of history length. Concurrent writers are not supported.
    """

    store: FileStore
    name: str
    load_column: str
    columns: Sequence[str]
    baseline_days: int = BASELINE_DAYS

    def take_in(self, df: DataFrame, day: date | None = None) -> None:
        """Summarise one complete load `day` of `df`, or all days. Rows with a null load day are ignored.

        Days that were already processed are skipped. A day's totals are written last and as a single file, so a day
        whose run was interrupted is reprocessed.
        """
        day_col = unique_column_name("_day", df)
        processed_days = Lookup(
            self._read("totals", TOTALS_SCHEMA, day, 0)
            .selectExpr(f"load_day AS {day_col}")
            .distinct(),
            [day_col],
        )
        if day and processed_days.row_count:
            return
        batch_df = with_day(
            filter_batch(df, self.load_column, day) if day else df,
            self.load_column,
            day_col,
        )
        batch_df = processed_days.join(
            batch_df.filter(f"{day_col} IS NOT NULL"), "left_anti"
        )
        fields = [require_field(df.schema, column) for column in self.columns]
        summaries = (
            sketch_numeric_columns(
                batch_df, day_col, [field.name for field in fields if is_numeric(field)]
            ),
            count_values(
                batch_df,
                day_col,
                [field.name for field in fields if not is_numeric(field)],
            ),
        )
        sketches, frequencies = map_concurrently(
            df.sparkSession, materialize, summaries
        )
        counts = aggregate_by(
            frequencies, ["load_day", "column_name"], value_count="sum(value_count)"
        )
        totals = sketches.unionByName(counts, allowMissingColumns=True)
        self.store.replace_partitions(
            frequencies.hint("rebalance", "load_day"),
            f"{self.name}_frequencies",
            "load_day",
        )
        self.store.replace_partitions(
            totals.repartition("load_day"), f"{self.name}_totals", "load_day"
        )

    def report(self, day: date | None = None) -> DataFrame:
        """Return each column's `drift` for one load `day`, or for all processed days."""
        totals = self._read("totals", TOTALS_SCHEMA, day, self.baseline_days)
        drift_df = drift(
            totals,
            self._read("frequencies", FREQUENCIES_SCHEMA, day, self.baseline_days),
            self.baseline_days,
        )
        return drift_df.filter(f"load_day = {literal(day)}") if day else drift_df

    def quantiles(
        self, ranks: Sequence[float], days: int = BASELINE_DAYS, day: date | None = None
    ) -> DataFrame:
        """Return rolling quantiles ending on `day`, or on each load day, by merging sketches over a window of `days`."""
        quantiles_df = compute_rolling_quantiles(
            self._read("totals", TOTALS_SCHEMA, day, days - 1), ranks, days
        )
        return (
            quantiles_df.filter(f"load_day = {literal(day)}") if day else quantiles_df
        )

    def _read(
        self, table_suffix: str, schema: str, day: date | None, lookback_days: int
    ) -> DataFrame:
        summary_df = self.store.read_or_empty(f"{self.name}_{table_suffix}", schema)
        if day is None:
            return summary_df
        return summary_df.filter(
            f"load_day BETWEEN {literal(day - timedelta(days=lookback_days))} AND {literal(day)}"
        )
