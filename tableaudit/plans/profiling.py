"""Full-table and incremental profiling jobs."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tableaudit.functions.sql import literal, quote
from tableaudit.operators.batches import with_day
from tableaudit.operators.frames import with_sql_columns
from tableaudit.operators.profiling import (
    build_mergeable_summary,
    profile_table,
    compute_cumulative_profile,
)
from tableaudit.schemas import METRICS
from tableaudit.session import map_concurrently, materialize_measuring
from tableaudit.sources.history import HistoryStore, Run
from tableaudit.sources.registry import Dataset, Registry
from tableaudit.sources.stores import FileStore

logger = logging.getLogger(__name__)

_SUMMARY_SCHEMA = """
    load_day date, column_name string, row_count bigint, non_null_rows bigint, distinct_sketch binary,
    minimum double, maximum double, total double"""


def profile_datasets(
    registry: Registry, history: HistoryStore, names: Iterable[str] | None = None
) -> list[Run]:
    """Profile the named datasets, or all active ones. Unknown names are skipped."""
    datasets = registry.active() if names is None else registry.find(names)
    runs = map_concurrently(
        registry.spark,
        lambda dataset: profile_dataset(registry, history, dataset),
        datasets,
    )
    return [run for run in runs if run]


def profile_dataset(
    registry: Registry, history: HistoryStore, dataset: Dataset
) -> Run | None:
    """Profile a full table in a single scan, then append its metrics and a run log entry.

    Nothing is recorded for an empty table. Errors are recorded as a FAILED run instead of being raised.
    """
    run = Run(dataset.name, "PROFILING")
    try:
        metrics_df, table_stats = materialize_measuring(
            profile_table(registry.read(dataset)),
            size="bigint(max(IF(metric_name = 'Size', metric_value, 0)))",
        )
        if not table_stats["size"]:
            logger.info("%s is empty and was not profiled", dataset.name)
            return None
        # A profile has only ten rows per column. Write a single file so that readers never see a partial profile.
        history.append(
            with_sql_columns(metrics_df, run_ts=literal(run.started_at)).coalesce(1),
            METRICS,
            dataset.name,
        )
        run = run.finished("SUCCESS", total_rows=table_stats["size"])
    except Exception as error:
        logger.exception("Profiling %s failed", dataset.name)
        run = run.finished("FAILED", message=str(error))
    history.record([run])
    return run


@dataclass(frozen=True)
class IncrementalProfile:
    """The profile of an incrementally loaded table, stored as one mergeable summary per load day and column."""

    store: FileStore
    table: str
    load_column: str
    columns: Sequence[str]

    def take_in(self, batches_df: DataFrame) -> None:
        """Summarise one or more complete daily batches. Existing summaries are left unchanged."""
        df = with_day(batches_df, self.load_column, "load_day").select(
            "load_day", *map(quote, self.columns)
        )
        existing_keys = self._summaries().selectExpr(
            "struct(load_day, column_name) AS _id"
        )
        summaries = with_sql_columns(
            build_mergeable_summary(df, ["load_day"]),
            _id="struct(load_day, column_name)",
        )
        self.store.write(
            summaries.join(existing_keys, "_id", "left_anti").drop("_id"), self.table
        )

    def read(self) -> DataFrame:
        """Return the cumulative profile of each column as of each load day."""
        return compute_cumulative_profile(self._summaries(), "load_day")

    def _summaries(self) -> DataFrame:
        return self.store.read_or_empty(self.table, _SUMMARY_SCHEMA)
