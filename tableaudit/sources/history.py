"""Append-only job history tables: runs, check results, bad rows and metrics."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tableaudit.functions.sql import literal
from tableaudit.functions.times import utc_now
from tableaudit.operators.frames import with_sql_columns, create_local_dataframe
from tableaudit.operators.run_history import get_run_states
from tableaudit.schemas import BAD_ROWS, METRICS, RUNS, SCHEMAS, VERDICTS, column_names
from tableaudit.sources.folders import exists
from tableaudit.sources.stores import TableStore

# Every table is partitioned by dataset, so stored check results also need a `dataset_name` column.
_STORED_SCHEMAS = {table: SCHEMAS[table] for table in (RUNS, BAD_ROWS, METRICS)}
_STORED_SCHEMAS[VERDICTS] = f"{SCHEMAS[VERDICTS]}, dataset_name string"


@dataclass(frozen=True)
class Run:
    """A record in the run log."""

    dataset_name: str
    run_type: str
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    ruleset_id: str | None = None
    started_at: datetime = field(default_factory=utc_now)
    finished_at: datetime | None = None
    status: str = "RUNNING"
    total_rows: int | None = None
    failed_rows: int | None = None
    failed_checks: int | None = None
    message: str | None = None

    @property
    def is_complete(self) -> bool:
        """Whether the run finished without failing. Interrupted or failed runs can be resumed."""
        return self.finished_at is not None and self.status.upper() != "FAILED"

    def finished(self, status: str, **changes: object) -> Self:
        return replace(self, status=status, finished_at=utc_now(), **changes)


class HistoryStore:
    """Reads and appends to the history tables in a store. Jobs on different datasets may run concurrently."""

    def __init__(self, store: TableStore) -> None:
        self.spark, self.store = store.spark, store
        for table, schema in _STORED_SCHEMAS.items():
            store.ensure_table(table, schema)

    def read(self, table: str, dataset_name: str | None = None) -> DataFrame:
        df = self.store.read_part(
            table, _STORED_SCHEMAS[table], "dataset_name", dataset_name
        )
        return df.selectExpr(*column_names(_STORED_SCHEMAS[table]))

    def append(self, df: DataFrame, table: str, dataset_name: str) -> None:
        output_df = with_sql_columns(df, dataset_name=literal(dataset_name)).selectExpr(
            *column_names(_STORED_SCHEMAS[table])
        )
        self.store.append_part(output_df, table, "dataset_name", dataset_name)

    def record(self, runs: Sequence[Run]) -> None:
        """Atomically append run records, which must all belong to the same dataset."""
        if runs:
            runs_df = create_local_dataframe(
                self.spark, map(asdict, runs), SCHEMAS[RUNS]
            )
            self.append(runs_df.coalesce(1), RUNS, runs[0].dataset_name)

    def states(self, dataset_name: str | None = None) -> DataFrame:
        return get_run_states(self.read(RUNS, dataset_name))


def scan_history(
    spark: SparkSession, folder: str, dataset_name: str, schema: str = SCHEMAS[METRICS]
) -> DataFrame:
    """Read a dataset's history from Parquet. Return an empty DataFrame if the data or any column is missing."""
    empty_df = create_local_dataframe(spark, [], schema)
    if not exists(spark, folder):
        return empty_df
    try:
        history_df = spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return empty_df
    if not {name.lower() for name in empty_df.columns} <= {
        name.lower() for name in history_df.columns
    }:
        return empty_df
    return history_df.to(empty_df.schema).filter(
        f"dataset_name = {literal(dataset_name)}"
    )
