"""Reporting tables derived from the run history: the current state of each run and each dataset's latest report."""

from pyspark.sql import DataFrame

from tableaudit.functions.sql import literal
from tableaudit.operators.frames import with_sql_columns
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.pages import render_report_pages
from tableaudit.operators.run_history import (
    FAILED,
    REPORTED_VERDICT_COLUMNS,
    get_latest_runs,
    build_run_overviews,
    rename_verdict_columns,
    get_run_states,
)
from tableaudit.schemas import RUNS, SCHEMAS
from tableaudit.sources.keyed_table import KeyedTable
from tableaudit.sources.page_folder import PageFolder
from tableaudit.sources.stores import FileStore

# A report has one overview row and one row per failure. They share a table so that they are replaced together.
_REPORT_SCHEMA = """
    dataset_name string, run_id string, bucket int,
    overview struct<
        started_at timestamp_ntz, total_checks bigint, passed_checks bigint, failed_checks bigint,
        rows_scanned bigint, rows_failed bigint, rows_passed bigint>,
    failure struct<
        rule_type string, column_name string, constraint_status string, constraint_message string,
        metric_name string, metric_value double>"""


class RunStateTable:
    """A current-state table with one row per run, maintained by incrementally upserting run log entries.

    Runs stay in the partition for their start week, so merging recent entries doesn't rewrite older partitions.
    """

    def __init__(self, store: FileStore, name: str = "dq_current_runs") -> None:
        self._table = KeyedTable(
            store, name, f"{SCHEMAS[RUNS]}, week date", "run_id", "week"
        )

    def merge(self, run_log_df: DataFrame) -> None:
        """Insert new runs and update those with a later `finished_at`. Idempotent and order-independent."""
        existing_df = self._table.read().selectExpr(
            "run_id", "week", "struct(finished_at) AS stored"
        )
        incoming_df = get_run_states(run_log_df).join(existing_df, "run_id", "left")
        # Inside a struct, null compares as earlier than any timestamp.
        changes_df = incoming_df.filter(
            "stored IS NULL OR struct(finished_at) > stored"
        ).drop("stored")
        self._table.replace(
            with_sql_columns(
                changes_df,
                week="coalesce(week, trunc(date(started_at), 'week'), DATE'1970-01-01')",
            )
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("week")


class ReportStore:
    """Stores each dataset's published report: the overview and failed checks of its latest run.

    Reading or replacing a report touches a single hash bucket. The number of `buckets` must never change.
    """

    def __init__(
        self, store: FileStore, name: str = "dq_reports", buckets: int = 8
    ) -> None:
        self._table = KeyedTable(store, name, _REPORT_SCHEMA, "dataset_name", "bucket")
        self._buckets = buckets

    def publish(
        self, runs: DataFrame, verdicts: DataFrame, dataset_name: str | None = None
    ) -> None:
        """Replace the report for one dataset (case-insensitive), or for every dataset that has verdicts."""
        if dataset_name is None:
            run_states = get_latest_runs(runs, verdicts)
        else:
            dataset_run_ids = Lookup(
                runs.filter(_dataset_name_predicate(dataset_name))
                .select("run_id")
                .distinct(),
                ["run_id"],
            )
            run_states = get_latest_runs(
                dataset_run_ids.join(runs, "left_semi"),
                dataset_run_ids.join(verdicts, "left_semi"),
            )
            run_states = run_states.filter(_dataset_name_predicate(dataset_name))
        latest_runs = Lookup(run_states.drop("message"), ["run_id"])
        key_columns = ["dataset_name", "run_id"]
        overviews = build_run_overviews(
            latest_runs.table, latest_runs.join(verdicts, "left_semi")
        ).selectExpr(
            *key_columns, "struct(* EXCEPT (run_id, dataset_name, status)) AS overview"
        )
        failures = latest_runs.join(
            rename_verdict_columns(verdicts.filter(FAILED))
        ).selectExpr(
            *key_columns, f"struct({', '.join(REPORTED_VERDICT_COLUMNS)}) AS failure"
        )
        report_df = overviews.unionByName(failures, allowMissingColumns=True)
        self._table.replace(
            with_sql_columns(report_df, bucket=self._bucket("dataset_name"))
        )

    def overview(self, dataset_name: str | None = None) -> DataFrame:
        return self._section("overview", dataset_name)

    def failures(self, dataset_name: str | None = None) -> DataFrame:
        return self._section("failure", dataset_name)

    def pages(
        self, dataset_name: str | None = None, fold_repeats: bool = True
    ) -> DataFrame:
        return render_report_pages(
            self.overview(dataset_name), self.failures(dataset_name), fold_repeats
        )

    def store_pages(self, output_dir: str, dataset_name: str | None = None) -> None:
        """Write the published report for one or all datasets, each as an HTML file that lists every failure."""
        PageFolder(self._table.store.spark, output_dir).write(
            self.pages(dataset_name, fold_repeats=False)
        )

    def _section(self, section: str, dataset_name: str | None) -> DataFrame:
        df = self._table.read().filter(f"{section} IS NOT NULL")
        if dataset_name is not None:
            df = df.filter(
                f"bucket = {self._bucket(literal(dataset_name))} AND {_dataset_name_predicate(dataset_name)}"
            )
        return df.select("dataset_name", "run_id", f"{section}.*")

    def _bucket(self, dataset_name_sql: str) -> str:
        return f"int(pmod(xxhash64(upper({dataset_name_sql})), {self._buckets:d}))"


def _dataset_name_predicate(dataset_name: str) -> str:
    return f"upper(dataset_name) = upper({literal(dataset_name)})"
