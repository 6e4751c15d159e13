"""Validation job: check daily batches against their rules and record the results.

A run writes, in order: a RUNNING run-history row, its check results, its violating rows, and a final run-history row.
Each write is atomic, so an interrupted run can be resumed by writing only the missing outputs.

The batch is scanned four times: for key and row counts, row-level rules, the violation sample and the violation
count. A fifth scan is needed if there are too many duplicate keys to broadcast. Multiple dates share the same scans,
grouped by date. Only a few counts per date are collected. Large parent tables are first pruned to the batch's keys.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from tableaudit.functions.sql import is_in, literal
from tableaudit.functions.times import date_range, utc_now
from tableaudit.operators.batches import filter_batches
from tableaudit.operators.bloom import prune_parents
from tableaudit.operators.checks import Check
from tableaudit.operators.frames import with_sql_columns, unique_column_name
from tableaudit.operators.key_census import KeyCounts
from tableaudit.operators.offenders import ViolationFinder, filter_captured_checks
from tableaudit.operators.ordering import first_per_group
from tableaudit.operators.run_history import FAILED
from tableaudit.rules import Rule
from tableaudit.schemas import BAD_ROWS, VERDICTS
from tableaudit.session import run_concurrently, map_concurrently, materialize
from tableaudit.sources.history import HistoryStore, Run
from tableaudit.sources.registry import Dataset, Registry

logger = logging.getLogger(__name__)

# Extracts the batch date from a run-history row.
BATCH_DATE = "try_cast(get_json_object(message, '$.batchDate') AS date)"

_BATCH_DATE_COLUMN = "_batch_date"


class _Batches(NamedTuple):
    rows: DataFrame
    day_column: str
    census: KeyCounts


def validate_datasets(
    registry: Registry,
    history: HistoryStore,
    names: Iterable[str] | None = None,
    batch_date: date | None = None,
) -> list[Run]:
    """Validate one batch of each named dataset, or of all active datasets. Unknown names are skipped."""
    datasets = registry.active() if names is None else registry.find(names)
    day = batch_date or utc_now().date()
    runs = map_concurrently(
        registry.spark,
        lambda dataset: DatasetValidator(registry, history, dataset).run(day),
        datasets,
    )
    return [run for run in runs if run]


@dataclass(frozen=True)
class DatasetValidator:
    """Validates batches of one dataset.

    No run is recorded for a dataset that lacks a key column or effective rules. Errors during validation are
    recorded as a FAILED run instead of being raised.
    """

    registry: Registry
    history: HistoryStore
    dataset: Dataset

    def run(
        self, batch_date: date | None = None, run_id: str | None = None
    ) -> Run | None:
        """Validate one batch, today's by default.

        If `run_id` identifies an incomplete run, resume it. A completed run is returned unchanged.
        """
        day = batch_date or utc_now().date()
        previous_runs = (
            self._earlier_runs(f"run_id = {literal(run_id)}") if run_id else {}
        )
        if set(previous_runs) - {day}:
            raise ValueError(f"Run {run_id} does not validate the batch of {day}.")
        return self._cover([day], previous_runs, run_id).get(day)

    def backfill(self, start_date: date, end_date: date) -> dict[date, Run]:
        """Validate each date in the range that has no completed run, and return all runs keyed by date."""
        previous_runs = self._earlier_runs(
            f"{_BATCH_DATE_COLUMN} BETWEEN {literal(start_date)} AND {literal(end_date)}"
        )
        return self._cover(date_range(start_date, end_date), previous_runs)

    def _earlier_runs(self, condition: str) -> dict[date, Run]:
        """Return the latest matching validation run for each batch date, preferring completed runs."""
        states = with_sql_columns(
            self.history.states(self.dataset.name), **{_BATCH_DATE_COLUMN: BATCH_DATE}
        )
        order = "finished_at IS NOT NULL AND upper(status) != 'FAILED' DESC, started_at DESC, run_id DESC"
        latest_df = first_per_group(
            states.filter("run_type = 'VALIDATION'").filter(condition),
            [_BATCH_DATE_COLUMN],
            order,
        )
        rows = latest_df.selectExpr(
            _BATCH_DATE_COLUMN, f"struct(* EXCEPT ({_BATCH_DATE_COLUMN}))"
        ).collect()
        return {day: Run(**state.asDict()) for day, state in rows}

    def _cover(
        self,
        days: Sequence[date],
        previous_runs: Mapping[date, Run],
        run_id: str | None = None,
    ) -> dict[date, Run]:
        if not self.dataset.key_column:
            logger.info("%s has no key column and was not validated", self.dataset.name)
            return {}
        effective_ruleset_id = self.registry.ruleset_in_force(self.dataset)
        finished_runs = {
            day: run for day, run in previous_runs.items() if run.is_complete
        }
        # A resumed run keeps its original ruleset. Dates share scans only if the dataset has a batch column.
        run_groups: dict[tuple, dict[date, Run]] = defaultdict(dict)
        for day in (day for day in days if day not in finished_runs):
            run = previous_runs.get(day) or Run(
                self.dataset.name, "VALIDATION", ruleset_id=effective_ruleset_id
            )
            run = replace(
                run, run_id=run_id or run.run_id, message=_build_run_message(day)
            )
            run_groups[run.ruleset_id, None if self.dataset.batch_column else day][
                day
            ] = run
        for (ruleset_id, _), runs in run_groups.items():
            if rules := self.registry.rules(self.dataset, ruleset_id):
                finished_runs |= self._validate(
                    rules,
                    runs,
                    [previous_runs[day].run_id for day in runs if day in previous_runs],
                )
        return dict(sorted(finished_runs.items()))

    def _validate(
        self,
        rules: Sequence[Rule],
        runs: Mapping[date, Run],
        resumed_run_ids: list[str],
    ) -> dict[date, Run]:
        try:
            source_df = self.registry.read(self.dataset)
            day_column = unique_column_name(_BATCH_DATE_COLUMN, source_df)
            batch_df = filter_batches(
                source_df, self.dataset.batch_column, runs, day_column
            )
            checks = prune_parents(batch_df, self.registry.bind(source_df, rules))
            batches = _Batches(
                batch_df, day_column, KeyCounts(batch_df, checks, [day_column])
            )
            active_runs = {
                day: replace(runs[day], total_rows=size)
                for day, size in batches.census.sizes().collect()
            }
            self.history.record(
                [
                    run
                    for run in active_runs.values()
                    if run.run_id not in resumed_run_ids
                ]
            )
            finished_runs = (
                self._check(batches, checks, active_runs, resumed_run_ids)
                if active_runs
                else {}
            )
            for day in runs.keys() - active_runs.keys():
                finished_runs[day] = runs[day].finished(
                    "SKIPPED", total_rows=0, failed_rows=0, failed_checks=0
                )
        except Exception as error:
            logger.exception("Validating %s failed", self.dataset.name)
            finished_runs = {
                day: run.finished(
                    "FAILED",
                    total_rows=None,
                    message=_build_run_message(day, error=str(error)),
                )
                for day, run in runs.items()
            }
        self.history.record(list(finished_runs.values()))
        return finished_runs

    def _check(
        self,
        batches: _Batches,
        checks: Sequence[Check],
        runs: Mapping[date, Run],
        resumed_run_ids: list[str],
    ) -> dict[date, Run]:
        batch_df, day_column, key_counts = batches
        audit_columns = {
            "run_id": f"{literal({day: run.run_id for day, run in runs.items()})}[{day_column}]",
            "dataset_name": literal(self.dataset.name),
            "created_at": literal(utc_now()),
        }

        def capture_violations() -> list:
            finder = ViolationFinder(
                batch_df, filter_captured_checks(checks), [day_column], key_counts
            )
            sample, counts = finder.capture(
                self.dataset.key_column, hiding=[day_column]
            )
            return run_concurrently(
                batch_df.sparkSession,
                lambda: materialize(with_sql_columns(sample, **audit_columns)),
                counts.collect,
            )

        check_results, (bad_rows, violation_counts) = run_concurrently(
            batch_df.sparkSession,
            lambda: materialize(
                with_sql_columns(key_counts.verdicts(), **audit_columns)
            ),
            capture_violations,
        )
        check_results = self._store(check_results, VERDICTS, resumed_run_ids)
        self._store(bad_rows, BAD_ROWS, resumed_run_ids)

        failed_checks = dict(
            check_results.filter(FAILED).groupBy("run_id").count().collect()
        )
        failed_rows = dict(violation_counts)
        finished_runs = {}
        for day, run in runs.items():
            failures = failed_checks.get(run.run_id, 0)
            status = "COMPLETED_WITH_ERRORS" if failures else "SUCCESS"
            finished_runs[day] = run.finished(
                status, failed_checks=failures, failed_rows=failed_rows.get(day, 0)
            )
        return finished_runs

    def _store(
        self, df: DataFrame, table: str, resumed_run_ids: list[str]
    ) -> DataFrame:
        """Append rows for runs not yet in `table`, and return both the existing and the new rows of these runs."""
        existing_df = df.limit(0)
        if resumed_run_ids:
            existing_df = self.history.read(table, self.dataset.name).filter(
                is_in("run_id", resumed_run_ids)
            )
            df = df.join(existing_df.select("run_id").distinct(), "run_id", "left_anti")
        # A run has a bounded number of rows per rule. Repartitioning puts them in one file, so its write is atomic.
        self.history.append(df.repartition("run_id"), table, self.dataset.name)
        return existing_df.unionByName(df, allowMissingColumns=True)


def _build_run_message(batch_date: date, **details: str) -> str:
    return json.dumps(
        {"batchDate": batch_date.isoformat(), **details}, separators=(",", ":")
    )
