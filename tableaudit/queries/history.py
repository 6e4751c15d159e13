"""Queries over run history, check results and captured bad rows."""

from pyspark.sql import DataFrame, SparkSession

from tableaudit.operators import lineage, run_history
from tableaudit.queries.retail import read, read_tables
from tableaudit.schemas import (
    BAD_ROWS,
    DATASETS,
    METRICS,
    RULES,
    RULESETS,
    RUNS,
    VERDICTS,
)

_STATE_COLUMNS = [
    "run_type",
    "started_at",
    "finished_at",
    "status",
    "total_rows",
    "failed_rows",
    "message",
]


def latest_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each dataset's latest run that has check results."""
    latest_runs = run_history.get_latest_runs(
        *read_tables(spark, sf_dir, RUNS, VERDICTS)
    )
    return latest_runs.select("dataset_name", "run_id", *_STATE_COLUMNS)


def run_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all check results from each dataset's latest run, joined to the run metadata."""
    return run_history.get_latest_results(*read_tables(spark, sf_dir, RUNS, VERDICTS))


def failed_constraints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the failed checks from each dataset's latest run, projected to the report columns."""
    failures = run_history.get_latest_failures(
        *read_tables(spark, sf_dir, RUNS, VERDICTS)
    )
    return failures.select(
        "dataset_name", "run_id", *run_history.REPORTED_VERDICT_COLUMNS
    )


def run_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return check and row totals for every validation run, including skipped, failed and unfinished runs."""
    runs, check_results = read_tables(spark, sf_dir, RUNS, VERDICTS)
    return run_history.build_run_overviews(
        run_history.get_run_states(runs).filter("run_type = 'VALIDATION'"),
        check_results,
    )


def dataset_pass_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the check count, failure count and pass percentage over each dataset's full history."""
    return run_history.compute_pass_rates(*read_tables(spark, sf_dir, RUNS, VERDICTS))


def overlapping_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each run's overlap with concurrent runs on the same dataset, to detect duplicate launches."""
    return run_history.find_overlapping_runs(read(spark, sf_dir, RUNS))


def runs_with_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each validation run to its dataset's latest profile as of the run start, to detect stale profiles."""
    return run_history.join_runs_to_profiles(*read_tables(spark, sf_dir, RUNS, METRICS))


def run_status_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each dataset's runs by type and current status, to detect runs that never finished."""
    return run_history.count_runs_by_status(read(spark, sf_dir, RUNS))


def check_by_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each run's check results by rule severity, with one status per group."""
    return run_history.group_verdicts_by_severity(
        *read_tables(spark, sf_dir, RUNS, VERDICTS, RULES)
    )


def recent_runs(spark: SparkSession, sf_dir: str, term: str = "sales") -> DataFrame:
    """Return the five most recent runs across datasets whose name or table name contains `term`."""
    runs = run_history.get_recent_runs(
        *read_tables(spark, sf_dir, RUNS, DATASETS), term
    )
    return runs.select("recency", "run_id", "dataset_name", *_STATE_COLUMNS)


def latest_run_bad_rows(
    spark: SparkSession, sf_dir: str, term: str = "sales"
) -> DataFrame:
    """Return the bad rows captured by the single latest run across datasets matching `term`."""
    return run_history.filter_to_latest_run(
        *read_tables(spark, sf_dir, BAD_ROWS, RUNS, DATASETS), term
    )


def latest_run_rule_summary(
    spark: SparkSession, sf_dir: str, term: str = "sales"
) -> DataFrame:
    """Count check results by rule and status for the single latest run across datasets matching `term`."""
    check_results = run_history.filter_to_latest_run(
        *read_tables(spark, sf_dir, VERDICTS, RUNS, DATASETS), term
    )
    return run_history.count_verdicts_by_rule(check_results, read(spark, sf_dir, RULES))


def bad_rows_for_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bad rows captured by each dataset's latest run, limited to the first 100 per rule in key order."""
    return run_history.get_latest_bad_rows(
        *read_tables(spark, sf_dir, RUNS, VERDICTS, BAD_ROWS)
    )


def recurring_bad_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find records captured for the same rule in multiple runs, with their latest violating value."""
    return run_history.find_recurring_bad_rows(
        *read_tables(spark, sf_dir, BAD_ROWS, RULES)
    )


def rule_failure_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find streaks of consecutive runs in which a rule failed, with the recovery time of each streak."""
    return run_history.find_failure_streaks(*read_tables(spark, sf_dir, RUNS, VERDICTS))


def datasets_with_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the datasets that have stored metrics or check results, including unregistered datasets."""
    return run_history.get_datasets_with_history(
        *read_tables(spark, sf_dir, METRICS, RUNS, VERDICTS)
    )


def upstream_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each dataset's failing upstream datasets by following foreign-key rules transitively."""
    edges = lineage.get_dependencies(*read_tables(spark, sf_dir, RULES, RULESETS))
    return lineage.find_upstream_failures(
        edges, lineage.find_failing_datasets(read(spark, sf_dir, RUNS))
    )
