"""Queries over run history: the run ledger, verdicts and captured bad rows.

The ledger is append-only, so each run has several rows. These queries deduplicate it to one state per run and
aggregate verdicts before joining, so that neither duplicate ledger rows nor a very large run distort a result.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.json_text import extract_raw_field
from tableaudit.functions.rule_fields import canonical_level
from tableaudit.functions.sql import literal
from tableaudit.operators.as_of import as_of_join
from tableaudit.operators.catalog import search_datasets
from tableaudit.operators.frames import with_sql_columns, aggregate_by
from tableaudit.operators.intervals import with_overlaps
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.offenders import SAMPLE_SIZE
from tableaudit.operators.ordering import (
    first_per_group,
    over_earlier_rows,
    top_per_group,
    top_rows,
)
from tableaudit.schemas import WHOLE_TABLE

# Any status other than exactly 'Success', including null, counts as a failure.
FAILED = "status IS DISTINCT FROM 'Success'"

JOB_TIMEOUT = timedelta(seconds=900)

REPORTED_VERDICT_COLUMNS = [
    "rule_type",
    "column_name",
    "constraint_status",
    "constraint_message",
    "metric_name",
    "metric_value",
]

_NEWEST_FIRST = "started_at DESC, run_id DESC"


def get_run_states(runs: DataFrame) -> DataFrame:
    """Deduplicate the ledger to one row per run: the latest by `finished_at`, or else its unfinished row."""
    return first_per_group(runs, ["run_id"], "finished_at DESC NULLS LAST")


def find_overlapping_runs(
    runs: DataFrame, timeout: timedelta = JOB_TIMEOUT
) -> DataFrame:
    """For each run, count the other concurrent runs on its dataset and find the one with the longest overlap.

    For an unfinished run, `ended_at` defaults to its start time plus `timeout`. See `with_overlaps`.
    """
    ended_at = f"coalesce(finished_at, started_at + INTERVAL '{timeout.total_seconds():f}' SECOND) AS ended_at"
    intervals = get_run_states(runs).selectExpr(
        "run_id", "dataset_name", "run_type", "started_at", ended_at
    )
    overlaps = with_overlaps(
        intervals, "run_id", ["dataset_name"], "started_at", "ended_at"
    )
    return overlaps.withColumnRenamed("longest_key", "longest_run_id")


def join_runs_to_profiles(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join each validation run to its dataset's latest profiled row count as of the run's start time.

    Adds `profiled_rows` and `profile_ts`, which are both null if the dataset hadn't been profiled yet.
    """
    validations = get_run_states(runs).filter("run_type = 'VALIDATION'")
    validations = validations.select(
        "run_id", "dataset_name", "started_at", "total_rows"
    )
    sizes = metrics.filter(
        f"column_name = {literal(WHOLE_TABLE)} AND metric_name = 'Size'"
    )
    sizes = sizes.select("dataset_name", "run_ts", "metric_value")
    return as_of_join(
        validations, sizes, ["dataset_name"], "started_at", "run_ts", "size"
    ).selectExpr(
        *validations.columns,
        "size.run_ts AS profile_ts",
        "size.metric_value AS profiled_rows",
    )


def get_latest_per_dataset(states: DataFrame) -> DataFrame:
    return first_per_group(states, ["dataset_name"], _NEWEST_FIRST)


def get_latest_runs(runs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the state of each dataset's latest run that has verdicts, whether or not it has finished."""
    return get_latest_per_dataset(
        get_run_states(runs).join(
            verdicts.select("run_id").distinct(), "run_id", "left_semi"
        )
    )


def get_latest_results(runs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return all verdicts from each dataset's latest run, joined with the run's metadata."""
    return get_run_results(get_latest_runs(runs, verdicts), verdicts)


def get_latest_failures(runs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return only the failed verdicts from `get_latest_results`."""
    return get_run_results(get_latest_runs(runs, verdicts), verdicts.filter(FAILED))


def get_run_results(states: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the verdicts of the given runs, joined with each run's metadata."""
    run_metadata = states.selectExpr(
        "dataset_name",
        "run_id",
        "started_at",
        "finished_at",
        "status AS run_status",
        "total_rows",
        "failed_rows",
    )
    results = Lookup(run_metadata, ["run_id"]).join(rename_verdict_columns(verdicts))
    return results.select(*run_metadata.columns, "rule_id", *REPORTED_VERDICT_COLUMNS)


def rename_verdict_columns(verdicts: DataFrame) -> DataFrame:
    """Select the reported verdict columns, renamed to avoid collisions with run columns."""
    renamed = verdicts.withColumnsRenamed(
        {"status": "constraint_status", "message": "constraint_message"}
    )
    return renamed.select("run_id", "rule_id", *REPORTED_VERDICT_COLUMNS)


def build_run_overviews(states: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return check and row totals for the given runs. Missing counts default to 0."""
    totals = states.select(
        "run_id", "dataset_name", "started_at", "status", "total_rows", "failed_rows"
    ).join(_count_verdicts(verdicts, "run_id"), "run_id", "left")
    return totals.fillna(0).selectExpr(
        "run_id",
        "dataset_name",
        "started_at",
        "upper(status) AS status",
        "checks AS total_checks",
        "checks - failed_checks AS passed_checks",
        "failed_checks",
        "total_rows AS rows_scanned",
        "failed_rows AS rows_failed",
        "total_rows - failed_rows AS rows_passed",
    )


def compute_pass_rates(runs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute each dataset's check count, failure count and pass percentage across all runs."""
    run_counts = (
        get_run_states(runs)
        .select("run_id", "dataset_name")
        .join(_count_verdicts(verdicts, "run_id"), "run_id")
    )
    totals = aggregate_by(
        run_counts,
        ["dataset_name"],
        total_checks="sum(checks)",
        failed_checks="sum(failed_checks)",
    )
    # Use decimal division so that exact halfway values are rounded correctly.
    decimal_rate = "CAST(100 * (total_checks - failed_checks) AS decimal(19)) / CAST(total_checks AS decimal(19))"
    return with_sql_columns(totals, pass_rate=f"double(bround({decimal_rate}, 2))")


def count_runs_by_status(runs: DataFrame) -> DataFrame:
    """Count runs by dataset, run type and current status."""
    states = with_sql_columns(get_run_states(runs), status="upper(status)")
    return aggregate_by(states, ["dataset_name", "run_type", "status"], runs="count(1)")


def group_verdicts_by_severity(
    runs: DataFrame, verdicts: DataFrame, rules: DataFrame
) -> DataFrame:
    """Aggregate each run's verdicts by rule level. Verdicts with no matching rule default to the error level."""
    levels = Lookup(rules.select("rule_id", "level"), ["rule_id"])
    verdicts_with_level = with_sql_columns(
        levels.join(verdicts.select("run_id", "rule_id", "status"), "left"),
        level=canonical_level("level"),
    )
    level_counts = _count_verdicts(verdicts_with_level, "run_id", "level")
    return level_counts.join(
        get_run_states(runs).select("run_id", "dataset_name"), "run_id"
    ).selectExpr(
        "run_id",
        "level",
        "dataset_name",
        "concat(dataset_name, '-', level, '-constraints') AS check_name",
        "checks",
        "failed_checks",
        "IF(failed_checks = 0, 'Success', 'Failure') AS status",
    )


def get_recent_runs(
    runs: DataFrame, datasets: DataFrame, search_term: str, limit: int = 5
) -> DataFrame:
    """Return the latest runs, ranked by `recency`, across all datasets whose name or table contains `search_term`."""
    matching_runs = Lookup(
        search_datasets(datasets, search_term), ["dataset_name"]
    ).join(get_run_states(runs), "left_semi")
    return top_rows(
        matching_runs, [F.desc("started_at"), F.desc("run_id")], limit, "recency"
    )


def filter_to_latest_run(
    records: DataFrame, runs: DataFrame, datasets: DataFrame, search_term: str
) -> DataFrame:
    """Filter verdicts or bad rows to the single latest run from `get_recent_runs`.

    The run id is collected first, so that the filter can be pushed down to the scan of `records`.
    """
    latest_run = (
        get_recent_runs(runs, datasets, search_term, limit=1).select("run_id").first()
    )
    return records.filter(f"run_id = {literal(latest_run and latest_run.run_id)}")


def count_verdicts_by_rule(verdicts: DataFrame, rules: DataFrame) -> DataFrame:
    """Count verdicts by catalog rule and status."""
    counts = aggregate_by(verdicts, ["rule_id", "status"], result_count="count(1)")
    return counts.join(rules, "rule_id").select(
        "rule_id", "status", "rule_type", "column_name", "result_count"
    )


def get_latest_bad_rows(
    runs: DataFrame, verdicts: DataFrame, bad_rows: DataFrame
) -> DataFrame:
    """Return the bad rows from each dataset's latest run, capped by `limit_bad_rows`."""
    join_keys = ["dataset_name", "run_id"]
    return limit_bad_rows(
        Lookup(get_latest_runs(runs, verdicts).select(join_keys), join_keys).join(
            bad_rows, "left_semi"
        )
    )


def limit_bad_rows(bad_rows: DataFrame, limit: int = SAMPLE_SIZE) -> DataFrame:
    """Return the first `limit` bad rows per run and rule, numbered in lexicographic primary key order."""
    order_by = "primary_key NULLS LAST, row_json, violation_msg, created_at"
    return top_per_group(
        bad_rows, ["run_id", "rule_id"], order_by, limit, "row_no"
    ).select(
        "dataset_name",
        "run_id",
        "rule_id",
        "row_no",
        "primary_key",
        "row_json",
        "violation_msg",
        "created_at",
    )


def find_recurring_bad_rows(bad_rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Find records captured for the same rule in two or more runs, with their latest violating value."""
    group_keys = ["dataset_name", "rule_id", "primary_key"]
    per_run = aggregate_by(
        bad_rows.filter("primary_key IS NOT NULL"),
        [*group_keys, "run_id"],
        first_seen="min(created_at)",
        latest="max(struct(created_at, row_json))",
    )
    per_record = aggregate_by(
        per_run,
        group_keys,
        runs="count(1)",
        first_seen="min(first_seen)",
        latest="max(latest)",
    )
    rule_columns = Lookup(
        rules.selectExpr("rule_id", "lower(column_name) AS column_name"), ["rule_id"]
    )
    return rule_columns.join(per_record.filter("runs > 1"), "left").selectExpr(
        *group_keys,
        "runs",
        "first_seen",
        "latest.created_at AS last_seen",
        "column_name",
        f"{extract_raw_field('latest.row_json', 'column_name')} AS latest_value",
    )


def find_failure_streaks(runs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Find each streak of consecutive runs in which a rule failed, and when the rule recovered."""
    outcomes = aggregate_by(
        verdicts.filter("rule_id != ''"),
        ["run_id", "rule_id"],
        failed=f"bool_or({FAILED})",
    )
    timestamped_outcomes = Lookup(
        get_run_states(runs).select("run_id", "dataset_name", "started_at"), ["run_id"]
    ).join(outcomes)
    # Gaps and islands: runs with the same number of preceding passes form one streak plus the pass that ends it.
    partition_keys = ["dataset_name", "rule_id"]
    with_pass_counts = over_earlier_rows(
        timestamped_outcomes,
        partition_keys,
        ["started_at", "run_id"],
        "sum",
        "IF(failed, 0L, 1L)",
        "passes",
    )
    streaks = aggregate_by(
        with_pass_counts.fillna({"passes": 0}),
        [*partition_keys, "passes"],
        first_run_id="min_by(run_id, struct(started_at, run_id))",
        first_failed_at="min(started_at)",
        last_failed_at="max(IF(failed, started_at, NULL))",
        failed_runs="count_if(failed)",
        recovered_at="max(IF(failed, NULL, started_at))",
    )
    return streaks.filter("failed_runs > 0").drop("passes")


def get_datasets_with_history(
    metrics: DataFrame, runs: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return the datasets that have stored metrics, verdicts or both."""
    runs_with_verdicts = (
        runs.select("run_id", "dataset_name")
        .distinct()
        .join(verdicts.select("run_id").distinct(), "run_id")
    )
    history = metrics.selectExpr("dataset_name", "true AS is_metric").union(
        runs_with_verdicts.selectExpr("dataset_name", "false AS is_metric")
    )
    return aggregate_by(
        history,
        ["dataset_name"],
        has_metrics="bool_or(is_metric)",
        has_verdicts="bool_or(NOT is_metric)",
    )


def _count_verdicts(verdicts: DataFrame, *group_keys: str) -> DataFrame:
    return aggregate_by(
        verdicts, group_keys, checks="count(1)", failed_checks=f"count_if({FAILED})"
    )
