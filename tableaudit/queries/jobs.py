"""End-to-end jobs. Each writes to a new scratch store and reads its results back from it."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tableaudit.functions.sql import literal
from tableaudit.functions.times import epoch_millis
from tableaudit.operators.batches import with_day
from tableaudit.operators.frames import with_sql_columns, aggregate_by
from tableaudit.operators.metric_history import pivot_profiles
from tableaudit.operators.pages import listed_failures
from tableaudit.operators.run_history import FAILED, get_run_states
from tableaudit.plans.loading import DailyLoadTable, quarantine
from tableaudit.plans.profiling import profile_datasets
from tableaudit.plans.reporting import RunStateTable, ReportStore
from tableaudit.plans.sweep import sweep
from tableaudit.plans.validation import BATCH_DATE, DatasetValidator, validate_datasets
from tableaudit.queries.retail import (
    DATA_TABLES,
    FIRST_DAY,
    HOLDOUT_START,
    LAST_DAY,
    PEAK_DAY,
    open_registry,
    read,
    read_tables,
)
from tableaudit.schemas import METRICS, RUNS, VERDICTS
from tableaudit.session import materialize
from tableaudit.sources.history import HistoryStore
from tableaudit.sources.page_folder import PageFolder, page_path
from tableaudit.sources.stores import create_scratch_store


def run_profiling(
    spark: SparkSession, sf_dir: str, dataset: str | None = None
) -> DataFrame:
    """Profile one dataset or all four star schema tables and return the stored metrics, one row per column."""
    history = HistoryStore(create_scratch_store(spark, "profiling"))
    profile_datasets(
        open_registry(spark, sf_dir), history, [dataset] if dataset else DATA_TABLES
    )
    return pivot_profiles(history.read(METRICS))


def run_validation(
    spark: SparkSession,
    sf_dir: str,
    dataset: str | None = None,
    batch_date: date | None = PEAK_DAY,
) -> DataFrame:
    """Validate a batch of one dataset or all four and return the stored results. `batch_date=None` means today."""
    history = HistoryStore(create_scratch_store(spark, "validation"))
    validate_datasets(
        open_registry(spark, sf_dir),
        history,
        [dataset] if dataset else DATA_TABLES,
        batch_date,
    )
    return history.read(VERDICTS).select(
        "run_id",
        "dataset_name",
        "rule_id",
        "metric_name",
        "metric_value",
        "status",
        "message",
    )


def constraint_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the quarter's last sales batch and return the stored results with run ID, rule details and timestamp."""
    registry = open_registry(spark, sf_dir)
    history = HistoryStore(create_scratch_store(spark, "results"))
    DatasetValidator(registry, history, registry.get("FACT_SALES")).run(
        LAST_DAY, run_id=f"sales-{LAST_DAY}"
    )
    return history.read(VERDICTS)


def run_all_datasets(
    spark: SparkSession, sf_dir: str, batch_date: date = PEAK_DAY
) -> DataFrame:
    """Run nightly profiling and validation on all active local datasets and return each run's final state."""
    history = HistoryStore(create_scratch_store(spark, "sweep"))
    sweep(open_registry(spark, sf_dir), history, batch_date)
    return history.states().select(
        "run_id",
        "dataset_name",
        "run_type",
        "ruleset_id",
        "status",
        "total_rows",
        "failed_checks",
        "failed_rows",
    )


def backfill_validation(
    spark: SparkSession,
    sf_dir: str,
    dataset: str = "FACT_SALES",
    start: date = FIRST_DAY,
    end: date = LAST_DAY,
) -> DataFrame:
    """Validate each daily batch in a date range and return each day's stored run with its failed rule IDs."""
    registry = open_registry(spark, sf_dir)
    history = HistoryStore(create_scratch_store(spark, "backfill"))
    DatasetValidator(registry, history, registry.get(dataset)).backfill(start, end)
    check_summary = aggregate_by(
        history.read(VERDICTS),
        ["run_id"],
        checks="count(1)",
        failed_rule_ids=f"sort_array(collect_set(IF({FAILED}, rule_id, NULL)))",
    )
    return (
        history.states()
        .join(check_summary, "run_id", "left")
        .selectExpr(
            f"{BATCH_DATE} AS batch_date",
            "status",
            "total_rows",
            "coalesce(checks, 0) AS checks",
            "failed_checks",
            "coalesce(failed_rule_ids, array()) AS failed_rule_ids",
        )
    )


def quarantine_bad_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine sales rows that violate error-level rules and return each with its violated rule IDs."""
    registry = open_registry(spark, sf_dir)
    target = create_scratch_store(spark, "quarantine")
    _, quarantine_table = quarantine(registry, registry.get("FACT_SALES"), target)
    return target.read(quarantine_table)


def load_daily_increment(
    spark: SparkSession, sf_dir: str, batch_date: date = PEAK_DAY
) -> DataFrame:
    """Load all batches before `batch_date`, incrementally load that day and the next, then replay `batch_date`.

    Return the stored row counts per sale day, before and after the incremental loads.
    """
    sales = read(spark, sf_dir, "fact_sales")
    table = DailyLoadTable(
        create_scratch_store(spark, "deliveries"), "fact_sales", "load_ms"
    )
    table.load_all(sales.filter(f"load_ms < {epoch_millis(batch_date)}"))
    for day in (batch_date, batch_date + timedelta(days=1), batch_date):
        table.load_day(sales, day)
    return aggregate_by(
        with_day(table.read(sales.schema), "sale_timestamp", "sale_day"),
        ["sale_day"],
        rows_before=f"count_if(load_day < {literal(batch_date)})",
        rows_added=f"count_if(load_day >= {literal(batch_date)})",
        rows_after="count(1)",
    )


def merge_run_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert unfinished run records, then finished ones, then replay the unfinished ones. Return one row per run."""
    runs = read(spark, sf_dir, RUNS)
    state_table = RunStateTable(create_scratch_store(spark, "current-runs"))
    for predicate in (
        "finished_at IS NULL",
        "finished_at IS NOT NULL",
        "finished_at IS NULL",
    ):
        state_table.merge(runs.filter(predicate))
    return state_table.read().drop("failed_checks")


def publish_quality_report(
    spark: SparkSession, sf_dir: str, dataset: str | None = None
) -> DataFrame:
    """Publish the latest report for one or all datasets and return the published overviews."""
    reports = ReportStore(create_scratch_store(spark, "reports"))
    reports.publish(*read_tables(spark, sf_dir, RUNS, VERDICTS), dataset)
    return reports.overview()


def render_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every dataset's latest report, and return each as an HTML page."""
    reports = ReportStore(create_scratch_store(spark, "reports"))
    reports.publish(*read_tables(spark, sf_dir, RUNS, VERDICTS))
    return reports.pages()


def store_report_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write report pages for runs started before March, refresh them from all runs, and return the stored pages."""
    runs, check_results = read_tables(spark, sf_dir, RUNS, VERDICTS)
    store = create_scratch_store(spark, "reports")
    reports = ReportStore(store)
    pages_dir = f"{store.folder}/pages"

    def publish(runs_df: DataFrame) -> DataFrame:
        reports.publish(runs_df, check_results)
        reports.store_pages(pages_dir)
        return materialize(reports.overview().select("dataset_name", "run_id"))

    previous = publish(
        get_run_states(runs).filter(f"started_at < {literal(HOLDOUT_START)}")
    ).toDF("dataset_name", "earlier")
    latest = with_sql_columns(publish(runs), path=page_path("dataset_name")).join(
        previous, "dataset_name", "left"
    )
    return latest.join(PageFolder(spark, pages_dir).read(), "path").selectExpr(
        "dataset_name",
        "run_id",
        "nullif(earlier, run_id) AS replaced_run_id",
        "path",
        f"{listed_failures('page')} AS listed_failures",
        "page",
    )
