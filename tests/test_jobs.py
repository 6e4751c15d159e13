"""Tests for the profiling, validation and sweep jobs, using a small catalog with faulty datasets."""

import json
from datetime import date
from pathlib import Path

import pytest
import yaml

from tableaudit import cli
from tableaudit.functions.times import utc_now
from tableaudit.operators.bloom import LARGE_PARENT_SETTING
from tableaudit.plans.loading import quarantine
from tableaudit.plans.profiling import profile_datasets
from tableaudit.plans.sweep import sweep
from tableaudit.plans.validation import DatasetValidator, validate_datasets
from tableaudit.plans.vetting import LiveSchemas
from tableaudit.schemas import (
    BAD_ROWS,
    DATASETS,
    METRICS,
    RULE_DOCUMENTS,
    RULES,
    RULESETS,
    RUNS,
    VERDICTS,
)
from tableaudit.session import settings
from tableaudit.sources.history import HistoryStore, Run
from tableaudit.sources.registry import Registry
from tableaudit.sources.stores import FileStore
from tests.helpers import assert_rows, march_datetime

FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))
OUTCOME_COLUMNS = "status, total_rows, failed_checks, failed_rows"


class SimulatedCrash(BaseException):
    """Raised to simulate a killed process."""


class FaultInjectingHistory(HistoryStore):
    """Record each write's target table and raise `fault` instead of performing write number `fail_at` (1-based)."""

    def __init__(
        self,
        store: FileStore,
        fail_at: int | None = None,
        fault: BaseException | None = None,
    ) -> None:
        super().__init__(store)
        self.writes = []
        self.fail_at = fail_at
        self.fault = fault or SimulatedCrash()

    def append(self, df, table, dataset_name):
        self.writes.append(table)
        if len(self.writes) == self.fail_at:
            raise self.fault
        super().append(df, table, dataset_name)


@pytest.fixture(scope="module")
def registry(spark, table, tmp_path_factory) -> Registry:
    def make_dataset(
        name: str,
        source: str,
        key: str | None = "ID",
        batch: str | None = None,
        **extra: object,
    ) -> dict:
        entry = {
            "dataset_name": name,
            "connection_name": "local",
            "object_name": source,
            "is_active": True,
        }
        return entry | {"primary_key_column": key, "batch_column": batch} | extra

    def make_rule(
        rule_id: str,
        rule_type: str,
        column: str,
        dataset_name: str = "ORDERS",
        version: int = 2,
        **extra: object,
    ) -> dict:
        entry = {
            "rule_id": rule_id,
            "ruleset_id": f"{dataset_name}-{version}",
            "dataset_name": dataset_name,
        }
        return entry | {"rule_type": rule_type, "column_name": column} | extra

    def make_foreign_key_params(parent_table: str) -> str:
        return json.dumps({"referenced_table": parent_table, "referenced_column": "ID"})

    other_datasets = ["SHOPS", "GONE", "KEYLESS", "EMPTY", "RETIRED", "REMOTE"]
    store = FileStore(spark, tmp_path_factory.mktemp("catalog"))
    tables = {
        "orders": table(
            "id int, shop int, amount double, at timestamp_ntz",
            *[
                (1, 1, 5.0, march_datetime(1)),
                (2, None, -1.0, march_datetime(1)),
                (3, 1, 1.0, march_datetime(1)),
                (3, 1, 1.0, march_datetime(1)),
            ],
            *[(1, 1, 2.0, march_datetime(3)), (9, 7, 2.0, None)],
        ),
        "shops": table("id int", (1,)),
        "empty": table("id int"),
        DATASETS: table(
            DATASETS,
            make_dataset("ORDERS", "orders", batch="at"),
            make_dataset("SHOPS", "shops"),
            make_dataset("GONE", "gone"),
            make_dataset("KEYLESS", "shops", key=""),
            make_dataset("UNRULED", "shops"),
            make_dataset("EMPTY", "empty"),
            make_dataset("RETIRED", "shops", is_active=None),
            make_dataset("REMOTE", "shops", connection_name="elsewhere"),
        ),
        RULESETS: table(
            RULESETS,
            *[("ORDERS-1", "ORDERS", 1, True), ("ORDERS-3", "ORDERS", 3, None)],
            *(
                (f"{name}-2", name, 2, True)
                for name in ("ORDERS", "UNRULED", *other_datasets)
            ),
        ),
        RULES: table(
            RULES,
            make_rule("old", "COMPLETENESS", "id", version=1),
            make_rule("key", "UNIQUENESS", "id", level="WARN"),
            make_rule("shop", "COMPLETENESS", "shop", threshold=0.5, level="INFO"),
            make_rule("amount", "RANGE", "amount", min_value=0.0, max_value=9.0),
            make_rule(
                "parent",
                "FOREIGN_KEY",
                "shop",
                params_json=make_foreign_key_params("shops"),
            ),
            make_rule(
                "lost parent",
                "FOREIGN_KEY",
                "id",
                "RETIRED",
                params_json=make_foreign_key_params("gone"),
            ),
            *(make_rule(name, "COMPLETENESS", "id", name) for name in other_datasets),
        ),
        RULE_DOCUMENTS: table(RULE_DOCUMENTS),
    }
    store.write_tables(tables)
    return Registry(store, {"local": store})


def orders(registry: Registry, history: HistoryStore) -> DatasetValidator:
    return DatasetValidator(registry, history, registry.get("orders"))


def assert_first_day_stored_once(history: HistoryStore) -> None:
    assert_rows(
        history.read(VERDICTS),
        "rule_id, rule_type, metric_value, status",
        ("key", "UNIQUENESS", 0.5, "Failure"),
        ("shop", "COMPLETENESS", 0.75, "Success"),
        ("amount", "RANGE", -1.0, "Failure"),
        ("amount", "RANGE", 5.0, "Success"),
        ("parent", "FOREIGN_KEY", 0.75, "Failure"),
    )
    assert_rows(
        history.read(BAD_ROWS),
        "rule_id, primary_key",
        ("key", "3"),
        ("key", "3"),
        ("shop", "2"),
        ("amount", "2"),
    )
    assert_rows(history.states(), OUTCOME_COLUMNS, ("COMPLETED_WITH_ERRORS", 4, 3, 3))


def test_run_status_is_recorded_before_and_after_results(registry, store):
    history = FaultInjectingHistory(store)
    run = orders(registry, history).run(FIRST)
    assert history.writes == [RUNS, VERDICTS, BAD_ROWS, RUNS]
    assert_first_day_stored_once(history)
    assert_rows(
        history.read(RUNS),
        "run_id, ruleset_id, message",
        *[(run.run_id, "ORDERS-2", '{"batchDate":"2025-03-01"}')] * 2,
    )
    bad_row = history.read(BAD_ROWS).filter("rule_id = 'shop'").first()
    assert json.loads(bad_row.row_json) == {
        "id": 2,
        "shop": None,
        "amount": -1.0,
        "at": "2025-03-01T00:00:00.000000",
    }


def test_empty_batch_is_skipped_and_batch_date_defaults_to_today(registry, store):
    history = FaultInjectingHistory(store)
    (run,) = validate_datasets(
        registry, history, ["Orders", "KEYLESS", "UNRULED", "UNKNOWN"]
    )
    assert history.writes == [RUNS]
    assert_rows(history.read(RUNS), OUTCOME_COLUMNS, ("SKIPPED", 0, 0, 0))
    assert (
        utc_now().date() - date.fromisoformat(json.loads(run.message)["batchDate"])
    ).days <= 1


@pytest.mark.parametrize("stop_at", [1, 2, 3, 4])
def test_crashed_run_resumes_idempotently(registry, store, stop_at):
    with pytest.raises(SimulatedCrash):
        orders(registry, FaultInjectingHistory(store, stop_at)).run(FIRST, "again")
    completed_run = orders(registry, HistoryStore(store)).run(FIRST, "again")
    history = FaultInjectingHistory(store)
    assert orders(registry, history).run(FIRST, "again") == completed_run
    assert history.writes == []
    assert_first_day_stored_once(history)
    assert_rows(history.read(RUNS), "status", ("RUNNING",), ("COMPLETED_WITH_ERRORS",))


def test_write_error_fails_run_and_backfill_retries_it(registry, store):
    failed_run = orders(
        registry, FaultInjectingHistory(store, 3, OSError("disk full"))
    ).run(FIRST)
    history = HistoryStore(store)
    assert_rows(history.states(), OUTCOME_COLUMNS, ("FAILED", None, None, None))
    assert json.loads(failed_run.message)["error"] == "disk full"
    assert (
        orders(registry, history).backfill(FIRST, FIRST)[FIRST].run_id
        == failed_run.run_id
    )
    assert_first_day_stored_once(history)


def test_resumed_run_keeps_original_ruleset_and_batch_date(registry, store):
    history = HistoryStore(store)
    history.record(
        [
            Run(
                "ORDERS",
                "VALIDATION",
                "early",
                "ORDERS-1",
                message='{"batchDate":"2025-03-01"}',
            )
        ]
    )
    with pytest.raises(ValueError, match="does not validate"):
        orders(registry, history).run(THIRD, "early")
    assert orders(registry, history).run(FIRST, "early").status == "SUCCESS"
    assert_rows(history.read(VERDICTS), "rule_id", ("old",))


def test_backfill_validates_days_independently_and_is_idempotent(registry, store):
    history = FaultInjectingHistory(store)
    runs = orders(registry, history).backfill(FIRST, THIRD)
    assert [run.status for run in runs.values()] == [
        "COMPLETED_WITH_ERRORS",
        "SKIPPED",
        "SUCCESS",
    ]
    assert orders(registry, history).backfill(FIRST, THIRD) == runs
    assert history.writes == [RUNS, VERDICTS, BAD_ROWS, RUNS]
    assert_rows(
        history.read(VERDICTS).groupBy("run_id").count(),
        "run_id, count",
        (runs[FIRST].run_id, 5),
        (runs[THIRD].run_id, 5),
    )
    assert_rows(
        history.read(BAD_ROWS).groupBy("run_id").count(),
        "run_id, count",
        (runs[FIRST].run_id, 4),
    )


def test_table_without_batch_column_is_fully_validated_each_day(registry, store):
    runs = DatasetValidator(
        registry, HistoryStore(store), registry.get("SHOPS")
    ).backfill(FIRST, SECOND)
    assert [(run.status, run.total_rows) for run in runs.values()] == [
        ("SUCCESS", 1)
    ] * 2


def test_missing_parent_table_affects_only_its_rule(registry, store):
    history = HistoryStore(store)
    validate_datasets(registry, history, ["RETIRED"], FIRST)
    assert_rows(
        history.read(VERDICTS),
        "rule_id, message",
        ("RETIRED", ""),
        ("lost parent", "Parent table gone is not available!"),
    )


def test_profiling_skips_unknown_and_empty_datasets(registry, store):
    history = HistoryStore(store)
    profile_datasets(registry, history, ["shops", "EMPTY", "UNKNOWN", "REMOTE"])
    assert_rows(
        history.read(RUNS),
        "dataset_name, status, total_rows",
        ("SHOPS", "SUCCESS", 1),
        ("REMOTE", "FAILED", None),
    )
    assert_rows(
        history.read(METRICS).groupBy("dataset_name", "run_ts").count(),
        "dataset_name, count",
        ("SHOPS", 11),
    )


def test_sweep_continues_after_dataset_failures(registry, store):
    history = HistoryStore(store)
    sweep(registry, history, FIRST)
    assert_rows(
        history.states(),
        "dataset_name, run_type, status, total_rows",
        *(
            (name, "PROFILING", "SUCCESS", 1)
            for name in ("SHOPS", "KEYLESS", "UNRULED")
        ),
        *(
            ("GONE", run_type, "FAILED", None)
            for run_type in ("PROFILING", "VALIDATION")
        ),
        ("ORDERS", "PROFILING", "SUCCESS", 6),
        ("ORDERS", "VALIDATION", "COMPLETED_WITH_ERRORS", 4),
        ("SHOPS", "VALIDATION", "SUCCESS", 1),
        ("EMPTY", "VALIDATION", "SKIPPED", 0),
    )


def test_only_error_level_rules_quarantine_rows(registry, store):
    clean_table, quarantine_table = quarantine(registry, registry.get("ORDERS"), store)
    assert_rows(store.read(clean_table), "id", (1,), (1,), (3,), (3,))
    assert_rows(
        store.read(quarantine_table),
        "id, rule_ids",
        (2, ["amount", "parent"]),
        (9, ["parent"]),
    )


@pytest.fixture
def command(registry, tmp_path, monkeypatch):
    """Return a function that runs the CLI against the test catalog using the shared Spark session."""
    monkeypatch.setattr(cli, "build_session", lambda: registry.spark)
    local = {"location": registry.catalog.folder}
    config = {
        "catalog": local,
        "connections": {"local": local},
        "history": {"location": f"{tmp_path}/history"},
    }
    Path(tmp_path, "stores.yaml").write_text(
        yaml.safe_dump(config | {"output": f"{tmp_path}/store"})
    )
    return lambda *arguments: cli.main(
        ["--stores", f"{tmp_path}/stores.yaml", *arguments]
    )


def test_cli_runs_jobs_and_queries_stored_results(command, store, capsys):
    assert command("validate", "shops", "--batch-date", "2025-03-01") == 0
    assert json.loads(capsys.readouterr().out)["status"] == "SUCCESS"
    assert command("profile", "gone") == 1
    assert command("--save-as", "overview", "report", "--dataset", "shops") == 0
    assert_rows(store.read("overview"), "dataset_name, passed_checks", ("SHOPS", 1))
    statement = "SELECT count(*) AS n FROM dq_runs JOIN shops ON total_rows = id WHERE status = :status"
    assert command("--save-as", "answer", "sql", statement, "status=SUCCESS") == 0
    assert_rows(store.read("answer"), "n", (1,))
    assert command("sql", "DROP TABLE dq_runs") == command("suggest", "unknown") == 1
    assert command("apply-log", "--dry-run") == command("save-replies") == 0


def test_cli_check_evaluates_rule_file(command, store, tmp_path):
    rules_path = tmp_path / "rules.yaml"
    rules_path.write_text(
        "{dataset: orders, constraints: [{type: non_negative, column: amount}]}"
    )
    assert command("--save-as", "verdicts", "check", str(rules_path)) == 0
    assert_rows(store.read("verdicts"), "offending_rows, status", (1, "Failure"))


def test_rule_file_is_rejected_entirely_or_evaluated_per_rule(command, store, tmp_path):
    rules = [
        {"id": "sign", "column": "AMOUNT", "check": "greater_or_equal", "threshold": 0},
        {"id": "kind", "column": "amount", "check": "in_set", "allowed_values": ["x"]},
    ]
    foreign_keys = [
        {
            "id": name,
            "local_column": "shop",
            "referenced_table": name,
            "referenced_column": "id",
        }
        for name in ("shops", "gone")
    ]
    valid = [
        {"name": "orders", "rules": rules, "foreign_keys": foreign_keys},
        {"name": "retired", "rules": rules[:1]},
    ]
    for name, tables in (("valid", valid), ("invalid", valid * 2)):
        (tmp_path / f"{name}.yaml").write_text(yaml.safe_dump({"tables": tables}))
        assert command("--save-as", name, "check", str(tmp_path / f"{name}.yaml")) == 0
    assert_rows(
        store.read("invalid"),
        "status, message",
        ("Rejected", "an id occurs twice under one table"),
    )
    assert_rows(
        store.read("valid"),
        "table_name, rule_id, offending_rows, status",
        ("orders", "sign", 1, "Failure"),
        ("orders", "kind", None, "Failure"),
        ("orders", "shops", 2, "Failure"),
        ("orders", "gone", None, "Skipped"),
        ("retired", "sign", None, "Skipped"),
    )


@pytest.mark.parametrize("heal", [True, False])
def test_rules_are_validated_against_schemas_of_unprofiled_tables(
    table, registry, heal
):
    expected_correction = ("amount", "wrong_type") if heal else (None, "unknown_column")
    cases = [
        ("orders", "range", "AMOUNT", "ok", None, "ok"),
        ("orders", "size_greater_than", "anything", "ok", None, "ok"),
        ("orders", "regex", "amount", "wrong_type", None, "wrong_type"),
        ("orders", "regex", "amont", "unknown_column", *expected_correction),
        ("orders", "unique", None, "unknown_column", None, "unknown_column"),
        ("orders", None, "amont", "unsupported_type", None, "unsupported_type"),
        ("gone", "unique", "id", "no_table", None, "no_table"),
        ("retired", "unique", "id", "inactive", None, "inactive"),
    ]
    rules_df = table(
        "dataset_name string, rule_type string, column_name string",
        *cases,
        ("remote", "unique", "id"),
    )
    result = LiveSchemas(registry).vet(rules_df, heal)
    assert_rows(
        result,
        "rule_type, column_name, finding, healed_column, healed_finding",
        *(case[1:] for case in cases),
    )
    assert result.filter("message LIKE '%id, shop, amount, at.'").count() == (
        1 if heal else 2
    )


def test_cli_drafts_rules_for_unprofiled_dataset(command, store):
    assert (
        command("--save-as", "drafted", "author", "orders", "cap amont at 1,000") == 0
    )
    assert_rows(
        store.read("drafted"),
        "column_name, max_value, outcome",
        ("amount", 1000.0, "accepted"),
    )


@pytest.mark.parametrize(
    "arguments, columns, expected",
    [
        (
            "find-keys orders --max-columns 1 --violations 0.2",
            "kind, determinant, violations",
            ("key", ["id"], 1),
        ),
        (
            "find-references shops keyless",
            "table_name, referenced_table",
            ("keyless", "shops"),
        ),
        (
            "drift orders at amount --day 2025-03-01",
            "load_day, value_count",
            (FIRST, 4),
        ),
        (
            "explain orders shop at --top 1",
            "rule_id, conditions",
            ("amount", ["shop is null"]),
        ),
        ("reconcile shops empty id", "id, difference", (1, "lost")),
        ("check-key orders id", "violations, status", (1, "Failure")),
        (
            "find-conditions orders --min-rows 1",
            "column_name, value, violations",
            ("id", "9", 0),
        ),
    ],
    ids=[
        "find-keys",
        "find-references",
        "drift",
        "explain",
        "reconcile",
        "check-key",
        "find-conditions",
    ],
)
def test_cli_analysis_commands_save_expected_results(
    command, store, arguments, columns, expected
):
    assert command("--save-as", "found", *arguments.split()) == 0
    assert expected in store.read("found").select(columns.split(", ")).collect()


def test_cli_saves_repaired_copy(command, registry, store):
    assert command("--save-as", "changes", "repair", "orders", "shop", "id") == 0
    orders_df = registry.read(registry.get("orders"))
    repaired_df = store.read("changes_rows")
    assert (repaired_df.dtypes, repaired_df.count()) == (
        orders_df.dtypes,
        orders_df.count(),
    )
    assert orders_df.exceptAll(repaired_df).count() == store.read("changes").count()


def test_cli_reads_quantiles_from_drift_summaries(command, store):
    assert command("drift", "orders", "at", "id", "--day", "2025-03-01") == 0
    assert command("--save-as", "found", "quantiles", "orders", "0") == 0
    assert_rows(
        store.read("found"), "load_day, column_name, quantile", (FIRST, "id", 1.0)
    )


def test_parent_pruning_does_not_change_validation_outcome(spark, registry, store):
    def run_validation() -> tuple:
        run = DatasetValidator(
            registry, HistoryStore(store), registry.get("orders")
        ).run(FIRST)
        return run.status, run.failed_checks, run.failed_rows

    baseline = run_validation()
    with settings(spark, {LARGE_PARENT_SETTING: "0"}):
        assert run_validation() == baseline


def test_validation_scans_source_four_times_with_broadcast_and_five_without(
    spark, registry, store, either_join
):
    scanned_rows = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            scanned_rows.add(len(batch))
            yield batch

    class CountingStore(FileStore):
        def read(self, table):
            df = super().read(table)
            return df.mapInArrow(count_rows, df.schema) if table == "orders" else df

    spy_registry = Registry(
        registry.catalog, {"local": CountingStore(spark, registry.catalog.folder)}
    )
    runs = DatasetValidator(
        spy_registry, HistoryStore(store), spy_registry.get("orders")
    ).backfill(FIRST, THIRD)
    assert [run.status for run in runs.values()] == [
        "COMPLETED_WITH_ERRORS",
        "SKIPPED",
        "SUCCESS",
    ]
    broadcast_enabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    assert scanned_rows.value == registry.catalog.read("orders").count() * (
        4 if broadcast_enabled else 5
    )
