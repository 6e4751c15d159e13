"""Each job is restarted for every input batch and forced once to replay a batch it has already written."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tableaudit.rules import Rule
from tableaudit.schemas import METRICS, RUNS, VERDICTS
from tableaudit.session import settings
from tableaudit.streaming import alerts, checks, io, windows
from tests.helpers import NAN, assert_rows, march_datetime


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def landing(spark, table, tmp_path_factory):
    """Return a factory that takes a schema and creates a file stream and a function to append rows to its source."""

    def create_landing_stream(schema: str):
        landing_dir = str(tmp_path_factory.mktemp("landing"))
        stream = io.read_landing_stream(spark, landing_dir, table(schema).schema)
        return stream, lambda *rows: table(schema, *rows).coalesce(1).write.parquet(
            landing_dir, mode="append"
        )

    return create_landing_stream


def catch_up(job) -> None:
    job.start().awaitTermination()


def catch_up_after_a_crash(job) -> None:
    """Crash the job after it writes its next batch but before the checkpoint commit, then restart it."""
    written_batch_ids = []

    def start_crashing_stream(stream, handle_batch, *args):
        def write_and_crash(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            written_batch_ids.append(batch_id)
            raise RuntimeError("made-up crash")

        return io.start_stream(stream, write_and_crash, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(f"{type(job).__module__}.start_stream", start_crashing_stream)
        catch_up(job)
    assert written_batch_ids
    catch_up(job)


def test_late_row_updates_check_results_for_its_day(landing, store):
    stream, append_rows = landing("day int, amount double")
    job = checks.StreamingRuleEvaluator(
        stream, [Rule("cap", "MAX_VALUE", "amount", max_value=9.0)], ["day"], store
    )
    append_rows((1, 5.0), (None, None))
    catch_up(job)
    assert_rows(
        job.read(),
        "day, total_rows, metric_value, status",
        (1, 1, 5.0, "Success"),
        (None, 1, None, "Failure"),
    )
    append_rows((1, NAN), (2, 1.0))
    catch_up_after_a_crash(job)
    assert_rows(
        job.read(),
        "day, total_rows, status",
        (1, 2, "Failure"),
        (2, 1, "Success"),
        (None, 1, "Failure"),
    )


def test_duplicate_keys_are_detected_within_and_across_batches(landing, store):
    stream, append_rows = landing("id int, at bigint")
    job = checks.DuplicateKeyDetector(stream, "id", "at", store)
    append_rows((1, 10), (1, 10), (2, 20), (None, 1), (None, 1))
    catch_up(job)
    assert_rows(job.read(), "id, occurrences", (1, 2))
    append_rows((1, 5), (2, 99), (3, 30))
    catch_up_after_a_crash(job)
    assert_rows(
        job.read(), "id, occurrences, first_at, last_at", (1, 3, 5, 10), (2, 2, 20, 99)
    )
    state_file_suffixes = {
        file.suffix
        for file in Path(store.folder, "repeated_keys.progress", "state").rglob("*")
    }
    assert ".changelog" in state_file_suffixes and ".delta" not in state_file_suffixes


def test_quarantine_router_writes_each_row_to_exactly_one_table(
    landing, table, store, either_join
):
    stream, append_rows = landing("id int, shop int")
    rules = [
        Rule(
            "shop",
            "FOREIGN_KEY",
            "shop",
            referenced_table="shops",
            referenced_column="id",
        ),
        Rule("id", "NON_NEGATIVE", "id"),
    ]
    job = checks.QuarantineRouter(
        stream, rules, {"shops": table("id int", (1,), (1,))}, store
    )
    append_rows((1, 1), (1, 1), (2, None))
    catch_up(job)
    append_rows((1, 1), (-3, 9))
    catch_up_after_a_crash(job)
    assert_rows(job.accepted(), "id", *[(1,)] * 3)
    assert_rows(job.quarantined(), "id, rule_ids", (2, ["shop"]), (-3, ["id", "shop"]))


def test_jobs_fail_fast_on_unsupported_or_invalid_rules(landing, store):
    stream, _ = landing("id int")
    with pytest.raises(ValueError):
        checks.StreamingRuleEvaluator(
            stream, [Rule("key", "UNIQUENESS", "id")], [], store
        )
    with pytest.raises(ValueError, match="nope"):
        checks.QuarantineRouter(
            stream, [Rule("typo", "COMPLETENESS", "nope")], {}, store
        )


def test_late_metric_retracts_and_adds_alerts(landing, store):
    def make_metric(column: str, day: int, value: float | None) -> tuple:
        return "A", column, "Completeness", value, march_datetime(day)

    stream, append_rows = landing(METRICS)
    job = alerts.MetricDropMonitor(stream, store)
    append_rows(
        *(
            make_metric(column, day, value)
            for column in "xyz"
            for day, value in ((1, 1.0), (3, 0.5))
        )
    )
    catch_up(job)
    assert job.read().count() == 3
    append_rows(
        make_metric("x", 2, None),
        make_metric("y", 2, 0.75),
        make_metric("z", 3, 0.5),
        ("A", "z", "Mean", 0.0, march_datetime(4)),
    )
    catch_up_after_a_crash(job)
    assert_rows(
        job.read(),
        "column_name, previous_ts, run_ts, previous_value, metric_value",
        ("y", march_datetime(1), march_datetime(2), 1.0, 0.75),
        ("y", march_datetime(2), march_datetime(3), 0.75, 0.5),
        ("z", march_datetime(1), march_datetime(3), 1.0, 0.5),
    )


def test_in_order_metrics_do_not_read_stored_history(landing, store, monkeypatch):
    stream, append_rows = landing(METRICS)
    job = alerts.MetricDropMonitor(stream, store)
    with monkeypatch.context() as patch:
        patch.delattr(io.MicroBatchTable, "read")
        for day, value in enumerate((1.0, 0.5, 0.25), 1):
            append_rows(("A", "x", "Completeness", value, march_datetime(day)))
            (catch_up_after_a_crash if day == 2 else catch_up)(job)
    assert_rows(job.read(), "previous_value, metric_value", (1.0, 0.5), (0.5, 0.25))


def corrupt_files(directory: str, pattern: str) -> list[Path]:
    """Overwrite matching files with invalid data so that a job fails if it reads them."""
    files = list(Path(directory).glob(pattern))
    for file in files:
        file.write_text("not Parquet")
    return files


def test_late_metric_scans_only_week_partitions_needed_to_find_adjacent_points(
    landing, store
):
    def make_metric(week_offset: int, value: float) -> tuple:
        return (
            "A",
            "x",
            "Completeness",
            value,
            march_datetime(1) + timedelta(weeks=week_offset),
        )

    stream, append_rows = landing(METRICS)
    job = alerts.MetricDropMonitor(stream, store)
    append_rows(
        make_metric(-1000, 1.0),
        make_metric(-9, 1.0),
        make_metric(1, 1.0),
        make_metric(50, 1.0),
    )
    catch_up(job)
    assert corrupt_files(store.path("metric_drops_points"), "*/week=1???/*.parquet")
    append_rows(make_metric(0, 0.5))
    catch_up(job)
    assert_rows(
        job.read(),
        "previous_ts, run_ts",
        (march_datetime(1) - timedelta(weeks=9), march_datetime(1)),
    )


def test_writing_new_alerts_does_not_read_existing_alerts(landing, store):
    (runs_stream, append_runs), (results_stream, append_results) = landing(
        RUNS
    ), landing(VERDICTS)
    job = alerts.RunFailureAlerter(runs_stream, results_stream, store)
    for day in (1, 2):
        append_runs({"run_id": f"run{day}", "finished_at": march_datetime(day)})
        append_results({"run_id": f"run{day}", "rule_id": "r"})
        catch_up(job)
        assert len(corrupt_files(store.path("run_alerts"), "*/*.parquet")) == day


def test_window_is_evaluated_once_then_evicted_from_state(landing, store):
    stream, append_rows = landing(
        "key int, kind string, event timestamp_ntz, arrival timestamp_ntz"
    )
    rules = [
        Rule("named", "COMPLETENESS", "kind", threshold=0.6),
        Rule("sign", "NON_NEGATIVE", "key"),
    ]
    job = windows.WindowValidator(stream, rules, "event", "arrival", "key", store)
    # 02:30 on March 9 falls in the session time zone's daylight saving time gap.
    append_rows(
        *[(1, "a", march_datetime(9, 2, 30), march_datetime(9, 2, 30))] * 2,
        (2, "from the future", march_datetime(30), march_datetime(9, 3)),
        (3, "undated", None, march_datetime(9, 3)),
    )
    catch_up(job)
    assert job.verdicts().count() == 0
    append_rows(
        (6, None, march_datetime(9, 4), march_datetime(9, 4)),
        (-4, None, march_datetime(9, 2), march_datetime(9, 4, 59)),
        (5, "late", march_datetime(9, 2), march_datetime(9, 5)),
    )
    catch_up_after_a_crash(job)
    first_window_results = (march_datetime(9, 2), "named", 3, 2, "Success"), (
        march_datetime(9, 2),
        "sign",
        3,
        2,
        "Failure",
    )
    assert_rows(
        job.verdicts(),
        "window_start, rule_id, on_time_rows, distinct_keys, status",
        *first_window_results,
    )

    append_rows(
        (7, "held back", march_datetime(9, 2), march_datetime(9, 3)),
        (None, "a", march_datetime(9, 4), march_datetime(9, 4)),
    )
    job.advance(march_datetime(10))
    query = job.start()
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert_rows(
        job.overview(),
        "window_start, on_time_rows, late_rows, misdated_rows, distinct_keys, metric_value, status",
        (march_datetime(9, 2), 3, 2, 0, 2, 2 / 3, "Failure"),
        (march_datetime(9, 4), 2, 0, 0, 1, 0.5, "Failure"),
        (march_datetime(30), 0, 0, 1, 0, None, "Skipped"),
        (None, 0, 0, 1, 0, None, "Skipped"),
    )
    assert job.verdicts().count() == 4
    assert_rows(
        job.diverted().filter("kind = 'late'").select("row.*"),
        "key, kind",
        (5, "late"),
        (7, "held back"),
    )


def test_alert_waits_for_both_streams_and_uses_latest_finished_run_record(
    landing, store
):
    def make_run(run_id: str, status: str, finish_hour: int | None) -> dict:
        return {
            "run_id": run_id,
            "dataset_name": "A",
            "status": status,
            "finished_at": finish_hour and march_datetime(1, finish_hour),
        }

    def make_check_result(run_id: str, rule_id: str, status: str | None) -> dict:
        return {"run_id": run_id, "rule_id": rule_id, "status": status}

    (runs_stream, append_runs), (results_stream, append_results) = landing(
        RUNS
    ), landing(VERDICTS)
    job = alerts.RunFailureAlerter(runs_stream, results_stream, store)
    append_runs(
        make_run("slow", "RUNNING", None),
        make_run("quick", "done", 1),
        make_run("open", "RUNNING", None),
        make_run("twice", "failed", 1),
    )
    append_results(
        *(
            make_check_result(run_id, "r", "Failure")
            for run_id in ("slow", "slow", "open", "lost", "twice")
        )
    )
    catch_up(job)
    assert_rows(job.read(), "run_id, run_status", ("twice", "FAILED"))
    append_runs(
        make_run("slow", "done", 2),
        make_run("quick", "done", 1),
        make_run("twice", "done", 3),
    )
    append_results(
        make_check_result("quick", "", None),
        make_check_result("quick", "r", "Success"),
        make_check_result("slow", "r", "Error"),
    )
    catch_up_after_a_crash(job)
    assert_rows(
        job.read(),
        "run_id, rule_id, run_status",
        ("slow", "r", "DONE"),
        ("quick", "", "DONE"),
        ("twice", "r", "DONE"),
    )
    assert store.read("run_alerts").count() == 3
