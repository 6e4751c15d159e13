from itertools import pairwise

from tableaudit.operators import lineage, run_history
from tableaudit.schemas import BAD_ROWS, DATASETS, RULES, RUNS, VERDICTS
from tests.helpers import assert_rows, march_datetime


def run(run_id: str, day: int, finished: bool = True, dataset: str = "A") -> dict:
    return {
        "run_id": run_id,
        "dataset_name": dataset,
        "run_type": "VALIDATION",
        "started_at": march_datetime(day),
        "finished_at": march_datetime(day, 1) if finished else None,
        "status": "success" if finished else "RUNNING",
    }


def make_check_result(run_id: str, status: str | None, rule_id: str = "r") -> dict:
    return {"run_id": run_id, "rule_id": rule_id, "status": status}


def test_duplicate_run_records_do_not_fan_out_check_results(table, either_join):
    runs_df = table(
        RUNS,
        run("1", 1),
        run("1", 1, finished=False),
        run("1", 1),
        run("0", 1),
        run("no verdicts", 2),
    )
    results_df = table(
        VERDICTS,
        *[make_check_result("1", None)] * 2,
        make_check_result("1", "Success"),
        make_check_result("0", "x"),
        make_check_result("lost", "x"),
    )
    assert_rows(
        run_history.get_latest_failures(runs_df, results_df),
        "run_id, run_status",
        *[("1", "success")] * 2,
    )
    assert_rows(
        run_history.compute_pass_rates(runs_df, results_df),
        "total_checks, failed_checks",
        (4, 3),
    )
    assert_rows(
        run_history.count_runs_by_status(runs_df), "status, runs", ("SUCCESS", 3)
    )


def test_pass_rate_uses_exact_half_even_rounding(spark, table):
    runs_df = table(RUNS, run("0", 1, dataset="down"), run("1", 1, dataset="up"))
    # 1 and 3 passes out of 4,000 are 0.025% and 0.075%, neither of which is exactly representable as a double.
    results_df = spark.range(8000).selectExpr(
        "string(id % 2) AS run_id",
        "IF(id IN (0, 1, 3, 5), 'Success', 'Failure') AS status",
    )
    assert_rows(
        run_history.compute_pass_rates(runs_df, results_df),
        "dataset_name, pass_rate",
        ("down", 0.02),
        ("up", 0.08),
    )


def test_failure_streaks_ignore_runs_without_a_result_for_the_rule(table):
    statuses_by_day = {
        1: ["Failure"],
        2: [],
        3: [None, "Success"],
        4: ["Success"],
        5: ["Success"],
        6: ["Error"],
    }
    runs_df = table(RUNS, *(run(str(day), day) for day in statuses_by_day))
    results_df = table(
        VERDICTS,
        make_check_result("2", "Failure", ""),
        *(
            make_check_result(str(day), status)
            for day in statuses_by_day
            for status in statuses_by_day[day]
        ),
    )
    assert_rows(
        run_history.find_failure_streaks(runs_df, results_df),
        "first_run_id, first_failed_at, last_failed_at, failed_runs, recovered_at",
        ("1", march_datetime(1), march_datetime(3), 2, march_datetime(4)),
        ("6", march_datetime(6), march_datetime(6), 1, None),
    )


def test_empty_latest_run_does_not_fall_back_to_older_run(table):
    runs_df = table(RUNS, run("old", 1), run("new", 2))
    datasets_df = table(DATASETS, {"dataset_name": "A", "object_name": "db.PreSales.t"})
    results_df = table(VERDICTS, make_check_result("old", "Failure"))
    assert_rows(
        run_history.get_recent_runs(runs_df, datasets_df, "SALES"),
        "recency, run_id",
        (1, "new"),
        (2, "old"),
    )
    for search_term in ("sales", "no match"):
        assert (
            run_history.filter_to_latest_run(
                results_df, runs_df, datasets_df, search_term
            ).count()
            == 0
        )


def test_bad_rows_count_as_recurring_only_across_distinct_runs(table):
    bad_rows_df = table(
        BAD_ROWS,
        ("1", "A", "r", "7", '{"net price": 9}', "", march_datetime(1)),
        ("2", "A", "r", "7", '{"net price": 1.10}', "", march_datetime(2)),
        ("2", "A", "r", "7", '{"net price": 1.20}', "", march_datetime(2)),
        *[("1", "A", "r", "8", "{}", "", march_datetime(1))] * 2,
        *((run_id, "A", "r", None, "{}", "", march_datetime(1)) for run_id in "12"),
    )
    recurring_df = run_history.find_recurring_bad_rows(
        bad_rows_df, table(RULES, {"rule_id": "r", "column_name": "NET PRICE"})
    )
    assert_rows(
        recurring_df,
        "primary_key, runs, first_seen, last_seen, latest_value",
        ("7", 2, march_datetime(1), march_datetime(2), "1.20"),
    )


def test_upstream_failures_use_shortest_path_in_cyclic_lineage(table):
    edges_df = table(
        "child string, parent string", *pairwise("ABCDEA"), ("B", "D"), ("F", "F")
    )
    failures_df = table(
        "dataset_name string, run_id string", ("E", "e"), ("C", "c"), ("F", "f")
    )
    assert_rows(
        lineage.find_upstream_failures(edges_df, failures_df),
        "dataset_name, upstream_run_id, hops",
        *[("D", "e", 1), ("C", "e", 2), ("B", "e", 2), ("A", "e", 3)],
        *[("B", "c", 1), ("A", "c", 2), ("E", "c", 3), ("D", "c", 4)],
    )
