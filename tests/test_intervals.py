import random
from datetime import datetime, timedelta

from tableaudit.operators.intervals import with_overlaps
from tableaudit.operators.run_history import find_overlapping_runs
from tableaudit.schemas import RUNS
from tests.helpers import assert_rows, march_datetime


def brute_force_intervals(rows: list[tuple]) -> list[tuple]:
    results = []
    for key, group, start, end in rows:
        others = [
            row for row in rows if row[0] != key and row[1] == group and end and row[3]
        ]
        overlaps = [
            (
                (max(start, row[2]) - min(end, row[3])) // timedelta(microseconds=1),
                row[0],
            )
            for row in others
        ]
        overlaps = sorted(pair for pair in overlaps if pair[0] < 0)
        results.append(
            (
                key,
                len(overlaps),
                *((overlaps[0][1], -overlaps[0][0]) if overlaps else (None, None)),
            )
        )
    return results


def test_overlaps_match_brute_force(table, either_join):
    rng, rows = random.Random(0), []
    for key in rng.sample(range(9999), 400):
        start = march_datetime(9) + timedelta(minutes=7 * rng.randrange(40))
        duration = timedelta(minutes=7 * rng.choice([-1, 0, 1, 1, 2, 3, 5, 8, 30]))
        rows.append(
            (
                f"run {key}",
                rng.choice(["busy"] * 6 + ["Busy", None]),
                start,
                start + duration,
            )
        )
    rows += [
        ("endless", "Busy", datetime.min, datetime.max),
        ("open", "busy", march_datetime(9), None),
    ]
    intervals_df = table(
        "x string, key string, end timestamp_ntz, y timestamp_ntz", *rows
    )
    overlaps_df = with_overlaps(intervals_df, "x", ["key"], "end", "y")
    assert_rows(
        overlaps_df,
        "x, overlap_count, longest_key, longest_overlap_us",
        *brute_force_intervals(rows),
    )


def test_run_ends_at_latest_finish_or_timeout(table):
    def make_run(run_id: str, start: int, finish: int | None) -> dict:
        timestamps = {
            "started_at": march_datetime(1, 0, start),
            "finished_at": finish and march_datetime(1, 0, finish),
        }
        return {"run_id": run_id, "dataset_name": "A", **timestamps}

    df = table(
        RUNS,
        make_run("a", 0, None),
        make_run("b", 10, None),
        *[make_run("b", 10, 40)] * 2,
        make_run("c", 40, 50),
    )
    assert_rows(
        find_overlapping_runs(df),
        "run_id, ended_at, overlap_count, longest_run_id, longest_overlap_us",
        ("a", march_datetime(1, 0, 15), 1, "b", 300_000_000),
        ("b", march_datetime(1, 0, 40), 1, "a", 300_000_000),
        ("c", march_datetime(1, 0, 50), 0, None, None),
    )
    assert find_overlapping_runs(table(RUNS)).collect() == []
