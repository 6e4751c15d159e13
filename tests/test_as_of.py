import random
from datetime import date, datetime, timedelta

from tableaudit.functions.times import epoch_millis
from tableaudit.operators.as_of import as_of_join
from tests.helpers import assert_rows, march_datetime, physical_plan

SCHEMA = "row int, key0 string, time timestamp_ntz"


def events(seed: int, count: int) -> list[tuple]:
    """Generate events with many duplicate timestamps, spanning a DST transition in the session time zone."""
    rng = random.Random(seed)
    timestamps = [
        None,
        datetime.min,
        *(march_datetime(9) + timedelta(minutes=10 * step) for step in range(60)),
    ]
    keys = ["busy"] * 6 + ["Busy", f"only {seed}", None]
    rows = [
        (row_id, rng.choice(keys), rng.choice(timestamps)) for row_id in range(count)
    ]
    return rows + rows[:5]


def brute_force_as_of_join(
    rows: list[tuple], versions: list[tuple], tolerance: timedelta, sign: int
) -> list[tuple]:
    results = []
    for row_id, key, ts in rows:
        candidates = [
            (sign * (ts - version_ts), -version_id)
            for version_id, version_key, version_ts in versions
            if version_key == key and key and ts and version_ts
        ]
        nearest = min(
            (
                candidate
                for candidate in candidates
                if timedelta(0) <= candidate[0] <= tolerance
            ),
            default=None,
        )
        results.append((row_id, nearest and -nearest[1]))
    return results


def test_backward_join_matches_brute_force(table, either_join):
    rows, versions = events(0, 300), events(1, 60)
    joined_df = as_of_join(
        table(SCHEMA, *rows), table(SCHEMA, *versions), ["KEY0"], "time", "time"
    )
    expected = brute_force_as_of_join(rows, versions, timedelta.max, 1)
    assert_rows(
        joined_df.selectExpr("row", "version.row AS found"), "row, found", *expected
    )
    assert "NestedLoop" not in physical_plan(joined_df)


def test_forward_join_respects_tolerance(table):
    rows = events(2, 200)
    versions = events(3, 40)
    tolerance = timedelta(minutes=20)
    input_dfs = table(SCHEMA, *rows), table(SCHEMA, *versions)
    joined_df = as_of_join(
        *input_dfs, ["key0"], "time", "time", "Time", tolerance, forward=True
    )
    assert joined_df.columns == ["row", "key0", "Time"]
    expected = brute_force_as_of_join(rows, versions, tolerance, -1)
    assert_rows(
        joined_df.selectExpr("row", "Time.row AS found"), "row, found", *expected
    )


def test_joins_mixed_time_types_without_join_keys(table):
    day = date(2025, 3, 2)
    loads_df = table(
        "id int, load_ms bigint", (1, epoch_millis(day) - 1), (2, epoch_millis(day))
    )
    rates_df = table("day date, rates map<string, int>", (day, {"EUR": 2}))
    for versions_df, expected_rate in ((rates_df, 2), (rates_df.limit(0), None)):
        joined_df = as_of_join(loads_df, versions_df, [], "load_ms", "day").selectExpr(
            "id", "version.rates['EUR'] AS rate"
        )
        assert_rows(joined_df, "id, rate", (1, None), (2, expected_rate))
