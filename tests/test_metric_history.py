import json

from tableaudit.operators import metric_history
from tableaudit.schemas import METRICS
from tests.helpers import INF, NAN, assert_rows, march_datetime


def test_selects_latest_snapshot_per_dataset(table, either_join):
    metrics_df = table(
        METRICS,
        *[("A", "id", "Mean", NAN, march_datetime(2))] * 3,
        ("A", "gone", "Mean", 1.0, march_datetime(1)),
        ("a", "*", "Size", None, march_datetime(1)),
    )
    assert_rows(
        metric_history.get_latest_profiles(metrics_df),
        "dataset_name, column_name, metric_value",
        ("A", "id", NAN),
        ("a", "*", None),
    )


def test_profile_document_is_valid_json_with_sorted_columns(table):
    metrics_df = table(
        METRICS,
        *[("A", "é", "Mean", 0.1 + 0.2, march_datetime(1))] * 2,
        ("A", 'b"', "Mean", NAN, march_datetime(1)),
        ("A", 'b"', "Maximum", INF, march_datetime(1)),
        ("A", "Z", "Mean", None, march_datetime(1)),
        ("A", "*", "Size", 3.0, march_datetime(1)),
        ("B", "old", "Mean", 3.0, march_datetime(1)),
        ("B", "*", "Size", 3.0, march_datetime(2)),
    )
    (row,) = metric_history.build_profile_documents(metrics_df).collect()
    assert (row.column_count, row.metric_count) == (3, 4)
    assert json.loads(row.document) == {
        "dataset": "A",
        "columns": [
            {"column": "Z", "metrics": {"Mean": None}},
            {"column": 'b"', "metrics": {"Mean": None, "Maximum": None}},
            {"column": "é", "metrics": {"Mean": 0.1 + 0.2}},
        ],
    }


def test_summary_notes_use_rounded_metrics(table):
    stats = {
        "a": (0.989_96, 10.9),
        "b": (0.906_25, 100.0),
        "c": (0.5, NAN),
        "d": (None, 101.0),
        "e": (INF, None),
    }
    metrics_df = table(
        METRICS,
        *(
            ("A", column, "Completeness", ratio, march_datetime(1))
            for column, (ratio, _) in stats.items()
        ),
        *(
            ("A", column, "ApproxCountDistinct", count, march_datetime(1))
            for column, (_, count) in stats.items()
        ),
    )
    assert_rows(
        metric_history.summarize_profiles(metrics_df),
        "inferred_type, non_null_pct, approx_distinct, notes",
        ("Unknown", 99.0, 10, "almost always present, small set of categories"),
        ("Unknown", 90.62, 100, "some missing values, moderate variety"),
        ("Unknown", 50.0, None, "many missing values"),
        ("Unknown", None, 101, "high cardinality"),
        ("Unknown", None, None, ""),
    )


def test_schema_drift_includes_snapshots_without_columns(table):
    metrics_df = table(
        METRICS,
        ("A", "x", "Histogram.abs.Integral", 5.0, march_datetime(1)),
        ("A", "x", "Histogram.abs.String", 5.0, march_datetime(2)),
        ("A", "x", "Histogram.abs.Boolean", NAN, march_datetime(3)),
        ("A", "*", "Size", 5.0, march_datetime(4)),
        ("A", "x", "Histogram.abs.String", 5.0, march_datetime(5)),
    )
    assert_rows(
        metric_history.detect_schema_drift(metrics_df),
        "run_ts, drift, old_type, new_type",
        (march_datetime(2), "retyped", "Integral", "String"),
        (march_datetime(4), "removed", "Unknown", None),
        (march_datetime(5), "added", None, "String"),
    )


def test_detects_only_drops_exceeding_threshold_between_last_two_runs(table):
    series = {
        "falls": [0.2, 0.95, 0.5],
        "on the edge": [1.0, 0.9],
        "rises": [0.1, 0.9],
        "alone": [0.1],
        "gap": [1.0, None, 0.1],
        "nan before": [NAN, 0.1],
        "nan after": [1.0, NAN],
        "from zero": [0.0, -1.0],
    }
    metric_rows = [
        ("A", name, "Completeness", value, march_datetime(day))
        for name, values in series.items()
        for day, value in enumerate(values, 1)
    ]
    assert_rows(
        metric_history.detect_latest_drops(
            table(METRICS, *metric_rows, *metric_rows), "completeness"
        ),
        "run_ts, message",
        (
            march_datetime(3),
            "Anomaly: completeness for 'falls' dropped from 0.950 to 0.500 between the last two runs.",
        ),
    )
