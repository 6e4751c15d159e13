from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tableaudit.plans.drift import DriftMonitor
from tests.helpers import INF, NAN, assert_rows, march_datetime, physical_plan


def exact_ks_distance(current: pd.Series, baseline: pd.Series) -> float:
    if not pd.api.types.is_numeric_dtype(current):
        return (
            current.value_counts(normalize=True)
            .sub(baseline.value_counts(normalize=True), fill_value=0)
            .abs()
            .max()
        )
    points = np.concatenate([current, baseline])
    current_cdf, baseline_cdf = (
        np.searchsorted(np.sort(sample), points, "right") / len(sample)
        for sample in (current, baseline)
    )
    return np.abs(current_cdf - baseline_cdf).max()


def test_sketch_distances_approximate_exact_distances(spark, store):
    loads_df = spark.range(400_000).selectExpr(
        "id", "int(id % 10) AS day", "pmod(xxhash64(id), 9999) / 9999 AS u"
    )
    loads_df = loads_df.selectExpr(
        "date_add(DATE'2025-03-01', day) AS loaded",
        "exp(9 * u + IF(day = 8, 2, 0)) AS amount",
        "int(u * u * 4) AS quantity",
        "string(int(u * IF(day = 9, 2, 3))) AS status",
    )
    monitor = DriftMonitor(store, "loads", "loaded", ["amount", "quantity", "status"])
    monitor.take_in(loads_df)
    rows = monitor.report().collect()
    loads_pdf = loads_df.toPandas()
    assert len(rows) == 30
    for row in rows:
        in_prior_week = loads_pdf.loaded.between(
            row.load_day - timedelta(days=7), row.load_day, inclusive="left"
        )
        current = loads_pdf[loads_pdf.loaded == row.load_day][row.column_name]
        baseline = loads_pdf[in_prior_week][row.column_name]
        assert (row.value_count, row.baseline_count) == (len(current), len(baseline))
        assert row.distance == (
            pytest.approx(exact_ks_distance(current, baseline), abs=0.005)
            if len(baseline)
            else None
        )
    assert {(row.load_day.day, row.column_name) for row in rows if row.drifted} == {
        (9, "amount"),
        (10, "status"),
    }
    assert (
        store.read("loads_totals").selectExpr("max(length(sketch))").first()[0] < 60_000
    )


def test_daily_ingestion_is_idempotent_and_incremental(table, store):
    def make_batch(day: int, *rows: tuple):
        return table(
            "load_day timestamp_ntz, `a.b` double, value string",
            *((march_datetime(day), *row) for row in rows),
        )

    def list_part_files() -> set[Path]:
        return set(Path(store.folder).rglob("part-*"))

    monitor = DriftMonitor(store, "loads", "load_day", ["a.b", "VALUE"])
    assert monitor.report().collect() == []
    monitor.take_in(
        make_batch(1, (0.0, ""), (NAN, None), (INF, "x")).union(
            make_batch(2, (None, None))
        )
    )
    monitor.take_in(
        make_batch(8, (-0.0, "X")).union(make_batch(9, (5.0, "y"))), date(2025, 3, 8)
    )
    monitor.take_in(make_batch(16, (1.0, "x")))
    files_before = list_part_files()
    monitor.take_in(make_batch(8, (7.0, "z")), date(2025, 3, 8))
    monitor.take_in(make_batch(1, (7.0, "z")))
    assert list_part_files() == files_before
    assert_rows(
        monitor.report().selectExpr("day(load_day) AS day", "*"),
        "day, column_name, value_count, baseline_count, distance, drifted",
        *[(1, "a.b", 1, 0, None, False), (1, "value", 2, 0, None, False)],
        *[(2, "a.b", 0, 1, None, False), (2, "value", 0, 2, None, False)],
        *[(8, "a.b", 1, 1, 0.0, False), (8, "value", 1, 2, 1.0, False)],
        *[(16, "a.b", 1, 0, None, False), (16, "value", 1, 0, None, False)],
    )
    assert ">= 2025-03-09" in physical_plan(monitor.report(date(2025, 3, 16)))


def assert_quantile_ranks(
    rows: list, loads_pdf: pd.DataFrame, window_days: int
) -> None:
    for row in rows:
        in_window = loads_pdf.loaded.between(
            row.load_day - timedelta(days=window_days - 1), row.load_day
        )
        values = loads_pdf[in_window][row.column_name].astype(float)
        values = values[np.isfinite(values)]
        assert row.value_count == len(values) and (values == row.quantile).any()
        assert (
            (values < row.quantile).mean() - 0.005
            <= row.rank
            <= (values <= row.quantile).mean() + 0.005
        )


def test_rolling_quantiles_are_computed_from_stored_sketches(spark, table, store):
    loads_df = spark.range(200_000).selectExpr(
        "date_add(DATE'2025-03-01', int(id % 4) * 2) AS loaded",
        "exp(id % 4 + pmod(xxhash64(id), 99999) / 9999) AS amount",
        "'text' AS status",
    )
    monitor = DriftMonitor(store, "loads", "loaded", ["amount", "status"])
    monitor.take_in(
        loads_df.union(
            table(
                "loaded date, amount double, status string",
                (date(2025, 4, 1), NAN, None),
            )
        )
    )
    rows = (
        monitor.quantiles([0, 0.1, 0.5, 1], days=5)
        .where("month(load_day) = 3")
        .collect()
    )
    assert len(rows) == 16
    assert_quantile_ranks(rows, loads_df.toPandas(), 5)
    assert_rows(
        monitor.quantiles([0.5], 5, date(2025, 4, 1)),
        "quantile, value_count",
        (None, 0),
    )
