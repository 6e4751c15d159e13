import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from tableaudit.operators import epochs, profiling
from tableaudit.operators.pieces import BUCKET_BYTES_SETTING
from tableaudit.operators.profiling import COLUMNS_PER_SCAN, compute_column_statistics
from tableaudit.plans.profiling import IncrementalProfile
from tableaudit.queries.profiles import profile_table
from tableaudit.queries.profiles_sql import PROFILE_COMPLETENESS_SQL
from tableaudit.session import settings
from tests.comparison import duckdb_rows
from tests.helpers import INF, NAN, assert_rows, physical_plan

MILLIS_PER_DAY = 86_400_000


def test_column_statistics_match_known_values(table):
    amounts_df = table("amount double", (100.5,), (200.0,), (-10.0,))
    stats_df = compute_column_statistics(
        amounts_df, ["minimum", "maximum", "mean", "stddev"]
    )
    assert_rows(
        stats_df,
        "minimum, maximum, mean, stddev",
        (-10.0, 200.0, 96.83333333333333, 85.77133683359624),
    )


@pytest.mark.parametrize(
    ("first", "last", "value", "estimate"),
    [
        (1, 20_000, "int(id)", 18595),
        (1000, 10_999, "int(id)", 9882),
        (1, 2000, "concat('STORE_', id)", 2037),
    ],
)
def test_distinct_estimates_stay_comparable_with_stored_profiles(
    spark, first, last, value, estimate
):
    keys_df = spark.range(first, last + 1).selectExpr(f"{value} AS key")
    assert (
        compute_column_statistics(keys_df, ["approx_distinct"]).first().approx_distinct
        == estimate
    )


def test_type_inference_matches_full_untrimmed_strings(table):
    values_by_type = {
        "n_integral": ["0", "-12", "+007"],
        "n_fractional": ["3.50", ".5", "5.", "1e5", "-1.5E-3"],
        "n_boolean": ["true", "false"],
        "n_string": [
            "",
            " 1",
            "1\n",
            "NaN",
            "True",
            ".",
            "-",
            "1e",
            "1.2.3",
            "١٢",
            "0x1F",
        ],
        "n_unknown": [None],
    }
    df = table(
        "expected string, value string",
        *((name, value) for name, values in values_by_type.items() for value in values),
    )
    for row in compute_column_statistics(
        df, list(values_by_type), by=["expected"]
    ).collect():
        assert {name: row[name] for name in values_by_type if row[name]} == {
            row.expected: len(values_by_type[row.expected])
        }


def test_metrics_are_selected_by_column_type(table):
    df = table(
        "n int, price decimal(4,2), flag boolean, `the.day` date, tags map<string,int>",
        (None, Decimal("1.50"), True, date(2025, 1, 1), [("a", 1)]),
    )
    metrics = {
        (row.column_name, row.metric_name): row.metric_value
        for row in profiling.profile_table(df).collect()
    }
    assert metrics["*", "Size"] == 1
    assert {
        column: value for (column, name), value in metrics.items() if name == "Mean"
    } == {"n": None, "price": 1.5}
    assert {
        column: name
        for (column, name), value in metrics.items()
        if name.startswith("Histogram") and value
    } == {
        "n": "Histogram.abs.Unknown",
        "price": "Histogram.abs.Fractional",
        "flag": "Histogram.abs.Boolean",
        "the.day": "Histogram.abs.String",
    }
    assert (
        metrics["tags", "Completeness"] == metrics["tags", "ApproxCountDistinct"] == 1
    )


def test_long_format_profiles_scan_each_table_once(spark, sf_dir):
    profiles_df = profile_table(spark, sf_dir)
    assert physical_plan(profiles_df).count("FileScan") == 4
    expected = [
        (row["table_name"], row["column_name"], row["completeness"])
        for row in duckdb_rows(sf_dir, PROFILE_COMPLETENESS_SQL)
    ]
    assert_rows(
        profiles_df.filter("metric_name = 'Completeness'"),
        "table_name, column_name, metric_value",
        *expected,
    )


def test_profiles_all_columns_when_table_exceeds_columns_per_scan(spark):
    width = COLUMNS_PER_SCAN + 1
    df = spark.range(3).selectExpr(*(f"id + {n} AS c{n}" for n in range(width)))
    assert_rows(
        compute_column_statistics(df, ["minimum"]),
        "column_name, minimum",
        *((f"c{n}", float(n)) for n in range(width)),
    )


def test_exact_distinct_counts_compare_full_strings_and_numeric_values(table):
    long_prefix = "x" * 5000
    df = table(
        "text string, x double, id bigint, nothing int, list array<int>",
        (long_prefix + "a", NAN, 2**60, None, []),
        (long_prefix + "b", NAN, 2**60 + 1, None, None),
        (long_prefix + "b", 0.0, None, None, [1]),
        ("", -0.0, None, None, [1]),
    )
    assert_rows(
        profiling.exact_profile(df),
        "column_name, completeness, distinct_count",
        *[
            ("text", 1.0, 3),
            ("x", 1.0, 2),
            ("id", 0.5, 2),
            ("nothing", 0.0, 0),
            ("list", 0.75, None),
        ],
    )
    assert_rows(profiling.exact_profile(df.select("list")), "distinct_count", (None,))
    assert profiling.exact_profile(df.limit(0)).count() == 0


def test_stddev_ignores_non_finite_values_and_preserves_precision(table):
    df = table(
        "big bigint, x double, none int",
        (10**15 + 1, INF, None),
        (10**15 + 3, NAN, None),
        (None, 4.0, None),
    )
    assert_rows(
        profiling.spread(df),
        "column_name, finite_values, non_finite_values, stddev",
        *[("big", 2, 0, 1.0), ("x", 1, 2, 0.0), ("none", 0, 0, None)],
    )


def test_type_inference_prefers_more_general_type_on_tie(table):
    df = table(
        "a string, b string, c string, n int",
        ("1", "1.5", None, 1),
        ("x", "true", None, 2),
    )
    assert_rows(
        profiling.inferred_types(df),
        "column_name, inferred_type, off_type_rows",
        *[("a", "String", 1), ("b", "Fractional", 1), ("c", "Unknown", 0)],
    )
    assert profiling.inferred_types(df.select("n")).count() == 0


def test_incremental_profile_is_idempotent_and_accepts_out_of_order_days(table, store):
    schema = "load_ms bigint, x double"
    day1_df = table(schema, (0, None))
    day2_df = table(schema, (MILLIS_PER_DAY, 1.0), (2 * MILLIS_PER_DAY - 1, 3.0))
    day3_df = table(schema, (2 * MILLIS_PER_DAY, 3.0), (2 * MILLIS_PER_DAY, NAN))
    profile = IncrementalProfile(store, "summaries", "load_ms", ["x"])
    for batch_df in (day1_df.union(day3_df), day2_df, day3_df):
        profile.take_in(batch_df)
    assert_rows(
        profile.read(),
        "load_day, row_count, completeness, approx_distinct, minimum, maximum, mean",
        (date(1970, 1, 1), 1, 0.0, 0, None, None, None),
        (date(1970, 1, 2), 3, 2 / 3, 2, 1.0, 3.0, 2.0),
        (date(1970, 1, 3), 5, 0.8, 3, 1.0, NAN, NAN),
    )


def test_only_integer_columns_are_converted_from_epoch_millis(table):
    df = table(
        "ms bigint, price double",
        (1_741_487_400_001, 1e12),
        (-1, None),
        (2**62, None),
        (None, None),
    )
    converted_df = epochs.convert_epoch_millis(df, ["ms", "price", "absent"])
    assert converted_df.dtypes == [("ms", "timestamp_ntz"), ("price", "double")]
    expected = [
        datetime(2025, 3, 9, 2, 30, 0, 1000),
        datetime(1969, 12, 31, 23, 59, 59, 999_000),
        None,
        None,
    ]
    assert_rows(converted_df, "ms", *zip(expected))


def test_epoch_unit_detection_requires_all_values_in_range(table):
    df = table(
        "ms bigint, `s.x` double, mixed bigint, none int, text string",
        (10**11, 1e9 + 0.5, 10**9, None, "1500000000"),
        (2 * 10**12, NAN, 10**11, None, None),
    )
    assert epochs.detect_epoch_units(df) == {
        "ms": "milliseconds",
        "s.x": "seconds",
        "mixed": None,
        "none": None,
    }
    assert_rows(
        epochs.convert_epochs(df),
        "s.x, mixed",
        (datetime(2001, 9, 9, 1, 46, 40, 500_000), 10**9),
        (None, 10**11),
    )
    assert epochs.conversion_report(df.select("text")).count() == 0


@pytest.mark.parametrize("size", [1000, 2000])
def test_frequency_statistics_partition_count_scales_with_table_size(spark, size):
    amount_expr = (
        "array(0D, double('-0.0'), double('NaN'), NULL)[int(id % 4)] AS amount"
    )
    df = spark.range(size).selectExpr(
        "id AS _piece", "IF(id % 2 = 0, 'hot', string(id)) AS `a.b`", amount_expr
    )
    with settings(spark, {BUCKET_BYTES_SETTING: "1000"}):
        stats_df = profiling.compute_frequency_statistics(df)
    assert re.search(
        rf"hashpartitioning\(_column.*_slot.*, {size // 125}\)", physical_plan(stats_df)
    )
    assert_rows(
        stats_df,
        "column_name, non_null_rows, distinct_count, max_repeats",
        ("_piece", size, size, 1),
        ("a.b", size, size // 2 + 1, size // 2),
        ("amount", 3 * size // 4, 2, size // 2),
    )
