"""Builds mergeable daily column summaries and measures distribution drift against a rolling baseline.

Numeric columns are summarised with KLL sketches (Karnin, Lang and Liberty, 2016), and all others with value counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableaudit.functions.numbers import finite_or_null
from tableaudit.functions.sql import literal, quote
from tableaudit.operators.frames import (
    with_sql_columns,
    create_local_dataframe,
    aggregate_by,
)

BASELINE_DAYS = 7
MIN_DRIFT = 0.1
# A sketch of this size takes about 50 kB regardless of input size, and has a rank error below 0.002.
SKETCH_SIZE = 2048

TOTALS_SCHEMA = "load_day date, column_name string, value_count bigint, sketch binary"
FREQUENCIES_SCHEMA = (
    "load_day date, column_name string, value string, value_count bigint"
)

_NUM_QUANTILES = 1000
_SERIES_KEYS = ["load_day", "column_name"]


def sketch_numeric_columns(
    df: DataFrame, day_col: str, columns: Sequence[str]
) -> DataFrame:
    """Count and sketch numeric `columns` by `day_col`, returning TOTALS_SCHEMA rows. Only finite values are included."""
    if not columns:
        return create_local_dataframe(df.sparkSession, [], TOTALS_SCHEMA)
    # Adding zero normalises -0.0 to 0.0.
    value_exprs = {
        name: finite_or_null(f"double({quote(name)}) + 0D") for name in columns
    }
    summaries = (
        f"struct({literal(name)}, count({value_expr}), kll_sketch_agg_double({value_expr}, {SKETCH_SIZE}))"
        for name, value_expr in value_exprs.items()
    )
    daily_df = aggregate_by(
        df, [day_col], **{f"{day_col}_summaries": f"array({', '.join(summaries)})"}
    ).toDF("load_day", "each")
    return daily_df.selectExpr(
        "load_day", "inline(each) AS (column_name, value_count, sketch)"
    )


def count_values(df: DataFrame, day_col: str, columns: Sequence[str]) -> DataFrame:
    """Count the values of `columns` as strings by `day_col`, returning FREQUENCIES_SCHEMA rows. Null gets a count of 0."""
    if not columns:
        return create_local_dataframe(df.sparkSession, [], FREQUENCIES_SCHEMA)
    stack_args = ", ".join(
        f"{literal(name)}, string({quote(name)})" for name in columns
    )
    unpivoted_df = df.selectExpr(
        f"{quote(day_col)} AS load_day",
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)",
    )
    return aggregate_by(
        unpivoted_df, [*_SERIES_KEYS, "value"], value_count="count(value)"
    )


def drift(
    totals_df: DataFrame,
    frequencies_df: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    min_drift: float = MIN_DRIFT,
) -> DataFrame:
    """Detect drift per day and column against a baseline of the preceding `baseline_days` calendar days.

    Returns `value_count`, `baseline_count`, `distance` and `drifted`. For numeric columns, the distance is the
    Kolmogorov-Smirnov statistic, accurate to within 0.005. For other columns, it is the exact maximum difference in
    any value's relative frequency. It is null if either side has no values. A column has drifted if its distance
    exceeds both `min_drift` and the sampling noise expected at these counts.
    """
    merged_df = aggregate_by(
        _expand_baseline_windows(totals_df, baseline_days),
        _SERIES_KEYS,
        value_count="sum(value_count) FILTER (WHERE is_own)",
        baseline_count="sum(IF(is_own, 0, value_count))",
        sketch="max(sketch) FILTER (WHERE is_own)",
        baseline=f"kll_merge_agg_double(IF(is_own, NULL, sketch), {SKETCH_SIZE})",
    ).filter("value_count IS NOT NULL")
    comparable_df = merged_df.filter("value_count > 0 AND baseline_count > 0")
    differences_df = _compute_cdf_differences(comparable_df).unionByName(
        _compute_frequency_differences(
            comparable_df, _expand_baseline_windows(frequencies_df, baseline_days)
        )
    )
    distances_df = aggregate_by(differences_df, _SERIES_KEYS, distance="max(abs(gap))")
    critical_value = (
        "2 * sqrt(try_divide(1, value_count) + try_divide(1, baseline_count))"
    )
    metrics_df = merged_df.drop("sketch", "baseline").join(
        distances_df, _SERIES_KEYS, "left"
    )
    return with_sql_columns(
        metrics_df,
        drifted=f"(distance > greatest({literal(float(min_drift))}, {critical_value})) IS TRUE",
    )


def compute_rolling_quantiles(
    totals_df: DataFrame, ranks: Sequence[float], days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute the `quantile` and `value_count` per day, numeric column and `rank`, over the `days` ending on that day.

    Each quantile is an observed value with a rank error of at most 0.005. It is null if the window has no values.
    """
    if days < 1 or not ranks or not all(0 <= rank <= 1 for rank in ranks):
        raise ValueError("Quantiles need at least one day, and ranks from 0 to 1.")
    ranks_expr = literal(sorted(set(map(float, ranks))))
    merged_df = aggregate_by(
        _expand_baseline_windows(totals_df.filter("sketch IS NOT NULL"), days - 1),
        _SERIES_KEYS,
        value_count="sum(value_count)",
        sketch=f"kll_merge_agg_double(sketch, {SKETCH_SIZE})",
        was_loaded="bool_or(is_own)",
    ).filter("was_loaded")
    quantiles_df = with_sql_columns(
        merged_df,
        quantiles=f"IF(value_count > 0, kll_sketch_get_quantile_double(sketch, {ranks_expr}), NULL)",
    )
    exploded_df = quantiles_df.selectExpr(
        *_SERIES_KEYS,
        "value_count",
        "quantiles",
        f"posexplode({ranks_expr}) AS (place, rank)",
    )
    return exploded_df.selectExpr(
        *_SERIES_KEYS, "rank", "quantiles[place] AS quantile", "value_count"
    )


def _expand_baseline_windows(summaries_df: DataFrame, baseline_days: int) -> DataFrame:
    """Replicate each summary for its own day and for every later day whose baseline window includes it."""
    exploded_df = with_sql_columns(
        summaries_df, age=f"explode(sequence(0, {baseline_days:d}))"
    )
    return with_sql_columns(
        exploded_df, load_day="date_add(load_day, age)", is_own="age = 0"
    )


def _compute_cdf_differences(merged_df: DataFrame) -> DataFrame:
    """Compute CDF differences as a running sum over equally many quantiles of the day (+1) and the baseline (-1)."""
    ranks_expr = literal(
        [(index + 0.5) / _NUM_QUANTILES for index in range(_NUM_QUANTILES)]
    )
    sketches_df = merged_df.filter("sketch IS NOT NULL").selectExpr(
        *_SERIES_KEYS, "stack(2, 1, sketch, -1, baseline) AS (step, own)"
    )
    quantiles_expr = f"IF(kll_sketch_get_n_double(own) > 0, kll_sketch_get_quantile_double(own, {ranks_expr}), NULL)"
    steps_df = sketches_df.selectExpr(
        *_SERIES_KEYS, "step", f"explode({quantiles_expr}) AS value"
    )
    running_sum = "sum(step) OVER (PARTITION BY load_day, column_name ORDER BY value)"
    return steps_df.selectExpr(
        *_SERIES_KEYS, f"{running_sum} / {_NUM_QUANTILES} AS gap"
    )


def _compute_frequency_differences(
    merged_df: DataFrame, frequencies_df: DataFrame
) -> DataFrame:
    counts_df = aggregate_by(
        frequencies_df,
        [*_SERIES_KEYS, "value"],
        own="sum(IF(is_own, value_count, 0))",
        usual="sum(IF(is_own, 0, value_count))",
    )
    joined_df = counts_df.join(merged_df.drop("sketch", "baseline"), _SERIES_KEYS)
    return joined_df.selectExpr(
        *_SERIES_KEYS, "own / value_count - usual / baseline_count AS gap"
    )
