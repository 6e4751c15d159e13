"""Detect volume anomalies and row-level outliers without explicit rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame

from tableaudit.functions.numbers import is_finite
from tableaudit.functions.sql import is_in, literal, quote
from tableaudit.functions.times import date_range
from tableaudit.operators.batches import filter_batches
from tableaudit.operators.frames import with_sql_columns, aggregate_by

BASELINE_DAYS = 7

# Histogram bins per log-scale unit, giving about 1% resolution. Fewer than 150,000 bins cover all finite doubles.
_BINS_PER_UNIT = 100
# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_DECILE_SPAN_STDDEVS = 2.563


def detect_volume_anomalies(
    df: DataFrame,
    time_column: str,
    segment_column: str,
    segments: Sequence[str],
    start: date,
    end: date,
    factor: float = 2,
) -> DataFrame:
    """Compare each segment's `row_count` per `day` with the previous week, including days with no rows.

    The `baseline` is the median of the seven preceding days. The `verdict` is 'spike' above `factor` times the
    baseline, 'drop' below the baseline divided by `factor`, and otherwise 'normal' or 'no_baseline'.
    """
    segment_sql = quote(segment_column)
    days = date_range(start, end)
    batches_df = filter_batches(
        df.filter(is_in(segment_sql, list(segments))), time_column, days, "day"
    )
    segments_df = df.sparkSession.sql(
        f"SELECT explode({literal(list(segments))}) AS {segment_sql}"
    )
    weighted_df = batches_df.selectExpr(segment_sql, "day", "1L AS weight").union(
        segments_df.selectExpr(segment_sql, f"explode({literal(days)})", "0L")
    )
    counts_df = aggregate_by(
        weighted_df, [segment_column, "day"], row_count="sum(weight)"
    )
    window_sql = f"PARTITION BY {segment_sql} ORDER BY day ROWS BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING"
    windowed_df = with_sql_columns(
        counts_df, week=f"sort_array(collect_list(row_count) OVER ({window_sql}))"
    )
    baseline_df = with_sql_columns(
        windowed_df,
        baseline=f"IF(size(week) = {BASELINE_DAYS}, week[{BASELINE_DAYS // 2}], NULL)",
    )
    verdict_sql = f"""CASE
        WHEN baseline IS NULL THEN 'no_baseline'
        WHEN row_count > baseline * {literal(factor)} THEN 'spike'
        WHEN row_count * {literal(factor)} < baseline THEN 'drop'
        ELSE 'normal' END"""
    return with_sql_columns(baseline_df.drop("week"), verdict=verdict_sql)


@dataclass(frozen=True)
class OutlierModel:
    """Outlier model that stores a center and scale for each numeric column after a signed log transform.

    The transform makes values 100 times smaller or larger than usual about equally anomalous. Center and scale
    are estimated from percentiles, which are robust to outliers.
    """

    normal: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit the model on rows where all `columns` are finite.

        Percentiles are computed from exact histograms, so unlike a quantile sketch they don't depend on row order.
        """
        bins_sql = ", ".join(
            f"int(rint({_signed_log_sql(name)} * {_BINS_PER_UNIT}))" for name in columns
        )
        binned_df = df.filter(_all_finite_sql(columns)).selectExpr(
            f"posexplode(array({bins_sql})) AS (feature, bin)"
        )
        histograms_df = aggregate_by(binned_df, ["feature", "bin"], rows="count(1)")
        deciles = dict(
            aggregate_by(
                histograms_df,
                ["feature"],
                at="percentile(bin, array(0.1, 0.5, 0.9), rows)",
            ).collect()
        )
        column_stats = {}
        for feature_index, name in enumerate(columns):
            p10, median, p90 = deciles.get(feature_index, (0, 0, 0))
            column_stats[name] = (
                median / _BINS_PER_UNIT,
                max((p90 - p10) / _DECILE_SPAN_STDDEVS, 1) / _BINS_PER_UNIT,
            )
        return cls(column_stats)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `score`, the standardized Euclidean distance from the center. It is null unless all values are finite."""
        sum_of_squares = " + ".join(
            f"pow(({_signed_log_sql(name)} - {literal(center)}) / {literal(scale)}, 2)"
            for name, (center, scale) in self.normal.items()
        )
        return with_sql_columns(
            df,
            score=f"IF({_all_finite_sql(list(self.normal))}, sqrt({sum_of_squares}), NULL)",
        )


def _signed_log_sql(column: str) -> str:
    value = f"double({quote(column)})"
    return f"signum({value}) * log1p(abs({value}))"


def _all_finite_sql(columns: Sequence[str]) -> str:
    return " AND ".join(is_finite(f"double({quote(name)})") for name in columns)
