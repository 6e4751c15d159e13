from bisect import bisect_left
from datetime import date
from math import isfinite

from tableaudit.operators.anomalies import OutlierModel, detect_volume_anomalies
from tableaudit.queries.insights import learn_sale_anomalies
from tests.helpers import INF, NAN, assert_rows, march_datetime


def test_missing_days_count_as_zero_and_thresholds_are_exclusive(table):
    daily_counts = {1: 4, 2: 4, 3: 0, 4: 4, 5: 4, 6: 90, 7: 4, 8: 8, 9: 2, 10: 9, 11: 0}
    df = table(
        "shop string, at timestamp_ntz",
        *(
            ("a", march_datetime(day, 23))
            for day, count in daily_counts.items()
            for _ in range(count)
        ),
        *[
            ("A", march_datetime(11)),
            (None, march_datetime(11)),
            ("a", None),
            ("a", march_datetime(12)),
        ],
    )
    volumes_df = detect_volume_anomalies(
        df, "at", "shop", ["a"], date(2025, 3, 1), date(2025, 3, 11)
    )
    first_week = [(daily_counts[day], None, "no_baseline") for day in range(1, 8)]
    assert_rows(
        volumes_df,
        "row_count, baseline, verdict",
        *first_week,
        (8, 4, "normal"),
        (2, 4, "normal"),
        (9, 4, "spike"),
        (0, 4, "drop"),
    )


def test_scores_are_finite_and_do_not_depend_on_row_order(table):
    inliers = [(1, 100.0 + n) for n in range(50)]
    df = table(
        "n int, x double",
        *inliers,
        (1, 1.7e308),
        (1, -1.7e308),
        (1, 0.5),
        (1, NAN),
        (1, -INF),
        (None, 1.0),
    )
    model = OutlierModel.fit(df, ["n", "x"])
    assert model == OutlierModel.fit(
        df.orderBy("x", ascending=False).repartition(3), ["n", "x"]
    )
    scores = [row.score for row in model.score(df).collect()]
    assert scores[-3:] == [None] * 3
    assert all(isfinite(score) and score > max(scores[:50]) for score in scores[50:53])


def test_fit_handles_all_null_input(table):
    df = table("x double", (None,))
    assert_rows(OutlierModel.fit(df, ["x"]).score(df), "score", (None,))


def test_bulk_and_low_price_sales_score_higher_than_normal_sales(spark, sf_dir):
    scores = {"bulk": [], "bargain": [], "ordinary": []}
    for row in (
        learn_sale_anomalies(spark, sf_dir)
        .filter("score IS NOT NULL")
        .orderBy("score")
        .collect()
    ):
        is_bulk = row.quantity >= 50 and row.unit_price >= 5000
        scores[
            "bulk" if is_bulk else "bargain" if row.unit_price <= 5 else "ordinary"
        ].append(row.score)
    for category in ("bulk", "bargain"):
        concordant_pairs = sum(
            bisect_left(scores["ordinary"], score) for score in scores[category]
        )
        assert (
            concordant_pairs / (len(scores[category]) * len(scores["ordinary"])) >= 0.95
        )
