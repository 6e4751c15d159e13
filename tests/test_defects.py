from collections import Counter
from datetime import date, timedelta

import pytest

from tableaudit.functions.draws import KeyedRandom
from tableaudit.operators import defects
from tableaudit.operators.defects import inject
from tableaudit.operators.drill import run_fault_injection
from tableaudit.queries import synthetic
from tableaudit.queries.checks_sql import CHECK_SUITE_SQL
from tableaudit.queries.retail import AS_OF, read
from tableaudit.rules import Rule
from tests.comparison import assert_same_rows, duckdb_rows, spark_rows
from tests.helpers import (
    INF,
    NAN,
    assert_rows,
    assert_same_table,
    assert_proportion,
    physical_plan,
)

DRAWS = KeyedRandom("id", 42)


@pytest.fixture
def injected(spark, sf_dir):
    """Return a function that collects an injection query's rows, asserting no shuffle and unchanged source rows."""

    def run_query(query, table_name: str = "fact_sales") -> list[dict]:
        result_df = query(spark, sf_dir)
        assert "Exchange" not in physical_plan(result_df)
        source_columns = [
            name
            for name in result_df.columns
            if name in read(spark, sf_dir, table_name).columns
        ]
        rows = spark_rows(result_df)
        assert_same_rows(
            [row for row in rows if not row.get("is_copy")],
            duckdb_rows(
                sf_dir, f"SELECT {', '.join(source_columns)} FROM {table_name}"
            ),
        )
        return rows

    return run_query


def hits(
    rows: list[dict], is_affected, rate: float, *preserved_columns: str
) -> list[dict]:
    """Return affected rows after checking the per-key rate and that `preserved_columns` are unchanged in other rows."""
    key = next(iter(rows[0]))
    affected = [row for row in rows if is_affected(row)]
    unaffected = [row for row in rows if not is_affected(row)]
    affected_keys = {row[key] for row in affected}
    unaffected_keys = {row[key] for row in unaffected}
    assert affected_keys and affected_keys.isdisjoint(unaffected_keys)
    assert_proportion(
        len(affected_keys), len(affected_keys) + len(unaffected_keys), rate
    )
    assert all(
        str(row[f"new_{name}"]) == str(row[name])
        for row in unaffected
        for name in preserved_columns
    )
    return affected


def test_injection_depends_only_on_seed_and_key(spark):
    df = spark.range(400).selectExpr("id % 200 AS id", "id AS other", "'x' AS `a.b`")
    corrupted_df = inject(df, defects.nulls(DRAWS, "a.b", 0.5))
    assert_same_table(
        inject(
            df.orderBy("other", ascending=False).repartition(7),
            defects.nulls(DRAWS, "a.b", 0.5),
        ),
        corrupted_df,
    )
    assert_same_table(corrupted_df.select("id", "other"), df.select("id", "other"))
    assert (
        inject(df, defects.nulls(KeyedRandom("id", 43), "a.b", 0.5))
        .exceptAll(corrupted_df)
        .count()
        > 100
    )


def test_injection_leaves_edge_case_values_unchanged(table):
    df = table(
        "id int, n int, total double",
        (1, -(2**31), NAN),
        (2, 0, INF),
        (3, None, None),
        (None, 4, 0.0),
    )
    corrupted_df = inject(
        df,
        defects.make_negative_value_defect(DRAWS, "n", 1),
        defects.make_inconsistent_total_defect(DRAWS, "total", 1),
    )
    assert_rows(
        corrupted_df, "n, total", (-(2**31), NAN), (0, INF), (None, None), (-4, 0.0)
    )


def test_injects_one_orphan_key_and_an_extreme_amount_per_row(spark):
    df = spark.range(100).selectExpr("id", "0 AS a", "0 AS b", "1D AS amount")
    orphan_defect = defects.orphans(
        DRAWS, {"a": range(5, 6), "b": range(7, 8)}, 1, all_keys=False
    )
    corrupted_df = inject(
        df,
        orphan_defect,
        defects.make_extreme_amount_defect(DRAWS, "amount", 1, 1e5, 1e6),
    )
    assert_rows(corrupted_df.select("a", "b").distinct(), "a, b", (5, 0), (0, 7))
    assert corrupted_df.filter("amount BETWEEN 1e5 AND 1e6").count() == 100


def test_injects_nulls(injected):
    rows = injected(synthetic.inject_nulls, "dim_customers")
    for column in ("email", "segment", "country"):
        assert {
            row[f"new_{column}"]
            for row in hits(
                rows, lambda row: column in row["hit_columns"], 0.02, column
            )
        } == {None}
    assert all(row["hit_columns"] == sorted(row["hit_columns"]) for row in rows)
    assert_proportion(
        sum(len(row["hit_columns"]) > 1 for row in rows), len(rows), 3 * 0.02**2
    )


def test_injects_out_of_domain_values(injected):
    rows = injected(synthetic.inject_out_of_domain)
    assert {
        row["new_payment_method"]
        for row in hits(rows, lambda row: row["payment_hit"], 0.01, "payment_method")
    } == {"CRYPTO"}
    assert {
        row["new_status"]
        for row in hits(rows, lambda row: row["status_hit"], 0.005, "status")
    } == {"UNKNOWN"}


def test_injects_negative_values(injected):
    for row in hits(
        injected(synthetic.inject_negatives), lambda row: row["hit"], 0.01, "quantity"
    ):
        assert row["new_quantity"] == (row["quantity"] and -abs(row["quantity"]))


def test_injects_inconsistent_totals(injected):
    rows = injected(synthetic.inject_inconsistent_totals)
    affected = hits(rows, lambda row: row["hit"], 0.03, "total_amount")
    assert all((row["factor"] is not None) == row["hit"] for row in rows)
    assert_proportion(sum(row["factor"] > 1 for row in affected), len(affected), 0.5)
    for row in affected:
        assert 0.5 <= row["factor"] <= 1.5
        if row["total_amount"] is not None:
            assert row["new_total_amount"] == pytest.approx(
                round(row["total_amount"] * row["factor"], 2), nan_ok=True
            )


def test_injects_duplicates(injected):
    rows = injected(synthetic.inject_duplicates)
    duplicates = [row | {"is_copy": False} for row in rows if row["is_copy"]]
    duplicate_ids = {row["sale_id"] for row in duplicates}
    assert_same_rows(
        duplicates,
        hits(
            [row for row in rows if not row["is_copy"]],
            lambda row: row["sale_id"] in duplicate_ids,
            0.02,
        ),
    )


def test_injects_orphan_keys(injected, sf_dir):
    parents = {
        "customer_id": ("dim_customers", 99),
        "product_id": ("dim_products", 49),
        "store_id": ("dim_stores", 19),
    }
    affected = hits(
        injected(synthetic.inject_orphans), lambda row: row["hit"], 0.02, *parents
    )
    for key, (parent, max_offset) in parents.items():
        max_key = duckdb_rows(sf_dir, f"SELECT max({key}) AS key FROM {parent}")[0][
            "key"
        ]
        assert all(1 <= row[f"new_{key}"] - max_key <= max_offset for row in affected)


def test_injects_outliers(injected):
    rows = injected(synthetic.inject_outliers)
    for row in hits(
        rows,
        lambda row: row["outlier"],
        0.006,
        "quantity",
        "unit_price",
        "total_amount",
    ):
        assert row["new_unit_price"] == round(row["new_unit_price"], 2)
        assert row["new_total_amount"] == round(
            row["new_quantity"] * row["new_unit_price"], 2
        )
    for row in hits(rows, lambda row: row["outlier"] == "high", 0.003):
        assert (
            50 <= row["new_quantity"] <= 200 and 5000 <= row["new_unit_price"] <= 20_000
        )
    for row in hits(rows, lambda row: row["outlier"] == "low", 0.003):
        assert row["new_quantity"] == 1 and 1 <= row["new_unit_price"] <= 5


def test_injects_volume_spikes(injected):
    rows = injected(synthetic.inject_volume_spikes)
    hits(rows, lambda row: row["spike_day"], 0.03, "sale_timestamp")
    for day, rate, hours in (
        (date(2025, 1, 26), 0.02, range(10, 21)),
        (date(2025, 2, 26), 0.01, range(24)),
    ):
        timestamps = [
            row["new_sale_timestamp"]
            for row in hits(rows, lambda row: row["spike_day"] == day, rate)
        ]
        assert {(ts.date(), ts.hour, ts.microsecond) for ts in timestamps} == {
            (day, hour, 0) for hour in hours
        }


def test_injects_future_dates(injected):
    affected = hits(
        injected(synthetic.inject_future_dates),
        lambda row: row["hit"],
        0.03,
        "sale_timestamp",
    )
    offset_counts = Counter(row["new_sale_timestamp"] - AS_OF for row in affected)
    assert len(offset_counts) > 250 and set(offset_counts) <= {
        timedelta(days) for days in range(1, 366)
    }


def test_injects_wrong_types(injected):
    rows = injected(synthetic.inject_wrong_types, "dim_products")
    assert {
        row["new_category"]
        for row in hits(rows, lambda row: row["category_hit"], 0.01, "category")
    } == {"9999"}
    assert all(
        row["new_base_price"].isalpha()
        for row in hits(rows, lambda row: row["price_hit"], 0.01)
    )
    for row in rows:
        if not row["price_hit"]:
            assert (row["new_base_price"] and float(row["new_base_price"])) == row[
                "base_price"
            ]


def test_defects_affect_same_rows_when_combined_or_injected_separately(spark, sf_dir):
    combined_df = synthetic.inject_usual_defects(spark, sf_dir)
    assert combined_df.dtypes == read(spark, sf_dir, "fact_sales").dtypes
    preserved_columns = ["sale_id", "channel", "load_ms"]
    assert_same_table(
        combined_df.select(preserved_columns),
        synthetic.inject_duplicates(spark, sf_dir).select(preserved_columns),
    )
    out_of_domain_df = synthetic.inject_out_of_domain(spark, sf_dir).selectExpr(
        "sale_id", "new_status AS status"
    )
    assert_same_table(
        combined_df.select("sale_id", "status").distinct(), out_of_domain_df.distinct()
    )


def test_ruleset_detects_every_injected_defect(spark, sf_dir):
    baseline_counts = {
        (row["column_name"], row["check_name"]): row["offending_rows"]
        for row in duckdb_rows(sf_dir, CHECK_SUITE_SQL)
        if row["table_name"] == "fact_sales"
    }
    sale_count = duckdb_rows(
        sf_dir, "SELECT count(DISTINCT sale_id) AS n FROM fact_sales"
    )[0]["n"]
    expected = {
        "nulls": (baseline_counts["customer_id", "not_null"], 0.02),
        "out_of_domain": (baseline_counts["payment_method", "in_set"], 0.01),
        "orphans": (baseline_counts["customer_id", "foreign_key"], 0.02),
        "duplicates": (baseline_counts["sale_id", "unique"], 0.02),
    }
    for row in synthetic.ruleset_defect_drill(spark, sf_dir).collect():
        violations_before, rate = expected.pop(row.defect)
        assert (row.offenders_before, row.missed_rows, row.status_after) == (
            violations_before,
            0,
            "Failure",
        )
        assert row.offenders_after > max(violations_before, row.hit_ids)
        assert_proportion(row.hit_ids, sale_count, rate)
    assert not expected


def test_fault_injection_reports_rows_missed_by_permissive_rule(spark):
    df = spark.range(10).selectExpr("id", "5 AS n")
    defects_by_rule = {
        Rule(
            "lax", "GREATER_OR_EQUAL", "n", threshold=-9
        ): defects.make_negative_value_defect(DRAWS, "n", 1)
    }
    assert_rows(
        run_fault_injection(df, "id", defects_by_rule),
        "offenders_after, hit_ids, missed_rows, status_after",
        (0, 10, 10, "Success"),
    )
