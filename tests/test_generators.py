import statistics
import uuid
from collections import Counter
from datetime import date, timedelta

import pytest

from tableaudit.functions.draws import KeyedRandom
from tableaudit.operators import generators
from tableaudit.operators.checks import check_tables
from tableaudit.operators.diagnostics import find_row_problems
from tableaudit.plans import generation, seeding
from tableaudit.queries import synthetic
from tableaudit.queries.checks import SALE_VIOLATION_PREDICATES
from tableaudit.queries.retail import AS_OF, load_standard_rules
from tests.comparison import duckdb_rows
from tests.helpers import assert_rows, assert_same_table, assert_proportion


def assert_proportions(values: list, proportions: dict | tuple) -> None:
    proportions = (
        proportions
        if isinstance(proportions, dict)
        else dict.fromkeys(proportions, 1 / len(proportions))
    )
    counts = Counter(values)
    assert set(counts) <= set(proportions)
    for value, proportion in proportions.items():
        assert_proportion(counts[value], len(values), proportion)


def read_distinct_keys(sf_dir: str, table: str) -> list[int]:
    return [
        row["key"]
        for row in duckdb_rows(
            sf_dir,
            f"SELECT DISTINCT {generation.TABLE_KEYS[table]} AS key FROM {table}",
        )
    ]


def test_generated_tables_pass_checks_after_daily_increment(store):
    generation.write_dimensions(store, 500, AS_OF.date(), seed=1)
    generation.write_sales(store, store, 500, AS_OF, seed=1)
    new_ids = generation.append_daily_increment(store, AS_OF.date(), seed=1)
    assert new_ids == {
        "dim_customers": range(101, 601),
        "dim_products": range(1050, 1250),
        "dim_stores": range(11, 61),
        "fact_sales": range(501, 50_501),
    }
    verdicts_df = check_tables(
        {table: store.read(table) for table in new_ids}, load_standard_rules()
    )
    assert_rows(verdicts_df, "status", *[("Success",)] * 19)


def test_dirty_tables_fail_exactly_the_targeted_rules(store):
    generation.write_dimensions(store, 200_000, AS_OF.date(), seed=1, dirty=True)
    generation.write_sales(store, store, 3000, AS_OF, seed=1, dirty=True)
    verdicts_df = check_tables(
        {table: store.read(table) for table in generation.TABLE_KEYS},
        load_standard_rules(),
    )
    expected_failures = [
        "customer-email",
        "product-category",
        "store-region",
        "sale-key",
        "sale-quantity",
    ]
    expected_failures += [
        "sale-payment",
        "sale-status",
        "sale-to-customer",
        "sale-to-product",
        "sale-to-store",
    ]
    assert_rows(
        verdicts_df.filter("status = 'Failure'"), "rule_id", *zip(expected_failures)
    )


def test_daily_sales_are_valid_and_have_requested_load_date(spark):
    sales_df = generators.generate_daily_sales(
        spark, range(500), {}, date(2025, 3, 9), seed=1
    )
    assert find_row_problems(sales_df, SALE_VIOLATION_PREDICATES).count() == 0
    assert (
        sales_df.filter("load_ms DIV 86400000 = unix_date(DATE'2025-03-09')").count()
        == 500
    )


def test_foreign_keys_are_sampled_uniformly_from_distinct_parent_keys(
    spark, table, either_join
):
    parents = {"code": table("code string", *[("often",)] * 50, ("once",), (None,))}
    child_df = generators.with_foreign_keys(
        spark.range(2000), parents, KeyedRandom("id", 1)
    )
    assert_proportions([row.code for row in child_df.collect()], ("often", "once"))
    assert_same_table(
        generators.with_foreign_keys(
            spark.range(0, 2000, 1, 7), parents, KeyedRandom("id", 1)
        ),
        child_df,
    )


def test_with_foreign_keys_raises_when_parent_has_no_keys(spark, table):
    with pytest.raises(ValueError, match="no code"):
        generators.with_foreign_keys(
            spark.range(1),
            {"code": table("code string", (None,))},
            KeyedRandom("id", 1),
        )


def test_uuid_keys_preserve_equality_and_nulls(table):
    keys = [
        row.key
        for row in generators.with_uuid_keys(
            table("key int", (1,), (1,), (2,), (None,)), "key"
        ).collect()
    ]
    assert keys[0] == keys[1] == str(uuid.UUID(keys[0])) != keys[2]
    assert keys[3] is None


def test_dimensions_have_expected_sizes_and_attributes(spark, sf_dir):
    rows = synthetic.generate_dimensions(spark, sf_dir).orderBy("id").collect()
    customers, products, stores = (
        [row for row in rows if row.table_name == f"dim_{name}"]
        for name in ("customers", "products", "stores")
    )
    assert [
        [row.id for row in dimension_rows]
        for dimension_rows in (customers, products, stores)
    ] == [[*range(1, 501)], [*range(1000, 1250)], [*range(1, 51)]]
    assert all(row.name and row.base_price is None for row in customers)
    assert all(
        row.name == f"{row.label}_ITEM_{row.id}" and 50 <= row.base_price <= 10_000
        for row in products
    )
    assert all(row.name == f"STORE_{row.id}" for row in stores)
    assert_proportions(
        [row.country for row in customers + stores], generators.COUNTRIES
    )
    for dimension_rows, labels in (
        (customers, generators.SEGMENTS),
        (products, generators.CATEGORIES),
        (stores, generators.REGIONS),
    ):
        assert_proportions([row.label for row in dimension_rows], labels)


def test_sales_have_valid_keys_and_expected_distributions(spark, sf_dir):
    sales = synthetic.generate_fact(spark, sf_dir).collect()
    assert sorted(row.sale_id for row in sales) == [*range(1, 25_001)]
    expected = {
        key: tuple(read_distinct_keys(sf_dir, table))
        for table, key in generation.DIMENSION_KEYS.items()
    } | {
        "quantity": {1: 0.4, 2: 0.3, 3: 0.15, 4: 0.1, 5: 0.04, 10: 0.01},
        "status": {"SUCCESS": 0.9, "PENDING": 0.05, "FAILED": 0.05},
        "payment_method": generators.PAYMENT_METHODS,
        "channel": generators.CHANNELS,
    }
    for column, proportions in expected.items():
        assert_proportions([row[column] for row in sales], proportions)
    prices = [row.unit_price for row in sales]
    assert (
        min(prices),
        statistics.median(prices),
        statistics.pstdev(prices),
    ) == pytest.approx((10, 500, 200), rel=0.02)
    for row in sales:
        assert (row.unit_price, row.total_amount) == (
            round(row.unit_price, 2),
            round(row.quantity * row.unit_price, 2),
        )
        assert (
            AS_OF - timedelta(365) <= row.sale_timestamp < AS_OF
            and not row.sale_timestamp.microsecond
        )


def test_daily_increment_references_existing_and_new_keys(spark, sf_dir):
    sales = synthetic.generate_daily_increment(spark, sf_dir).collect()
    max_sale_id = max(read_distinct_keys(sf_dir, "fact_sales"))
    assert sorted(row.sale_id for row in sales) == [
        *range(max_sale_id + 1, max_sale_id + 50_001)
    ]
    max_ids = {}
    for table, key in generation.DIMENSION_KEYS.items():
        ids = read_distinct_keys(sf_dir, table)
        max_ids[key] = max(ids)
        assert_proportions(
            [row[key] for row in sales],
            (*ids, *range(max(ids) + 1, max(ids) + 1 + generation.DAILY_ROWS[table])),
        )
    for row in sales:
        assert row.new_keys == sum(row[key] > max_id for key, max_id in max_ids.items())
        assert (
            row.sale_timestamp.date() == AS_OF.date()
            and 20 <= row.total_amount <= 20_000
        )


def test_uuid_warehouse_has_expected_defect_rates(spark, sf_dir):
    rows = synthetic.seed_uuid_warehouse(spark, sf_dir).collect()
    table_by_id = {row.id: row.table_name for row in rows}
    assert len(table_by_id) == len(rows) and all(
        str(uuid.UUID(key)) == key for key in table_by_id
    )
    for name, (_, values) in seeding.DIMENSION_CATEGORIES.items():
        proportions = dict.fromkeys(values, 0.97 / len(values)) | {None: 0.03}
        assert_proportions(
            [row.label for row in rows if row.table_name == name], proportions
        )

    sales = [row for row in rows if row.table_name == "fact_sales"]
    parent_keys = generation.DIMENSION_KEYS
    orphans = [
        tuple(
            name
            for name, key in parent_keys.items()
            if table_by_id.get(row[key]) != name
        )
        for row in sales
    ]
    assert_proportions(
        orphans, {(): 0.93} | {(name,): 0.07 / 3 for name in parent_keys}
    )
    assert_proportion(
        sum(row.amount >= 100_000 and row.amount.is_integer() for row in sales),
        len(sales),
        0.05,
    )
    assert all(
        20 <= row.amount <= 20_000 or 100_000 <= row.amount <= 1_000_000
        for row in sales
    )
    future_offsets = [row.sale_ts - AS_OF for row in sales if row.sale_ts >= AS_OF]
    assert_proportion(len(future_offsets), len(sales), 0.03)
    assert all(
        1 <= offset.days <= 365 and not offset.seconds for offset in future_offsets
    )
    assert min(row.sale_ts for row in sales) >= AS_OF.replace(year=AS_OF.year - 2)
