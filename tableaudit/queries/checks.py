"""Data quality checks on full tables, and queries for the values and rows that violate them."""

from collections import ChainMap
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tableaudit.functions.sql import literal
from tableaudit.functions.times import from_epoch_millis
from tableaudit.operators import diagnostics
from tableaudit.operators.batches import filter_batch
from tableaudit.operators.bloom import prune_parents
from tableaudit.operators.checks import (
    Check,
    bind_rules,
    check_table,
    check_tables,
    evaluate_checks,
)
from tableaudit.operators.frames import union_labelled
from tableaudit.operators.generators import CHANNELS
from tableaudit.operators.offenders import CAPTURED_TYPES, ViolationFinder
from tableaudit.plans import rule_files
from tableaudit.queries.retail import (
    DATA_TABLES,
    PEAK_DAY,
    read_data_tables,
    open_registry,
    read,
    load_standard_rules,
)
from tableaudit.rules import CONFIG_CHECKS, Rule
from tableaudit.schemas import RULE_DOCUMENTS
from tableaudit.session import map_concurrently
from tableaudit.sources.registry import Dataset

UNIQUE_COLUMNS = {
    "fact_sales": ("sale_id", "customer_id", "store_id"),
    "dim_customers": ("email",),
    "dim_stores": ("store_id",),
}

STORE_RULES = (
    Rule("lowest-price", "MIN_VALUE", "unit_price", min_value=10),
    Rule("highest-amount", "MAX_VALUE", "total_amount", max_value=50_000),
    Rule("quantity-sign", "NON_NEGATIVE", "quantity"),
    Rule("amount-floor", "GREATER_OR_EQUAL", "total_amount", threshold=0.01),
    Rule("price-ceiling", "LESS_OR_EQUAL", "unit_price", threshold=20_000),
    Rule("enough-sales", "SIZE_GREATER_THAN", threshold=10),
)

# Totals have a tolerance of half a cent. A NaN difference compares as greater, so it counts as a violation.
SALE_VIOLATION_PREDICATES = {
    "inconsistent_total": "abs(total_amount - quantity * unit_price) > 0.005D",
    "future_date": f"sale_timestamp > {from_epoch_millis('load_ms')}",
}


def check_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the 19 standard rules on the star schema and report each rule's status and violation count."""
    check_names = {rule_type: check for check, rule_type in CONFIG_CHECKS.items()} | {
        "FOREIGN_KEY": "foreign_key"
    }
    return check_tables(
        read_data_tables(spark, sf_dir), load_standard_rules()
    ).selectExpr(
        "table_name",
        "column_name",
        f"{literal(check_names)}[rule_type] AS check_name",
        "offending_rows",
        "metric_value",
        "status",
    )


def check_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate catalog rules that require a column's non-null ratio to meet a threshold."""
    return _evaluate_catalog_rules(spark, sf_dir, "COMPLETENESS")


def check_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate catalog range rules, returning one result per specified bound."""
    return _evaluate_catalog_rules(spark, sf_dir, "RANGE")


def check_min_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate catalog rules on a column's minimum value."""
    return _evaluate_catalog_rules(spark, sf_dir, "MIN_VALUE")


def check_max_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate catalog rules on a column's maximum value."""
    return _evaluate_catalog_rules(spark, sf_dir, "MAX_VALUE")


def check_pattern(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate catalog rules that require every value to contain a regex match."""
    return _evaluate_catalog_rules(spark, sf_dir, "PATTERN")


def check_non_negative(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate catalog rules that require every value to be non-negative."""
    return _evaluate_catalog_rules(spark, sf_dir, "NON_NEGATIVE")


def check_greater_or_equal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate catalog rules that require every value to be greater than or equal to a threshold."""
    return _evaluate_catalog_rules(spark, sf_dir, "GREATER_OR_EQUAL")


def check_less_or_equal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate catalog rules that require every value to be less than or equal to a threshold."""
    return _evaluate_catalog_rules(spark, sf_dir, "LESS_OR_EQUAL")


def check_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate catalog rules that require a table's row count to exceed a threshold."""
    return _evaluate_catalog_rules(spark, sf_dir, "SIZE_GREATER_THAN")


def check_missing_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate all active rules. An invalid rule (`is_broken`, e.g. a missing column) fails while the rest run."""
    return _evaluate_catalog_rules(spark, sf_dir).selectExpr(
        "*", "metric_name IS NULL AS is_broken"
    )


def check_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report uniqueness metrics for five columns, including heavily skewed keys."""
    reports = {
        table: diagnostics.build_uniqueness_report(read(spark, sf_dir, table), columns)
        for table, columns in UNIQUE_COLUMNS.items()
    }
    return union_labelled(reports, "table_name")


def check_domain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find values outside the allowed sets of the standard domain rules and the sales channel rule."""
    rules = load_standard_rules("DOMAIN")
    rules["fact_sales"].append(
        Rule("sale-channel", "DOMAIN", "channel", allowed_values=CHANNELS)
    )

    def find_violations(table: str) -> tuple[str, DataFrame]:
        df = read(spark, sf_dir, table)
        return table, diagnostics.find_violating_values(
            df, bind_rules(df, rules[table])
        ).drop("rule_id")

    return union_labelled(
        dict(map_concurrently(spark, find_violations, rules)), "table_name"
    )


def check_foreign_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orphan customer, product and store keys in the sales table."""
    tables = read_data_tables(spark, sf_dir)
    sales = tables["fact_sales"]
    checks = bind_rules(sales, load_standard_rules("FOREIGN_KEY")["fact_sales"], tables)
    orphan_keys = diagnostics.find_orphan_keys(sales, checks, "sale_timestamp").drop(
        "rule_id"
    )
    return orphan_keys.withColumnsRenamed(
        {"first_seen": "first_sale", "last_seen": "last_sale"}
    )


def check_batch_foreign_keys(
    spark: SparkSession, sf_dir: str, batch_date: date = PEAK_DAY
) -> DataFrame:
    """Validate a daily batch's foreign keys against the full dimensions, pruned by Bloom filters on the batch keys."""
    tables = read_data_tables(spark, sf_dir)
    batch = filter_batch(tables["fact_sales"], "sale_timestamp", batch_date)
    checks = bind_rules(batch, load_standard_rules("FOREIGN_KEY")["fact_sales"], tables)
    results = evaluate_checks(batch, prune_parents(batch, checks, min_parent_bytes=0))
    return results.select(
        "column_name", "total_rows", "offending_rows", "metric_value", "status"
    )


def check_bounds_by_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the bound and size checks per store to locate the source of invalid values."""
    results = check_table(
        read(spark, sf_dir, "fact_sales"), STORE_RULES, by=["store_id"]
    )
    return results.select("store_id", "rule_type", "metric_value", "status")


def check_row_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sales whose total differs from quantity times price, or whose timestamp is after their load time."""
    sales = read(spark, sf_dir, "fact_sales")
    columns = [
        "sale_id",
        "sale_timestamp",
        "load_ms",
        "quantity",
        "unit_price",
        "total_amount",
    ]
    return diagnostics.find_row_problems(
        sales.select(columns), SALE_VIOLATION_PREDICATES
    )


def run_rule_files(
    spark: SparkSession, sf_dir: str, rule_file: str | None = None
) -> DataFrame:
    """Validate active tables against all submitted rule files, or a local `rule_file`. Invalid files are rejected."""
    if rule_file:
        files = rule_files.read_rule_file(spark, rule_file)
    else:
        files = read(spark, sf_dir, RULE_DOCUMENTS).filter("kind = 'config'")
    return rule_files.run_rule_files(open_registry(spark, sf_dir), files)


def bad_rows_capture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 100 violating rows for each active completeness, range and uniqueness rule."""
    return _run_per_dataset(
        spark,
        sf_dir,
        lambda df, checks, key: ViolationFinder(df, checks).sample(key),
        *CAPTURED_TYPES,
    )


def bad_rows_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all rows outside the bounds of an active range rule. Nulls do not count as violations."""
    return _run_per_dataset(spark, sf_dir, _get_all_bad_rows, "RANGE")


def bad_rows_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all rows with a null in the column of an active completeness rule, even if its threshold is met."""
    return _run_per_dataset(spark, sf_dir, _get_all_bad_rows, "COMPLETENESS")


def bad_rows_duplicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all rows with a duplicate sale ID. A `versions` count of 1 means the sale was redelivered unchanged."""
    return diagnostics.find_duplicate_rows(
        read(spark, sf_dir, "fact_sales"), "sale_id", ignoring=["load_ms"]
    )


def _get_all_bad_rows(df: DataFrame, checks: list[Check], key: str) -> DataFrame:
    return ViolationFinder(df, checks).listing(key)


def _evaluate_catalog_rules(
    spark: SparkSession, sf_dir: str, *rule_types: str
) -> DataFrame:
    return _run_per_dataset(
        spark, sf_dir, lambda df, checks, _: evaluate_checks(df, checks), *rule_types
    ).drop("message")


def _run_per_dataset(
    spark: SparkSession,
    sf_dir: str,
    job: Callable[[DataFrame, list[Check], str], DataFrame],
    *rule_types: str,
) -> DataFrame:
    """Call `job` with each full dataset, its bound active rules and its key column, then union the results.

    Rules are filtered to `rule_types` if any are given. As in a validation run, datasets with no registry entry,
    key column or matching rules are skipped.
    """
    registry = open_registry(spark, sf_dir)

    def process_dataset(dataset: Dataset) -> dict[str, DataFrame]:
        rules = [
            rule
            for rule in registry.rules_in_force(dataset)
            if not rule_types or rule.rule_type in rule_types
        ]
        if not rules or not dataset.key_column:
            return {}
        df = registry.read(dataset)
        return {dataset.name: job(df, registry.bind(df, rules), dataset.key_column)}

    results = ChainMap(
        *map_concurrently(spark, process_dataset, registry.find(DATA_TABLES))
    )
    return union_labelled(
        results or {"": job(spark.range(0), [], "id")}, "dataset_name"
    )
