"""Constants and helpers for the retail star schema monitored by the built-in queries."""

from collections.abc import Callable, Iterable
from datetime import date, datetime
from importlib import resources

import yaml
from pyspark.sql import DataFrame, SparkSession

from tableaudit.operators.frames import union_labelled
from tableaudit.rules import Rule, rules_from_config
from tableaudit.session import map_concurrently
from tableaudit.sources.registry import Registry
from tableaudit.sources.stores import FileStore

DATA_TABLES = ("dim_customers", "dim_products", "dim_stores", "fact_sales")

# The quarter covered by the sales data, its highest-volume day, and the as-of timestamp used by queries.
FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2025, 3, 31)
PEAK_DAY = date(2025, 3, 14)
AS_OF = datetime(2025, 4, 1)
# Models and rule suggestions are trained on data before this cutoff and evaluated on the rest.
HOLDOUT_START = datetime(2025, 3, 1)


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return FileStore(spark, sf_dir).read(table)


def read_tables(spark: SparkSession, sf_dir: str, *tables: str) -> list[DataFrame]:
    return [read(spark, sf_dir, table) for table in tables]


def read_data_tables(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return dict(
        zip(
            DATA_TABLES,
            map_concurrently(spark, FileStore(spark, sf_dir).read, DATA_TABLES),
        )
    )


def run_per_table(
    spark: SparkSession,
    sf_dir: str,
    func: Callable[[DataFrame], DataFrame],
    tables: Iterable[str] = DATA_TABLES,
) -> DataFrame:
    """Apply `func` to each table and union the results, adding a `table_name` column."""
    results = map_concurrently(
        spark, lambda table: (table, func(read(spark, sf_dir, table))), tables
    )
    return union_labelled(dict(results), "table_name")


def open_registry(spark: SparkSession, sf_dir: str) -> Registry:
    """Open a registry that uses `sf_dir` as both the catalog store and the 'local' connection."""
    store = FileStore(spark, sf_dir)
    return Registry(store, {"local": store})


def load_standard_rules(rule_type: str | None = None) -> dict[str, list[Rule]]:
    """Load the rules from the standard config, keyed by table and optionally filtered by rule type."""
    config = yaml.safe_load(
        resources.files(__package__).joinpath("retail_rules.yaml").read_text("utf-8")
    )
    rules_by_table = {
        table: [rule for rule in rules if rule_type in (None, rule.rule_type)]
        for table, rules in rules_from_config(config).items()
    }
    return {table: rules for table, rules in rules_by_table.items() if rules}
