"""Table scans and transfers between stores and file formats."""

from pyspark.sql import DataFrame, SparkSession

from tableaudit.functions.sql import literal
from tableaudit.operators.batches import filter_batch
from tableaudit.queries.retail import PEAK_DAY, read_data_tables, open_registry, read
from tableaudit.schemas import RUNS, SCHEMAS, VERDICTS
from tableaudit.session import map_concurrently, new_scratch_path
from tableaudit.sources.stores import TableStore, open_store, create_scratch_store
from tableaudit.sources.text_files import read_csv, write_csv, write_json_lines


def table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Open a store by format and location and read the sales table by name."""
    return open_store(spark, "parquet", sf_dir).read("fact_sales")


def dataset_scan(
    spark: SparkSession, sf_dir: str, dataset: str = "mailing_list"
) -> DataFrame:
    """Read the table registered for a dataset. The dataset name is case-insensitive."""
    registry = open_registry(spark, sf_dir)
    return registry.read(registry.get(dataset))


def batch_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter sales to the peak day using the dataset's registered batch column."""
    registry = open_registry(spark, sf_dir)
    dataset = registry.get("FACT_SALES")
    return filter_batch(registry.read(dataset), dataset.batch_column, PEAK_DAY)


def table_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the run log's profiling rows and then its remaining rows to a new table, and return that table."""
    runs = read(spark, sf_dir, RUNS).drop("failed_checks")
    store = create_scratch_store(spark, "append")
    for condition in ("run_type <=> 'PROFILING'", "NOT run_type <=> 'PROFILING'"):
        store.write(runs.filter(condition), "ledger_archive")
    return store.read("ledger_archive")


def connector_round_trip(
    spark: SparkSession,
    sf_dir: str,
    store: TableStore | None = None,
    table: str = "sales",
) -> DataFrame:
    """Overwrite a table in `store` with the online sales, append the remaining sales, and read it back.

    Accepts any store returned by `open_store`. Defaults to an ORC store in a new scratch directory.
    """
    sales = read(spark, sf_dir, "fact_sales")
    store = store or open_store(spark, "orc", new_scratch_path(spark, "round-trip"))
    store.write(sales.filter("channel <=> 'ONLINE'"), table, "overwrite")
    store.write(sales.filter("NOT channel <=> 'ONLINE'"), table)
    return store.read(table)


def csv_export(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Export each data table to its own CSV directory and read back the customers table."""
    tables, folder = read_data_tables(spark, sf_dir), folder or new_scratch_path(
        spark, "csv"
    )
    map_concurrently(
        spark, lambda name: write_csv(tables[name], f"{folder}/{name}"), tables
    )
    return read_csv(spark, f"{folder}/dim_customers", tables["dim_customers"].schema)


def json_export(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all check results as JSON Lines and read them back with each record's key count."""
    folder = folder or new_scratch_path(spark, "json")
    write_json_lines(read(spark, sf_dir, VERDICTS), folder)
    return spark.read.text(folder).selectExpr(
        f"inline(array(from_json(value, {literal(SCHEMAS[VERDICTS])})))",
        "size(json_object_keys(value)) AS key_count",
    )
