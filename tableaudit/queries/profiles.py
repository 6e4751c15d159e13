"""Queries that profile the data tables or read the stored profile history."""

from pyspark.sql import DataFrame, SparkSession

from tableaudit.functions.times import epoch_millis
from tableaudit.operators import metric_history, profiling
from tableaudit.operators.batches import filter_batch, with_day
from tableaudit.operators.frames import aggregate_by
from tableaudit.operators.profiling import compute_column_statistics
from tableaudit.plans.profiling import IncrementalProfile
from tableaudit.queries.retail import run_per_table, read
from tableaudit.schemas import METRICS
from tableaudit.sources.stores import create_scratch_store

# Tables outside the star schema, some with long string or array columns.
OTHER_TABLES = ("lineitem", "orders", "events", "documents", "embeddings")
TRACKED_COLUMNS = (
    "sale_id",
    "customer_id",
    "product_id",
    "store_id",
    "quantity",
    "total_amount",
)


def profile_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count of each data table."""
    return run_per_table(
        spark, sf_dir, lambda df: aggregate_by(df, row_count="count(1)")
    )


def profile_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each column's fraction of non-null values. Empty strings and NaN count as non-null."""
    return run_per_table(
        spark,
        sf_dir,
        lambda df: compute_column_statistics(df, ["non_null_rows", "completeness"]),
    )


def profile_approx_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each column's approximate distinct count, with a standard error of 5%."""
    return run_per_table(
        spark, sf_dir, lambda df: compute_column_statistics(df, ["approx_distinct"])
    )


def profile_type_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each column's values by inferred type: unknown (null), integral, fractional, boolean or string."""
    type_metrics = ["n_unknown", "n_integral", "n_fractional", "n_boolean", "n_string"]
    return run_per_table(
        spark, sf_dir, lambda df: compute_column_statistics(df, type_metrics)
    )


def profile_min_max_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the min, max and mean of each numeric column with non-null values. NaN sorts above all other values."""
    statistics = run_per_table(
        spark,
        sf_dir,
        lambda df: compute_column_statistics(df, ["minimum", "maximum", "mean"]),
    )
    return statistics.filter("minimum IS NOT NULL")


def profile_stddev(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean and population standard deviation of each numeric column's finite values."""
    return run_per_table(spark, sf_dir, profiling.spread)


def profile_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each data table's full profile in long format, computed in a single scan."""
    return run_per_table(spark, sf_dir, profiling.profile_table)


def profile_any_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile five tables whose schemas are discovered at runtime, using exact distinct counts."""
    return run_per_table(spark, sf_dir, profiling.exact_profile, OTHER_TABLES)


def profile_inferred_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each string column's data type and count the values that do not match it."""
    return run_per_table(spark, sf_dir, profiling.inferred_types)


def profile_daily_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each sale day to produce a time series per column. Rows with null timestamps form one batch."""
    sales = with_day(read(spark, sf_dir, "fact_sales"), "sale_timestamp", "batch_date")
    statistics = [
        "row_count",
        "completeness",
        "approx_distinct",
        "minimum",
        "maximum",
        "mean",
    ]
    return compute_column_statistics(sales, statistics, by=["batch_date"])


def profile_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cumulative sales profile per load day. The last day is ingested separately to simulate a daily job."""
    sales = read(spark, sf_dir, "fact_sales")
    profile = IncrementalProfile(
        create_scratch_store(spark, "incremental"),
        "sales_summaries",
        "load_ms",
        TRACKED_COLUMNS,
    )
    last_day = (
        with_day(aggregate_by(sales, load_ms="max(load_ms)"), "load_ms", "day")
        .first()
        .day
    )
    if last_day:
        profile.take_in(sales.filter(f"load_ms < {epoch_millis(last_day)}"))
        profile.take_in(filter_batch(sales, "load_ms", last_day))
    return profile.read()


def profile_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest stored profile for each dataset."""
    return metric_history.get_latest_profiles(read(spark, sf_dir, METRICS))


def profile_by_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full metric history as one map of metrics per column and snapshot."""
    return metric_history.group_metrics_by_column(read(spark, sf_dir, METRICS))


def profile_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each dataset's latest profile as a nested JSON document, used as input for rule authoring."""
    return metric_history.build_profile_documents(read(spark, sf_dir, METRICS))


def profile_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a readable summary of each column in the latest profiles: type, completeness, cardinality and notes."""
    return metric_history.summarize_profiles(read(spark, sf_dir, METRICS))


def profile_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return column additions, removals and type changes between consecutive profiles."""
    return metric_history.detect_schema_drift(read(spark, sf_dir, METRICS))


def metric_drop_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return columns whose completeness dropped by at least 0.1 between their last two profiles."""
    return metric_history.detect_latest_drops(read(spark, sf_dir, METRICS))
