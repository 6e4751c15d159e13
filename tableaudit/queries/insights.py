"""Queries for rule suggestions, anomaly detection and model predictions."""

from pyspark.sql import DataFrame, SparkSession

from tableaudit.functions.sql import literal
from tableaudit.functions.times import epoch_millis
from tableaudit.operators import ranges, suggestions
from tableaudit.operators.anomalies import OutlierModel, detect_volume_anomalies
from tableaudit.operators.generators import CHANNELS
from tableaudit.operators.language_model import (
    LanguageModel,
    ModelCallCache,
    suggest_by_model,
)
from tableaudit.operators.rule_documents import parse_log
from tableaudit.operators.rule_types import RuleTypeClassifier, get_labelled_requests
from tableaudit.operators.run_history import get_latest_failures
from tableaudit.queries.retail import (
    FIRST_DAY,
    HOLDOUT_START,
    LAST_DAY,
    run_per_table,
    read,
    read_tables,
)
from tableaudit.schemas import (
    METRICS,
    MODEL_REPLIES,
    RULE_DOCUMENTS,
    RULES,
    RUNS,
    VERDICTS,
)
from tableaudit.session import materialize
from tableaudit.sources.stores import create_scratch_store


def suggest_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest per-column rules that the data tables currently satisfy."""
    return run_per_table(spark, sf_dir, suggestions.suggest_rules)


def suggest_rules_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest rules from sales loaded before March and evaluate them on a holdout set of sales loaded later."""
    sales = read(spark, sf_dir, "fact_sales")
    train_predicate = f"load_ms < {epoch_millis(HOLDOUT_START.date())}"
    return suggestions.evaluate_on_holdout(
        sales.filter(train_predicate), sales.filter(f"NOT {train_predicate}")
    )


def refine_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest a relaxed version of each rule that failed in a dataset's latest run, without modifying the catalog."""
    failures = get_latest_failures(*read_tables(spark, sf_dir, RUNS, VERDICTS))
    return suggestions.relax_rules(read(spark, sf_dir, RULES), failures)


def suggest_rules_by_model(
    spark: SparkSession, sf_dir: str, model: LanguageModel | None = None
) -> DataFrame:
    """Return LLM-suggested rules for each dataset's latest profile, with any errors that would stop them running.

    Responses are read from the call cache, falling back to `model` if none is usable. A dataset that still has no
    usable response gets a row without a rule, and the reason is written to a separate table.
    """
    metrics, cached_calls, runs, check_results = read_tables(
        spark, sf_dir, METRICS, MODEL_REPLIES, RUNS, VERDICTS
    )
    suggested_rules = materialize(
        suggest_by_model(
            metrics,
            get_latest_failures(runs, check_results),
            ModelCallCache(cached_calls, model),
        )
    )
    unanswered_datasets = suggested_rules.filter("reason IS NOT NULL").select(
        "dataset_name", "profile_ts", "reason"
    )
    create_scratch_store(spark, "suggestions").write(
        unanswered_datasets, "unanswered_datasets"
    )
    return suggested_rules.drop("explanation", "reason")


def suggest_range_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest per-store amount bounds at the 1st and 99th percentiles and count the sales outside them."""
    return ranges.compute_percentile_ranges(
        read(spark, sf_dir, "fact_sales"), "store_id", "total_amount"
    )


def suggest_range_clipped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest per-product amount bounds by iterative sigma clipping until no outliers remain."""
    sales = read(spark, sf_dir, "fact_sales").filter("product_id IS NOT NULL")
    return ranges.compute_sigma_clipped_ranges(sales, "product_id", "total_amount")


def daily_volume_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily sales per channel and flag spikes or drops relative to the preceding week."""
    sales = read(spark, sf_dir, "fact_sales")
    volumes = detect_volume_anomalies(
        sales, "sale_timestamp", "channel", CHANNELS, FIRST_DAY, LAST_DAY
    )
    return volumes.withColumnRenamed("day", "sale_day")


def learn_sale_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an unsupervised outlier model on quantity, price and total, and score every sale."""
    features = ["quantity", "unit_price", "total_amount"]
    sales = read(spark, sf_dir, "fact_sales").select("sale_id", *features)
    return OutlierModel.fit(sales, features).score(sales)


def predict_rule_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the rule type of each request from March onward, using a classifier trained on earlier requests."""
    requests = get_labelled_requests(parse_log(read(spark, sf_dir, RULE_DOCUMENTS)))
    examples = materialize(
        requests.selectExpr(
            "doc_id",
            "prompt",
            "actual_type",
            f"received_at < {literal(HOLDOUT_START)} AS is_earlier",
        )
    )
    classifier = RuleTypeClassifier.fit(
        examples.filter("is_earlier"), "prompt", "actual_type"
    )
    holdout = examples.filter(
        "NOT is_earlier" if classifier.labels.row_count else "false"
    )
    return classifier.predict(holdout, "prompt", "predicted_type").select(
        "doc_id", "actual_type", "predicted_type"
    )
