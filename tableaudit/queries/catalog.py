"""Rule catalog views, and jobs that ingest rule documents into a scratch copy of the catalog."""

from pyspark.sql import DataFrame, SparkSession

from tableaudit.operators import catalog, rule_documents
from tableaudit.operators.authoring import TemplateRuleAuthor, author_rules
from tableaudit.operators.column_matching import ColumnIndex
from tableaudit.operators.frames import with_sql_columns
from tableaudit.operators.metric_history import get_known_columns
from tableaudit.operators.suggestions import (
    relaxed_rules_to_proposals,
    suggestions_to_proposals,
)
from tableaudit.plans.rule_intake import RuleCatalog, export_configs
from tableaudit.plans.vetting import LiveSchemas
from tableaudit.queries import insights
from tableaudit.queries.retail import read_data_tables, open_registry, read, read_tables
from tableaudit.schemas import DATASETS, METRICS, RULE_DOCUMENTS, RULES, RULESETS
from tableaudit.session import run_concurrently, materialize
from tableaudit.sources.stores import FileStore, create_scratch_store


def active_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the registry's active datasets, numbered in name order."""
    return catalog.get_active_datasets(read(spark, sf_dir, DATASETS))


def active_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rules of every active ruleset."""
    return catalog.get_active_rules(*read_tables(spark, sf_dir, RULES, RULESETS))


def effective_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the effective rules for every dataset, in canonical form."""
    return catalog.get_effective_rules(*read_tables(spark, sf_dir, RULES, RULESETS))


def rules_by_dataset(
    spark: SparkSession, sf_dir: str, term: str = "sales"
) -> DataFrame:
    """Return rules for datasets whose name or table name contains `term`, active and newest first."""
    return catalog.search_by_dataset(
        *read_tables(spark, sf_dir, RULES, RULESETS, DATASETS), term
    )


def rules_by_type_and_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the uniqueness rules on `sale_id` for any sales dataset, newest first."""
    return catalog.search_by_terms(
        read(spark, sf_dir, RULES),
        rule_type="unique",
        column="sale_id",
        dataset="sales",
    )


def rules_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rules that cannot run because of an unsupported type, an unknown column or a missing parameter."""
    return catalog.audit_rules(
        read(spark, sf_dir, RULES), _load_profiled_columns(spark, sf_dir)
    )


def rules_heal_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each misspelled rule column with the best fuzzy match in its dataset, if one is similar enough."""
    resolved = _load_profiled_columns(spark, sf_dir).resolve(read(spark, sf_dir, RULES))
    return resolved.filter("is_misspelled").selectExpr(
        "rule_id",
        "dataset_name",
        "column_name",
        "resolved_column AS healed_column",
        "similarity",
    )


def rule_log_recent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five latest authoring-log entries for each dataset. Corrupt lines are skipped."""
    latest = rule_documents.get_latest_entries(
        rule_documents.parse_log_entries(read(spark, sf_dir, RULE_DOCUMENTS))
    )
    return latest.selectExpr(
        "dataset",
        "recency",
        "doc_id",
        "received_at",
        "prompt",
        "rules.type AS rule_types",
    )


def rules_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the approved, valid multi-table configurations into one row per rule or foreign key."""
    configs = read(spark, sf_dir, RULE_DOCUMENTS).filter("kind = 'config' AND approved")
    return rule_documents.extract_config_constraints(
        rule_documents.parse_configs(configs)
    )


def rules_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize the rules from all parseable assistant replies for review, regardless of approval."""
    replies = read(spark, sf_dir, RULE_DOCUMENTS).filter("kind = 'reply'")
    rules = rule_documents.extract_reply_rules(rule_documents.parse_replies(replies))
    return with_sql_columns(rules, params_json=catalog.parameters_json_sql(rules)).drop(
        "params"
    )


def export_rule_config(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate all configurations, export the valid ones' constraints as JSON and store the rejection reasons."""
    store = create_scratch_store(spark, "constraints")
    result = export_configs(
        read(spark, sf_dir, RULE_DOCUMENTS), f"{store.folder}/constraints"
    )
    store.write(result.rejected, "rejected_documents")
    return result.rules


def ensure_default_rulesets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ensure every registered dataset has a default ruleset. Returns all rulesets, with new ones flagged `added`."""
    rule_catalog = _create_scratch_catalog(spark, sf_dir, RULESETS)
    new_rulesets = rule_catalog.ensure_default_rulesets(read(spark, sf_dir, DATASETS))
    rulesets = rule_catalog.store.read(RULESETS).select(
        "ruleset_id", "dataset_name", "version", "is_active", "description"
    )
    return rulesets.join(
        new_rulesets.selectExpr("ruleset_id", "true AS added"), "ruleset_id", "left"
    ).fillna({"added": False})


def rules_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge approved authoring-log entries into the catalog. Returns the newly inserted rules."""
    return _create_scratch_catalog(spark, sf_dir, RULES, RULESETS).merge_log(
        read(spark, sf_dir, RULE_DOCUMENTS)
    )


def save_suggested_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the rules from approved assistant replies and any rejection reasons. Returns the accepted rules."""
    rule_catalog = _create_scratch_catalog(spark, sf_dir, RULES, RULESETS)
    result = rule_catalog.save_replies(read(spark, sf_dir, RULE_DOCUMENTS))
    rule_catalog.store.write(result.rejected, "rejected_documents")
    return result.rules.drop("explanation", "params")


def apply_authored_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Auto-correct, validate and merge approved log entries, and store the messages. Returns each entry's outcome."""
    rule_catalog, columns = run_concurrently(
        spark,
        lambda: _create_scratch_catalog(spark, sf_dir, RULES, RULESETS),
        lambda: _load_profiled_columns(spark, sf_dir),
    )
    review = rule_catalog.apply_log(read(spark, sf_dir, RULE_DOCUMENTS), columns)
    rule_catalog.store.write(review.messages, "rule_messages")
    return review.outcomes


def author_rules_from_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each natural-language request in the log into validated rules, or report the rejection reason."""
    entries, columns = run_concurrently(
        spark,
        lambda: materialize(
            rule_documents.parse_log_entries(read(spark, sf_dir, RULE_DOCUMENTS))
        ),
        lambda: _load_profiled_columns(spark, sf_dir),
    )
    author = TemplateRuleAuthor(entries, read(spark, sf_dir, METRICS), columns)
    requests = entries.filter("prompt IS NOT NULL").selectExpr(
        "doc_id", "upper(dataset) AS dataset_name", "prompt"
    )
    return author_rules(requests, author, columns, max_refinements=1)


def adopt_rule_proposals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save suggested rules (at ERROR level) and refined rules that relax a bound, then run them on their tables."""
    rule_catalog, suggested_rules, relaxed_rules = run_concurrently(
        spark,
        lambda: _create_scratch_catalog(spark, sf_dir, RULES, RULESETS),
        lambda: insights.suggest_rules(spark, sf_dir),
        lambda: insights.refine_rules(spark, sf_dir),
    )
    proposals = with_sql_columns(
        suggestions_to_proposals(suggested_rules), level="'ERROR'", approved="true"
    ).unionByName(
        with_sql_columns(
            relaxed_rules_to_proposals(relaxed_rules, read(spark, sf_dir, RULES)),
            approved="action != 'downgrade'",
        ),
        allowMissingColumns=True,
    )
    return rule_catalog.try_out(
        rule_catalog.adopt(proposals), read_data_tables(spark, sf_dir)
    ).drop("rule_id")


def vet_rules_live_schema(
    spark: SparkSession, sf_dir: str, heal: bool = True
) -> DataFrame:
    """Validate stored and authored rules against current local table schemas. `heal` fuzzy-matches unknown columns."""
    rule_columns = ["dataset_name", "rule_type", "column_name"]
    stored_rules = read(spark, sf_dir, RULES).selectExpr(
        "'catalog' AS origin", "rule_id AS rule_ref", *rule_columns
    )
    authored_rules = rule_documents.extract_log_rules(
        rule_documents.parse_log_entries(read(spark, sf_dir, RULE_DOCUMENTS))
    )
    rules = stored_rules.union(
        authored_rules.selectExpr(
            "'log'", "concat(doc_id, ':', position)", *rule_columns
        )
    )
    return (
        LiveSchemas(open_registry(spark, sf_dir))
        .vet(rules, heal)
        .drop("rule_type", "column_name", "message")
    )


def _load_profiled_columns(spark: SparkSession, sf_dir: str) -> ColumnIndex:
    return ColumnIndex(get_known_columns(read(spark, sf_dir, METRICS)))


def _create_scratch_catalog(
    spark: SparkSession, sf_dir: str, *tables: str
) -> RuleCatalog:
    return RuleCatalog(
        create_scratch_store(spark, "catalog").copy_from(
            FileStore(spark, sf_dir), *tables
        )
    )
