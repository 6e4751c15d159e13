"""Schemas of the metadata tables. Timestamps are stored in UTC without a time zone."""

DATASETS = "dq_datasets"
RULESETS = "dq_rulesets"
RULES = "dq_rules"
RULE_DOCUMENTS = "dq_rule_documents"
MODEL_REPLIES = "dq_model_replies"
RUNS = "dq_runs"
VERDICTS = "dq_constraint_results"
BAD_ROWS = "dq_bad_rows"
METRICS = "dq_profiling_metrics"

SCHEMAS = {
    DATASETS: """
        dataset_name string, source_type string, connection_name string, object_name string, description string,
        is_active boolean, created_by string, created_at timestamp_ntz, updated_at timestamp_ntz,
        primary_key_column string, batch_column string""",
    RULESETS: """
        ruleset_id string, dataset_name string, version int, is_active boolean, prompt_text string,
        description string, created_by string, created_at timestamp_ntz""",
    RULES: """
        rule_id string, ruleset_id string, dataset_name string, rule_type string, column_name string,
        level string, threshold double, min_value double, max_value double, allowed_values string,
        params_json string, created_at timestamp_ntz""",
    RULE_DOCUMENTS: """
        doc_id bigint, kind string, dataset_name string, approved boolean, body string,
        received_at timestamp_ntz""",
    MODEL_REPLIES: """
        reply_id bigint, dataset_name string, profile_ts timestamp_ntz, model string, error string, body string,
        replied_at timestamp_ntz""",
    RUNS: """
        run_id string, dataset_name string, ruleset_id string, run_type string, started_at timestamp_ntz,
        finished_at timestamp_ntz, status string, total_rows bigint, failed_rows bigint, message string,
        failed_checks bigint""",
    VERDICTS: """
        run_id string, rule_id string, rule_type string, column_name string, status string, message string,
        metric_name string, metric_value double, created_at timestamp_ntz""",
    BAD_ROWS: """
        run_id string, dataset_name string, rule_id string, primary_key string, row_json string,
        violation_msg string, created_at timestamp_ntz""",
    METRICS: """
        dataset_name string, column_name string, metric_name string, metric_value double, run_ts timestamp_ntz""",
}

# Sentinel `column_name` value for table-level metrics.
WHOLE_TABLE = "*"


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string like those above, in order."""
    return [field.split()[0] for field in schema.split(",")]
