"""DuckDB SQL equivalents of the run history queries."""

from tableaudit.queries.shared_sql import (
    FAILED,
    LATEST_RUNS_CTES,
    EFFECTIVE_RULES_CTE,
    RUN_STATES_CTE,
    canonical_level,
)

# Check and row totals per run. The enclosing query must alias its runs relation as `run`.
RUN_TOTALS = """
    (SELECT count(*) FROM dq_constraint_results v WHERE v.run_id = run.run_id) AS total_checks,
    (SELECT count(*) FROM dq_constraint_results v WHERE v.run_id = run.run_id AND v.status = 'Success')
        AS passed_checks,
    (SELECT count(*) FROM dq_constraint_results v
     WHERE v.run_id = run.run_id AND v.status IS DISTINCT FROM 'Success') AS failed_checks,
    coalesce(total_rows, 0) AS rows_scanned, coalesce(failed_rows, 0) AS rows_failed,
    rows_scanned - rows_failed AS rows_passed"""

_SALES_RUNS_CTES = f"""{RUN_STATES_CTE},
sales_runs AS (
    SELECT (row_number() OVER (ORDER BY started_at DESC, run_id DESC))::INT AS recency, states.*
    FROM states JOIN dq_datasets USING (dataset_name)
    WHERE dataset_name ILIKE '%sales%' OR object_name ILIKE '%sales%')"""

LATEST_RUN_SQL = f"WITH {LATEST_RUNS_CTES} SELECT dataset_name, * EXCLUDE (dataset_name, ruleset_id) FROM latest"

RUN_RESULTS_SQL = f"""
WITH {LATEST_RUNS_CTES}
SELECT dataset_name, run_id, started_at, finished_at, latest.status AS run_status, total_rows, failed_rows, rule_id,
       rule_type, column_name, v.status AS constraint_status, v.message AS constraint_message, metric_name, metric_value
FROM latest JOIN dq_constraint_results v USING (run_id)"""

FAILED_CONSTRAINTS_SQL = f"""
SELECT dataset_name, run_id, rule_type, column_name, constraint_status, constraint_message, metric_name, metric_value
FROM ({RUN_RESULTS_SQL}) WHERE constraint_{FAILED}"""

RUN_OVERVIEW_SQL = f"""
WITH {RUN_STATES_CTE}
SELECT run_id, dataset_name, started_at, upper(status) AS status, {RUN_TOTALS}
FROM states run WHERE run_type = 'VALIDATION'"""

DATASET_PASS_RATE_SQL = f"""
WITH {RUN_STATES_CTE},
totals AS (
    SELECT dataset_name, count(*) AS total_checks, count(*) FILTER (v.{FAILED}) AS failed_checks,
           10000 * (total_checks - failed_checks) // total_checks AS hundredths,
           10000 * (total_checks - failed_checks) % total_checks AS rest
    FROM states JOIN dq_constraint_results v USING (run_id) GROUP BY dataset_name)
SELECT dataset_name, total_checks, failed_checks,
       (hundredths + (2 * rest + hundredths % 2 > total_checks)::INT) / 100 AS pass_rate
FROM totals"""

RUN_STATUS_COUNTS_SQL = f"""
WITH {RUN_STATES_CTE}
SELECT dataset_name, run_type, upper(status) AS status, count(*) AS runs FROM states GROUP BY 1, 2, 3"""

CHECK_BY_SEVERITY_SQL = f"""
WITH {RUN_STATES_CTE}
SELECT run_id, level, dataset_name, dataset_name || '-' || level || '-constraints' AS check_name, count(*) AS checks,
       count(*) FILTER (failed) AS failed_checks, if(bool_or(failed), 'Failure', 'Success') AS status
FROM (
    SELECT run_id, states.dataset_name, {canonical_level('level')} AS level, v.{FAILED} AS failed
    FROM dq_constraint_results v JOIN states USING (run_id) LEFT JOIN dq_rules USING (rule_id))
GROUP BY run_id, level, dataset_name"""

RECENT_RUNS_SQL = f"WITH {_SALES_RUNS_CTES} SELECT * EXCLUDE (ruleset_id) FROM sales_runs WHERE recency <= 5"

LATEST_RUN_BAD_ROWS_SQL = f"""
WITH {_SALES_RUNS_CTES} SELECT * FROM dq_bad_rows WHERE run_id = (SELECT run_id FROM sales_runs WHERE recency = 1)"""

LATEST_RUN_RULE_SUMMARY_SQL = f"""
WITH {_SALES_RUNS_CTES}
SELECT rule_id, status, r.rule_type, r.column_name, count(*) AS result_count
FROM dq_constraint_results JOIN dq_rules r USING (rule_id)
WHERE run_id = (SELECT run_id FROM sales_runs WHERE recency = 1) GROUP BY ALL"""

BAD_ROWS_FOR_RUN_SQL = f"""
WITH {LATEST_RUNS_CTES}
SELECT dataset_name, run_id, rule_id,
       (row_number() OVER (
           PARTITION BY run_id, rule_id ORDER BY primary_key NULLS LAST, row_json, violation_msg, created_at
       ))::INT AS row_no,
       primary_key, row_json, violation_msg, created_at
FROM dq_bad_rows JOIN latest USING (dataset_name, run_id) QUALIFY row_no <= 100"""

RECURRING_BAD_ROWS_SQL = """
WITH recurring AS (
    SELECT dataset_name, rule_id, primary_key, count(DISTINCT run_id) AS runs, min(created_at) AS first_seen,
           max(created_at) AS last_seen, last(row_json ORDER BY created_at, row_json) AS latest_json
    FROM dq_bad_rows WHERE primary_key IS NOT NULL GROUP BY ALL HAVING runs > 1)
SELECT recurring.* EXCLUDE (latest_json), lower(r.column_name) AS column_name,
       try(json_extract_string(latest_json, '/' || lower(r.column_name))) AS latest_value
FROM recurring LEFT JOIN dq_rules r USING (rule_id)"""

RULE_FAILURE_STREAKS_SQL = f"""
WITH {RUN_STATES_CTE},
outcomes AS (
    SELECT dataset_name, rule_id, run_id, started_at, bool_or(v.{FAILED}) AS failed
    FROM states JOIN dq_constraint_results v USING (run_id) WHERE rule_id != '' GROUP BY ALL),
placed AS (
    SELECT *, row_number() OVER series AS place, lead(started_at) OVER series AS next_started_at,
           row_number() OVER (PARTITION BY dataset_name, rule_id, failed ORDER BY started_at, run_id) AS place_in_kind
    FROM outcomes WINDOW series AS (PARTITION BY dataset_name, rule_id ORDER BY started_at, run_id))
SELECT dataset_name, rule_id, arg_min(run_id, place) AS first_run_id, min(started_at) AS first_failed_at,
       max(started_at) AS last_failed_at, count(*) AS failed_runs, last(next_started_at ORDER BY place) AS recovered_at
FROM placed WHERE failed GROUP BY dataset_name, rule_id, place - place_in_kind"""

DATASETS_WITH_HISTORY_SQL = """
SELECT dataset_name, profiled IS NOT NULL AS has_metrics, judged IS NOT NULL AS has_verdicts
FROM (SELECT DISTINCT dataset_name, true AS profiled FROM dq_profiling_metrics)
FULL JOIN (SELECT DISTINCT dataset_name, true AS judged FROM dq_runs SEMI JOIN dq_constraint_results USING (run_id))
USING (dataset_name)"""

UPSTREAM_FAILURES_SQL = f"""
WITH RECURSIVE {RUN_STATES_CTE}, {EFFECTIVE_RULES_CTE},
edges AS (
    SELECT DISTINCT dataset_name AS child, upper(try(params_json ->> 'referenced_table')) AS parent
    FROM rules_in_force WHERE rule_type = 'FOREIGN_KEY'),
last_finished AS (
    SELECT * FROM states WHERE run_type = 'VALIDATION' AND finished_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY started_at DESC, run_id DESC) = 1),
paths AS (
    SELECT DISTINCT [child] AS path FROM edges
    UNION ALL
    SELECT list_append(path, parent) FROM paths JOIN edges ON child = path[-1] WHERE NOT list_contains(path, parent))
SELECT path[1] AS dataset_name, path[-1] AS upstream_dataset, min(len(path) - 1)::INT AS hops, run_id AS upstream_run_id
FROM paths JOIN last_finished ON last_finished.dataset_name = path[-1]
WHERE len(path) > 1 AND upper(status) IN ('COMPLETED_WITH_ERRORS', 'FAILED') GROUP BY 1, 2, 4"""

OVERLAPPING_RUNS_SQL = f"""
WITH {RUN_STATES_CTE},
spans AS (
    SELECT run_id, dataset_name, run_type, started_at,
           coalesce(finished_at, started_at + INTERVAL 900 SECOND) AS ended_at
    FROM states),
pairs AS (
    SELECT a.run_id, b.run_id AS other,
           epoch_us(least(a.ended_at, b.ended_at)) - epoch_us(greatest(a.started_at, b.started_at)) AS shared
    FROM spans a JOIN spans b USING (dataset_name) WHERE a.run_id != b.run_id AND shared > 0)
SELECT spans.*, count(other) AS overlap_count, first(other ORDER BY shared DESC, other) AS longest_run_id,
       max(shared) AS longest_overlap_us
FROM spans LEFT JOIN pairs USING (run_id) GROUP BY ALL"""

RUNS_WITH_PROFILES_SQL = f"""
WITH {RUN_STATES_CTE},
sizes AS (SELECT * FROM dq_profiling_metrics WHERE column_name = '*' AND metric_name = 'Size')
SELECT run_id, run.dataset_name, started_at, total_rows, run_ts AS profile_ts, metric_value AS profiled_rows
FROM states run LEFT JOIN sizes ON sizes.dataset_name = run.dataset_name AND run_ts <= started_at
WHERE run_type = 'VALIDATION' QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY run_ts DESC) = 1"""
