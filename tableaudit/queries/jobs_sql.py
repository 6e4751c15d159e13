"""DuckDB SQL for the jobs' stored output. Omits run IDs, timestamps, messages and estimates where they may vary."""

from tableaudit.queries.history_sql import RUN_TOTALS
from tableaudit.queries.profiles_sql import CLASS_COUNTS_CTE
from tableaudit.queries.retail import FIRST_DAY, LAST_DAY, PEAK_DAY
from tableaudit.queries.shared_sql import (
    LATEST_RUNS_CTES,
    RUN_STATES_CTE,
    cells,
    batch_evaluation_ctes,
)

RUN_PROFILING_SQL = f"""
WITH {cells()}, {CLASS_COUNTS_CTE}
SELECT upper(table_name) AS dataset_name, * EXCLUDE (table_name)
FROM (
    SELECT table_name, column_name, count(*) AS row_count, count(text) / count(*) AS completeness,
           min(number) AS minimum, max(number) AS maximum, avg(number) AS mean
    FROM cells GROUP BY ALL
) JOIN class_counts USING (table_name, column_name)"""

RUN_VALIDATION_SQL = f"""
WITH {batch_evaluation_ctes(PEAK_DAY, PEAK_DAY)}
SELECT dataset_name, rule_id, metric_name, metric_value, status FROM verdicts"""

CONSTRAINT_RESULTS_SQL = f"""
WITH {batch_evaluation_ctes(LAST_DAY, LAST_DAY)}
SELECT 'sales-{LAST_DAY}' AS run_id, rule_id, rule_type, column_name, status, metric_name, metric_value, dataset_name
FROM verdicts WHERE dataset_name = 'FACT_SALES'"""

RUN_ALL_DATASETS_SQL = f"""
WITH {batch_evaluation_ctes(PEAK_DAY, PEAK_DAY)},
swept AS (
    SELECT *, (SELECT max(row_no) FROM cells WHERE table_name = object_name) AS table_rows
    FROM dq_datasets WHERE is_active AND connection_name = 'local')
SELECT dataset_name, 'PROFILING' AS run_type, NULL AS ruleset_id, if(table_rows IS NULL, 'FAILED', 'SUCCESS') AS status,
       table_rows AS total_rows, NULL AS failed_checks, NULL AS failed_rows
FROM swept
UNION ALL
SELECT dataset_name, 'VALIDATION', ruleset_id,
       CASE WHEN table_rows IS NULL THEN 'FAILED' WHEN failures > 0 THEN 'COMPLETED_WITH_ERRORS' ELSE 'SUCCESS' END,
       total_rows, failures,
       if(table_rows IS NULL, NULL, (
           SELECT count(DISTINCT row_no) FROM offences o WHERE o.dataset_name = swept.dataset_name AND is_captured))
FROM swept
JOIN (SELECT DISTINCT dataset_name, ruleset_id FROM rules_in_force) USING (dataset_name)
LEFT JOIN (
    SELECT dataset_name, total_rows, count(*) FILTER (status = 'Failure') AS failures FROM verdicts GROUP BY ALL
) USING (dataset_name)
WHERE primary_key_column != ''"""

BACKFILL_VALIDATION_SQL = f"""
WITH {batch_evaluation_ctes(FIRST_DAY, LAST_DAY)},
days AS (SELECT unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY))::DATE AS batch_date)
SELECT batch_date,
       CASE WHEN count(rule_id) = 0 THEN 'SKIPPED' WHEN bool_or(status = 'Failure') THEN 'COMPLETED_WITH_ERRORS'
            ELSE 'SUCCESS' END AS status,
       coalesce(max(total_rows), 0) AS total_rows, count(rule_id) AS checks,
       count(*) FILTER (status = 'Failure') AS failed_checks,
       coalesce(list_sort(list(DISTINCT rule_id) FILTER (status = 'Failure')), []) AS failed_rule_ids
FROM days LEFT JOIN verdicts USING (batch_date) GROUP BY batch_date"""

QUARANTINE_BAD_ROWS_SQL = f"""
WITH {batch_evaluation_ctes()}
SELECT * EXCLUDE (row_no)
FROM (SELECT *, row_number() OVER (ORDER BY source_row) AS row_no FROM fact_sales source_row)
JOIN (
    SELECT row_no, list(rule_id ORDER BY rule_id) AS rule_ids
    FROM offences JOIN rules_in_force USING (dataset_name, rule_id)
    WHERE dataset_name = 'FACT_SALES' AND level = 'ERROR' GROUP BY row_no
) USING (row_no)"""

LOAD_DAILY_INCREMENT_SQL = f"""
SELECT sale_timestamp::DATE AS sale_day,
       count(*) FILTER (epoch_ms(load_ms) < DATE '{PEAK_DAY}') AS rows_before,
       count(*) FILTER (epoch_ms(load_ms) >= DATE '{PEAK_DAY}') AS rows_added, count(*) AS rows_after
FROM fact_sales WHERE epoch_ms(load_ms) < DATE '{PEAK_DAY}' + 2 GROUP BY 1"""

MERGE_RUN_LEDGER_SQL = f"WITH {RUN_STATES_CTE} SELECT * FROM states"

PUBLISH_QUALITY_REPORT_SQL = f"WITH {LATEST_RUNS_CTES} SELECT dataset_name, run_id, started_at, {RUN_TOTALS} FROM latest run"
