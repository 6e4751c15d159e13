"""DuckDB SQL for rule suggestions and anomalies with deterministic results. Omits suggested levels and explanations."""

from tableaudit.queries.retail import FIRST_DAY, HOLDOUT_START, LAST_DAY
from tableaudit.queries.shared_sql import (
    FAILED,
    KNOWN_COLUMNS_CTES,
    LATEST_RUNS_CTES,
    REPLY_FIELDS,
    SUPPORTED_TYPES,
    canonical_level,
    canonical_type,
    cells,
    coalesce_field_aliases,
    lacks_parameter,
)


def _rule_proposal_ctes(source: str) -> str:
    return f"""facts AS (
    SELECT table_name, column_name, kind, count(*) AS total, count(text) AS present, count(DISTINCT text) AS variety,
           bool_and(isfinite(number)) AS is_finite, min(number) AS low, max(number) AS high,
           bool_and(regexp_full_match(coalesce(text, ''), '[+-]?[0-9]+')) AS is_digits,
           list_sort(list(DISTINCT text) FILTER (kind = 'text' AND text IS NOT NULL)) AS seen
    FROM {source} GROUP BY ALL),
proposals AS (
    SELECT table_name, column_name, 'COMPLETENESS' AS rule_type, (100 * present // total) / 100 AS threshold
    FROM facts WHERE 5 * present >= 4 * total
    UNION ALL BY NAME
    SELECT table_name, column_name, 'UNIQUENESS' AS rule_type FROM facts WHERE present > 0 AND variety = present
    UNION ALL BY NAME
    SELECT table_name, column_name, 'RANGE' AS rule_type, low AS min_value, high AS max_value FROM facts WHERE is_finite
    UNION ALL BY NAME
    SELECT table_name, column_name, 'NON_NEGATIVE' AS rule_type FROM facts WHERE is_finite AND low >= 0
    UNION ALL BY NAME
    SELECT table_name, column_name, 'DOMAIN' AS rule_type, seen AS allowed_values
    FROM facts WHERE kind = 'text' AND variety BETWEEN 1 AND 10
    UNION ALL BY NAME
    SELECT table_name, column_name, 'PATTERN' AS rule_type, '^[+-]?[0-9]+$' AS pattern
    FROM facts WHERE kind = 'text' AND is_digits)"""


SUGGEST_RULES_SQL = (
    f"WITH {cells()}, {_rule_proposal_ctes('cells')} SELECT * FROM proposals"
)

SUGGEST_RULES_HOLDOUT_SQL = f"""
WITH {cells(["fact_sales"])},
early_rows AS (
    SELECT row_no FROM cells WHERE column_name = 'load_ms' AND number < epoch_ms(TIMESTAMP '{HOLDOUT_START}')),
earlier AS (SELECT * FROM cells SEMI JOIN early_rows USING (row_no)),
later AS (
    SELECT *, count(text) OVER (PARTITION BY column_name, text) AS repeats
    FROM cells ANTI JOIN early_rows USING (row_no)),
{_rule_proposal_ctes('earlier')}
SELECT column_name, rule_type, count(row_no) AS tested_rows,
       count(row_no) FILTER (CASE rule_type
           WHEN 'COMPLETENESS' THEN text IS NULL WHEN 'UNIQUENESS' THEN repeats > 1
           WHEN 'RANGE' THEN number NOT BETWEEN min_value AND max_value WHEN 'NON_NEGATIVE' THEN number < 0
           WHEN 'DOMAIN' THEN NOT list_contains(allowed_values, text)
           ELSE NOT regexp_full_match(coalesce(text, ''), '[+-]?[0-9]+') END) AS offending_rows,
       if(tested_rows > 0 AND (tested_rows - offending_rows) / tested_rows >= coalesce(threshold, 1),
          'Success', 'Failure') AS status
FROM proposals LEFT JOIN later USING (column_name) GROUP BY column_name, rule_type, threshold"""

REFINE_RULES_SQL = f"""
WITH {LATEST_RUNS_CTES},
failures AS (
    SELECT rule_id, metric_name, if(isfinite(metric_value), metric_value, NULL) AS seen
    FROM dq_constraint_results SEMI JOIN latest USING (run_id) WHERE {FAILED}),
changes AS (
    SELECT rule_id,
           min(seen) FILTER (kind = 'COMPLETENESS' AND metric_name = 'Completeness' AND seen < coalesce(threshold, 1))
               AS share,
           min(seen) FILTER (has_bounds AND metric_name = 'Minimum' AND seen < min_value) AS low,
           max(seen) FILTER (has_bounds AND metric_name = 'Maximum' AND seen > max_value) AS high
    FROM (SELECT *, {canonical_type('rule_type')} AS kind, kind IN ('RANGE', 'MIN_VALUE', 'MAX_VALUE') AS has_bounds
          FROM dq_rules)
    JOIN failures USING (rule_id) GROUP BY rule_id)
SELECT rule_id, dataset_name, if(coalesce(share, low, high) IS NULL, 'downgrade', 'loosen') AS action,
       if(action = 'downgrade' AND {canonical_level('r.level')} = 'ERROR', 'WARNING', {canonical_level('r.level')})
           AS level,
       coalesce(share, threshold) AS threshold, coalesce(low, min_value) AS min_value,
       coalesce(high, max_value) AS max_value
FROM changes JOIN dq_rules r USING (rule_id)"""

DAILY_VOLUME_ANOMALIES_SQL = f"""
WITH calendar AS (
    SELECT channel, unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY))::DATE AS sale_day
    FROM (VALUES ('ONLINE'), ('OFFLINE')) channels(channel)),
counts AS (
    SELECT channel, sale_day, count(sale_id) AS row_count
    FROM calendar LEFT JOIN (SELECT *, sale_timestamp::DATE AS sale_day FROM fact_sales) USING (channel, sale_day)
    GROUP BY ALL)
SELECT *, if(count(*) OVER week = 7, quantile_disc(row_count, 0.5) OVER week, NULL) AS baseline,
       CASE WHEN baseline IS NULL THEN 'no_baseline' WHEN row_count > 2 * baseline THEN 'spike'
            WHEN row_count < baseline / 2 THEN 'drop' ELSE 'normal' END AS verdict
FROM counts WINDOW week AS (PARTITION BY channel ORDER BY sale_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""

_EXTRA_PARAMS_EXPRS = ", ".join(
    f"nullif(nullif(rule ->> '{name}', ''), '{{}}')"
    for name in ("params_json", "params")
)

SUGGEST_RULES_BY_MODEL_SQL = f"""
WITH {KNOWN_COLUMNS_CTES}, {LATEST_RUNS_CTES},
failures AS (SELECT dataset_name FROM latest JOIN (SELECT * FROM dq_constraint_results WHERE {FAILED}) USING (run_id)),
snapshots AS (
    SELECT *, (SELECT count(*) FROM failures f WHERE f.dataset_name = s.dataset_name) AS failed_checks
    FROM (SELECT DISTINCT dataset_name, run_ts AS profile_ts FROM newest) s),
calls AS (
    SELECT dataset_name, profile_ts, reply_id,
           try_cast(regexp_extract(body, '(?s)[{{].*[}}]') AS JSON) -> '$.rules[*]' AS rules
    FROM dq_model_replies WHERE error IS NULL AND list_distinct([json_type(r) FOR r IN rules]) = ['OBJECT']
    QUALIFY row_number() OVER (
        PARTITION BY dataset_name, profile_ts ORDER BY model IS DISTINCT FROM 'primary', reply_id DESC) = 1),
proposed AS (
    SELECT dataset_name, profile_ts, reply_id, position, {REPLY_FIELDS},
           try_cast(coalesce({_EXTRA_PARAMS_EXPRS}) AS JSON) AS extras,
           coalesce({coalesce_field_aliases('pattern')}, extras ->> 'pattern') AS pattern,
           extras ->> 'referenced_table' AS referenced_table, extras ->> 'referenced_column' AS referenced_column
    FROM (SELECT *, unnest(rules) AS rule, (generate_subscripts(rules, 1) - 1)::INT AS position FROM calls)),
audited AS (
    SELECT p.* EXCLUDE (extras), [problem FOR problem IN [
        if({lacks_parameter('rule_type', 'len(allowed_values)', 'extras')}, 'missing_parameter', NULL),
        if(rule_type IS DISTINCT FROM 'SIZE_GREATER_THAN' AND name IS NULL, 'unknown_column', NULL),
        if(rule_type IN {SUPPORTED_TYPES}, NULL, 'unsupported_type')] IF problem IS NOT NULL] AS problems
    FROM proposed p LEFT JOIN (SELECT DISTINCT dataset_name, lower(known_column) AS name FROM known) k
        ON k.dataset_name = p.dataset_name AND name = lower(column_name))
SELECT * FROM snapshots LEFT JOIN audited USING (dataset_name, profile_ts)"""
