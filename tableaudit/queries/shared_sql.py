"""DuckDB CTEs and SQL expressions shared by the `_sql` modules."""

from collections.abc import Iterable
from datetime import date

from tableaudit.queries.retail import DATA_TABLES

FAILED = "status IS DISTINCT FROM 'Success'"

SUPPORTED_TYPES = """(
    'COMPLETENESS', 'UNIQUENESS', 'RANGE', 'MIN_VALUE', 'MAX_VALUE', 'NON_NEGATIVE', 'GREATER_OR_EQUAL',
    'LESS_OR_EQUAL', 'PATTERN', 'DOMAIN', 'SIZE_GREATER_THAN', 'FOREIGN_KEY')"""


def canonical_type(expr: str) -> str:
    return f"""CASE upper({expr}) WHEN 'UNIQUE' THEN 'UNIQUENESS' WHEN 'IS_UNIQUE' THEN 'UNIQUENESS'
        WHEN 'REGEX' THEN 'PATTERN' WHEN 'COMPLETENESS_THRESHOLD' THEN 'COMPLETENESS' ELSE upper({expr}) END"""


def canonical_level(expr: str) -> str:
    return f"CASE upper({expr}) WHEN 'WARN' THEN 'WARNING' ELSE coalesce(upper({expr}), 'ERROR') END"


def coalesce_field_aliases(*aliases: str) -> str:
    return f"coalesce({', '.join(f"nullif(nullif(rule ->> '{name}', ''), '[]')" for name in aliases)})"


def _finite_double_expr(expr: str) -> str:
    return f"if(isfinite(try_cast({expr} AS DOUBLE)), try_cast({expr} AS DOUBLE), NULL)"


# Select expressions that extract and normalize the fields of a JSON `rule` in a model response.
REPLY_FIELDS = f"""
    {canonical_type(coalesce_field_aliases('ruleType', 'RULE_TYPE', 'type', 'rule_type'))} AS rule_type,
    {coalesce_field_aliases('column', 'COLUMN_NAME', 'column_name')} AS column_name,
    {canonical_level(coalesce_field_aliases('level', 'LEVEL'))} AS level,
    {_finite_double_expr(coalesce_field_aliases('threshold'))} AS threshold,
    {_finite_double_expr(coalesce_field_aliases('minValue', 'min_value', 'min', 'MIN_VALUE'))} AS min_value,
    {_finite_double_expr(coalesce_field_aliases('maxValue', 'max_value', 'max', 'MAX_VALUE'))} AS max_value,
    try({coalesce_field_aliases('allowedValues', 'allowed_values', 'ALLOWED_VALUES')}::JSON::VARCHAR[]) AS allowed_values"""


def cells(tables: Iterable[str] = DATA_TABLES) -> str:
    """Build the `cells` CTE, which unpivots the tables to one row per value.

    Each row holds the value as `text` and `number`, along with its source row number and sale day.
    """
    unpivot_queries = (
        f"""
        SELECT '{table}' AS table_name, row_no, sale_day, column_name, cell.text AS text,
               CASE WHEN cell.type IN ('INTEGER', 'BIGINT') THEN 'integer' WHEN cell.type = 'DOUBLE' THEN 'floating'
                    WHEN cell.type = 'VARCHAR' THEN 'text' WHEN cell.type LIKE '%]' THEN 'list' ELSE 'time' END AS kind,
               if(kind IN ('integer', 'floating'), try_cast(cell.text AS DOUBLE), NULL) AS number
        FROM (
            SELECT row_number() OVER (ORDER BY source_row) AS row_no,
                   {'sale_timestamp' if table == 'fact_sales' else 'NULL'}::DATE AS sale_day,
                   {{'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))}} AS "\\0"
            FROM {table} source_row)
        UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, sale_day))))"""
        for table in tables
    )
    return f"cells AS MATERIALIZED ({' UNION ALL '.join(unpivot_queries)})"


RUN_STATES_CTE = """states AS (
    SELECT * FROM dq_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY finished_at DESC NULLS LAST) = 1)"""

LATEST_RUNS_CTES = f"""{RUN_STATES_CTE},
latest AS (
    SELECT * FROM states WHERE run_id IN (SELECT run_id FROM dq_constraint_results)
    QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY started_at DESC, run_id DESC) = 1)"""

LATEST_SNAPSHOTS_CTE = """newest AS (
    SELECT DISTINCT * FROM dq_profiling_metrics QUALIFY run_ts = max(run_ts) OVER (PARTITION BY dataset_name))"""

KNOWN_COLUMNS_CTES = f"""{LATEST_SNAPSHOTS_CTE},
known AS (SELECT DISTINCT dataset_name, column_name AS known_column FROM newest WHERE column_name != '*')"""

EFFECTIVE_RULES_CTE = f"""rules_in_force AS (
    SELECT rule_id, dataset_name, {canonical_type('rule_type')} AS rule_type, column_name,
           {canonical_level('level')} AS level, threshold, min_value, max_value, allowed_values, params_json,
           ruleset_id, version
    FROM dq_rules JOIN (
        SELECT * FROM dq_rulesets WHERE is_active
        QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY version DESC, ruleset_id DESC) = 1
    ) USING (ruleset_id, dataset_name))"""


def lacks_parameter(rule_type: str, allowed_value_count: str, params: str) -> str:
    return f"""(({rule_type} = 'RANGE' AND coalesce(min_value, max_value) IS NULL)
        OR ({rule_type} = 'MIN_VALUE' AND min_value IS NULL) OR ({rule_type} = 'MAX_VALUE' AND max_value IS NULL)
        OR ({rule_type} IN ('GREATER_OR_EQUAL', 'LESS_OR_EQUAL', 'SIZE_GREATER_THAN') AND threshold IS NULL)
        OR ({rule_type} = 'DOMAIN' AND coalesce({allowed_value_count}, 0) = 0)
        OR ({rule_type} = 'FOREIGN_KEY'
            AND try(({params} ->> 'referenced_table') || ({params} ->> 'referenced_column')) IS NULL))"""


def batch_evaluation_ctes(start: date | None = None, end: date | None = None) -> str:
    """Build CTEs that evaluate the effective rules per sale day in a date range, or on full tables if none is given.

    Defines `batch_cells`, `offences` (one row per rule and violating row) and `verdicts` (the check results).
    """
    date_filter = (
        f"table_name != 'fact_sales' OR sale_day BETWEEN '{start}' AND '{end}'"
        if start
        else "true"
    )
    return f"""{cells()}, {EFFECTIVE_RULES_CTE},
batch_cells AS (
    SELECT upper(table_name) AS dataset_name, {'sale_day' if start else 'NULL::DATE'} AS batch_date,
           column_name AS cell_column, row_no, text, number
    FROM cells WHERE {date_filter}),
batch_sizes AS (SELECT dataset_name, batch_date, count(DISTINCT row_no) AS total_rows FROM batch_cells GROUP BY ALL),
kinds AS (SELECT DISTINCT upper(table_name) AS dataset_name, column_name AS cell_column, kind FROM cells),
parsed_rules AS (
    SELECT *, lower(column_name) AS cell_column,
           try(allowed_values::JSON::VARCHAR[]) AS allowed,
           coalesce(try(params_json ->> 'pattern'), '.*') AS pattern,
           lower(try(params_json ->> 'referenced_table')) AS parent_table,
           lower(try(params_json ->> 'referenced_column')) AS parent_column,
           CASE WHEN rule_type IN ('RANGE', 'MIN_VALUE') THEN min_value WHEN rule_type = 'NON_NEGATIVE' THEN 0
                WHEN rule_type = 'GREATER_OR_EQUAL' THEN threshold END AS low,
           CASE WHEN rule_type IN ('RANGE', 'MAX_VALUE') THEN max_value
                WHEN rule_type = 'LESS_OR_EQUAL' THEN threshold END AS high
    FROM rules_in_force WHERE dataset_name IN (SELECT dataset_name FROM kinds)),
bound_rules AS MATERIALIZED (
    SELECT r.*, coalesce(CASE
        WHEN rule_type NOT IN {SUPPORTED_TYPES} THEN false
        WHEN rule_type = 'SIZE_GREATER_THAN' THEN threshold IS NOT NULL
        WHEN rule_type IN ('COMPLETENESS', 'UNIQUENESS') THEN kind IS NOT NULL
        WHEN rule_type = 'PATTERN' THEN kind = 'text' AND try(regexp_matches('', pattern)) IS NOT NULL
        WHEN rule_type = 'DOMAIN' THEN kind = 'text' AND len(allowed) > 0
        WHEN rule_type = 'FOREIGN_KEY' THEN kind = (
            SELECT p.kind FROM kinds p WHERE p.dataset_name = upper(parent_table) AND p.cell_column = parent_column)
        ELSE kind IN ('integer', 'floating') AND (rule_type = 'RANGE' OR coalesce(low, high) IS NOT NULL)
        END, false) AS is_sound
    FROM parsed_rules r LEFT JOIN kinds USING (dataset_name, cell_column)),
judged AS MATERIALIZED (
    SELECT rule_id, rule_type, dataset_name, batch_date, row_no, text, number, coalesce(CASE rule_type
        WHEN 'COMPLETENESS' THEN text IS NULL
        WHEN 'UNIQUENESS' THEN count(text) OVER (PARTITION BY rule_id, batch_date, text) > 1
        WHEN 'PATTERN' THEN text IS NULL OR NOT regexp_matches(text, pattern)
        WHEN 'DOMAIN' THEN NOT list_contains(allowed, text)
        WHEN 'FOREIGN_KEY' THEN has_parent IS NULL
        ELSE number < low OR number > high END, false) AS offends
    FROM bound_rules JOIN batch_cells USING (dataset_name, cell_column)
    LEFT JOIN (
        SELECT DISTINCT table_name AS parent_table, column_name AS parent_column, text, true AS has_parent FROM cells
    ) USING (parent_table, parent_column, text)
    WHERE is_sound AND rule_type != 'SIZE_GREATER_THAN'),
offences AS (SELECT *, rule_type IN ('COMPLETENESS', 'RANGE', 'UNIQUENESS') AS is_captured FROM judged WHERE offends),
measured AS (
    SELECT rule_id, batch_date,
           CASE judged.rule_type WHEN 'COMPLETENESS' THEN 'Completeness' WHEN 'UNIQUENESS' THEN 'Uniqueness'
                ELSE 'Compliance' END AS metric_name,
           avg((NOT offends)::INT) FILTER (judged.rule_type != 'UNIQUENESS' OR text IS NOT NULL) AS metric_value,
           count(*) FILTER (offends) AS offending_rows,
           metric_value >= if(judged.rule_type = 'COMPLETENESS', coalesce(threshold, 1), 1) AS passed
    FROM judged JOIN bound_rules USING (rule_id) WHERE judged.rule_type NOT IN ('RANGE', 'MIN_VALUE', 'MAX_VALUE')
    GROUP BY rule_id, batch_date, judged.rule_type, threshold
    UNION ALL
    SELECT rule_id, batch_date, 'Minimum', min(number), count(*) FILTER (number < low), min(number) >= low
    FROM judged JOIN bound_rules USING (rule_id) WHERE judged.rule_type IN ('RANGE', 'MIN_VALUE') AND low IS NOT NULL
    GROUP BY rule_id, batch_date, low
    UNION ALL
    SELECT rule_id, batch_date, 'Maximum', max(number), count(*) FILTER (number > high), max(number) <= high
    FROM judged JOIN bound_rules USING (rule_id) WHERE judged.rule_type IN ('RANGE', 'MAX_VALUE') AND high IS NOT NULL
    GROUP BY rule_id, batch_date, high
    UNION ALL
    SELECT rule_id, batch_date, 'Size', total_rows, 0, total_rows > threshold
    FROM bound_rules JOIN batch_sizes USING (dataset_name) WHERE is_sound AND rule_type = 'SIZE_GREATER_THAN'
    UNION ALL
    SELECT rule_id, batch_date, NULL, NULL, NULL, false
    FROM bound_rules JOIN batch_sizes USING (dataset_name) WHERE NOT is_sound),
verdicts AS (
    SELECT r.dataset_name, m.batch_date, rule_id, rule_type, column_name, level, metric_name, metric_value,
           total_rows, offending_rows, if(passed, 'Success', 'Failure') AS status
    FROM measured m JOIN bound_rules r USING (rule_id)
    JOIN batch_sizes s ON s.dataset_name = r.dataset_name AND s.batch_date IS NOT DISTINCT FROM m.batch_date)"""
