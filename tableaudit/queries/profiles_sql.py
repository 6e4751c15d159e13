"""The profiles in DuckDB SQL. Where a query estimates `approx_distinct`, the SQL has `exact_distinct`."""

from tableaudit.queries.profiles import OTHER_TABLES, TRACKED_COLUMNS
from tableaudit.queries.shared_sql import LATEST_SNAPSHOTS_CTE, cells

CLASS_COUNTS_CTE = """class_counts AS (
    SELECT table_name, column_name, count(*) FILTER (class = 'unknown') AS n_unknown,
           count(*) FILTER (class = 'integral') AS n_integral, count(*) FILTER (class = 'fractional') AS n_fractional,
           count(*) FILTER (class = 'boolean') AS n_boolean, count(*) FILTER (class = 'string') AS n_string
    FROM (
        SELECT *, CASE
            WHEN text IS NULL THEN 'unknown'
            WHEN kind = 'floating' THEN 'fractional'
            WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN 'integral'
            WHEN regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'fractional'
            WHEN text IN ('true', 'false') THEN 'boolean'
            ELSE 'string' END AS class
        FROM cells)
    GROUP BY ALL)"""

_MAJORITY_TYPE_EXPR = """CASE greatest(n_string, n_integral, n_fractional, n_boolean, 0)
    WHEN 0 THEN 'Unknown' WHEN n_string THEN 'String' WHEN n_integral THEN 'Integral'
    WHEN n_fractional THEN 'Fractional' ELSE 'Boolean' END"""

_STORED_CLASS_COUNTS = ", ".join(
    f"max(metric_value) FILTER (metric_name = 'Histogram.abs.{name}' AND isfinite(metric_value)) AS n_{name.lower()}"
    for name in ("String", "Integral", "Fractional", "Boolean")
)

PROFILE_SIZE_SQL = f"WITH {cells()} SELECT table_name, max(row_no) AS row_count FROM cells GROUP BY ALL"

PROFILE_COMPLETENESS_SQL = f"""
WITH {cells()}
SELECT table_name, column_name, count(text) AS non_null_rows, count(text) / count(*) AS completeness
FROM cells GROUP BY ALL"""

PROFILE_APPROX_DISTINCT_SQL = f"""
WITH {cells()} SELECT table_name, column_name, count(DISTINCT text) AS exact_distinct FROM cells GROUP BY ALL"""

PROFILE_TYPE_HISTOGRAM_SQL = (
    f"WITH {cells()}, {CLASS_COUNTS_CTE} SELECT * FROM class_counts"
)

PROFILE_MIN_MAX_MEAN_SQL = f"""
WITH {cells()}
SELECT table_name, column_name, min(number) AS minimum, max(number) AS maximum, avg(number) AS mean
FROM cells WHERE number IS NOT NULL GROUP BY ALL"""

PROFILE_STDDEV_SQL = f"""
WITH {cells()}
SELECT table_name, column_name, count(*) FILTER (isfinite(number)) AS finite_values,
       count(*) FILTER (NOT isfinite(number)) AS non_finite_values,
       avg(number) FILTER (isfinite(number)) AS mean, stddev_pop(number) FILTER (isfinite(number)) AS stddev
FROM cells WHERE kind IN ('integer', 'floating') GROUP BY ALL"""

PROFILE_ANY_SCHEMA_SQL = f"""
WITH {cells(OTHER_TABLES)}
SELECT table_name, column_name, count(*) AS row_count, count(text) / count(*) AS completeness,
       CASE kind WHEN 'list' THEN NULL WHEN 'floating' THEN count(DISTINCT number)
            ELSE count(DISTINCT text) END AS distinct_count,
       min(number) AS minimum, max(number) AS maximum, avg(number) AS mean
FROM cells GROUP BY table_name, column_name, kind"""

PROFILE_INFERRED_TYPE_SQL = f"""
WITH {cells()}, {CLASS_COUNTS_CTE}
SELECT table_name, column_name, {_MAJORITY_TYPE_EXPR} AS inferred_type,
       n_string + n_integral + n_fractional + n_boolean AS non_null_rows,
       non_null_rows - greatest(n_string, n_integral, n_fractional, n_boolean) AS off_type_rows
FROM class_counts SEMI JOIN (SELECT * FROM cells WHERE kind = 'text') USING (table_name, column_name)"""

PROFILE_DAILY_BATCHES_SQL = f"""
WITH {cells(["fact_sales"])}
SELECT sale_day AS batch_date, column_name, count(*) AS row_count, count(text) / count(*) AS completeness,
       count(DISTINCT text) AS exact_distinct, min(number) AS minimum, max(number) AS maximum, avg(number) AS mean
FROM cells GROUP BY ALL"""

PROFILE_INCREMENTAL_SQL = f"""
WITH {cells(["fact_sales"])},
loads AS (SELECT row_no, epoch_ms(number::BIGINT)::DATE AS loaded_on FROM cells WHERE column_name = 'load_ms')
SELECT load_day, column_name, count(*) AS row_count, count(text) / count(*) AS completeness,
       count(DISTINCT number) AS exact_distinct, min(number) AS minimum, max(number) AS maximum, avg(number) AS mean
FROM cells JOIN loads USING (row_no) JOIN (SELECT DISTINCT loaded_on AS load_day FROM loads) ON loaded_on <= load_day
WHERE column_name IN {TRACKED_COLUMNS} GROUP BY ALL"""

PROFILE_LATEST_SQL = f"WITH {LATEST_SNAPSHOTS_CTE} SELECT * FROM newest"

PROFILE_BY_COLUMN_SQL = """
SELECT dataset_name, run_ts, column_name,
       map_from_entries(list((metric_name, metric_value) ORDER BY metric_name)) AS metrics,
       count(*)::INT AS metric_count
FROM (SELECT DISTINCT * FROM dq_profiling_metrics) GROUP BY ALL"""

PROFILE_DOCUMENT_SQL = f"""
WITH {LATEST_SNAPSHOTS_CTE}
SELECT dataset_name, run_ts, count(DISTINCT column_name)::INT AS column_count, count(*)::INT AS metric_count
FROM newest WHERE column_name != '*' GROUP BY ALL"""

PROFILE_SUMMARY_SQL = f"""
WITH {LATEST_SNAPSHOTS_CTE},
figures AS (
    SELECT dataset_name, column_name, {_STORED_CLASS_COUNTS},
           max(metric_value) FILTER (metric_name = 'Completeness' AND isfinite(metric_value)) AS completeness,
           max(metric_value) FILTER (metric_name = 'ApproxCountDistinct' AND isfinite(metric_value)) AS variety
    FROM newest WHERE column_name != '*' GROUP BY ALL)
SELECT dataset_name, column_name, {_MAJORITY_TYPE_EXPR} AS inferred_type,
       round_even(completeness * 100, 2) AS non_null_pct, trunc(variety)::BIGINT AS approx_distinct,
       concat_ws(', ',
           CASE WHEN non_null_pct >= 99 THEN 'almost always present' WHEN non_null_pct >= 95 THEN 'mostly present'
                WHEN non_null_pct >= 80 THEN 'some missing values'
                WHEN non_null_pct < 80 THEN 'many missing values' END,
           CASE WHEN approx_distinct > 100 THEN 'high cardinality' WHEN approx_distinct > 10 THEN 'moderate variety'
                WHEN approx_distinct <= 10 THEN 'small set of categories' END) AS notes
FROM figures"""

PROFILE_SCHEMA_DRIFT_SQL = f"""
WITH snapshots AS (
    SELECT *, lag(run_ts) OVER (PARTITION BY dataset_name ORDER BY run_ts) AS previous_ts
    FROM (SELECT DISTINCT dataset_name, run_ts FROM dq_profiling_metrics) QUALIFY previous_ts IS NOT NULL),
types AS (
    SELECT dataset_name, run_ts, column_name, {_MAJORITY_TYPE_EXPR} AS type
    FROM (SELECT dataset_name, run_ts, column_name, {_STORED_CLASS_COUNTS}
          FROM dq_profiling_metrics WHERE column_name != '*' GROUP BY ALL)),
earlier AS (
    SELECT s.dataset_name, s.run_ts, column_name, type AS old_type
    FROM snapshots s JOIN types t ON s.dataset_name = t.dataset_name AND s.previous_ts = t.run_ts),
later AS (
    SELECT dataset_name, run_ts, column_name, type AS new_type FROM snapshots JOIN types USING (dataset_name, run_ts))
SELECT dataset_name, run_ts, column_name,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS drift,
       old_type, new_type
FROM earlier FULL JOIN later USING (dataset_name, run_ts, column_name)
WHERE drift != 'retyped' OR (old_type != new_type AND old_type != 'Unknown' AND new_type != 'Unknown')"""

METRIC_DROP_ANOMALIES_SQL = """
WITH last_points AS (
    SELECT dataset_name, column_name, run_ts, lag(metric_value) OVER series AS previous_value,
           metric_value AS latest_value
    FROM (SELECT DISTINCT * FROM dq_profiling_metrics WHERE metric_name = 'Completeness')
    WINDOW series AS (PARTITION BY dataset_name, column_name ORDER BY run_ts)
    QUALIFY lead(run_ts) OVER series IS NULL)
SELECT *, printf('Anomaly: completeness for ''%s'' dropped from %.3f to %.3f between the last two runs.',
                 column_name, previous_value, latest_value) AS message
FROM last_points
WHERE previous_value > 0 AND previous_value - latest_value >= 0.1 AND NOT isnan(previous_value - latest_value)"""
