"""DuckDB SQL equivalents of the check and bad-row queries. Row JSON is omitted because its format is unspecified."""

from tableaudit.queries.catalog_sql import config_constraints_sql
from tableaudit.queries.checks import UNIQUE_COLUMNS
from tableaudit.queries.retail import PEAK_DAY
from tableaudit.queries.shared_sql import cells, batch_evaluation_ctes

_ALLOWED_VALUES = {
    ("fact_sales", "payment_method"): ("CARD", "UPI", "CASH", "WALLET"),
    ("fact_sales", "status"): ("SUCCESS", "PENDING", "FAILED"),
    ("fact_sales", "channel"): ("ONLINE", "OFFLINE"),
    ("dim_customers", "country"): ("IN", "US", "UK", "DE", "FR", "SG"),
}
_PARENT_TABLES = {
    "customer_id": "dim_customers",
    "product_id": "dim_products",
    "store_id": "dim_stores",
}
_SUITE = {
    "unique": [
        "dim_customers.customer_id",
        "dim_products.product_id",
        "dim_stores.store_id",
        "fact_sales.sale_id",
    ],
    "not_null": ["dim_customers.email", "dim_products.category", "dim_stores.region"]
    + [f"fact_sales.{key}" for key in _PARENT_TABLES],
    "greater_or_equal": [
        "dim_products.base_price",
        "fact_sales.quantity",
        "fact_sales.total_amount",
    ],
    "in_set": [
        "dim_customers.country",
        "fact_sales.payment_method",
        "fact_sales.status",
    ],
    "foreign_key": [f"fact_sales.{key}" for key in _PARENT_TABLES],
}


def _suite_check_sql(check: str, table: str, column: str) -> str:
    violation_predicate = {
        "unique": f"count(*) OVER (PARTITION BY {column}) > 1",
        "not_null": f"{column} IS NULL",
        "greater_or_equal": f"{column} < 0",
        "in_set": f"{column} NOT IN {_ALLOWED_VALUES.get((table, column))}",
        "foreign_key": f"({column} IN (SELECT {column} FROM {_PARENT_TABLES.get(column)})) IS NOT TRUE",
    }[check]
    source_sql = f"{table} WHERE {column} IS NOT NULL" if check == "unique" else table
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name,
               count(*) FILTER (offends) AS offending_rows, avg((offends IS NOT TRUE)::INT) AS metric_value,
               if(metric_value = 1, 'Success', 'Failure') AS status
        FROM (SELECT {violation_predicate} AS offends FROM {source_sql})"""


def _verdicts(condition: str, extra_columns: str = "") -> str:
    return f"WITH {batch_evaluation_ctes()} SELECT * EXCLUDE (batch_date){extra_columns} FROM verdicts WHERE {condition}"


_KEYED_VIOLATIONS_CTES = f"""{batch_evaluation_ctes()},
keyed AS (
    SELECT o.dataset_name, rule_id, o.rule_type, k.text AS primary_key,
           (row_number() OVER (PARTITION BY rule_id ORDER BY k.number, k.text))::INT AS sample_no,
           column_name || CASE o.rule_type
               WHEN 'COMPLETENESS' THEN ' is NULL (COMPLETENESS breach)'
               WHEN 'UNIQUENESS' THEN ' violates UNIQUENESS'
               ELSE concat(' out of range [', coalesce(min_value, '-inf'), ', ', coalesce(max_value, 'inf'), ']')
               END AS violation_msg
    FROM offences o JOIN rules_in_force USING (rule_id) JOIN dq_datasets d ON d.dataset_name = o.dataset_name
    JOIN batch_cells k ON k.dataset_name = o.dataset_name AND k.row_no = o.row_no
        AND k.cell_column = lower(primary_key_column)
    WHERE is_captured)"""

CHECK_SUITE_SQL = " UNION ALL ".join(
    _suite_check_sql(check, *column_ref.split("."))
    for check, column_refs in _SUITE.items()
    for column_ref in column_refs
)

CHECK_BATCH_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS column_name, count(*) AS total_rows, total_rows - count(parent.{key}) AS offending_rows,
           count(parent.{key}) / total_rows AS metric_value, if(metric_value = 1, 'Success', 'Failure') AS status
    FROM fact_sales LEFT JOIN (SELECT DISTINCT {key} FROM {parent}) parent USING ({key})
    WHERE sale_timestamp::DATE = '{PEAK_DAY}'"""
    for key, parent in _PARENT_TABLES.items()
)

CHECK_COMPLETENESS_SQL = _verdicts("rule_type = 'COMPLETENESS'")
CHECK_RANGE_SQL = _verdicts("rule_type = 'RANGE'")
CHECK_MIN_VALUE_SQL = _verdicts("rule_type = 'MIN_VALUE'")
CHECK_MAX_VALUE_SQL = _verdicts("rule_type = 'MAX_VALUE'")
CHECK_PATTERN_SQL = _verdicts("rule_type = 'PATTERN'")
CHECK_NON_NEGATIVE_SQL = _verdicts("rule_type = 'NON_NEGATIVE'")
CHECK_GREATER_OR_EQUAL_SQL = _verdicts("rule_type = 'GREATER_OR_EQUAL'")
CHECK_LESS_OR_EQUAL_SQL = _verdicts("rule_type = 'LESS_OR_EQUAL'")
CHECK_SIZE_SQL = _verdicts("rule_type = 'SIZE_GREATER_THAN'")
CHECK_MISSING_COLUMN_SQL = _verdicts("true", ", metric_name IS NULL AS is_broken")

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS non_null_rows,
           count(*) FILTER (n = 1) AS once_values, coalesce(max(n), 0) AS max_repeats,
           once_values / sum(n) AS uniqueness, if(max_repeats = 1, 'Success', 'Failure') AS status
    FROM (SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})"""
    for table, columns in UNIQUE_COLUMNS.items()
    for column in columns
)

CHECK_DOMAIN_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS bad_value, count(*) AS offending_rows,
           (SELECT avg(coalesce({column} IN {allowed}, true)::INT) FROM {table}) AS compliance
    FROM {table} WHERE {column} NOT IN {allowed} GROUP BY {column}"""
    for (table, column), allowed in _ALLOWED_VALUES.items()
)

CHECK_FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS column_name, {key} AS key_value, count(*) AS offending_rows,
           min(sale_timestamp) AS first_sale, max(sale_timestamp) AS last_sale,
           (SELECT count(*) FROM fact_sales SEMI JOIN {parent} USING ({key}))
               / (SELECT count(*) FROM fact_sales) AS compliance
    FROM fact_sales ANTI JOIN {parent} USING ({key}) GROUP BY {key}"""
    for key, parent in _PARENT_TABLES.items()
)

CHECK_BOUNDS_BY_STORE_SQL = """
WITH stores AS (
    SELECT store_id, min(unit_price) AS "MIN_VALUE", max(total_amount) AS "MAX_VALUE",
           avg(coalesce(quantity >= 0, true)::INT) AS "NON_NEGATIVE",
           avg(coalesce(total_amount >= 0.01, true)::INT) AS "GREATER_OR_EQUAL",
           avg(coalesce(unit_price <= 20000 AND NOT isnan(unit_price), true)::INT) AS "LESS_OR_EQUAL",
           count(*)::DOUBLE AS "SIZE_GREATER_THAN"
    FROM fact_sales GROUP BY store_id)
SELECT store_id, rule_type, metric_value,
       if(CASE rule_type WHEN 'MIN_VALUE' THEN metric_value >= 10 WHEN 'MAX_VALUE' THEN metric_value <= 50000
               WHEN 'SIZE_GREATER_THAN' THEN metric_value > 10 ELSE metric_value = 1 END, 'Success', 'Failure')
                   AS status
FROM stores UNPIVOT INCLUDE NULLS (metric_value FOR rule_type IN (COLUMNS(* EXCLUDE (store_id))))"""

CHECK_ROW_CONSISTENCY_SQL = """
SELECT 'inconsistent_total' AS problem, sale_id, sale_timestamp, load_ms, quantity, unit_price, total_amount
FROM fact_sales WHERE abs(total_amount - quantity * unit_price) > 0.005
UNION ALL
SELECT 'future_date', sale_id, sale_timestamp, load_ms, quantity, unit_price, total_amount
FROM fact_sales WHERE sale_timestamp > epoch_ms(load_ms)"""

BAD_ROWS_CAPTURE_SQL = f"WITH {_KEYED_VIOLATIONS_CTES} SELECT * EXCLUDE (rule_type) FROM keyed WHERE sample_no <= 100"

BAD_ROWS_RANGE_SQL = f"""
WITH {_KEYED_VIOLATIONS_CTES} SELECT * EXCLUDE (rule_type, sample_no) FROM keyed WHERE rule_type = 'RANGE'"""

BAD_ROWS_NULL_SQL = f"""
WITH {_KEYED_VIOLATIONS_CTES} SELECT * EXCLUDE (rule_type, sample_no) FROM keyed WHERE rule_type = 'COMPLETENESS'"""

BAD_ROWS_DUPLICATE_SQL = """
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY sale_id) AS occurrences FROM fact_sales QUALIFY occurrences > 1)
JOIN (SELECT sale_id, count(*) AS versions FROM (SELECT DISTINCT * EXCLUDE (load_ms) FROM fact_sales) GROUP BY sale_id)
USING (sale_id)"""

RUN_RULE_FILES_SQL = f"""
WITH {cells()},
live AS MATERIALIZED (
    SELECT dataset_name, column_name, kind, text, number, count(*) AS copies
    FROM cells JOIN dq_datasets ON object_name = table_name WHERE is_active AND connection_name = 'local' GROUP BY ALL),
asked AS (
    SELECT * FROM ({config_constraints_sql("true")})
    QUALIFY count(*) OVER (PARTITION BY doc_id) = count(DISTINCT (table_name, rule_id)) OVER (PARTITION BY doc_id)),
measured AS (
    SELECT doc_id, table_name, rule_id,
           sum(v.copies) FILTER (constraint_type != 'isUnique' OR v.text IS NOT NULL) AS judged_rows,
           coalesce(sum(v.copies) FILTER (CASE constraint_type
               WHEN 'isComplete' THEN v.text IS NULL WHEN 'isUnique' THEN v.text IS NOT NULL AND v.copies > 1
               WHEN 'isGreaterThanOrEqualTo' THEN v.number < threshold
               WHEN 'isLessThanOrEqualTo' THEN v.number > threshold
               WHEN 'isContainedIn' THEN NOT list_contains(allowed_values, v.text)
               ELSE p.text IS NULL END), 0)::BIGINT AS offending_rows
    FROM asked a
    JOIN live v ON v.dataset_name = upper(table_name) AND v.column_name = lower(a.column_name)
    LEFT JOIN live p
        ON p.dataset_name = upper(referenced_table) AND p.column_name = lower(referenced_column) AND p.text = v.text
    WHERE (threshold IS NULL OR v.kind IN ('integer', 'floating')) AND (allowed_values IS NULL OR v.kind = 'text')
      AND (referenced_table IS NULL
           OR (upper(referenced_table), lower(referenced_column)) IN (SELECT (dataset_name, column_name) FROM live))
    GROUP BY ALL)
SELECT doc_id, table_name, rule_id, severity, constraint_type, column_name, offending_rows,
       (judged_rows - offending_rows) / judged_rows AS metric_value,
       CASE WHEN rule_id IS NULL THEN 'Rejected'
            WHEN upper(table_name) NOT IN (SELECT dataset_name FROM live)
              OR upper(referenced_table) NOT IN (SELECT dataset_name FROM live) THEN 'Skipped'
            ELSE if(metric_value = 1, 'Success', 'Failure') END AS status
FROM dq_rule_documents LEFT JOIN asked USING (doc_id) LEFT JOIN measured USING (doc_id, table_name, rule_id)
WHERE kind = 'config'"""
