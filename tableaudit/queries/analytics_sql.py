"""DuckDB reference SQL for the analytical queries."""

from tableaudit.plans.generation import TABLE_KEYS
from tableaudit.queries.shared_sql import cells

SQL_QUERY_SQL = """
SELECT region, category, segment, count(*) AS sale_rows, count(DISTINCT customer_id) AS customers,
       sum(total_amount) FILTER (isfinite(total_amount)) AS total_amount
FROM fact_sales
JOIN dim_customers USING (customer_id) JOIN dim_products USING (product_id) JOIN dim_stores USING (store_id)
WHERE status = 'SUCCESS' AND sale_timestamp::DATE BETWEEN '2025-02-01' AND '2025-03-31'
GROUP BY ALL HAVING count(*) > 5"""

TOP_PRODUCTS_SQL = """
SELECT (row_number() OVER (ORDER BY total_amount DESC, product_id, product_name NULLS LAST))::INT AS position, *
FROM (
    SELECT product_id, product_name, sum(total_amount) AS total_amount
    FROM fact_sales JOIN dim_products USING (product_id)
    WHERE sale_timestamp >= '2025-03-02' AND isfinite(total_amount) GROUP BY ALL)
QUALIFY position <= 10"""

KEY_DISTINCT_COUNT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS total_rows,
           count(DISTINCT {key}) AS distinct_keys
    FROM {table}""" for table, key in TABLE_KEYS.items())

EPOCH_MS_TO_TIMESTAMP_SQL = (
    "SELECT * REPLACE (epoch_ms(load_ms) AS load_ms) FROM fact_sales"
)

EPOCH_AUTODETECT_SQL = f"""
WITH {cells()},
spans AS (
    SELECT table_name, column_name, count(*) FILTER (NOT isnan(number)) AS n, min(number) AS low,
           max(number) FILTER (NOT isnan(number)) AS high,
           CASE WHEN low >= 1e11 AND high <= 2e12 THEN 1 WHEN low >= 1e9 AND high <= 2e9 THEN 1000 END AS millis
    FROM cells WHERE kind IN ('integer', 'floating') GROUP BY table_name, column_name)
SELECT table_name, column_name, CASE millis WHEN 1 THEN 'milliseconds' WHEN 1000 THEN 'seconds' ELSE 'none' END AS unit,
       if(millis IS NULL, 0, n) AS converted_values,
       epoch_ms((low * millis)::BIGINT) AS earliest, epoch_ms((high * millis)::BIGINT) AS latest
FROM spans"""
