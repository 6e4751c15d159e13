"""DuckDB reference SQL for the scan, export and round-trip queries."""

from tableaudit.queries.retail import PEAK_DAY

TABLE_SCAN_SQL = "SELECT * FROM fact_sales"

DATASET_SCAN_SQL = "SELECT * FROM dim_customers"

BATCH_FILTER_SQL = f"SELECT * FROM fact_sales WHERE sale_timestamp::DATE = '{PEAK_DAY}'"

TABLE_APPEND_SQL = "SELECT * FROM dq_runs"

CONNECTOR_ROUND_TRIP_SQL = "SELECT * FROM fact_sales"

CSV_EXPORT_SQL = "SELECT * FROM dim_customers"

JSON_EXPORT_SQL = "SELECT *, 9 AS key_count FROM dq_constraint_results"
