"""Analytical queries and type conversions on the data tables."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions.numbers import is_finite
from tableaudit.functions.sql import literal
from tableaudit.operators import epochs
from tableaudit.operators.diagnostics import count_keys
from tableaudit.operators.frames import aggregate_by, union_labelled
from tableaudit.operators.lookup import Lookup, get_rows_per_salt
from tableaudit.operators.ordering import top_rows
from tableaudit.plans.adhoc import run_query
from tableaudit.plans.generation import TABLE_KEYS
from tableaudit.queries.retail import AS_OF, DATA_TABLES, LAST_DAY, run_per_table, read
from tableaudit.schemas import SCHEMAS

# Duplicate dimension rows each count toward the totals. They are collapsed into a weight to avoid join fan-out.
# The top 1,000 hot store and product keys are salted into buckets of about :piece_rows sales. Sales are then
# pre-aggregated per customer before the customer join, reducing a hot key such as a walk-in customer to a few rows.
SALES_BY_SEGMENT = """
WITH sales AS (
         SELECT * FROM fact_sales WHERE status = 'SUCCESS' AND date(sale_timestamp) BETWEEN :first_day AND :last_day),
     busy_stores AS (
         SELECT store_id, ceil(count(*) / :piece_rows) AS store_pieces
         FROM sales GROUP BY store_id HAVING store_pieces > 1 ORDER BY store_pieces DESC, store_id LIMIT 1000),
     busy_products AS (
         SELECT product_id, ceil(count(*) / :piece_rows) AS product_pieces
         FROM sales GROUP BY product_id HAVING product_pieces > 1 ORDER BY product_pieces DESC, product_id LIMIT 1000),
     split_sales AS (
         SELECT /*+ BROADCAST(busy_stores, busy_products) */ store_id, product_id, customer_id, total_amount,
                pmod(hash(sale_id), coalesce(store_pieces, 1)) AS store_piece,
                pmod(hash(sale_id), coalesce(product_pieces, 1)) AS product_piece
         FROM sales LEFT JOIN busy_stores USING (store_id) LEFT JOIN busy_products USING (product_id)),
     stores AS (
         SELECT /*+ BROADCAST(busy_stores) */ *, explode(sequence(0, coalesce(store_pieces, 1) - 1)) AS store_piece
         FROM (SELECT store_id, region, count(*) AS copies FROM dim_stores GROUP BY ALL)
         LEFT JOIN busy_stores USING (store_id)),
     products AS (
         SELECT /*+ BROADCAST(busy_products) */ *,
                explode(sequence(0, coalesce(product_pieces, 1) - 1)) AS product_piece
         FROM (SELECT product_id, category, count(*) AS copies FROM dim_products GROUP BY ALL)
         LEFT JOIN busy_products USING (product_id)),
     customers AS (SELECT customer_id, segment, count(*) AS copies FROM dim_customers GROUP BY ALL),
     per_customer AS (
         SELECT region, category, customer_id, sum(products.copies * stores.copies) AS sales,
                sum(total_amount * products.copies * stores.copies)
                    FILTER (WHERE abs(total_amount) < double('inf')) AS amount
         FROM split_sales
         JOIN stores USING (store_id, store_piece)
         JOIN products USING (product_id, product_piece)
         GROUP BY ALL)
SELECT region, category, segment,
       sum(sales * copies) AS sale_rows, count(*) AS customers, sum(amount * copies) AS total_amount
FROM per_customer JOIN customers USING (customer_id)
GROUP BY ALL
HAVING sale_rows > 5
"""


def sql_query(
    spark: SparkSession,
    sf_dir: str,
    statement: str = SALES_BY_SEGMENT,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run ad hoc SQL over the data and metadata tables. Defaults to February and March sales by segment."""
    tables = {
        name: partial(read, spark, sf_dir, name) for name in (*DATA_TABLES, *SCHEMAS)
    }
    defaults = {
        "first_day": date(2025, 2, 1),
        "last_day": LAST_DAY,
        "piece_rows": get_rows_per_salt(spark),
    }
    return run_query(spark, statement, tables, {**defaults, **(parameters or {})})


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 products by sales amount, starting 30 days before `AS_OF`."""
    recent_sales = read(spark, sf_dir, "fact_sales").filter(
        f"sale_timestamp >= {literal(AS_OF - timedelta(days=30))} AND {is_finite('total_amount')}"
    )
    amounts = Lookup(
        aggregate_by(recent_sales, ["product_id"], amount="sum(total_amount)"),
        ["product_id"],
    )
    products = aggregate_by(
        read(spark, sf_dir, "dim_products"),
        ["product_id", "product_name"],
        copies="count(1)",
    )
    totals = amounts.join(products).selectExpr(
        "product_id", "product_name", "amount * copies AS total_amount"
    )
    return top_rows(
        totals,
        [F.desc("total_amount"), "product_id", F.asc_nulls_last("product_name")],
        10,
        "position",
    )


def key_distinct_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count and exact distinct key count for each data table."""
    counts = {
        table: count_keys(read(spark, sf_dir, table), key)
        for table, key in TABLE_KEYS.items()
    }
    return union_labelled(counts, "table_name")


def epoch_ms_to_timestamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sales with `load_ms` as a timestamp. The other requested columns are skipped as missing or non-integer."""
    requested_columns = ["load_ms", "unit_price", "sale_timestamp", "finished_at"]
    return epochs.convert_epoch_millis(
        read(spark, sf_dir, "fact_sales"), requested_columns
    )


def epoch_autodetect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the epoch unit that fits all values of each numeric column, and report the resulting timestamp range."""
    return run_per_table(spark, sf_dir, epochs.conversion_report)
