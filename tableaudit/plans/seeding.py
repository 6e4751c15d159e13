"""Seeds a star schema with UUID keys and injected defects, for testing rules and jobs on string-keyed tables."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tableaudit.functions.draws import KeyedRandom
from tableaudit.functions.sql import literal
from tableaudit.operators import defects
from tableaudit.operators.frames import with_sql_columns
from tableaudit.operators.generators import (
    COUNTRIES,
    generate_id_rows,
    random_name_sql,
    with_uuid_keys,
)
from tableaudit.plans.generation import DIMENSION_KEYS, FACT_TABLE
from tableaudit.sources.stores import TableStore

# Each dimension's categorical column and its values, which are sampled uniformly.
DIMENSION_CATEGORIES = {
    "dim_customers": ("segment", ("Retail", "Corporate", "SMB")),
    "dim_products": ("category", ("Electronics", "Clothing", "Sports", "Home", "Toys")),
    "dim_stores": ("region", ("APAC", "EMEA", "AMER")),
}
SALES_SPAN = timedelta(days=731)


@dataclass(frozen=True)
class UuidWarehouse:
    """Generates `sales` fact rows over the two years before `now`, and three dimensions of `dimension_rows` rows each.

    Each key is a hash of the row number, so foreign keys are generated from random row numbers without a join, and
    the whole schema is written without a shuffle. Output is deterministic for a given `seed`.
    """

    sales: int
    dimension_rows: int
    now: datetime
    seed: int = 42
    null_rate: float = 0.03
    orphan_rate: float = 0.07
    outlier_rate: float = 0.05
    future_rate: float = 0.03

    def write(self, target: TableStore) -> None:
        """Create the dimension tables, then the sales fact table."""
        target.write_tables(
            {table: self._dimension(target.spark, table) for table in DIMENSION_KEYS}
        )
        target.write_tables({FACT_TABLE: self._sales(target.spark)})

    def _dimension(self, spark: SparkSession, table: str) -> DataFrame:
        key, (category_col, values) = DIMENSION_KEYS[table], DIMENSION_CATEGORIES[table]
        rng = KeyedRandom(key, self.seed)
        extra_columns = {
            "dim_customers": {"country": rng.choice("country", COUNTRIES)},
            "dim_products": {
                "subcategory": random_name_sql(rng, "kind", 2),
                "price": rng.amount("price", 10, 3000),
            },
            "dim_stores": {"city": random_name_sql(rng, "city", 3)},
        }
        attributes = {
            "name": random_name_sql(rng, table, 4),
            category_col: rng.choice(category_col, values),
            **extra_columns[table],
        }
        dimension_df = with_sql_columns(
            generate_id_rows(spark, range(self.dimension_rows), key), **attributes
        )
        null_defects = (
            defects.nulls(rng, column, self.null_rate) for column in attributes
        )
        return with_uuid_keys(defects.inject(dimension_df, *null_defects), key)

    def _sales(self, spark: SparkSession) -> DataFrame:
        rng = KeyedRandom("sale_id", self.seed)
        foreign_keys = list(DIMENSION_KEYS.values())

        def inject_at_rate(
            label: str, rate: float, defect_sql: str, default_sql: str
        ) -> str:
            return f"IF({rng.chance(label, rate)}, {defect_sql}, {default_sql})"

        orphan_column = inject_at_rate(
            "orphan", self.orphan_rate, rng.choice("orphan/key", foreign_keys), "NULL"
        )
        past_ts = rng.second("time", self.now - SALES_SPAN, self.now)
        future_ts = f"timestampadd(DAY, {rng.integer('future/days', 1, 365)}, {literal(self.now)})"
        outlier_amount = rng.integer("outlier/amount", 100_000, 1_000_000)
        sales_df = with_sql_columns(
            generate_id_rows(spark, range(self.sales), "sale_id"),
            # Dimension row numbers are never negative, so a negative value is always an orphan key.
            **{
                key: f"IF({orphan_column} = {literal(key)}, -1 - sale_id, {rng.integer(key, 0, self.dimension_rows - 1)})"
                for key in foreign_keys
            },
            amount=inject_at_rate(
                "outlier",
                self.outlier_rate,
                outlier_amount,
                rng.amount("amount", 20, 20_000),
            ),
            sale_ts=inject_at_rate("future", self.future_rate, future_ts, past_ts),
        )
        return with_uuid_keys(sales_df, "sale_id", *foreign_keys)
