"""Jobs that write synthetic tables, optionally with injected defects, for testing rules and loads."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from tableaudit.functions.draws import KeyedRandom
from tableaudit.functions.times import midnight
from tableaudit.operators import defects, generators
from tableaudit.operators.defects import (
    Defect,
    ExtremeSale,
    VolumeSpike,
    inject,
    get_next_keys,
)
from tableaudit.session import map_concurrently
from tableaudit.sources.stores import TableStore

FACT_TABLE = "fact_sales"
DIMENSION_KEYS = {
    "dim_customers": "customer_id",
    "dim_stores": "store_id",
    "dim_products": "product_id",
}
TABLE_KEYS = {**DIMENSION_KEYS, FACT_TABLE: "sale_id"}

# Number of rows added per day at scale 1.
DAILY_ROWS = {
    "dim_customers": 500,
    "dim_stores": 50,
    "dim_products": 200,
    FACT_TABLE: 50_000,
}

# Default defect settings: columns to inject nulls into, orphan key ranges above each dimension's max key, and outliers.
NULL_INJECTION_COLUMNS = {
    "dim_customers": ("email", "segment", "country"),
    "dim_products": ("category",),
    "dim_stores": ("region",),
}
ORPHAN_KEY_RANGE_SIZES = {"dim_customers": 99, "dim_products": 49, "dim_stores": 19}
SALES_OUTLIERS = {
    "high": ExtremeSale(0.003, quantity=(50, 200), price=(5_000, 20_000)),
    "low": ExtremeSale(0.003, quantity=(1, 1), price=(1, 5)),
}


def write_dimensions(
    target: TableStore, sales_count: int, today: date, seed: int, dirty: bool = False
) -> None:
    """Create the three dimension tables, sized for `sales_count` sales."""
    tables = generators.generate_dimensions(target.spark, sales_count, seed, today)
    target.write_tables(_inject_null_attributes(tables, seed) if dirty else tables)


def write_sales(
    target: TableStore,
    dimension_store: TableStore,
    sales_count: int,
    now: datetime,
    seed: int,
    dirty: bool = False,
) -> None:
    """Create the fact table with one year of sales whose foreign keys reference the tables in `dimension_store`."""
    sales_df = generators.sales(
        target.spark,
        range(1, sales_count + 1),
        _read_parent_tables(dimension_store),
        now,
        seed,
    )
    if dirty:
        spikes = [
            VolumeSpike(now.date() - timedelta(days=65), 0.02, 10, 20),
            VolumeSpike(now.date() - timedelta(days=165), 0.01),
        ]
        spiked_df = inject(
            sales_df,
            defects.make_volume_spike_defect(
                KeyedRandom("sale_id", seed), "sale_timestamp", spikes
            ),
        )
        sales_df = inject(
            spiked_df, *build_default_sale_defects(dimension_store, now, seed)
        )
    target.write_tables({FACT_TABLE: sales_df})


def append_daily_increment(
    store: TableStore, day: date, seed: int, scale: int = 1, dirty: bool = False
) -> dict[str, range]:
    """Append one day of dimension rows, then sales that reference both existing and new keys. Return the new ids."""
    spark = store.spark

    def get_next_ids(table: str) -> range:
        return get_next_keys(
            store.read(table), TABLE_KEYS[table], scale * DAILY_ROWS[table]
        )

    def append_rows(table: str, df: DataFrame) -> None:
        empty_df = store.read(table).limit(0)
        store.write(
            empty_df.unionByName(df, allowMissingColumns=True).to(empty_df.schema),
            table,
        )

    new_ids = dict(zip(TABLE_KEYS, map_concurrently(spark, get_next_ids, TABLE_KEYS)))
    dimensions = {
        "dim_customers": generators.customers(
            spark, new_ids["dim_customers"], seed, day
        ),
        "dim_stores": generators.stores(spark, new_ids["dim_stores"], seed),
        "dim_products": generators.products(spark, new_ids["dim_products"], seed),
    }
    if dirty:
        dimensions = _inject_null_attributes(dimensions, seed)
    map_concurrently(
        spark, lambda table: append_rows(table, dimensions[table]), dimensions
    )

    sales_df = generators.generate_daily_sales(
        spark, new_ids[FACT_TABLE], _read_parent_tables(store), day, seed
    )
    append_rows(
        FACT_TABLE,
        (
            inject(sales_df, *build_default_sale_defects(store, midnight(day), seed))
            if dirty
            else sales_df
        ),
    )
    return new_ids


def build_default_sale_defects(
    dimension_store: TableStore, now: datetime, seed: int
) -> list[Defect]:
    """Return all row-level sales defects at their default rates. Duplicates come last so that they are exact copies."""
    rng = KeyedRandom("sale_id", seed)
    return [
        defects.outliers(rng, "quantity", "unit_price", "total_amount", SALES_OUTLIERS),
        defects.out_of_domain(rng, "payment_method", 0.01, "CRYPTO"),
        defects.out_of_domain(rng, "status", 0.005, "UNKNOWN"),
        defects.make_negative_value_defect(rng, "quantity", 0.01),
        defects.make_inconsistent_total_defect(rng, "total_amount", 0.03),
        defects.orphans(rng, get_orphan_key_ranges(dimension_store), 0.02),
        defects.make_future_date_defect(rng, "sale_timestamp", 0.03, now),
        defects.duplicates(rng, 0.02),
    ]


def get_orphan_key_ranges(dimension_store: TableStore) -> dict[str, range]:
    """Map each sales foreign key to a range of unused values just above its dimension's maximum key."""

    def get_key_range(table: str) -> tuple[str, range]:
        key = DIMENSION_KEYS[table]
        return key, get_next_keys(
            dimension_store.read(table), key, ORPHAN_KEY_RANGE_SIZES[table]
        )

    return dict(
        map_concurrently(dimension_store.spark, get_key_range, ORPHAN_KEY_RANGE_SIZES)
    )


def _inject_null_attributes(
    dimensions: Mapping[str, DataFrame], seed: int
) -> dict[str, DataFrame]:
    def build_null_defects(table: str) -> list[Defect]:
        return [
            defects.nulls(KeyedRandom(DIMENSION_KEYS[table], seed), column, 0.02)
            for column in NULL_INJECTION_COLUMNS[table]
        ]

    return {
        table: inject(df, *build_null_defects(table))
        for table, df in dimensions.items()
    }


def _read_parent_tables(store: TableStore) -> Mapping[str, DataFrame]:
    return {key: store.read(table) for table, key in DIMENSION_KEYS.items()}
