"""Synthetic data generation and defect injection for testing data quality rules.

Each single-defect query runs over the full table and returns modified values as `new_<column>` next to the originals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tableaudit.functions.draws import KeyedRandom
from tableaudit.functions.sql import matching_labels
from tableaudit.operators import defects
from tableaudit.operators.defects import Defect, VolumeSpike, inject, get_next_keys
from tableaudit.operators.drill import run_fault_injection
from tableaudit.operators.frames import with_sql_columns, union_labelled
from tableaudit.operators.generators import PAYMENT_METHODS
from tableaudit.plans import generation, seeding
from tableaudit.plans.generation import DIMENSION_KEYS, FACT_TABLE
from tableaudit.queries.retail import AS_OF, read, read_tables
from tableaudit.rules import Rule
from tableaudit.sources.stores import FileStore, create_scratch_store

SEED = 42
SALES_PER_SCALE_STEP = 1_000_000

_SALE_RANDOM_DRAWS = KeyedRandom("sale_id", SEED)


def inject_nulls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set 2% of customer emails, segments and countries to null, sampling each column independently."""
    columns = ["email", "segment", "country"]
    null_defects = {
        column: defects.nulls(KeyedRandom("customer_id", SEED), column, 0.02)
        for column in sorted(columns)
    }
    hit_columns = matching_labels(
        {column: defect.hit for column, defect in null_defects.items()}
    )
    customers = read(spark, sf_dir, "dim_customers")
    return _inject_and_compare(
        customers,
        "customer_id",
        columns,
        *null_defects.values(),
        hit_columns=hit_columns,
    )


def inject_out_of_domain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inject an invalid payment method into 1% of sales and an invalid status into 0.5%."""
    payment = defects.out_of_domain(
        _SALE_RANDOM_DRAWS, "payment_method", 0.01, "CRYPTO"
    )
    status = defects.out_of_domain(_SALE_RANDOM_DRAWS, "status", 0.005, "UNKNOWN")
    return _corrupt_sales(
        spark, sf_dir, payment, status, payment_hit=payment.hit, status_hit=status.hit
    )


def inject_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Make 1% of the quantities negative."""
    defect = defects.make_negative_value_defect(_SALE_RANDOM_DRAWS, "quantity", 0.01)
    return _corrupt_sales(spark, sf_dir, defect, hit=defect.hit)


def inject_inconsistent_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scale 3% of the totals so they no longer match quantity times price."""
    defect = defects.make_inconsistent_total_defect(
        _SALE_RANDOM_DRAWS, "total_amount", 0.03
    )
    return _corrupt_sales(spark, sf_dir, defect, hit=defect.hit, factor=defect.detail)


def inject_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all sales, duplicating every row for 2% of the sale IDs."""
    return inject(
        read(spark, sf_dir, FACT_TABLE),
        defects.duplicates(_SALE_RANDOM_DRAWS, 0.02),
        copy_marker="is_copy",
    )


def inject_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orphan 2% of sales by setting all three foreign keys above their parent tables' maximum keys."""
    defect = defects.orphans(
        _SALE_RANDOM_DRAWS,
        generation.get_orphan_key_ranges(FileStore(spark, sf_dir)),
        0.02,
    )
    return _corrupt_sales(spark, sf_dir, defect, hit=defect.hit)


def inject_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inject high outlier amounts into 0.3% of sales and low outlier amounts into another 0.3%."""
    defect = defects.outliers(
        _SALE_RANDOM_DRAWS,
        "quantity",
        "unit_price",
        "total_amount",
        generation.SALES_OUTLIERS,
    )
    return _corrupt_sales(spark, sf_dir, defect, outlier=defect.detail)


def inject_volume_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create volume spikes by moving 2% of sales into one day's business hours and 1% to another day."""
    spikes = [
        VolumeSpike(date(2025, 1, 26), 0.02, first_hour=10, last_hour=20),
        VolumeSpike(date(2025, 2, 26), 0.01),
    ]
    defect = defects.make_volume_spike_defect(
        _SALE_RANDOM_DRAWS, "sale_timestamp", spikes
    )
    return _corrupt_sales(spark, sf_dir, defect, spike_day=defect.detail)


def inject_future_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Move 3% of sale timestamps up to a year into the future."""
    defect = defects.make_future_date_defect(
        _SALE_RANDOM_DRAWS, "sale_timestamp", 0.03, AS_OF
    )
    return _corrupt_sales(spark, sf_dir, defect, hit=defect.hit)


def inject_wrong_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inject non-numeric text into 1% of product prices and numeric text into 1% of product categories."""
    rng = KeyedRandom("product_id", SEED)
    price = defects.make_non_numeric_defect(rng, "base_price", 0.01)
    category = defects.make_numeric_text_defect(rng, "category", 0.01)
    products = read(spark, sf_dir, "dim_products")
    columns = ["base_price", "category"]
    return _inject_and_compare(
        products,
        "product_id",
        columns,
        price,
        category,
        price_hit=price.hit,
        category_hit=category.hit,
    )


def inject_usual_defects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full sales table with all default row-level defects applied, as realistic input for a ruleset."""
    store = FileStore(spark, sf_dir)
    return inject(
        store.read(FACT_TABLE),
        *generation.build_default_sale_defects(store, AS_OF, SEED),
    )


def ruleset_defect_drill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inject four defect types into separate copies of the sales table and check that each is detected by its rule."""
    sales, customers = read_tables(spark, sf_dir, FACT_TABLE, "dim_customers")
    fk_rule = Rule(
        "orphans",
        "FOREIGN_KEY",
        "customer_id",
        referenced_table="customers",
        referenced_column="customer_id",
    )
    domain_rule = Rule(
        "out_of_domain", "DOMAIN", "payment_method", allowed_values=PAYMENT_METHODS
    )
    defects_by_rule = {
        Rule("nulls", "COMPLETENESS", "customer_id"): defects.nulls(
            _SALE_RANDOM_DRAWS, "customer_id", 0.02
        ),
        domain_rule: defects.out_of_domain(
            _SALE_RANDOM_DRAWS, "payment_method", 0.01, "CRYPTO"
        ),
        fk_rule: defects.orphans(
            _SALE_RANDOM_DRAWS,
            {"customer_id": get_next_keys(customers, "customer_id", 99)},
            0.02,
        ),
        Rule("duplicates", "UNIQUENESS", "sale_id"): defects.duplicates(
            _SALE_RANDOM_DRAWS, 0.02
        ),
    }
    return run_fault_injection(
        sales, "sale_id", defects_by_rule, {"customers": customers}
    ).withColumnRenamed("rule_id", "defect")


def generate_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write clean dimension tables sized for the sales table and return their union in a common schema."""
    store = create_scratch_store(spark, "dimensions")
    generation.write_dimensions(
        store, read(spark, sf_dir, FACT_TABLE).count(), AS_OF.date(), SEED
    )
    projections = {
        "dim_customers": [
            "customer_id",
            "concat(first_name, ' ', last_name)",
            "segment",
            "country",
            "NULL",
        ],
        "dim_products": [
            "product_id",
            "product_name",
            "category",
            "NULL",
            "base_price",
        ],
        "dim_stores": ["store_id", "store_name", "region", "country", "NULL"],
    }
    columns = ["id", "name", "label", "country", "base_price"]
    dimensions = {
        table: store.read(table).selectExpr(*exprs).toDF(*columns)
        for table, exprs in projections.items()
    }
    return union_labelled(dimensions, "table_name")


def generate_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a clean sales table with the source table's row count and keys from the source dimensions."""
    source = FileStore(spark, sf_dir)
    store = create_scratch_store(spark, "sales")
    generation.write_sales(store, source, source.read(FACT_TABLE).count(), AS_OF, SEED)
    return store.read(FACT_TABLE)


def generate_daily_increment(
    spark: SparkSession, sf_dir: str, batch_date: date = AS_OF.date()
) -> DataFrame:
    """Append a synthetic daily batch to table copies and return each new sale with its count of new dimension keys."""
    store = create_scratch_store(spark, "increment").copy_from(
        FileStore(spark, sf_dir), *generation.TABLE_KEYS
    )
    scale = -(-store.read(FACT_TABLE).count() // SALES_PER_SCALE_STEP)
    id_ranges = generation.append_daily_increment(store, batch_date, SEED, scale)
    new_keys = " + ".join(
        f"int({key} >= {id_ranges[table].start})"
        for table, key in DIMENSION_KEYS.items()
    )
    return (
        store.read(FACT_TABLE)
        .filter(f"sale_id >= {id_ranges[FACT_TABLE].start}")
        .selectExpr(
            "sale_id",
            "customer_id",
            "product_id",
            "store_id",
            "sale_timestamp",
            "total_amount",
            f"{new_keys} AS new_keys",
        )
    )


def seed_uuid_warehouse(
    spark: SparkSession, sf_dir: str, seed: int = SEED
) -> DataFrame:
    """Write a dirty star schema with UUID keys and as many sales as the source fact table, and return all its rows."""
    sales_count = read(spark, sf_dir, FACT_TABLE).count()
    store = create_scratch_store(spark, "uuid-warehouse")
    seeding.UuidWarehouse(sales_count, max(100, sales_count // 100), AS_OF, seed).write(
        store
    )
    sales = store.read(FACT_TABLE).selectExpr(
        f"'{FACT_TABLE}' AS table_name", "sale_id AS id", "*"
    )
    dimensions = {
        table: store.read(table)
        .select(DIMENSION_KEYS[table], label_column)
        .toDF("id", "label")
        for table, (label_column, _) in seeding.DIMENSION_CATEGORIES.items()
    }
    return sales.unionByName(
        union_labelled(dimensions, "table_name"), allowMissingColumns=True
    ).select(
        "table_name",
        "id",
        "label",
        "customer_id",
        "product_id",
        "store_id",
        "amount",
        "sale_ts",
    )


def _corrupt_sales(
    spark: SparkSession, sf_dir: str, *defect_specs: Defect, **extra_columns: str
) -> DataFrame:
    columns = [column for defect in defect_specs for column in defect.changes]
    return _inject_and_compare(
        read(spark, sf_dir, FACT_TABLE),
        "sale_id",
        columns,
        *defect_specs,
        **extra_columns,
    )


def _inject_and_compare(
    df: DataFrame,
    key: str,
    columns: list[str],
    *defect_specs: Defect,
    **extra_columns: str,
) -> DataFrame:
    corrupted = inject(
        with_sql_columns(df, original=f"struct({', '.join(columns)})", **extra_columns),
        *defect_specs,
    )
    return corrupted.selectExpr(
        key,
        "original.*",
        *extra_columns,
        *(f"{column} AS new_{column}" for column in columns),
    )
