"""Generate a clean, synthetic retail star schema of any size for testing rules. Output is deterministic per seed."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tableaudit.functions.draws import KeyedRandom
from tableaudit.functions.sql import literal, quote
from tableaudit.functions.times import EPOCH, midnight
from tableaudit.operators.frames import with_sql_columns
from tableaudit.operators.lookup import Lookup, estimate_key_counts
from tableaudit.operators.ordering import with_row_number
from tableaudit.session import map_concurrently

# Categorical values for the generated tables. Those without weights are sampled uniformly.
COUNTRIES = ("IN", "US", "UK", "DE", "FR", "SG")
SEGMENTS = ("RETAIL", "WHOLESALE", "ONLINE_ONLY", "VIP")
CATEGORIES = ("GROCERY", "ELECTRONICS", "CLOTHING", "HOME", "TOYS")
REGIONS = ("NORTH", "SOUTH", "EAST", "WEST", "CENTRAL")
PAYMENT_METHODS = ("CARD", "UPI", "CASH", "WALLET")
CHANNELS = ("ONLINE", "OFFLINE")
STATUS_WEIGHTS = {"SUCCESS": 0.90, "PENDING": 0.05, "FAILED": 0.05}
QUANTITY_WEIGHTS = {1: 0.40, 2: 0.30, 3: 0.15, 4: 0.10, 5: 0.04, 10: 0.01}

ROWS_PER_TASK = 2_000_000

# Syllables used to build synthetic names.
_SYLLABLES = (
    "an",
    "bel",
    "cor",
    "da",
    "el",
    "fin",
    "ga",
    "hal",
    "is",
    "jo",
    "ka",
    "lo",
    "mir",
    "na",
    "or",
    "ti",
)


def customers(spark: SparkSession, ids: range, seed: int, today: date) -> DataFrame:
    """Generate customers with signup dates in the three years up to `today`."""
    rng = KeyedRandom("customer_id", seed)
    customers_df = with_sql_columns(
        generate_id_rows(spark, ids, "customer_id"),
        first_name=random_name_sql(rng, "first", 2),
        last_name=random_name_sql(rng, "last", 3),
    )
    return with_sql_columns(
        customers_df,
        email="lower(concat(first_name, '.', last_name, customer_id, '@example.com'))",
        signup_date=f"date_sub({literal(today)}, int({rng.integer('customer/signup', 0, 3 * 365)}))",
        country=rng.choice("customer/country", COUNTRIES),
        segment=rng.choice("customer/segment", SEGMENTS),
    )


def products(spark: SparkSession, ids: range, seed: int) -> DataFrame:
    rng = KeyedRandom("product_id", seed)
    category = rng.choice("product/category", CATEGORIES)
    return with_sql_columns(
        generate_id_rows(spark, ids, "product_id"),
        product_name=f"concat({category}, '_ITEM_', product_id)",
        category=category,
        base_price=rng.amount("product/price", 50, 10_000),
    )


def stores(spark: SparkSession, ids: range, seed: int) -> DataFrame:
    rng = KeyedRandom("store_id", seed)
    return with_sql_columns(
        generate_id_rows(spark, ids, "store_id"),
        store_name="concat('STORE_', store_id)",
        region=rng.choice("store/region", REGIONS),
        country=rng.choice("store/country", COUNTRIES),
        is_online=f"int({rng.integer('store/online', 0, 1)})",
    )


def generate_dimensions(
    spark: SparkSession, sales_count: int, seed: int, today: date
) -> dict[str, DataFrame]:
    """Return the three dimension tables, keyed by name and sized for a fact table of `sales_count` rows."""
    return {
        "dim_customers": customers(
            spark, range(1, 1 + max(100, sales_count // 50)), seed, today
        ),
        "dim_products": products(
            spark, range(1000, 1000 + max(50, sales_count // 100)), seed
        ),
        "dim_stores": stores(spark, range(1, 1 + max(10, sales_count // 500)), seed),
    }


def sales(
    spark: SparkSession,
    ids: range,
    dimensions: Mapping[str, DataFrame],
    now: datetime,
    seed: int,
) -> DataFrame:
    """Generate sales for the 365 days before `now`. `dimensions` maps each foreign key to its dimension table."""
    rng = KeyedRandom("sale_id", seed)
    sales_df = with_sql_columns(
        with_foreign_keys(generate_id_rows(spark, ids, "sale_id"), dimensions, rng),
        sale_timestamp=rng.second("sale/time", now - timedelta(days=365), now),
        quantity=rng.weighted("sale/quantity", QUANTITY_WEIGHTS),
        unit_price=f"rint(greatest({rng.normal('sale/price', 500, 200)}, 10) * 100) / 100",
    )
    return with_sql_columns(
        sales_df,
        total_amount="rint(quantity * unit_price * 100) / 100",
        **_sale_category_expressions(rng),
    )


def generate_daily_sales(
    spark: SparkSession,
    ids: range,
    dimensions: Mapping[str, DataFrame],
    day: date,
    seed: int,
) -> DataFrame:
    """Generate a daily batch of single-item sales with uniformly distributed prices and load time equal to sale time."""
    rng = KeyedRandom("sale_id", seed)
    sales_df = with_sql_columns(
        with_foreign_keys(generate_id_rows(spark, ids, "sale_id"), dimensions, rng),
        sale_timestamp=rng.second(
            "sale/time", midnight(day), midnight(day) + timedelta(days=1)
        ),
        quantity="1",
        unit_price=rng.amount("sale/amount", 20, 20_000),
    )
    epoch_seconds = (
        f"bigint(CAST(sale_timestamp - {literal(EPOCH)} AS INTERVAL SECOND))"
    )
    return with_sql_columns(
        sales_df,
        total_amount="unit_price",
        **_sale_category_expressions(rng),
        load_ms=f"{epoch_seconds} * 1000",
    )


def with_foreign_keys(
    df: DataFrame, dimensions: Mapping[str, DataFrame], rng: KeyedRandom
) -> DataFrame:
    """Add one foreign key column per dimension, sampled uniformly from that dimension's distinct non-null keys.

    Keys may be sparse or strings, so they are assigned row numbers and each row joins on a random row number.
    """

    def build_key_lookup(key: str) -> Lookup:
        keys_df = (
            dimensions[key]
            .select(quote(key))
            .filter(f"{quote(key)} IS NOT NULL")
            .distinct()
        )
        return Lookup(with_row_number(keys_df, [quote(key)], "_number"), ["_number"])

    result_df = df
    for key, lookup in zip(
        dimensions, map_concurrently(df.sparkSession, build_key_lookup, dimensions)
    ):
        if not lookup.row_count:
            raise ValueError(f"There is no {key} to draw from.")
        index_expr = rng.integer(f"key/{key}", 1, lookup.row_count)
        key_counts = estimate_key_counts(
            with_sql_columns(df, _number=index_expr), ["_number"]
        )
        result_df = lookup.join(
            with_sql_columns(result_df, _number=index_expr), key_sizes=key_counts
        ).drop("_number")
    return result_df


def with_uuid_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Replace keys with UUID-formatted hashes of only the column name and value, preserving referential integrity."""
    pattern = literal("(.{8})(.{4})(.{4})(.{4})(.{12})")
    digests = {key: f"md5(concat({literal(key)}, '/', {quote(key)}))" for key in keys}
    return with_sql_columns(
        df,
        **{
            key: f"regexp_replace({md5}, {pattern}, '$1-$2-$3-$4-$5')"
            for key, md5 in digests.items()
        },
    )


def generate_id_rows(spark: SparkSession, ids: range, id_column: str) -> DataFrame:
    num_partitions = max(
        min(spark.sparkContext.defaultParallelism, len(ids) // 10_000),
        len(ids) // ROWS_PER_TASK,
        1,
    )
    return spark.range(ids.start, ids.stop, 1, num_partitions).toDF(id_column)


def random_name_sql(rng: KeyedRandom, label: str, num_syllables: int) -> str:
    syllable_exprs = (
        rng.choice(f"name/{label}/{index}", _SYLLABLES)
        for index in range(num_syllables)
    )
    return f"initcap(concat({', '.join(syllable_exprs)}))"


def _sale_category_expressions(rng: KeyedRandom) -> dict[str, str]:
    return {
        "payment_method": rng.choice("sale/payment", PAYMENT_METHODS),
        "channel": rng.choice("sale/channel", CHANNELS),
        "status": rng.weighted("sale/status", STATUS_WEIGHTS),
    }
