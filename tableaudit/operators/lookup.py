"""Many-to-one joins that tolerate heavily skewed join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from tableaudit.functions.fields import is_nested, is_text, type_to_sql
from tableaudit.functions.sql import quote
from tableaudit.operators.frames import (
    with_sql_columns,
    row_hash_sql,
    aggregate_by,
    unique_column_name,
)
from tableaudit.operators.pieces import shuffle_join
from tableaudit.session import materialize, materialize_measuring

# A key with more rows than this setting is salted, with roughly this many rows per salt.
ROWS_PER_SALT_SETTING = "spark.tableaudit.rowsPerKeyPiece"
DEFAULT_ROWS_PER_SALT = 50_000
MAX_SALTS = 4096
# Only the most frequent keys are salted. Any other key has at most 1 / MAX_SALTED_KEYS of all rows.
MAX_SALTED_KEYS = 20_000

_SAMPLES_PER_SALT = 100


class Lookup:
    """A materialized lookup table with one or a few rows per key, for joining to a DataFrame of any size.

    If its measured size is within `spark.sql.autoBroadcastJoinThreshold`, it is broadcast to avoid a shuffle.
    Otherwise it uses a shuffle join with hot keys salted. Adaptive query execution is no substitute: it only
    detects that an aggregate is small after the other side has been shuffled, and it can't split a skewed
    partition when the join reuses the aggregate's partitioning.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], /, **metrics: str
    ) -> None:
        """Materialize `table`, evaluating the SQL aggregates in `metrics` into `measured` in the same pass."""
        size_sql = (
            f"coalesce(sum({' + '.join(map(_value_bytes_sql, table.schema))}), 0)"
        )
        self.keys = list(keys)
        self.table, self.measured = materialize_measuring(
            table, row_count="count(1)", bytes=size_sql, **metrics
        )
        self.row_count: int = self.measured["row_count"]
        self.fits_broadcast: bool = self.measured["bytes"] <= _get_broadcast_threshold(
            table.sparkSession
        )

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        null_safe: bool = False,
        key_sizes: DataFrame | None = None,
        flag: str | None = None,
        tasks: int = 1,
    ) -> DataFrame:
        """Join `df` to this table on the key columns. `how` is inner, left, left_semi or left_anti.

        With `null_safe`, null keys match each other. `flag` names an extra column that is true for matched rows.
        Hot keys are detected by sampling `df`, unless `key_sizes` provides the key columns followed by a row count.
        If `tasks` is greater than one, a shuffle join uses that many partitions.
        """
        table = with_sql_columns(self.table, **{flag: "true"}) if flag else self.table
        join_key = unique_column_name("_key", df, table)
        if self.fits_broadcast and not null_safe:
            joined_df = df.join(F.broadcast(table), self.keys, how)
        else:
            key_struct = F.expr(self._struct_key(df))
            table = (
                table if null_safe else table.dropna(subset=list(map(quote, self.keys)))
            )
            keyed_df = df.withColumn(join_key, key_struct)
            table = table.withColumn(join_key, key_struct).drop(*self.keys)
            if self.fits_broadcast:
                joined_df = keyed_df.join(F.broadcast(table), join_key, how)
            else:
                counts_df = key_sizes or estimate_key_counts(df, self.keys)
                hot_keys_df = _find_hot_keys(
                    counts_df.select(key_struct, quote(counts_df.columns[-1])).toDF(
                        "key", "size"
                    )
                )
                joined_df = _salted_join(
                    keyed_df, table, join_key, hot_keys_df, how, tasks
                )
        left_cols = df.columns
        return joined_df.selectExpr(
            *map(
                quote,
                left_cols
                + [
                    name
                    for name in joined_df.columns
                    if name not in (*left_cols, join_key)
                ],
            )
        )

    def _struct_key(self, df: DataFrame) -> str:
        """Return SQL for a struct of the keys, cast to the wider type of the two sides. Struct equality is null-safe."""
        columns = list(map(quote, self.keys))
        common_schema = df.select(columns).union(self.table.select(columns)).schema
        return f"struct({', '.join(f'CAST({quote(key.name)} AS {type_to_sql(key.dataType)})' for key in common_schema)})"


def fully_salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner join `df` to a `table` of any size, salting every key to distribute its rows across the cluster.

    The salt is a hash of the `salt_by` column, and each row of `table` is replicated only for the salts that occur
    with its key, so no hot key detection is needed. `df` is scanned twice and should be a stored table.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = with_sql_columns(
        df, _salt=f"int(pmod(xxhash64({salt_by}), {num_salts}))"
    )
    replicated_df = salted_df.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def get_rows_per_salt(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)))


def estimate_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample the `keys` of `df`, weighting each sampled row by the number of rows it represents.

    The estimate only affects how a join is partitioned, never its result.
    """
    fraction = min(_SAMPLES_PER_SALT / get_rows_per_salt(df.sparkSession), 1.0)
    return (
        df.select(*map(quote, keys))
        .sample(fraction, seed=0)
        .withColumn(unique_column_name("size", df), F.lit(1 / fraction))
    )


def _find_hot_keys(counts_df: DataFrame) -> DataFrame:
    """Return up to MAX_SALTED_KEYS hot keys, each with the number of salts it needs."""
    salt_counts_df = aggregate_by(
        counts_df,
        ["key"],
        pieces=f"ceil(sum(size) / {get_rows_per_salt(counts_df.sparkSession)})",
    )
    hot_keys_df = (
        salt_counts_df.filter("pieces > 1")
        .orderBy(F.desc("pieces"))
        .limit(MAX_SALTED_KEYS)
    )
    return materialize(
        with_sql_columns(hot_keys_df, pieces=f"int(least(pieces, {MAX_SALTS}))")
    )


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    join_key: str,
    hot_keys_df: DataFrame,
    how: str,
    tasks: int,
) -> DataFrame:
    """Join with hot keys salted, replicating each hot key's lookup row once per salt."""
    num_salts_col, salt_col = (
        unique_column_name(prefix, df, table) for prefix in ("_pieces", "_salt")
    )
    # The row hash distinguishes rows within a partition, and the partition id distinguishes duplicates across
    # partitions. Unlike a row's position, both are stable across task retries.
    hash_sql = f"xxhash64({row_hash_sql(df)}, spark_partition_id())"
    hot_keys_df = F.broadcast(hot_keys_df.toDF(join_key, num_salts_col))
    df, table = (
        side.join(hot_keys_df, join_key, "left").fillna({num_salts_col: 1})
        for side in (df, table)
    )
    salted_df = df.selectExpr(
        f"* EXCEPT ({num_salts_col})",
        f"int(pmod({hash_sql}, {num_salts_col})) AS {salt_col}",
    )
    replicated_df = table.selectExpr(
        f"* EXCEPT ({num_salts_col})",
        f"explode(sequence(0, {num_salts_col} - 1)) AS {salt_col}",
    )
    return shuffle_join(
        salted_df, replicated_df, [join_key, salt_col], how, tasks
    ).drop(salt_col)


def _value_bytes_sql(field: StructField) -> str:
    column = quote(field.name)
    if is_nested(field):
        return f"16L + coalesce(octet_length(to_json({column})), 0)"
    if is_text(field) or isinstance(field.dataType, BinaryType):
        return f"16L + coalesce(octet_length({column}), 0)"
    return "16L"


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
