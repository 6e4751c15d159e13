"""Deterministic shuffling and sharding via a Feistel permutation of row numbers, using only DataFrame functions."""

import math

from pyspark.sql import DataFrame

from tableaudit.functions.sql import let, literal
from tableaudit.llm.rows import wrap_doc_struct, unwrap_doc_struct
from tableaudit.operators.frames import with_sql_columns, row_hash_sql
from tableaudit.operators.ordering import with_row_number

_FEISTEL_ROUNDS = 6


def feistel_permute(
    index_sql: str, size: int, seed: int = 0, inverse: bool = False
) -> str:
    """Build SQL that applies a seeded permutation of [0, `size`) to `index_sql`, or undoes it if `inverse` is set.

    The Feistel network's domain is the smallest perfect square >= `size`, and its halves are a value's two digits in
    base `radix` (Black and Rogaway, 2002). Out-of-range results are mapped back by cycle walking. A walk visits each
    out-of-range value at most once, which bounds the number of steps. At most 2 in `radix` values need cycle walking.
    """
    radix = math.isqrt(max(size - 1, 0)) + 1
    high, low = f"(x DIV {radix}L)", f"(x % {radix}L)"

    def build_round_hash(half: str) -> str:
        return f"pmod(xxhash64({literal(seed)}, turn, {half}), {radix}L)"

    def build_network(input_sql: str) -> str:
        if inverse:
            inverse_round = (
                f"pmod({low} - {build_round_hash(high)}, {radix}L) * {radix}L + {high}"
            )
            return f"aggregate(sequence({_FEISTEL_ROUNDS}, 1), {input_sql}, (x, turn) -> {inverse_round})"
        forward_round = (
            f"{low} * {radix}L + pmod({high} + {build_round_hash(low)}, {radix}L)"
        )
        return f"aggregate(sequence(1, {_FEISTEL_ROUNDS}), {input_sql}, (x, turn) -> {forward_round})"

    walk_step = f"IF(walker < {size}L, walker, {build_network('walker')})"
    cycle_walk = f"aggregate(sequence(1, {radix * radix - size}), landed, (walker, step) -> {walk_step})"
    return let(
        f"IF(landed < {size}L, landed, {cycle_walk})",
        landed=build_network(f"bigint({index_sql})"),
    )


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add each row's `shard` and `slot` (its index within the shard), replacing any columns with those names.

    A distributed sort numbers the rows by `doc_id`, and the permuted row numbers are assigned to shards round-robin.
    Shard sizes therefore differ by at most one row, slots are contiguous from 0, and `feistel_permute` with `inverse`
    maps a slot back to its row. The result is independent of partitioning and text length.

    Null IDs sort first, and ties on ID are broken by a content hash. Every row gets a unique slot, including
    duplicate rows. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    # Identical rows are interchangeable. The partition ID is only there so the sort can split long runs of them.
    sort_keys = {
        "doc_id": "doc_id",
        "content": row_hash_sql(docs),
        "origin": "spark_partition_id()",
    }
    numbered_df = with_row_number(wrap_doc_struct(docs, **sort_keys), list(sort_keys))
    permuted_df = with_sql_columns(
        numbered_df, place=feistel_permute("position - 1", numbered_df.count(), seed)
    )
    return unwrap_doc_struct(
        permuted_df,
        shard=f"int(place % {num_shards:d})",
        slot=f"place DIV {num_shards:d}",
    )


def write_shards(docs: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Write `docs` as Parquet to a new `path`, partitioned by shard. Each shard's files and rows are in slot order."""
    assign_shards(docs, num_shards, seed).orderBy("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
