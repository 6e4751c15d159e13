"""Check a batch's foreign keys against a much larger parent table without shuffling the parent.

Bloom filters built from the batch's keys prune the parent's keys map-side. Bloom filters have no false negatives,
so the subsequent exact join gives the same results. These are split-block filters (Putze, Sanders and Singler, 2007)
stored as rows of eight words, so they are built with an aggregation and probed with a broadcast join.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.fields import type_to_sql
from tableaudit.functions.sql import quote
from tableaudit.operators.checks import Check, group_by_subject
from tableaudit.operators.frames import aggregate_by, union_all, unique_column_name
from tableaudit.session import map_concurrently, materialize

# Validation prunes a parent when Spark's size estimate for its key column reaches this many bytes.
LARGE_PARENT_SETTING = "spark.tableaudit.largeParentBytes"
DEFAULT_LARGE_PARENT_BYTES = 2**30
# Gives a false positive rate of about 1 in 300.
KEYS_PER_BLOCK = 40
# Maximum rows per broadcast shard, at 72 bytes each.
BLOCKS_PER_SHARD = 2**19
# Each shard scans the parent's key column. Above this limit, a full shuffle is cheaper.
MAX_SHARDS = 16

_WORDS_PER_BLOCK = 8


def prune_parents(
    batch: DataFrame, checks: Sequence[Check], min_parent_bytes: int | None = None
) -> list[Check]:
    """Prune large parents to the keys `batch` may reference. The returned checks are valid only for that batch."""
    spark = batch.sparkSession
    if min_parent_bytes is None:
        min_parent_bytes = int(
            spark.conf.get(LARGE_PARENT_SETTING, str(DEFAULT_LARGE_PARENT_BYTES))
        )
    parent_keys = {
        subject: group[0].parent_keys
        for subject, group in group_by_subject(checks).items()
        if group[0].parent_keys
    }
    subjects_to_prune = [
        subject
        for subject, keys in parent_keys.items()
        if _estimate_size_bytes(keys) >= min_parent_bytes
    ]
    pruned_keys = dict(
        zip(
            subjects_to_prune,
            map_concurrently(
                spark,
                lambda subject: bloom_filter_keys(parent_keys[subject], batch),
                subjects_to_prune,
            ),
        )
    )
    return [
        (
            replace(check, parent_keys=pruned_keys[check.subject])
            if check.is_keyed and check.subject in pruned_keys
            else check
        )
        for check in checks
    ]


def bloom_filter_keys(keys: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter the single-column `keys` to values in the same column of `batch`. False positives may remain."""
    column = quote(keys.columns[0])
    # Cast to a common type, because equal numbers of different types hash differently.
    key_sql = f"CAST({column} AS {type_to_sql(keys.union(batch.select(column)).schema[0].dataType)})"
    hashes_df = batch.filter(f"{column} IS NOT NULL").selectExpr(
        f"xxhash64({key_sql}) AS hash"
    )
    num_blocks = max(
        math.ceil(
            aggregate_by(hashes_df, keys="approx_count_distinct(hash)").first()[0]
            / KEYS_PER_BLOCK
        ),
        1,
    )
    num_shards = math.ceil(num_blocks / BLOCKS_PER_SHARD)
    if num_shards > MAX_SHARDS:
        return keys
    block_column = unique_column_name("_filter", keys)

    def build_block_index(hash_sql: str) -> str:
        return f"pmod(xxhash64({hash_sql}), {num_blocks})"

    def build_bit_masks(hash_sql: str) -> dict[str, str]:
        bit_offsets = (
            f"int(shiftright({hash_sql}, {6 * word}) & 63)"
            for word in range(_WORDS_PER_BLOCK)
        )
        return {
            f"{block_column}{word}": f"shiftleft(1L, {offset})"
            for word, offset in enumerate(bit_offsets)
        }

    word_aggs = {
        name: f"bit_or({mask})" for name, mask in build_bit_masks("hash").items()
    }
    filters_df = materialize(
        aggregate_by(
            hashes_df.selectExpr(
                "hash", f"{build_block_index('hash')} AS {block_column}"
            ),
            [block_column],
            **word_aggs,
        )
    )
    bit_tests = (
        f"{name} & {mask} != 0"
        for name, mask in build_bit_masks(f"xxhash64({key_sql})").items()
    )
    might_contain = F.expr(
        " AND ".join(
            [
                f"{block_column} = {build_block_index(f'xxhash64({key_sql})')}",
                *bit_tests,
            ]
        )
    )
    # Process shards sequentially so an executor only needs one at a time.
    shard_dfs = (
        F.broadcast(filters_df.filter(f"{block_column} % {num_shards} = {shard}"))
        for shard in range(num_shards)
    )
    return union_all(
        materialize(keys.join(shard_df, might_contain, "left_semi"))
        for shard_df in shard_dfs
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
