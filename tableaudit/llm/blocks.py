"""Shuffle arrays instead of rows, for operators that emit a key for every word or byte of the corpus.

Documents are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its keys and sends one packet
(a row containing a compressed array) to each shard. The shard responds with a packet in the same order. Spark handles
the shuffle and fault recovery, each key costs a few bytes instead of a row, and even a hot key produces only one entry
per block.

Packets get smaller as the number of shards grows. Small packets are therefore sliced from a shared buffer instead of
being compressed individually, so a key never costs more than one narrow row at any scale.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tableaudit.llm.arrays import binary_array, run_starts, text_bytes
from tableaudit.operators.frames import with_sql_columns, aggregate_by
from tableaudit.operators.lookup import Lookup

BLOCK_BYTES = 8 * 2**20
PACKET_SCHEMA = "source int, target int, compressed boolean, payload binary"

_COMPRESSION_THRESHOLD = 100
_COPIES_PER_RUN = 4096
_GROUPS_PER_TASK = 8
_PACKET_ARROW_SCHEMA = pa.schema(
    {"source": "int32", "target": "int32", "compressed": "bool", "payload": "binary"}
)


class DocumentBlocks:
    """Documents (`doc_id`, `text` and any extra SQL `columns`) partitioned into `count` blocks of about `block_bytes`.

    Rows are assigned to blocks by hash and sorted within each block, so every pass and task retry sees the same rows
    in the same order regardless of input partitioning. Duplicate texts are distributed like any other rows. Exact
    duplicates (same ID and text) that would overflow a block are salted with a sequence number to avoid skew.
    """

    def __init__(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, /, **columns: str
    ) -> None:
        df = docs.selectExpr(
            "xxhash64(doc_id, text) AS draw",
            "bigint(doc_id) AS doc_id",
            "coalesce(text, '') AS text",
            *(f"{sql} AS {name}" for name, sql in columns.items()),
        )
        stats_df = aggregate_by(
            df, ["draw"], copies="count(1)", size="sum(octet_length(text) + 16L)"
        )
        # Aggregate hashes that need no salting under a null key, which never matches in a join.
        stats_df = with_sql_columns(
            stats_df, draw=f"IF(copies > 1 AND size > {block_bytes:d}, draw, NULL)"
        )
        hot_keys = Lookup(
            aggregate_by(stats_df, ["draw"], size="sum(size)"),
            ["draw"],
            size="sum(size)",
            found="count(draw)",
        )
        total_bytes = hot_keys.measured["size"] or 0
        self.count = max(
            math.ceil(total_bytes / block_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        if hot_keys.measured["found"]:
            df = hot_keys.join(df, "left_anti").union(
                _with_row_salt(hot_keys.join(df, "left_semi"), self.count)
            )
        self._rows = df.selectExpr(
            f"int(pmod(draw, {self.count})) AS block", "* EXCEPT (draw)"
        )

    def map(
        self, function: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `function(block, rows)` to each block."""

        def process_block(key, rows):
            return function(key[0].as_py(), _sort_by_all_columns(rows))

        return repartition_and_group(self._rows, "block", self.count).applyInArrow(
            process_block, schema
        )

    def receive(
        self,
        packets: DataFrame,
        function: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with the packets that target it and apply `function(block, rows, packets)`."""

        def process_block(key, rows, block_packets):
            return function(key[0].as_py(), _sort_by_all_columns(rows), block_packets)

        cogrouped = repartition_and_group(self._rows, "block", self.count).cogroup(
            repartition_and_group(packets, "target", self.count)
        )
        return cogrouped.applyInArrow(process_block, schema)


def repartition_and_group(df: DataFrame, key: str, num_groups: int) -> GroupedData:
    """Group `df` by `key`, repartitioning if needed so each task gets only a few groups at any corpus size."""
    num_partitions = math.ceil(num_groups / _GROUPS_PER_TASK)
    has_enough_partitions = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) >= num_partitions
    )
    return (
        df if has_enough_partitions else df.repartition(num_partitions, key)
    ).groupBy(key)


def apply_by_target(
    packets: DataFrame,
    num_targets: int,
    function: Callable[[int, pa.Table], pa.Table | Iterable[pa.Table]],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Apply `function(target, packets)` to each of about `num_targets` targets. It may return one table or several."""

    def process_target(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        results = function(key[0].as_py(), pa.Table.from_batches(batches))
        for table in [results] if isinstance(results, pa.Table) else results:
            yield from filter(len, table.to_batches())

    return repartition_and_group(packets, "target", num_targets).applyInArrow(
        process_target, schema
    )


def map_rows_to_packets(
    df: DataFrame, function: Callable[[pa.Table], Iterable[pa.Table]]
) -> DataFrame:
    """Convert large rows to packets by applying `function` to one row at a time, without a shuffle."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                for table in function(pa.table(batch.slice(row_idx, 1))):
                    yield from table.to_batches()

    return df.mapInArrow(process_batches, PACKET_SCHEMA)


def with_constant_columns(packets: pa.Table, /, **values: object) -> pa.Table:
    """Append a constant column to `packets` for each keyword argument."""
    for name, value in values.items():
        packets = packets.append_column(name, [np.full(len(packets), value)])
    return packets


def encode_packets(source: int, targets: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """Encode the integer `columns` as one packet per target, preserving entry order within each packet."""
    if np.any(targets[1:] < targets[:-1]):
        order = np.argsort(targets, kind="stable")
        targets, columns = targets[order], [column[order] for column in columns]
    starts = np.flatnonzero(run_starts(targets))
    offsets = np.append(starts, len(targets))
    if compressed := len(targets) >= _COMPRESSION_THRESHOLD * len(starts):
        payloads = [
            _pack([column[start:end] for column in columns])
            for start, end in pairwise(offsets)
        ]
    else:
        payloads = binary_array(
            np.stack(columns, axis=1, dtype="<i8").ravel(), offsets * len(columns) * 8
        )
    sources = np.full(len(starts), source)
    flags = np.full(len(starts), compressed)
    return pa.table(
        [sources, targets[starts], flags, payloads], schema=_PACKET_ARROW_SCHEMA
    )


def decode_packets(packets: pa.Table, num_columns: int) -> tuple[np.ndarray, ...]:
    """Decode `packets` into each entry's source followed by `num_columns` value arrays, all ordered by source."""
    packets = packets.sort_by([("compressed", "ascending"), ("source", "ascending")])
    num_uncompressed = np.count_nonzero(~packets["compressed"].to_numpy())
    data, offsets = text_bytes(packets["payload"][:num_uncompressed])
    unpacked = [
        _unpack(payload.as_buffer(), num_columns)
        for payload in packets["payload"][num_uncompressed:]
    ]
    lengths = np.append(
        np.diff(offsets) // (8 * num_columns), [values.shape[1] for values in unpacked]
    ).astype(int)
    sources = np.repeat(packets["source"].to_numpy(), lengths)
    columns = np.hstack([data.view("<i8").reshape(-1, num_columns).T, *unpacked])
    order = (
        np.argsort(sources, kind="stable")
        if num_uncompressed and unpacked
        else slice(None)
    )
    return sources[order], *np.ascontiguousarray(columns[:, order])


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition uniformly distributed 63-bit keys, so responses to sorted keys come back in key order."""
    return (keys >> 31) * num_shards >> 32


def sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the sum of `counts` per key, and the inverse indices."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return (
        unique_keys,
        np.bincount(inverse, counts, len(unique_keys)).astype(np.int64),
        inverse,
    )


def aggregate_corpus_counts(packets: DataFrame, num_shards: int) -> DataFrame:
    """Aggregate (key, count) packets and respond with each key's total count across all blocks.

    Each response also includes its shard's total count (`shard_total`) and number of keys with a nonzero count
    (`shard_keys`).
    """

    def aggregate_shard(shard_id: int, shard_packets: pa.Table) -> pa.Table:
        block_ids, keys, counts = decode_packets(shard_packets, 2)
        _, totals, inverse = sum_by_key(keys, counts)
        responses = encode_packets(shard_id, block_ids, totals[inverse])
        return with_constant_columns(
            responses, shard_total=totals.sum(), shard_keys=np.count_nonzero(totals)
        )

    return apply_by_target(
        packets,
        num_shards,
        aggregate_shard,
        f"{PACKET_SCHEMA}, shard_total bigint, shard_keys bigint",
    )


def _with_row_salt(df: DataFrame, num_partitions: int) -> DataFrame:
    """Salt `draw` for each duplicate row. Duplicates are counted map-side and re-expanded after repartitioning."""
    runs_df = with_sql_columns(
        df.groupBy(df.columns).count(),
        first=f"explode(sequence(0, count - 1, {_COPIES_PER_RUN}))",
    )
    salt_expr = f"explode(sequence(first, least(first + {_COPIES_PER_RUN}, count) - 1))"
    exploded_df = with_sql_columns(
        runs_df.repartition(num_partitions, "draw", "first"), copy=salt_expr
    )
    return with_sql_columns(exploded_df, draw="xxhash64(draw, copy)").select(df.columns)


def _sort_by_all_columns(table: pa.Table) -> pa.Table:
    table = table.drop_columns("block")
    return table.sort_by([(name, "ascending") for name in table.column_names])


def _pack(columns: list[np.ndarray]) -> bytes:
    """Byte-shuffle and compress `columns`. Grouping bytes by significance lets near-constant bytes compress well."""
    values = np.array(columns, "<i8")
    planes = np.ascontiguousarray(
        values.view(np.uint8).reshape(*values.shape, 8).transpose(0, 2, 1)
    )
    return values.shape[1].to_bytes(8) + pa.compress(
        planes.ravel(), "zstd", asbytes=True
    )


def _unpack(payload: pa.Buffer, num_columns: int) -> np.ndarray:
    length = int.from_bytes(payload[:8])
    planes = np.frombuffer(
        pa.decompress(payload[8:], num_columns * length * 8, "zstd"), np.uint8
    )
    return np.stack(
        list(planes.reshape(num_columns, 8, length).transpose(1, 0, 2)), axis=2
    ).view("<i8")[:, :, 0]
