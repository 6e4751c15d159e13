"""Distributed suffix array construction with DC3 (Kärkkäinen, Sanders and Burkhardt, 2006).

The difference-cover sample consists of the suffixes at positions 1 and 2 modulo 3. Their leading triples are sorted
across the cluster and assigned lexicographic names. If the names are not unique, the reduced string of names is sorted
recursively; either way, this ranks the sample. Any two suffixes can then be compared using at most two symbols and a
rank, so the non-sample suffixes are merged in. Both sorts are sample sorts: each task gets a range partition of about
one chunk's size, and only a few candidate splitters per range are collected to the driver.

A string is split into fixed-size chunks (`pieces`), regardless of document boundaries. Each chunk is a single packet
whose target is its own ID. Chunks overlap: each also includes the preceding entry and the next two.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableaudit.llm.arrays import run_starts
from tableaudit.llm.blocks import (
    PACKET_SCHEMA,
    apply_by_target,
    map_rows_to_packets,
    with_constant_columns,
    decode_packets,
    encode_packets,
)
from tableaudit.operators.frames import with_sql_columns, aggregate_by
from tableaudit.sources.scratch import Scratch

PIECE_SIZE = 300_000
# Past this limit, ranges grow in size rather than number. This caps the collected samples at 100 MB.
MAX_RANGES = 2**16
# Low bits of a rank hold its offset within a range; high bits hold the range ID. Ranks are ordered but may have gaps.
PLACE_BITS = 40

_SAMPLES_PER_RANGE = 16


class String(NamedTuple):
    """A string of `length` entries, stored as chunks. The first of its `width` columns holds the symbols, all > 0."""

    pieces: DataFrame
    length: int
    width: int
    has_ties: bool


class SuffixSorter:
    def __init__(self, scratch: Scratch, piece_size: int = PIECE_SIZE) -> None:
        if piece_size % 3:
            raise ValueError("A piece's size must be a multiple of three.")
        self._scratch, self._size = scratch, piece_size

    def ranges(self, length: int) -> int:
        return min(math.ceil(length / self._size), MAX_RANGES)

    def name(
        self,
        df: DataFrame,
        extract_entries: Callable[[pa.Table], Iterable[list]],
        length: int,
        keys: int,
        cargo: int = 0,
    ) -> String:
        """Build a string in which each entry's key is replaced by its lexicographic name, an order-preserving integer.

        `extract_entries` maps a row to batches of entries, each with `keys` key columns, a position column and `cargo`
        payload columns. Entries are range-partitioned by key and position, so a skewed key spans multiple ranges. Such
        a key always matches a splitter, from which its name is derived.
        """
        chunk_size = self._size
        *splitter_keys, splitter_positions = self._splitters(
            df,
            lambda row: (columns[: keys + 1] for columns in extract_entries(row)),
            keys + 1,
            length,
            length,
        )
        splitters = _joined(*splitter_keys, splitter_positions)
        boundary_keys = _joined(*splitter_keys)

        def partition_entries(row: pa.Table) -> Iterator[pa.Table]:
            for columns in extract_entries(row):
                yield encode_packets(
                    0,
                    np.searchsorted(splitters, _joined(*columns[: keys + 1])),
                    *columns,
                )

        def assign_names(range_id: int, packets: pa.Table) -> pa.Table:
            _, *columns = decode_packets(packets, keys + 1 + cargo)
            sort_keys = _joined(*columns[:keys])
            order = np.argsort(sort_keys, kind="stable")
            is_new_key = run_starts(sort_keys[order])
            distinct_keys = sort_keys[order[is_new_key]]
            lower, upper = (
                np.searchsorted(boundary_keys, distinct_keys, side)
                for side in ("left", "right")
            )
            names = ((lower + (upper > lower)) << PLACE_BITS) + (
                upper == lower
            ) * np.arange(1, len(distinct_keys) + 1)
            positions, *payload = (column[order] for column in columns[keys:])
            name_packets = _route_to_chunks(
                chunk_size, positions, names[np.cumsum(is_new_key) - 1], *payload
            )
            return with_constant_columns(
                name_packets, has_ties=not is_new_key.all() or lower[0] < range_id
            )

        def build_chunk(chunk_id: int, packets: pa.Table) -> pa.Table:
            chunk = _encode_chunk(
                chunk_id,
                *_assemble_chunk(
                    packets,
                    chunk_id * chunk_size,
                    min(chunk_size, length - chunk_id * chunk_size),
                    1 + cargo,
                ),
            )
            return with_constant_columns(
                chunk, has_ties=packets["has_ties"].to_numpy().any()
            )

        schema = f"{PACKET_SCHEMA}, has_ties boolean"
        num_chunks = math.ceil(length / chunk_size)
        names_df = apply_by_target(
            map_rows_to_packets(df, partition_entries), num_chunks, assign_names, schema
        )
        chunks_df = self._scratch.store(
            apply_by_target(names_df, num_chunks, build_chunk, schema)
        )
        return String(
            chunks_df,
            length,
            1 + cargo,
            aggregate_by(chunks_df, found="bool_or(has_ties)").first().found,
        )

    def scan(
        self,
        string: String,
        visit: Callable[..., pa.Table],
        schema: str = PACKET_SCHEMA,
    ) -> DataFrame:
        """Store the result of `visit(range_id, positions, prev_symbols, symbols, *payload)` per suffix array range.

        The string's last symbol must be unique. Every range after the first starts with the last suffix of the
        previous range, so each pair of adjacent suffixes appears together in some range.
        """
        chunk_size, width = self._size, string.width
        ranked_df = self._with_sample_ranks(string)

        def extract_mod1_keys(chunk: pa.Table) -> Iterator[list]:
            _, ranks, symbols, *_ = decode_packets(chunk, width + 1)
            yield [ranks[2:-2:3], symbols[2:-2:3], ranks[3:-1:3]]

        rank_splitters, *symbol_splitters = self._splitters(
            ranked_df, extract_mod1_keys, 3, string.length, string.length / 3
        )

        def partition_suffixes(chunk: pa.Table) -> Iterator[pa.Table]:
            _, ranks, symbols, *payload = decode_packets(chunk, width + 1)
            keys = symbol, _, rank, next_rank, _ = _build_merge_keys(
                symbols[1:], ranks[1:]
            )
            targets = np.searchsorted(rank_splitters, rank)
            targets[0::3] = np.searchsorted(
                _joined(*symbol_splitters), _joined(symbol[0::3], next_rank[0::3])
            )
            is_splitter = np.append(rank_splitters, -1)[targets] == rank
            columns = [
                _chunk_positions(chunk, chunk_size, len(rank)),
                *keys,
                symbols[:-3],
                *(column[1:-2] for column in payload),
            ]
            columns_with_overlap = (
                np.append(column, column[is_splitter]) for column in columns
            )
            yield encode_packets(
                0, np.append(targets, targets[is_splitter] + 1), *columns_with_overlap
            )

        def merge_range(range_id: int, packets: pa.Table) -> pa.Table:
            _, positions, *columns = decode_packets(packets, width + 6)
            order = _compute_merge_order(positions % 3, *columns[:5])
            return visit(
                range_id,
                *(
                    column[order]
                    for column in (positions, columns[5], columns[0], *columns[6:])
                ),
            )

        result_df = self._scratch.store(
            apply_by_target(
                map_rows_to_packets(ranked_df, partition_suffixes),
                len(rank_splitters) + 1,
                merge_range,
                schema,
            )
        )
        self._scratch.discard(ranked_df)
        return result_df

    def _with_sample_ranks(self, string: String) -> DataFrame:
        """Prepend a column to the string's chunks with the rank of each sample suffix, or 0 for non-sample suffixes."""
        chunk_size = self._size
        length = string.length
        width = string.width
        # In the reduced string, all positions 1 mod 3 precede all positions 2 mod 3.
        num_mod1 = (length + 1) // 3
        sample_size = 2 * length // 3

        def extract_triples(chunk: pa.Table) -> Iterator[list]:
            symbols = decode_packets(chunk, width)[1][1:]
            local_positions = _sample_positions(len(symbols) - 2)
            positions = _chunk_positions(chunk, chunk_size, len(symbols))[
                local_positions
            ]
            yield [
                *(symbols[local_positions + shift] for shift in range(3)),
                positions // 3 + num_mod1 * (positions % 3 == 2),
            ]

        def route_ranks(reduced_pos: np.ndarray, ranks: np.ndarray) -> pa.Table:
            return _route_to_chunks(
                chunk_size,
                np.where(
                    reduced_pos < num_mod1,
                    3 * reduced_pos + 1,
                    3 * (reduced_pos - num_mod1) + 2,
                ),
                ranks,
            )

        def rank_range(
            range_id: int, reduced_pos: np.ndarray, *_: np.ndarray
        ) -> pa.Table:
            owned_positions = reduced_pos[min(range_id, 1) :]
            return route_ranks(
                owned_positions,
                (range_id << PLACE_BITS) + 1 + np.arange(len(owned_positions)),
            )

        def rank_chunk(chunk: pa.Table) -> Iterator[pa.Table]:
            names = decode_packets(chunk, 1)[1][1:-2]
            yield route_ranks(
                _chunk_positions(chunk, chunk_size, len(names)),
                compute_suffix_ranks(names) if has_ties else names,
            )

        def attach_ranks(chunk_id: int, packets: pa.Table) -> pa.Table:
            is_rank = packets["is_rank"].to_numpy()
            _, *columns = decode_packets(packets.filter(~is_rank), width)
            (ranks,) = _assemble_chunk(
                packets.filter(is_rank), chunk_id * chunk_size, len(columns[0]) - 3, 1
            )
            return _encode_chunk(chunk_id, ranks, *columns)

        reduced_string = self.name(string.pieces, extract_triples, sample_size, 3)
        has_ties = reduced_string.has_ties
        intermediate_dfs = [reduced_string.pieces]
        # Once the reduced string fits in one chunk, the remaining recursion runs locally in a single task.
        if has_ties and sample_size > chunk_size:
            intermediate_dfs.append(ranks_df := self.scan(reduced_string, rank_range))
        else:
            ranks_df = map_rows_to_packets(reduced_string.pieces, rank_chunk)
        combined_df = with_sql_columns(ranks_df, is_rank="true").union(
            string.pieces.selectExpr(*ranks_df.columns, "false")
        )
        ranked_df = self._scratch.store(
            apply_by_target(combined_df, math.ceil(length / chunk_size), attach_ranks)
        )
        self._scratch.discard(*intermediate_dfs)
        return ranked_df

    def _splitters(
        self,
        df: DataFrame,
        extract_keys: Callable[[pa.Table], Iterable[list]],
        width: int,
        length: int,
        population_size: float,
    ) -> list[np.ndarray]:
        """Sample from `population_size` keys and return sorted range boundaries for a string of `length` entries."""
        if self.ranges(length) < 2:
            return [np.zeros(0, np.int64)] * width
        sample_fraction = _SAMPLES_PER_RANGE * self.ranges(length) / population_size

        def sample_keys(row: pa.Table) -> Iterator[pa.Table]:
            rng = np.random.default_rng(row["target"][0].as_py())
            for columns in extract_keys(row):
                is_sampled = rng.random(len(columns[0])) < sample_fraction
                yield _encode_chunk(0, *(column[is_sampled] for column in columns))

        _, *columns = decode_packets(
            map_rows_to_packets(df, sample_keys).toArrow(), width
        )
        splitter_indices = np.argsort(_joined(*columns))[
            _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
        ]
        return [column[splitter_indices] for column in columns]


def compute_suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Compute the 1-based rank of each suffix with in-memory DC3. The last symbol must be unique."""
    padded = np.pad(symbols, (0, 2))
    sample = _sample_positions(len(symbols))
    distinct_triples, names = np.unique(
        _joined(*(padded[sample + shift] for shift in range(3))), return_inverse=True
    )
    ranks = np.zeros_like(padded)
    ranks[sample] = (
        names + 1
        if len(distinct_triples) == len(sample)
        else compute_suffix_ranks(names + 1)
    )
    return (
        np.argsort(
            _compute_merge_order(
                np.arange(len(symbols)) % 3, *_build_merge_keys(padded, ranks)
            )
        )
        + 1
    )


def _route_to_chunks(
    chunk_size: int, positions: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    """Route each entry to its chunk, replicating boundary entries to the adjacent chunk."""
    left_ids = np.maximum(positions - 2, 0) // chunk_size
    right_ids = (positions + 1) // chunk_size
    is_boundary = left_ids != right_ids
    return encode_packets(
        0,
        np.append(left_ids, right_ids[is_boundary]),
        *(np.append(column, column[is_boundary]) for column in (positions, *columns)),
    )


def _assemble_chunk(
    packets: pa.Table, start: int, count: int, width: int
) -> np.ndarray:
    """Assemble the columns of the chunk with `count` entries from position `start`, filling missing entries with 0."""
    _, positions, *columns = decode_packets(packets, width + 1)
    chunk = np.zeros((width, count + 3), np.int64)
    chunk[:, positions - start + 1] = columns
    return chunk


def _encode_chunk(chunk_id: int, *columns: np.ndarray) -> pa.Table:
    return encode_packets(chunk_id, np.full(len(columns[0]), chunk_id), *columns)


def _chunk_positions(chunk: pa.Table, chunk_size: int, count: int) -> np.ndarray:
    return chunk["target"][0].as_py() * chunk_size + np.arange(count)


def _sample_positions(length: int) -> np.ndarray:
    return np.concatenate([np.arange(1, length, 3), np.arange(2, length, 3)])


def _joined(*columns: np.ndarray) -> np.ndarray:
    """Pack integer columns, treated as unsigned, into order-preserving binary sort keys."""
    return np.stack(columns, axis=1, dtype=">i8").view(f"S{8 * len(columns)}").ravel()


def _build_merge_keys(symbols: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the first two symbols and first three ranks of each suffix. Both inputs have two extra entries."""
    return symbols[:-2], symbols[1:-1], ranks[:-2], ranks[1:-1], ranks[2:]


def _compute_merge_order(
    residues: np.ndarray,
    symbol: np.ndarray,
    next_symbol: np.ndarray,
    rank: np.ndarray,
    next_rank: np.ndarray,
    last_rank: np.ndarray,
) -> np.ndarray:
    """Sort the sample suffixes by rank, then insert each non-sample suffix after all smaller sample suffixes."""
    keys_by_residue = {
        1: _joined(symbol, next_rank),
        2: _joined(symbol, next_symbol, last_rank),
    }
    sample, non_sample = np.flatnonzero(residues != 0), np.flatnonzero(residues == 0)
    sample = sample[np.argsort(rank[sample])]
    non_sample = non_sample[np.argsort(keys_by_residue[1][non_sample], kind="stable")]
    insertion_points = sum(
        np.searchsorted(keys[sample[residues[sample] == residue]], keys[non_sample])
        for residue, keys in keys_by_residue.items()
    )
    return np.insert(sample, insertion_points, non_sample)
