"""Detect periodic runs in a text using Kruskal's algorithm on its suffix array.

Adjacent entries in the word-level suffix array form edges, weighted by their longest common prefix (LCP). Processing
edges by decreasing LCP merges, at each length, exactly the suffixes that share a prefix of that length. Each component
keeps its positions sorted. If a union at LCP h makes two positions adjacent at distance d <= h, the h + d words
starting at the first have period d. The period is minimal, since otherwise a third position would lie between the two,
and the range cannot be extended to the right. It is therefore a run if it cannot be extended to the left either.

Each text is only compared with itself, so the corpus is scanned once with no shuffle. Word comparisons are exact.
"""

from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tableaudit.llm.arrays import (
    common_prefix_lengths,
    in_slices,
    lengths_to_offsets,
    run_starts,
    split_words,
)

MIN_LENGTH = 24
MIN_REPEATS = 3

_POSITIONS_PER_CHUNK = 1024
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
    "n_dropped bigint, collapsed string"
)


def find_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Return `doc_id`, `n_words`, `runs`, the `strongest` run, `n_dropped` and the `collapsed` text for each row.

    A run is a maximal range of words with minimal `period` q whose `length` is at least `min_length` and at least
    `min_repeats` * q. Word positions are zero-based. Runs are sorted by `start`, then period, and may overlap or nest.
    `strongest` is the run with the highest length-to-period ratio (the first on ties), or null if there are no runs.
    Collapsing drops every word after the first q of any run and joins the remaining words with spaces.

    Null, empty and blank texts have no words and collapse to an empty string. Any text of n words takes O(n) memory
    and O(n log^2 n) time. IDs may be null, and duplicate rows each produce a result. Other columns are ignored, and
    empty input returns no rows.
    """
    if min_repeats < 2:
        raise ValueError("A run must repeat its period at least twice.")

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(in_slices, batches)):
            yield _describe(batch, min_length, min_repeats)

    runs_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    ).mapInArrow(process_batches, _RESULT_SCHEMA)
    stronger_run_sql = (
        "IF(run.length * best.period > best.length * run.period, run, best)"
    )
    return runs_df.selectExpr(
        "*",
        f"aggregate(runs, get(runs, 0), (best, run) -> {stronger_run_sql}) AS strongest",
    )


def _describe(
    batch: pa.RecordBatch, min_length: int, min_repeats: int
) -> pa.RecordBatch:
    words = split_words(batch["text"])
    strings = words.strings
    word_counts = np.diff(words.offsets)
    row_indices = np.repeat(np.arange(len(batch)), word_counts)
    # Give each text a disjoint symbol range so that matches cannot cross text boundaries.
    symbols = (
        row_indices * len(strings) + strings.dictionary_encode().indices.to_numpy()
    )
    starts, lengths, periods = (
        np.array(sorted(iter_runs(symbols, min_length, min_repeats)), np.int64)
        .reshape(-1, 3)
        .T
    )

    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(symbols) + 1)
        for bounds in (starts + periods, starts + lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    retained_offsets = lengths_to_offsets(keep_mask)[words.offsets]
    runs = pa.StructArray.from_arrays(
        [starts - words.offsets[row_indices[starts]], lengths, periods],
        ["start", "length", "period"],
    )
    retained_words = pa.ListArray.from_arrays(
        pa.array(retained_offsets, pa.int32()), strings.filter(keep_mask)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": word_counts,
            "runs": pa.ListArray.from_arrays(
                pa.array(np.searchsorted(starts, words.offsets), pa.int32()), runs
            ),
            "n_dropped": word_counts - np.diff(retained_offsets),
            "collapsed": pc.binary_join(retained_words, " "),
        }
    )


def iter_runs(
    symbols: np.ndarray, min_length: int, min_repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, period) for each run in an integer sequence."""
    # A run matches itself shifted by one period for at least this length, so edges with a lower LCP can't seed one.
    min_lcp = max(-(-min_length * (min_repeats - 1) // min_repeats), 1)
    positions, predecessors = _find_suffix_neighbours(symbols, min_lcp)
    lcps = _compute_edge_lcps(symbols, positions, predecessors)
    order = np.argsort(-lcps, kind="stable")[: np.count_nonzero(lcps >= min_lcp)]
    components = _SuffixUnionFind(len(symbols))
    for position, predecessor, lcp in zip(
        *(memoryview(column[order]) for column in (positions, predecessors, lcps))
    ):
        for start, next_start in components.unite(position, predecessor):
            period = next_start - start
            if lcp >= (min_repeats - 1) * period and lcp + period >= min_length:
                if start == 0 or symbols[start - 1] != symbols[next_start - 1]:
                    yield start, lcp + period, period


def _find_suffix_neighbours(
    symbols: np.ndarray, min_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted positions and their suffix array predecessors, including at least all pairs with LCP >= `min_lcp`.

    Prefix doubling only re-sorts tied suffixes, which are rare in natural text after the first few words.
    """
    ranks = np.zeros(len(symbols) + 1, np.int64)
    tied, sort_keys, prefix_length = np.arange(len(symbols)), symbols, 1
    candidates = tied
    while len(tied):
        order = np.argsort(sort_keys)
        tied, is_group_start = tied[order], run_starts(sort_keys[order])
        indices = np.arange(len(tied))
        old_starts, new_starts = (
            np.maximum.accumulate(indices * mask)
            for mask in (run_starts(ranks[tied]), is_group_start)
        )
        ranks[tied] += new_starts - old_starts + (prefix_length == 1)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        if prefix_length <= min_lcp:
            candidates = tied
        sort_keys = ranks[tied] * len(ranks) + ranks.take(
            tied + prefix_length, mode="clip"
        )
        prefix_length *= 2
    sorted_suffixes = candidates[np.argsort(ranks[candidates])]
    position_order = np.argsort(sorted_suffixes[1:])
    return sorted_suffixes[1:][position_order], sorted_suffixes[:-1][position_order]


def _compute_edge_lcps(
    symbols: np.ndarray, positions: np.ndarray, predecessors: np.ndarray
) -> np.ndarray:
    """Return each edge's LCP. An edge that continues the previous match has an LCP one lower and needs no comparison."""
    is_reducible = np.zeros(len(positions), bool)
    is_reducible[1:] = (
        (np.diff(positions) == 1)
        & (np.diff(predecessors) == 1)
        & (symbols[positions[:-1]] == symbols[predecessors[:-1]])
    )
    left = positions[~is_reducible]
    right = predecessors[~is_reducible]
    match_ends = left + common_prefix_lengths(
        symbols, left, right, len(symbols) - np.maximum(left, right)
    )
    return match_ends[np.cumsum(~is_reducible) - 1] - positions


class _SuffixUnionFind:
    """Union-find over positions. Uses union by size, so each position is moved O(log n) times."""

    def __init__(self, n_positions: int) -> None:
        self._class_of: list[_SortedPositionList | None] = [None] * n_positions

    def unite(self, first: int, second: int) -> list[tuple[int, int]]:
        """Merge the components of two positions and return the newly adjacent cross-component pairs."""
        smaller, larger = (
            self._class_of[position] or _SortedPositionList(position)
            for position in (first, second)
        )
        if smaller.size > larger.size:
            smaller, larger = larger, smaller
        self._class_of[first] = self._class_of[second] = larger
        adjacent_pairs, last_inserted = [], None
        for position in chain.from_iterable(smaller.chunks):
            self._class_of[position] = larger
            predecessor, successor = larger.add(position)
            if predecessor is not None and predecessor != last_inserted:
                adjacent_pairs.append((predecessor, position))
            elif predecessor is not None and successor is not None:
                adjacent_pairs.pop()
            if successor is not None:
                adjacent_pairs.append((position, successor))
            last_inserted = position
        return adjacent_pairs


class _SortedPositionList:
    """A sorted list stored in chunks, so that an insertion shifts a bounded number of entries."""

    __slots__ = ("chunks", "size")

    def __init__(self, position: int) -> None:
        self.chunks = [array("q", [position])]
        self.size = 1

    def add(self, position: int) -> tuple[int | None, int | None]:
        """Insert a position and return its predecessor and successor."""
        chunks = self.chunks
        chunk_index = bisect_left(
            chunks, position, hi=len(chunks) - 1, key=lambda chunk: chunk[-1]
        )
        chunk = chunks[chunk_index]
        index = bisect_left(chunk, position)
        predecessor = (
            chunk[index - 1]
            if index
            else chunks[chunk_index - 1][-1] if chunk_index else None
        )
        successor = chunk[index] if index < len(chunk) else None
        chunk.insert(index, position)
        if len(chunk) == 2 * _POSITIONS_PER_CHUNK:
            chunks[chunk_index : chunk_index + 1] = (
                chunk[:_POSITIONS_PER_CHUNK],
                chunk[_POSITIONS_PER_CHUNK:],
            )
        self.size += 1
        return predecessor, successor
