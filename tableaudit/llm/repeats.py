"""Find the longest repeated substring starting at each byte, using a suffix array of phrases.

1. Sort and rank the phrases by their bytes, then sort the suffixes of the rank sequence with DC3.
2. Compute the longest common prefix (LCP) of adjacent suffixes that start with the same phrase. Bytes are only compared
   where the preceding phrases differ; all other pairs continue a known match (Kärkkäinen, Manzini and Puglisi).
3. Merge in the suffixes that start between anchors. Those with the same bytes before the same phrase sort in anchor
   order, and their LCP is the number of those bytes plus the minimum LCP between the anchors.

This module compares bytes, never hashes, so the lengths are exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tableaudit.llm.arrays import (
    SLICE_BYTES,
    RangeMinimumTable,
    common_prefix_lengths,
    iter_chunk_slices,
    run_starts,
    hash_integers,
    text_bytes,
)
from tableaudit.llm.blocks import (
    PACKET_SCHEMA,
    apply_by_target,
    with_constant_columns,
    decode_packets,
    encode_packets,
    get_shard_ids,
)
from tableaudit.llm.phrases import CandidateSegments, max_phrase_words
from tableaudit.llm.suffix_array import PIECE_SIZE, PLACE_BITS, SuffixSorter
from tableaudit.operators.frames import with_sql_columns, aggregate_by, union_all
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.ordering import over_earlier_rows
from tableaudit.sources.scratch import Scratch

# An address packs the block ID into the high bits and the position within the block into the low bits.
_POSITION_BITS = 34
_POSITION_MASK = 2**_POSITION_BITS - 1
_UNBOUNDED_LENGTH = 2**_POSITION_BITS
# Number of bytes compared per pair in the first round, and the multiplier for each later round.
_INITIAL_EXCERPT_BYTES = 512
_EXCERPT_GROWTH_FACTOR = 16
_PAIRS_SCHEMA = "target int, own bigint, twin bigint, agreed bigint"


def find_repeats(
    segments_df: DataFrame, n_blocks: int, window_size: int, scratch: Scratch
) -> DataFrame:
    """Return per-block (start, length) packets that together cover all repeats of at least 3 * `window_size` + 3 bytes."""
    counts_df = with_sql_columns(segments_df.select("target", "n_phrases"), corpus="0")
    counts_df = over_earlier_rows(
        counts_df,
        ["corpus"],
        ["target"],
        "sum",
        "n_phrases",
        "first",
        "target DIV 4096",
    )
    block_offsets = Lookup(
        counts_df.toDF("target", "size", "corpus", "first"),
        ["target"],
        length="coalesce(sum(size), 0)",
    )
    sorter = SuffixSorter(scratch, PIECE_SIZE)
    n_phrases = block_offsets.measured["length"]

    def iter_phrase_entries(row: pa.Table) -> Iterator[list]:
        """Yield sort entries, making each segment's last phrase unique so comparisons stop at segment boundaries."""
        block_id = row["target"][0].as_py()
        block_offset = row["first"][0].as_py() or 0
        for chunk, starts, is_last, words in CandidateSegments.from_row(
            row
        ).spelled_phrases(window_size):
            positions = block_offset + chunk.start + np.arange(len(starts))
            yield [
                *words,
                is_last * (positions + 1),
                positions,
                (block_id << _POSITION_BITS) + starts,
            ]

    phrase_ranks = sorter.name(
        block_offsets.join(segments_df),
        iter_phrase_entries,
        n_phrases,
        max_phrase_words(window_size) + 1,
        cargo=1,
    )
    adjacent_df = sorter.scan(
        phrase_ranks, _find_adjacent_pairs, f"{PACKET_SCHEMA}, own bigint, twin bigint"
    )
    scratch.discard(phrase_ranks.pieces)
    pairs_df = adjacent_df.filter("own IS NOT NULL").selectExpr(
        "target", "own", "twin", "0L AS agreed"
    )
    lcps_df = _with_match_lengths(pairs_df, segments_df, n_blocks, scratch)
    members_df = adjacent_df.filter("own IS NULL").drop("own", "twin")
    routed_df = _route_members_to_ranges(
        union_all([members_df, lcps_df, segments_df], allow_missing=True),
        n_blocks,
        window_size,
    )
    return _merge_phrase_members(
        routed_df, sorter.ranges(n_phrases), window_size, scratch
    )


def _find_adjacent_pairs(
    number: int,
    _: np.ndarray,
    previous: np.ndarray,
    symbols: np.ndarray,
    addresses: np.ndarray,
) -> pa.Table:
    """Return one range's suffix pairs to compare, plus member packets for phrase groups where a repeat may start.

    A repeat may start where adjacent suffixes have different preceding phrases, or where a group touches a range boundary.
    """
    same_phrase = ~run_starts(symbols)
    is_match_start = same_phrase & run_starts(previous)
    group_ids = np.cumsum(~same_phrase) - 1
    is_candidate = np.bincount(group_ids, is_match_start) > 0
    is_candidate[[0, -1]] = True
    ranks = (number << PLACE_BITS) + np.arange(len(symbols))
    block_ids = addresses >> _POSITION_BITS
    members = encode_packets(
        number,
        *(
            column[is_candidate[group_ids]]
            for column in (block_ids, addresses & _POSITION_MASK, ranks, same_phrase)
        ),
    )
    pairs = {
        "target": block_ids[is_match_start].astype(np.int32),
        "own": addresses[is_match_start],
        "twin": addresses[:-1][is_match_start[1:]],
    }
    return pa.concat_tables([members, pa.table(pairs)], promote_options="default")


def _with_match_lengths(
    pairs_df: DataFrame, segments_df: DataFrame, n_blocks: int, scratch: Scratch
) -> DataFrame:
    """Return _PAIRS_SCHEMA rows with the LCP in `agreed`, comparing progressively longer excerpts until they differ."""

    def extract_excerpts(_: int, rows: pa.Table) -> Iterator[pa.Table]:
        segments = CandidateSegments.from_row(rows)
        requests = rows.filter(pc.field("own").is_valid())
        data = segments.data.tobytes()
        batch_size = max(8 * SLICE_BYTES // requests["width"][0].as_py(), 1)
        for batch in requests.select(
            ["own", "twin", "agreed", "width", "start"]
        ).to_batches(batch_size):
            starts = batch["start"].to_numpy()
            ends = starts + np.minimum(
                segments.around(starts)[1], batch["width"].to_numpy()
            )
            excerpts = pa.array(
                [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
                pa.binary(),
            )
            yield pa.table(
                batch.drop_columns("start").append_column("excerpt", excerpts)
            )

    def compare_excerpts(_: int, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("own")
        data, offsets = text_bytes(rows["excerpt"])
        lengths = np.diff(offsets)
        matched_bytes = common_prefix_lengths(
            data,
            offsets[0:-1:2],
            offsets[1::2],
            np.minimum(lengths[0::2], lengths[1::2]),
        )
        rows = rows.drop_columns("excerpt").take(np.arange(0, len(rows), 2))
        updates = {
            "agreed": rows["agreed"].to_numpy() + matched_bytes,
            "goes_on": matched_bytes == rows["width"].to_numpy(),
        }
        return pa.table(
            {name: rows[name] for name in ("target", "own", "twin")} | updates
        )

    resolved_dfs = [pairs_df.limit(0)]
    excerpt_bytes = _INITIAL_EXCERPT_BYTES
    while pairs_df.count():
        requests_df = with_sql_columns(
            with_sql_columns(pairs_df, side="explode(array(own, twin))"),
            target=f"int(shiftright(side, {_POSITION_BITS}))",
            start=f"(side & {_POSITION_MASK}) + agreed",
            width=f"{excerpt_bytes}L",
        )
        requested_segments_df = Lookup(
            requests_df.select("target").distinct(), ["target"]
        ).join(segments_df, "left_semi")
        schema = "own bigint, twin bigint, agreed bigint, width bigint, excerpt binary"
        excerpts_df = apply_by_target(
            requests_df.unionByName(requested_segments_df, allowMissingColumns=True),
            n_blocks,
            extract_excerpts,
            schema,
        )
        routed_df = with_sql_columns(
            excerpts_df, target=f"int(shiftright(own, {_POSITION_BITS}))"
        )
        compared_df = scratch.store(
            apply_by_target(
                routed_df,
                n_blocks,
                compare_excerpts,
                f"{_PAIRS_SCHEMA}, goes_on boolean",
            )
        )
        resolved_dfs.append(compared_df.filter("NOT goes_on").drop("goes_on"))
        pairs_df = compared_df.filter("goes_on").drop("goes_on")
        excerpt_bytes = excerpt_bytes * _EXCERPT_GROWTH_FACTOR
    return union_all(resolved_dfs)


def _route_members_to_ranges(
    df: DataFrame, n_blocks: int, window_size: int
) -> DataFrame:
    """Route each phrase group member back to its range with its rank, address, LCP and preceding `window_size` bytes."""

    def build_member_packets(block_id: int, rows: pa.Table) -> Iterator[pa.Table]:
        segments = CandidateSegments.from_row(rows)
        pairs = rows.select(["own", "agreed"]).drop_null().sort_by("own")
        match_starts = pairs["own"].to_numpy() & _POSITION_MASK
        match_ends = np.append(0, match_starts + pairs["agreed"].to_numpy())
        members = decode_packets(
            rows.select(["source", "compressed", "payload"]).drop_null(), 3
        )[1:]
        for chunk in iter_chunk_slices(len(members[0])):
            starts, ranks, same_phrase = (column[chunk] for column in members)
            lcps = same_phrase * (
                match_ends[np.searchsorted(match_starts, starts, side="right")] - starts
            )
            addresses = (block_id << _POSITION_BITS) + segments.in_block(starts)
            reversed_segments = segments._replace(data=segments.data[::-1])
            left_context = reversed_segments.words(
                len(segments.data) - starts,
                segments.around(starts)[0],
                math.ceil(window_size / 8),
            )
            yield encode_packets(
                block_id, ranks >> PLACE_BITS, ranks, addresses, lcps, *left_context
            )

    return apply_by_target(df, n_blocks, build_member_packets)


def _merge_phrase_members(
    members_df: DataFrame, n_ranges: int, window_size: int, scratch: Scratch
) -> DataFrame:
    """Merge in non-anchor suffixes (step 3). Frequent phrases span ranges, so boundary suffixes need a second shuffle."""
    n_words = math.ceil(window_size / 8)
    n_shards = 8 * n_ranges
    min_length = 3 * window_size + 3

    def encode_repeats(
        addresses: np.ndarray, left_length: int | np.ndarray, right_lengths: np.ndarray
    ) -> pa.Table:
        repeats = (
            addresses >> _POSITION_BITS,
            (addresses & _POSITION_MASK) - left_length,
            left_length + right_lengths,
        )
        return encode_packets(
            0,
            *(column[left_length + right_lengths >= min_length] for column in repeats),
        )

    def match_within_range(number: int, packets: pa.Table) -> Iterator[pa.Table]:
        _, *columns = decode_packets(packets, 3 + n_words)
        ranks, addresses, lcps, *words = np.array(columns)[:, np.argsort(columns[0])]
        left_context = np.stack(words, axis=1, dtype=">i8").view(np.uint8)
        lcp_table = RangeMinimumTable(lcps)
        lcp_to_first = np.append(_UNBOUNDED_LENGTH, np.minimum.accumulate(lcps[1:]))
        lcp_to_last = np.append(
            np.minimum.accumulate(lcps[:0:-1])[::-1], _UNBOUNDED_LENGTH
        )
        active = np.arange(len(ranks))
        group_ids = np.cumsum(lcps == 0)
        right_lengths = np.zeros(len(ranks), np.int64)
        # A match that extends left by the full `window_size` contains an earlier anchor and is found from that anchor.
        for left_length in range(window_size + 1):
            is_first = run_starts(group_ids)
            is_last = np.roll(is_first, -1)
            pair_indices = np.flatnonzero(~is_first)
            previous_lengths = right_lengths
            right_lengths = np.zeros_like(right_lengths)
            pair_lcps = lcp_table.between(
                active[pair_indices - 1] + 1, active[pair_indices] + 1
            )
            right_lengths[active[pair_indices]] = pair_lcps
            right_lengths[active[pair_indices - 1]] = np.maximum(
                right_lengths[active[pair_indices - 1]], pair_lcps
            )
            left_maximal = np.flatnonzero(previous_lengths > right_lengths)
            yield with_constant_columns(
                encode_repeats(
                    addresses[left_maximal],
                    left_length - 1,
                    previous_lengths[left_maximal],
                ),
                across=-1,
            )

            boundary_indices = active[
                (is_first & (lcp_to_first[active] > 0))
                | (is_last & (lcp_to_last[active] > 0))
            ]
            keys = [
                np.full(len(boundary_indices), left_length),
                *(
                    left_context[boundary_indices]
                    * (np.arange(8 * n_words) < left_length)
                )
                .view(np.int64)
                .T,
            ]
            shard_ids = get_shard_ids(
                hash_integers(
                    sum(hash_integers(key + index) for index, key in enumerate(keys))
                ),
                n_shards,
            )
            boundary_packets = encode_packets(
                number,
                shard_ids,
                *(
                    column[boundary_indices]
                    for column in (ranks, addresses, lcp_to_first, lcp_to_last)
                ),
                *keys,
            )
            yield with_constant_columns(boundary_packets, across=lcp_to_last[0])

            extension_bytes = left_context[active, min(left_length, window_size - 1)]
            can_extend = (extension_bytes > 0) & (
                ~(is_first & is_last)
                | (lcp_to_first[active] > 0)
                | (lcp_to_last[active] > 0)
            )
            group_ids = (np.cumsum(is_first) * 256 + extension_bytes)[can_extend]
            order = np.argsort(group_ids, kind="stable")
            active = active[can_extend][order]
            group_ids = group_ids[order]

    results_df = scratch.store(
        apply_by_target(
            members_df, n_ranges, match_within_range, f"{PACKET_SCHEMA}, across bigint"
        )
    )
    boundaries_df = results_df.filter("across >= 0")
    range_lcps = (
        aggregate_by(boundaries_df, ["source"], across="max(across)")
        .toArrow()
        .sort_by("source")["across"]
        .to_numpy()
    )

    def match_across_ranges(_: int, packets: pa.Table) -> pa.Table:
        _, *columns = decode_packets(packets, 5 + n_words)
        ranks, addresses, lcp_to_first, lcp_to_last, *keys = np.array(columns)[
            :, np.lexsort([columns[0], *columns[4:]])
        ]
        range_ids = ranks >> PLACE_BITS
        pair_indices = np.flatnonzero(
            ~np.any(list(map(run_starts, keys)), axis=0) & run_starts(range_ids)
        )
        # Adjacent ranges overlap by one suffix, so exclude self-matches.
        pair_indices = pair_indices[
            addresses[pair_indices] != addresses[pair_indices - 1]
        ]
        pair_lcps = np.minimum(
            lcp_to_last[pair_indices - 1], lcp_to_first[pair_indices]
        )
        pair_lcps = np.minimum(
            pair_lcps,
            RangeMinimumTable(range_lcps).between(
                range_ids[pair_indices - 1] + 1, range_ids[pair_indices]
            ),
        )
        match_indices = np.append(pair_indices - 1, pair_indices)
        return encode_repeats(
            addresses[match_indices], keys[0][match_indices], np.tile(pair_lcps, 2)
        )

    return (
        results_df.filter("across < 0")
        .drop("across")
        .union(apply_by_target(boundaries_df, n_shards, match_across_ranges))
    )
