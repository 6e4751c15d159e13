"""Score documents by how well a context-tree model of the corpus compresses them, with a unigram baseline."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tableaudit.llm.arrays import (
    in_slices,
    is_white_space,
    list_sums,
    lengths_to_offsets,
    split_words,
    text_bytes,
)
from tableaudit.llm.blocks import (
    PACKET_SCHEMA,
    DocumentBlocks,
    apply_by_target,
    aggregate_corpus_counts,
    repartition_and_group,
    with_constant_columns,
    decode_packets,
    encode_packets,
    get_shard_ids,
    sum_by_key,
)
from tableaudit.llm.context_tree import MAX_DEPTH, SUBTREE_LEVELS, compute_code_lengths
from tableaudit.operators.frames import with_sql_columns, aggregate_by
from tableaudit.sources.scratch import Scratch, stored

DEPTH = 5

# This byte never occurs in UTF-8, so it serves as both the initial context padding and the end-of-text symbol.
_BOUNDARY = 0xFF
_END_TOKEN = 0
_KEYS_AT_ONCE = 5 * 2**18
# Code lengths are passed as fixed-point integers at this scale, so their sums are order-independent.
_UNITS_PER_BIT = 2**24
_HASH_MULTIPLIER = 0x1E3779B97F4A7C15
_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
    "score double, n_bytes bigint, bits_per_byte double"
)


def score_texts(
    docs: DataFrame, held_out: str = "false", depth: int = DEPTH
) -> DataFrame:
    """Train on the rows where the SQL predicate `held_out` isn't true, then score every row.

    A text's tokens are its ASCII-lowercased words followed by an end token. The model encodes each word with a
    trailing space, then the end symbol, given `depth` bytes of context. Each output row has `doc_id`, `held_out` and:

    - `score`, the model's log10 probability of the full text, and `bits_per_byte` over its `n_bytes` symbols;
    - `n_tokens`, `n_known` (tokens seen in training), and `train_tokens`, the total number of training tokens;
    - `base_score`, the log10 probability under a unigram model with add-0.5 smoothing.

    Null, empty and blank texts contain only the end token. Ids may be null, and duplicate rows are trained on and
    scored once per occurrence. With no training data, each byte costs 8 bits. Other columns are ignored, and empty
    input returns no rows. The model stays distributed: each document block requests only the n-grams and words it
    contains. Words are compared by 63-bit fingerprints.
    """
    if not SUBTREE_LEVELS <= depth <= MAX_DEPTH:
        raise ValueError(
            f"The depth must be from {SUBTREE_LEVELS} to {MAX_DEPTH} bytes."
        )
    blocks = DocumentBlocks(docs, held_out=f"({held_out}) IS TRUE")
    n_shards = blocks.count
    extract_gram_keys = partial(_gram_keys, depth=depth)

    def build_requests(block_id: int, rows: pa.Table) -> pa.Table:
        def build_packets(
            is_gram: bool, keys: np.ndarray, counts: np.ndarray
        ) -> pa.Table:
            return with_constant_columns(
                encode_packets(block_id, get_shard_ids(keys, n_shards), keys, counts),
                is_gram=is_gram,
            )

        return pa.concat_tables(
            [
                build_packets(True, *_count_training_keys(rows, extract_gram_keys)),
                build_packets(False, *_count_training_keys(rows, _token_keys)),
            ]
        )

    with Scratch() as scratch:
        requests = scratch.store(
            blocks.map(build_requests, f"{PACKET_SCHEMA}, is_gram boolean")
        )
        word_counts = stored(
            aggregate_corpus_counts(requests.filter("NOT is_gram"), n_shards)
        )
        gram_costs = stored(
            _compute_gram_code_lengths(
                requests.filter("is_gram"), depth, n_shards, scratch
            )
        )
    shard_stats = word_counts.select("source", "shard_total", "shard_keys").distinct()
    totals = aggregate_by(
        shard_stats, tokens="sum(shard_total)", kinds="sum(shard_keys)"
    ).first()
    train_tokens = totals.tokens or 0
    vocab_size = totals.kinds or 0

    def score_block(_: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
        _, costs = decode_packets(responses.filter(pc.field("is_gram")), 1)
        n_bytes, total_costs = _sums(rows, extract_gram_keys, costs)
        _, counts = decode_packets(responses.filter(~pc.field("is_gram")), 1)
        log_probs = np.log10((counts + 0.5) / (train_tokens + 0.5 * (vocab_size + 1)))
        n_tokens, n_known, base_scores = _sums(
            rows, _token_keys, np.sign(counts), log_probs
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "held_out": rows["held_out"],
                "n_tokens": n_tokens,
                "n_known": n_known,
                "train_tokens": np.full(len(rows), train_tokens),
                "base_score": base_scores,
                "score": -total_costs / _UNITS_PER_BIT * math.log10(2),
                "n_bytes": n_bytes,
                "bits_per_byte": total_costs / _UNITS_PER_BIT / n_bytes,
            }
        )

    responses = with_sql_columns(gram_costs, is_gram="true").union(
        word_counts.selectExpr(*gram_costs.columns, "false")
    )
    return blocks.receive(responses, score_block, _SCORES_SCHEMA)


def _compute_gram_code_lengths(
    requests: DataFrame, depth: int, n_shards: int, scratch: Scratch
) -> DataFrame:
    """Aggregate per-block counts, apply context-tree weighting, and return the code lengths of each block's n-grams."""

    def sum_gram_counts(_: int, packets: pa.Table) -> pa.Table:
        keys, counts, _ = sum_by_key(*decode_packets(packets, 2)[1:])
        return pa.table({"gram": _keys_to_grams(keys, depth), "count": counts})

    def assign_shards(batches):
        for batch in batches:
            keys = _grams_to_keys(batch["gram"].to_numpy(), depth)
            costs = np.rint(batch["bits"].to_numpy() * _UNITS_PER_BIT).astype(np.int64)
            yield pa.record_batch(
                {
                    "shard": get_shard_ids(keys, n_shards).astype(np.int32),
                    "key": keys,
                    "cost": costs,
                }
            )

    def look_up_costs(shard_key: tuple, packets: pa.Table, model: pa.Table) -> pa.Table:
        block_ids, keys, _ = decode_packets(packets, 2)
        costs = model["cost"].take(pc.index_in(keys, model["key"].combine_chunks()))
        return encode_packets(shard_key[0].as_py(), block_ids, costs.to_numpy())

    gram_counts = scratch.store(
        apply_by_target(
            requests, n_shards, sum_gram_counts, "gram bigint, count bigint"
        )
    )
    model = compute_code_lengths(gram_counts, depth, n_shards, scratch).mapInArrow(
        assign_shards, "shard int, key bigint, cost bigint"
    )
    return (
        repartition_and_group(requests, "target", n_shards)
        .cogroup(repartition_and_group(model, "shard", n_shards))
        .applyInArrow(look_up_costs, PACKET_SCHEMA)
    )


def _count_training_keys(
    rows: pa.Table, extract_keys: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct keys and their counts in the rows that aren't held out."""
    keys = []
    counts = []
    is_held_out = rows["held_out"].to_numpy()
    for row_slice, chunk_keys, lengths in _iter_key_chunks(rows, extract_keys):
        held_out_mask = np.repeat(is_held_out[row_slice], lengths)
        for weight, mask in ((1, ~held_out_mask), (0, held_out_mask)):
            unique_keys, key_counts = np.unique(chunk_keys[mask], return_counts=True)
            keys.append(unique_keys)
            counts.append(weight * key_counts)
    return sum_by_key(np.concatenate(keys), np.concatenate(counts))[:2]


def _sums(
    rows: pa.Table, extract_keys: Callable, *values: np.ndarray
) -> list[np.ndarray]:
    """Return each row's key count and the sum of each `values` array over that row's keys.

    The arrays must be aligned with the block's keys from `_count_training_keys`.
    """
    find_indices = _build_key_index(_count_training_keys(rows, extract_keys)[0])
    key_counts = np.zeros(len(rows), np.int64)
    sums = [np.zeros(len(rows), column.dtype) for column in values]
    for row_slice, chunk_keys, lengths in _iter_key_chunks(rows, extract_keys):
        key_indices = find_indices(chunk_keys)
        key_counts[row_slice] += lengths
        for total, column in zip(sums, values):
            total[row_slice] += list_sums(
                column[key_indices], lengths_to_offsets(lengths)
            )
    return [key_counts, *sums]


def _iter_key_chunks(
    rows: pa.Table, extract_keys: Callable
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (row slice, keys, key count per row) in chunks of bounded size. A text may span several chunks."""
    row_offset = 0
    for batch in in_slices(rows):
        get_key_range, offsets = extract_keys(batch["text"])
        for start in range(0, offsets[-1], _KEYS_AT_ONCE):
            chunk_offsets = offsets.clip(start, start + _KEYS_AT_ONCE)
            yield slice(row_offset, row_offset + len(batch)), get_key_range(
                start, chunk_offsets[-1]
            ), np.diff(chunk_offsets)
        row_offset += len(batch)


def _build_key_index(keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that finds the indices of keys known to be in the sorted `keys`.

    Keys are uniformly distributed, so a linear probe from the bucket given by a key's high bits takes few steps.
    """
    shift = 61 - len(keys).bit_length()
    bucket_offsets = lengths_to_offsets(np.bincount(keys >> shift)).astype(np.int32)

    def find_indices(query_keys: np.ndarray) -> np.ndarray:
        indices = bucket_offsets.take(query_keys >> shift)
        pending = np.flatnonzero(keys.take(indices) != query_keys)
        while len(pending):
            indices[pending] += 1
            pending = pending[keys.take(indices[pending]) != query_keys[pending]]
        return indices

    return find_indices


def _token_keys(
    texts: pa.ChunkedArray,
) -> tuple[Callable[[int, int], np.ndarray], np.ndarray]:
    """Return a function that slices the flattened token keys, and each text's offset into those keys."""
    words = split_words(pc.ascii_lower(texts))
    keys = np.insert(words.keys, words.offsets[1:], _END_TOKEN)
    return lambda start, end: keys[start:end], words.offsets + np.arange(
        len(words.offsets)
    )


def _gram_keys(
    texts: pa.ChunkedArray, depth: int
) -> tuple[Callable[[int, int], np.ndarray], np.ndarray]:
    """Like `_token_keys`, but for byte n-grams."""
    boundary = bytes([_BOUNDARY])
    lowercased = pc.ascii_lower(texts).cast(pa.binary())
    data, offsets = text_bytes(
        pc.binary_join_element_wise(boundary * depth, lowercased, b" " + boundary, b"")
    )
    whitespace_mask = is_white_space(data)
    extra_space_indices = (
        np.flatnonzero(
            whitespace_mask[1:] & (whitespace_mask[:-1] | (data[:-1] == _BOUNDARY))
        )
        + 1
    )
    data = np.delete(np.where(whitespace_mask, np.uint8(32), data), extra_space_indices)
    offsets = offsets - np.searchsorted(extra_space_indices, offsets)
    # Sliding 8-byte window at every position. Each key uses the first depth + 1 bytes.
    windows = np.ndarray(len(data), "<i8", np.pad(data, (0, 7)), strides=1)
    cross_text_indices = (offsets[1:, None] - np.arange(1, depth + 1)).ravel()
    gram_offsets = offsets - depth * np.arange(len(offsets))

    def get_key_range(start: int, end: int) -> np.ndarray:
        byte_start, byte_end = (
            gram_index
            + depth * (np.searchsorted(gram_offsets, gram_index, side="right") - 1)
            for gram_index in (start, end)
        )
        skipped_indices = cross_text_indices[
            (cross_text_indices >= byte_start) & (cross_text_indices < byte_end)
        ]
        return np.delete(
            _grams_to_keys(windows[byte_start:byte_end], depth),
            skipped_indices - byte_start,
        )

    return get_key_range, gram_offsets


def _grams_to_keys(grams: np.ndarray, depth: int) -> np.ndarray:
    """Hash n-grams to uniformly distributed 63-bit keys. The odd multiplier is invertible, so keys never collide."""
    bits = 8 * (depth + 1)
    return grams * (_HASH_MULTIPLIER % 2**bits << 63 - bits) & (2**63 - 1)


def _keys_to_grams(keys: np.ndarray, depth: int) -> np.ndarray:
    bits = 8 * (depth + 1)
    return (keys >> 63 - bits) * pow(_HASH_MULTIPLIER, -1, 2**bits) & (2**bits - 1)
