"""Exact substring deduplication using a corpus-wide suffix array.

Sorting one suffix per byte would shuffle dozens of times the corpus size. Instead, `phrases` splits the text into
phrases, and unique ones are filtered out because no repeat can contain them. `repeats` sorts the remaining suffixes and
compares adjacent ones to compute the repeat length at every byte. These lengths alone determine what is removed.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableaudit.llm.arrays import (
    binary_array,
    list_sums,
    lengths_to_offsets,
    run_starts,
    split_words,
    text_bytes,
)
from tableaudit.llm.blocks import (
    BLOCK_BYTES,
    PACKET_SCHEMA,
    DocumentBlocks,
    aggregate_corpus_counts,
    decode_packets,
    encode_packets,
    get_shard_ids,
)
from tableaudit.llm.phrases import (
    SEGMENTS_SCHEMA,
    CandidateSegments,
    fingerprint_phrases,
)
from tableaudit.llm.repeats import find_repeats
from tableaudit.sources.scratch import Scratch, stored

WINDOW_BYTES = 400
# The minimum length of fifty words, including separators.
MIN_REPEAT_BYTES = 99

_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary, "
    "longest_repeat bigint, most_repeated_words bigint"
)


def deduplicate_substrings(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    min_repeat_bytes: int = MIN_REPEAT_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `window_bytes` bytes that occurs more than once in the corpus.

    Each output row has `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` as [`start`, `end`), and the
    `kept` bytes, which may contain partial characters. All occurrences are removed, so no tie-breaking is needed.
    Occurrences may overlap or share a document, but never cross documents, and are detected on the original input.

    Repeats of at least `min_repeat_bytes` are measured even if too short to remove. `longest_repeat` is the length of
    the document's longest repeat, and `most_repeated_words` is the maximum number of whole words in any one repeat.
    Both are 0 if there are no repeats.

    Null texts are treated as empty, and texts shorter than the window are unchanged. A long text's suffixes are
    distributed across all tasks, but its bytes stay in one. IDs may be null, and duplicate rows count as repeated
    text. Other columns are ignored, and empty input returns no rows.
    """
    min_repeat_bytes = min(min_repeat_bytes, window_bytes)
    if min_repeat_bytes < 6:
        raise ValueError("A repeat must have at least 6 bytes.")
    blocks = DocumentBlocks(docs, BLOCK_BYTES // 2)
    radius = min_repeat_bytes // 3 - 1
    num_shards = math.ceil(blocks.count / 4)

    def count_phrases(block_id: int, rows: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            fingerprint_phrases(text_bytes(rows["text"])[0], radius)[1],
            return_counts=True,
        )
        return encode_packets(block_id, get_shard_ids(keys, num_shards), keys, counts)

    def extract_candidate_segments(
        block_id: int, rows: pa.Table, count_packets: pa.Table
    ) -> pa.Table:
        """Filter out unique phrases. Fingerprint collisions only cause extra sorting and do not affect the result."""
        data, offsets = text_bytes(rows["text"])
        starts, fingerprints = fingerprint_phrases(data, radius)
        order = np.argsort(fingerprints)
        is_repeated = np.empty(len(fingerprints), bool)
        is_repeated[order] = (decode_packets(count_packets, 1)[1] > 1)[
            np.cumsum(run_starts(fingerprints[order]), dtype=np.int32) - 1
        ]
        del order, fingerprints
        return CandidateSegments.between_unique_phrases(
            data, offsets, starts, is_repeated, radius
        ).to_row(block_id, radius)

    def deduplicate_block(_: int, rows: pa.Table, packets: pa.Table) -> pa.Table:
        _, starts, lengths = decode_packets(packets, 2)
        order = np.argsort(starts)
        starts, ends, lengths = starts[order], (starts + lengths)[order], lengths[order]
        dedup_columns = _remove_spans(
            rows["text"], starts[lengths >= window_bytes], ends[lengths >= window_bytes]
        )
        repeat_stats = _find_longest_repeats(
            rows["text"],
            starts[lengths >= min_repeat_bytes],
            ends[lengths >= min_repeat_bytes],
        )
        return pa.table({"doc_id": rows["doc_id"], **dedup_columns, **repeat_stats})

    with Scratch() as scratch:
        phrase_counts = scratch.store(
            aggregate_corpus_counts(
                blocks.map(count_phrases, PACKET_SCHEMA), num_shards
            )
        )
        segments = scratch.store(
            blocks.receive(phrase_counts, extract_candidate_segments, SEGMENTS_SCHEMA)
        )
        scratch.discard(phrase_counts)
        repeats = stored(find_repeats(segments, blocks.count, radius, scratch))
    return blocks.receive(repeats, deduplicate_block, _RESULT_SCHEMA)


def _remove_spans(texts: pa.ChunkedArray, starts: np.ndarray, ends: np.ndarray) -> dict:
    """Remove byte ranges from a block's texts. The ranges must be sorted by start and may overlap."""
    data, offsets = text_bytes(texts)
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.maximum.accumulate(ends)
    is_span_start = run_starts(doc_indices)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    doc_indices = doc_indices[is_span_start]
    span_offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
    removed_counts = list_sums(ends - starts, span_offsets)
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": removed_counts,
        "spans": pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans),
        "kept": binary_array(
            retained_bytes, offsets - lengths_to_offsets(removed_counts)
        ),
    }


def _find_longest_repeats(
    texts: pa.ChunkedArray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    doc_indices = np.searchsorted(text_bytes(texts)[1], starts, side="right") - 1
    words = split_words(texts)
    padding = 2 * doc_indices + 1
    word_counts = np.searchsorted(
        words.ends, ends + padding, side="right"
    ) - np.searchsorted(words.starts, starts + padding)
    max_bytes, max_words = np.zeros((2, len(texts)), np.int64)
    np.maximum.at(max_bytes, doc_indices, ends - starts)
    np.maximum.at(max_words, doc_indices, word_counts)
    return {"longest_repeat": max_bytes, "most_repeated_words": max_words}
