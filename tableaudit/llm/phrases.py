"""Split text into phrases at synchronising positions, which depend only on the bytes that follow them.

These anchors (Kempa and Kociumaka, 2019) are at most `window_size` bytes apart. A phrase extends from one anchor to
the last byte that determines the next, so phrases are prefix-free and phrase sequences sort in byte order.
Any range of 3 * `window_size` + 3 bytes contains the complete phrase of its first anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tableaudit.llm.arrays import (
    RollingHash,
    binary_array,
    iter_chunk_slices,
    lengths_to_offsets,
    text_bytes,
)

SEGMENTS_SCHEMA = (
    "target int, n_phrases bigint, data binary, starts binary, origins binary"
)

_SEED_BYTES = 4
_LEADING_BYTES = np.array(
    [2**64 - 256 ** (8 - n_bytes) for n_bytes in range(9)], np.uint64
)


def find_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the positions i where the minimum hash over [i, i + `window_size`] occurs at either endpoint."""
    if len(data) < window_size + _SEED_BYTES:
        return np.zeros(0, np.int64)
    hashes = np.ndarray(
        len(data) - _SEED_BYTES + 1, "<u4", data, strides=1
    ) * np.uint32(0x9E3779B1)
    min_hashes, width = hashes, 1
    while width <= window_size:
        step = min(width, window_size + 1 - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return np.flatnonzero(
        (min_hashes == hashes[:-window_size]) | (min_hashes == hashes[window_size:])
    )


def fingerprint_phrases(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchors and a phrase fingerprint for every anchor except the last."""
    anchors = find_anchors(data, window_size)
    rolling_hash = RollingHash(data)
    fingerprints = np.empty(max(len(anchors) - 1, 0), np.int64)
    for chunk in iter_chunk_slices(len(fingerprints)):
        fingerprints[chunk] = rolling_hash.of(
            anchors[:-1][chunk], anchors[1:][chunk] + window_size + _SEED_BYTES
        )
    return anchors, fingerprints


class CandidateSegments(NamedTuple):
    """Potentially duplicated text segments of a block, with offsets into `data` (`starts`) and the block (`origins`).

    Segments are zero-terminated. All bytes are incremented to reserve zero, which is safe as UTF-8 never uses 255.
    """

    data: np.ndarray
    starts: np.ndarray
    origins: np.ndarray

    @classmethod
    def between_unique_phrases(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        anchors: np.ndarray,
        is_repeated: np.ndarray,
        window_size: int,
    ) -> Self:
        """Build segments from texts, anchors and per-phrase repeat flags. No repeat contains a whole unique phrase."""
        lookahead = window_size + _SEED_BYTES
        text_indices = np.searchsorted(offsets, anchors[:-1], side="right") - 1
        in_one_text = anchors[1:] <= (offsets[1:] - lookahead)[text_indices]
        boundaries = np.flatnonzero(
            np.diff(is_repeated & in_one_text, prepend=False, append=False)
        )
        start_indices = boundaries[0::2]
        end_indices = boundaries[1::2]
        padded_anchors = np.concatenate([[-1], anchors, [len(data)]])
        starts = np.maximum(
            padded_anchors[start_indices] + 1, offsets[text_indices[start_indices]]
        )
        ends = np.minimum(
            padded_anchors[end_indices + 2] + lookahead - 1,
            offsets[text_indices[start_indices] + 1],
        )
        starts, ends = (
            bounds[ends - starts >= 3 * window_size + 3] for bounds in (starts, ends)
        )
        incremented = memoryview(data + np.uint8(1))
        joined = b"\0".join(
            [
                *(
                    incremented[start:end]
                    for start, end in zip(starts.tolist(), ends.tolist())
                ),
                b"",
            ]
        )
        return cls(
            np.frombuffer(joined, np.uint8),
            lengths_to_offsets(ends - starts + 1),
            starts,
        )

    @classmethod
    def from_row(cls, row: pa.Table) -> Self:
        data, starts, origins = (
            text_bytes(row[name].drop_null())[0] for name in cls._fields
        )
        return cls(data, starts.view("<i8"), origins.view("<i8"))

    def to_row(self, block_id: int, window_size: int) -> pa.Table:
        """Serialise the segments as a single row matching SEGMENTS_SCHEMA."""
        metadata = {
            "target": pa.array([block_id], pa.int32()),
            "n_phrases": [len(self._phrases(window_size)[0])],
        }
        arrays = (
            binary_array(field.view(np.uint8), np.array([0, field.nbytes]))
            for field in self
        )
        return pa.table(metadata | dict(zip(self._fields, arrays)))

    def spelled_phrases(
        self, window_size: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, list[np.ndarray]]]:
        """Yield chunks of phrases as (index slice, start offsets, end-of-segment flags, packed bytes)."""
        starts, lengths, is_last = self._phrases(window_size)
        for chunk in iter_chunk_slices(len(starts)):
            yield chunk, starts[chunk], is_last[chunk], self.words(
                starts[chunk], lengths[chunk], max_phrase_words(window_size)
            )

    def words(
        self, starts: np.ndarray, lengths: np.ndarray, n_words: int
    ) -> list[np.ndarray]:
        """Pack each byte range into `n_words` zero-padded, big-endian 64-bit words."""
        word_view = np.ndarray(
            len(self.data) + 8 * n_words,
            ">u8",
            np.pad(self.data, (0, 8 * n_words + 8)),
            strides=1,
        )
        # NumPy masks a large temporary array in place, which leaves it big-endian. A view would reverse its bytes.
        return [
            (
                word_view[starts + offset]
                & _LEADING_BYTES.take(lengths - offset, mode="clip")
            ).astype(np.int64)
            for offset in range(0, 8 * n_words, 8)
        ]

    def around(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's offset within its segment and the number of bytes from there to the segment's end."""
        next_segments = np.searchsorted(self.starts, positions, side="right")
        return (
            positions - self.starts[next_segments - 1],
            self.starts[next_segments] - 1 - positions,
        )

    def in_block(self, positions: np.ndarray) -> np.ndarray:
        segment_indices = np.searchsorted(self.starts, positions, side="right") - 1
        return self.origins[segment_indices] + positions - self.starts[segment_indices]

    def _phrases(self, window_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (starts, lengths, is_last). The first phrase to overrun a segment is truncated and becomes its last."""
        starts = find_anchors(self.data, window_size)
        remaining_bytes = self.around(starts)[1].astype(np.int32)
        lengths = (
            np.diff(starts, append=len(self.data)).astype(np.int32)
            + window_size
            + _SEED_BYTES
        )
        is_last = lengths > remaining_bytes
        keep_mask = ~is_last
        keep_mask[1:] |= ~is_last[:-1]
        return (
            starts[keep_mask],
            np.minimum(lengths, remaining_bytes)[keep_mask],
            is_last[keep_mask],
        )


def max_phrase_words(window_size: int) -> int:
    """Return the number of 8-byte words needed to store the longest possible phrase."""
    return (2 * window_size + _SEED_BYTES + 7) // 8
