"""NumPy building blocks for the work inside a task. Ragged lists are a flat array with `offsets`, as in Arrow."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# So much text at a time keeps a task's temporary arrays small, and mostly in the processor's cache.
SLICE_BYTES = 2**20

_CHUNK_SIZE = 2**17
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_POWERS = 4096
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at `starts`, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list, which is 0 for an empty one."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and each key's index among them. Hashing first spares sorting the repeats."""
    encoded = pa.array(keys).dictionary_encode()
    values = encoded.dictionary.to_numpy()
    order = np.argsort(values)
    places = np.empty(len(order), np.int32)
    places[order] = np.arange(len(order), dtype=np.int32)
    return values[order], places[encoded.indices.to_numpy()]


def hash_integers(values: np.ndarray) -> np.ndarray:
    """64-bit integers as evenly spread keys from 0 to 2 ** 63."""
    return (_mix64(values.view(np.uint64)) >> 1).view(np.int64)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts without nulls, and their offsets."""
    texts = texts.cast(pa.large_binary())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `text_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def in_slices[T: (pa.Table, pa.RecordBatch)](
    rows: T, size: int = SLICE_BYTES
) -> Iterator[T]:
    """Whole rows, in runs that have about `size` bytes of `text`."""
    lengths = np.asarray(pc.binary_length(rows["text"]).fill_null(0))
    firsts = np.flatnonzero(run_starts(lengths_to_offsets(lengths + 1)[:-1] // size))
    for start, end in pairwise([*firsts, len(rows)]):
        yield rows.slice(start, end - start)


def iter_chunk_slices(count: int) -> Iterator[slice]:
    """Slices of an array's entries, so that the temporary arrays for a very long text are no larger than usual."""
    return (slice(first, first + _CHUNK_SIZE) for first in range(0, count, _CHUNK_SIZE))


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


class RollingHash:
    """Karp-Rabin fingerprints of any ranges of some bytes, each in constant time. They are 63-bit keys.

    Some very regular strings collide, so they serve as a filter and never decide a result.
    """

    def __init__(self, data: np.ndarray) -> None:
        high, low = _build_power_tables(_HASH_BASE, len(data) + 1)
        self._sums = np.multiply.outer(high, low).ravel()[: len(data) + 1]
        self._sums[1:] *= data
        np.cumsum(self._sums, out=self._sums)
        self._high, self._low = _build_power_tables(
            pow(_HASH_BASE, -1, 2**64), len(data) + 1
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = (
            self._high[starts // _LOW_POWERS] * self._low[starts & (_LOW_POWERS - 1)]
        )
        return hash_integers(
            (self._sums[ends] - self._sums[starts]) * shift
            + (ends - starts).view(np.uint64)
        )


class RangeMinimumTable:
    """The least of some values in any range of them, by tables for the lengths that are powers of two."""

    def __init__(self, values: np.ndarray) -> None:
        self._tables = [values]

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """An empty range gives the greatest integer."""
        least = np.full(len(starts), np.iinfo(np.int64).max)
        levels = np.frexp(ends - starts)[1] - 1
        for level in range(levels.max(initial=-1) + 1):
            if level == len(self._tables):
                half = 2 ** (level - 1)
                self._tables.append(
                    np.minimum(self._tables[-1][:-half], self._tables[-1][half:])
                )
            own = np.flatnonzero(levels == level)
            table = self._tables[level]
            least[own] = np.minimum(table[starts[own]], table[ends[own] - 2**level])
        return least


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """63-bit fingerprints of ranges of bytes, in time proportional to their lengths.

    Every eight bytes are mixed with their place before they are added up. Unlike a polynomial, that sum has no
    regular strings on which it collides.
    """
    onwards = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)

    def mixed(places: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return _mix64(
            (onwards[places] & _BYTE_MASKS.take(remaining, mode="clip"))
            + remaining.view(np.uint64) * _HASH_BASE
        )

    keys = np.empty(len(starts), np.uint64)
    for part in iter_chunk_slices(len(starts)):
        firsts = starts[part]
        lengths = ends[part] - starts[part]
        sums = mixed(firsts, lengths)
        long = np.flatnonzero(lengths > 8)
        counts = (lengths[long] - 1) // 8
        shifts = 8 * ranges(np.ones_like(counts), counts)
        rests = mixed(
            np.repeat(firsts[long], counts) + shifts,
            np.repeat(lengths[long], counts) - shifts,
        )
        sums[long] += list_sums(rests, lengths_to_offsets(counts))
        keys[part] = sums >> 1
    return keys.view(np.int64)


def common_prefix_lengths(
    symbols: np.ndarray, firsts: np.ndarray, seconds: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """For pairs of positions, how many `symbols` agree from there on, up to `limits`.

    Pairs that still agree are compared over twice the length each time, as long as that fits into a slice.
    """
    lengths = np.zeros(len(firsts), np.int64)
    pending = np.flatnonzero(limits > 0)
    step = 2
    while len(pending):
        step = max(min(2 * step, SLICE_BYTES // len(pending)), 1)
        room = limits[pending, None] - 1
        shifts = lengths[pending, None] + np.arange(step)
        inside = np.minimum(shifts, room)
        stops = (
            symbols[firsts[pending, None] + inside]
            != symbols[seconds[pending, None] + inside]
        ) | (shifts > room)
        stopped = stops.any(axis=1)
        lengths[pending] += np.where(stopped, stops.argmax(axis=1), step)
        pending = pending[~stopped]
    return lengths


class TokenizedTexts(NamedTuple):
    """The words of some texts: where each lies in `data`, and the `offsets` of the texts' words."""

    data: np.ndarray
    is_letter: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def keys(self) -> np.ndarray:
        """Each word's fingerprint."""
        return hash_byte_ranges(self.data, self.starts, self.ends)

    @property
    def strings(self) -> pa.Array:
        return binary_array(
            self.data[self.is_letter], lengths_to_offsets(self.ends - self.starts)
        ).view(pa.string())


def split_words(
    texts: pa.Array | pa.ChunkedArray, is_separator=is_white_space
) -> TokenizedTexts:
    """Split texts without nulls. In `data` every text has a blank before and after it."""
    data, text_offsets = text_bytes(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    )
    is_letter = ~is_separator(data)
    edges = np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    return TokenizedTexts(
        data, is_letter, starts, ends, np.searchsorted(starts, text_offsets)
    )


def _mix64(bits: np.ndarray) -> np.ndarray:
    """The finalizer of SplitMix64, which permutes the unsigned 64-bit integers."""
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31


def _build_power_tables(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Two short tables whose outer product holds the first `count` powers of `base`, modulo 2 ** 64."""

    def geometric(ratio: int, length: int) -> np.ndarray:
        factors = np.full(length, ratio, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    return geometric(
        pow(base, _LOW_POWERS, 2**64), count // _LOW_POWERS + 1
    ), geometric(base, _LOW_POWERS)
