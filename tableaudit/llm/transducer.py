"""A minimal acyclic finite-state transducer that maps terms to ordinals (Mihov and Maurel, 2000).

Terms share prefixes, as in a trie, and also share suffixes. Each arc has an output, and the outputs along a term's
path sum to its ordinal.
"""

from collections.abc import Iterable
from os.path import commonprefix
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tableaudit.llm.arrays import text_bytes

UNKNOWN = -1

# The end-of-term arc has the smallest label, so a byte's label is its value plus one.
_END_LABEL = 0
_NUM_LABELS = 257


class Transducer(NamedTuple):
    """An FST stored as sorted `arcs`, each encoded as state * _NUM_LABELS + label. The last state is the root."""

    arcs: np.ndarray
    outputs: np.ndarray
    targets: np.ndarray

    @classmethod
    def build(cls, entries: Iterable[tuple[bytes, int]]) -> Self:
        """Build a transducer from distinct terms and their ordinals, both in ascending order.

        Only the latest term's path is mutable. Once no later term can pass through a state, it is frozen: its outputs
        are made relative to its minimum ordinal, and it is replaced by an equivalent state if one is already
        registered. This keeps the result minimal.
        """
        state_registry: dict[tuple, int] = {(): 0}
        path: list[list[tuple[int, int, int]]] = [[]]
        previous_term = b""

        def freeze_suffix(prefix_length: int) -> None:
            while len(path) > prefix_length + 1:
                arcs = path.pop()
                min_ordinal = arcs[0][1]
                state = tuple(
                    (label, ordinal - min_ordinal, target)
                    for label, ordinal, target in arcs
                )
                path[-1].append(
                    (
                        previous_term[len(path) - 1] + 1,
                        min_ordinal,
                        state_registry.setdefault(state, len(state_registry)),
                    )
                )

        for term, ordinal in entries:
            freeze_suffix(len(commonprefix([previous_term, term])))
            path += [[] for _ in range(len(term) + 1 - len(path))]
            path[-1].append((_END_LABEL, ordinal, 0))
            previous_term = term
        freeze_suffix(0)
        states = enumerate([*state_registry, path[0]])
        arc_table = [
            (state * _NUM_LABELS + label, output, target)
            for state, arcs in states
            for label, output, target in arcs
        ]
        return cls(
            *np.ascontiguousarray(np.array(arc_table, np.int64).reshape(-1, 3).T)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls(*np.frombuffer(data, "<i8").reshape(3, -1))

    def to_bytes(self) -> bytes:
        return np.array(self, "<i8").tobytes()

    def ordinals(self, terms: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return each term's ordinal, or UNKNOWN if absent. Traversal is vectorized across terms, one byte per step."""
        data, offsets = text_bytes(terms)
        data = np.pad(data, (0, 1))
        ordinals = np.full(len(terms), UNKNOWN)
        if not len(self.arcs):
            return ordinals
        term_indices = np.arange(len(terms))
        positions = offsets[:-1]
        states = np.full(len(terms), self.arcs[-1] // _NUM_LABELS)
        output_sums = np.zeros(len(terms), np.int64)
        while len(term_indices):
            at_end = positions == offsets[term_indices + 1]
            arc_keys = states * _NUM_LABELS + np.where(
                at_end, _END_LABEL, data[positions] + np.int64(1)
            )
            arc_indices = np.searchsorted(self.arcs[:-1], arc_keys)
            is_match = self.arcs[arc_indices] == arc_keys
            output_sums = output_sums + self.outputs[arc_indices]
            ordinals[term_indices[is_match & at_end]] = output_sums[is_match & at_end]
            active = np.flatnonzero(is_match & ~at_end)
            term_indices = term_indices[active]
            positions = positions[active] + 1
            states = self.targets[arc_indices[active]]
            output_sums = output_sums[active]
        return ordinals
