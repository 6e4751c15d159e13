"""Distributed byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions, and each of the 255 decision points has a tree of byte contexts.
A node's weighted probability is the average of its Krichevsky-Trofimov (KT) estimate and the product of its children's
weighted probabilities, which mixes all depths. These depend only on counts, not on observation order, so training
reduces to counting n-grams.

An n-gram packs a byte and its `depth` preceding bytes into one integer, with the oldest byte least significant. A node
key has the same layout with a decision point in place of the byte, so dropping the lowest byte gives the parent's key.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableaudit.llm.arrays import run_starts
from tableaudit.operators.frames import with_sql_columns, aggregate_by
from tableaudit.sources.scratch import Scratch

# Number of bottom levels weighted within tasks. Limits a subtree to 256 ** 3 n-grams for any corpus.
SUBTREE_LEVELS = 3
MAX_DEPTH = 6

_NODE_COUNTS_SCHEMA = "node bigint, zeros double, ones double"
_SMALL_LOG_GAMMAS = np.array([math.inf, *(math.lgamma(i / 2) for i in range(1, 1024))])


class _Nodes(NamedTuple):
    """Sorted nodes at one depth. `log_children` is the sum of the children's log probabilities, or None for leaves."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray | None

    def weigh(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's log weighted probability and the mixture weight of its KT estimate."""
        log_kt = _log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5)
        log_kt -= _log_gamma(self.zeros + self.ones + 1) + math.log(math.pi)
        if self.log_children is None:
            return log_kt, np.ones(len(log_kt))
        log_sum = np.logaddexp(log_kt, self.log_children)
        return log_sum - math.log(2), np.exp(log_kt - log_sum)

    def parents(self, log_weighted: np.ndarray) -> tuple["_Nodes", np.ndarray]:
        """Return the parent nodes and the index of each node's parent."""
        is_first_child = run_starts(self.keys >> 8)
        parent_idx = np.cumsum(is_first_child) - 1
        sums = (
            np.bincount(parent_idx, values)
            for values in (self.zeros, self.ones, log_weighted)
        )
        return _Nodes(self.keys[is_first_child] >> 8, *sums), parent_idx

    def chance_of_one(self) -> np.ndarray:
        return (self.ones + 0.5) / (self.zeros + self.ones + 1)


def compute_code_lengths(
    ngrams_df: DataFrame, depth: int, num_tasks: int, scratch: Scratch
) -> DataFrame:
    """Compute the code length in `bits` of each `gram`'s last byte, under a model trained on the `count` column.

    N-grams must be distinct. Those with a count of 0 are scored but don't affect the model. They are hash-partitioned
    into `num_tasks` groups by their context minus its two oldest bytes, so frequent contexts don't cause skew. The
    upper tree levels are stored as DataFrames of nodes.
    """
    subtree_key = f"shiftright(gram, {8 * (SUBTREE_LEVELS - 1)}) & {256 ** (depth - SUBTREE_LEVELS + 1) - 1}"
    subtrees = with_sql_columns(
        ngrams_df, task=f"pmod(xxhash64({subtree_key}), {num_tasks:d})"
    ).groupBy("task")

    def aggregate_subtrees(key: tuple, rows: pa.Table) -> pa.Table:
        columns = list(
            map(
                np.concatenate,
                zip(*(parents for _, parents, _, _ in _weight_subtrees(rows, depth))),
            )
        )
        names = ["node", "zeros", "ones", "log_children", "task"]
        return pa.table([*columns, pa.repeat(key[0], len(columns[0]))], names)

    def score_ngrams(rows: pa.Table, mixture: pa.Table) -> pa.Table:
        nodes, partial_prob, remaining_weight = map(
            np.asarray, mixture.sort_by("node").select(["node", "settled", "undecided"])
        )
        bits = np.zeros(len(rows))
        for outcome, parents, parent_idx, prob_one in _weight_subtrees(rows, depth):
            mixture_idx = np.searchsorted(nodes, parents.keys)[parent_idx]
            prob_one = (
                partial_prob[mixture_idx] + remaining_weight[mixture_idx] * prob_one
            )
            bits -= np.log2(np.where(outcome, prob_one, 1 - prob_one))
        return pa.table({"gram": rows["gram"], "bits": bits})

    partials_df = scratch.store(
        subtrees.applyInArrow(
            aggregate_subtrees,
            f"{_NODE_COUNTS_SCHEMA}, log_children double, task bigint",
        )
    )
    mixture_df = partials_df.select("task", "node").join(
        _compute_mixture(partials_df, depth - SUBTREE_LEVELS, scratch), "node"
    )
    return subtrees.cogroup(mixture_df.groupBy("task")).applyInArrow(
        score_ngrams, "gram bigint, bits double"
    )


def _compute_mixture(partials_df: DataFrame, depth: int, scratch: Scratch) -> DataFrame:
    """Merge the partial aggregates of each node at `depth` and mix its estimate with those of its ancestors.

    `settled` is their contribution to the probability of a 1 bit, and `undecided` is the weight left for deeper nodes.
    """

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = _Nodes(*map(np.asarray, batch.columns))
            log_weighted, kt_weight = nodes.weigh()
            columns = [
                *nodes[:3],
                log_weighted,
                kt_weight * nodes.chance_of_one(),
                1 - kt_weight,
            ]
            yield pa.record_batch(
                columns, ["node", "zeros", "ones", "log_weighted", "own", "rest"]
            )

    totals_df = aggregate_by(
        partials_df,
        ["node"],
        zeros="sum(zeros)",
        ones="sum(ones)",
        log_children="sum(log_children)",
    )
    level_df = scratch.store(
        totals_df.mapInArrow(
            compute_weights,
            f"{_NODE_COUNTS_SCHEMA}, log_weighted double, own double, rest double",
        )
    )
    if depth == 0:
        return level_df.selectExpr("node", "own AS settled", "rest AS undecided")
    level_df = with_sql_columns(level_df, parent="shiftright(node, 8)")
    parents_df = level_df.selectExpr(
        "parent AS node", "zeros", "ones", "log_weighted AS log_children"
    )
    joined_df = level_df.join(
        _compute_mixture(parents_df, depth - 1, scratch).withColumnRenamed(
            "node", "parent"
        ),
        "parent",
    )
    return joined_df.selectExpr(
        "node", "settled + undecided * own AS settled", "undecided * rest AS undecided"
    )


def _weight_subtrees(
    rows: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, _Nodes, np.ndarray, np.ndarray]]:
    """Weight complete subtrees bottom-up for each of the eight binary decisions.

    Yields each n-gram's outcome, the partial aggregates for the subtrees' parent nodes, each n-gram's index into those
    nodes, and the probability of a 1 bit predicted by its subtree.
    """
    ngrams = rows["gram"].to_numpy()
    counts = rows["count"].to_numpy()
    symbols = ngrams >> 8 * depth
    contexts = ngrams & (256**depth - 1)
    for bits_left in range(8, 0, -1):
        outcome = symbols >> (bits_left - 1) & 1
        keys, leaf_idx = np.unique(
            (256 | symbols) >> bits_left << 8 * depth | contexts, return_inverse=True
        )
        nodes = _Nodes(
            keys,
            np.bincount(leaf_idx, counts * (1 - outcome)),
            np.bincount(leaf_idx, counts * outcome),
            None,
        )
        prob_one = np.zeros(len(keys))
        ancestor_idx = np.arange(len(keys))
        for _ in range(SUBTREE_LEVELS):
            log_weighted, kt_weight = nodes.weigh()
            prob_one += kt_weight[ancestor_idx] * (
                nodes.chance_of_one()[ancestor_idx] - prob_one
            )
            nodes, parent_idx = nodes.parents(log_weighted)
            ancestor_idx = parent_idx[ancestor_idx]
        yield outcome, nodes, ancestor_idx[leaf_idx], prob_one[leaf_idx]


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma for positive multiples of 0.5, using a lookup table or Stirling's series for large values."""
    indices = (2 * values).astype(np.int64)
    log_gammas = _SMALL_LOG_GAMMAS.take(indices, mode="clip")
    is_large = indices >= len(_SMALL_LOG_GAMMAS)
    x = values[is_large]
    log_gammas[is_large] = (
        (x - 0.5) * np.log(x)
        - x
        + math.log(2 * math.pi) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
    )
    return log_gammas
