"""Unsupervised record linkage that tolerates typos, swapped fields and missing values.

Candidate pairs come from multi-pass sorted neighbourhood blocking (Hernández and Stolfo, 1995), which bounds the
comparisons per record however many records share a value. Match weights for each column and agreement level are
learned by expectation maximisation, with random pairs as the non-match baseline (Fellegi and Sunter, 1969). A term
frequency adjustment down-weights agreement on common values, such as placeholders. Pairs with a match probability
above 0.5 are then clustered by connected components.

In this module, a profile is a distinct combination of normalised values in the compared columns.
"""

import math
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tableaudit.functions.fields import comparable, require_field
from tableaudit.functions.sql import literal, quote
from tableaudit.operators.components import connected_components
from tableaudit.operators.frames import (
    with_sql_columns,
    create_local_dataframe,
    aggregate_by,
    unique_column_name,
)
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.ordering import with_row_number
from tableaudit.session import run_concurrently, materialize, materialize_measuring
from tableaudit.sources.scratch import Scratch

NEIGHBOURS = 3
# Number of highest-cardinality columns used for blocking. Each pair of them leads one sort key.
KEY_COLUMNS = 4

# Agreement levels and their initial m-probabilities, P(level | match). Missing values contribute no evidence.
_AGREEMENT_PRIORS = {"equal": 0.8, "similar": 0.1, "swapped": 0.08, "different": 0.02}
_MISSING_LEVEL = len(_AGREEMENT_PRIORS)
_ITERATIONS = 50
# Agreement patterns are collected to the driver. This limit caps them at 390,625.
_MAX_COLUMNS = 8


class LinkageResult(NamedTuple):
    """All `records` with a `cluster_id`, and the learned match `weights` in bits per column and agreement level."""

    records: DataFrame
    weights: DataFrame


def link_records(
    df: DataFrame, columns: Sequence[str], neighbours: int = NEIGHBOURS
) -> LinkageResult:
    """Cluster records by fuzzy matching on `columns`, compared as trimmed, lowercase strings.

    Empty strings are treated as missing. Only the compared values affect the result, so records with equal values
    share a cluster, and clusters and their IDs are deterministic regardless of row order. An existing `cluster_id`
    column is replaced.
    """
    if not 1 <= len(columns) <= _MAX_COLUMNS or neighbours < 1:
        raise ValueError(
            f"Compare from 1 to {_MAX_COLUMNS} columns, with at least one neighbour."
        )
    fields = [require_field(df.schema, column) for column in columns]
    join_key = unique_column_name("_values", df)
    normalised_sql = ", ".join(
        f"nullif(lower(trim(string({comparable(field)}))), '')" for field in fields
    )
    normalised_df = with_sql_columns(df, **{join_key: f"array({normalised_sql})"}).drop(
        "cluster_id"
    )
    cardinality_exprs = {
        f"c{index}": f"approx_count_distinct(cells[{index}])"
        for index in range(len(fields))
    }
    profiles = normalised_df.selectExpr(f"{quote(join_key)} AS cells").distinct()
    profiles, metrics = materialize_measuring(
        profiles, total="count(1)", **cardinality_exprs
    )
    profiles = with_row_number(profiles, ["cells"], "id")

    indices_by_cardinality = sorted(
        range(len(fields)), key=lambda index: -metrics[f"c{index}"]
    )
    candidates_df, random_pairs_df, term_frequencies_df = run_concurrently(
        df.sparkSession,
        lambda: _generate_candidate_pairs(
            profiles, _build_sort_keys(indices_by_cardinality), neighbours
        ),
        lambda: _generate_candidate_pairs(profiles, ["xxhash64(id)"], neighbours),
        lambda: _with_term_frequencies(profiles, metrics["total"]),
    )
    candidates_df, random_pairs_df = (
        _compared(pairs, term_frequencies_df, len(fields))
        for pairs in (candidates_df, random_pairs_df)
    )
    patterns, _, counts = _count_agreement_patterns(
        with_sql_columns(random_pairs_df, discount="0"), len(fields)
    )
    u_probs = _compute_agreement_rates(patterns, counts, np.full(_MISSING_LEVEL, 0.5))
    candidates_df = materialize(_compute_frequency_adjustments(candidates_df, u_probs))
    prior, weights = _learn_weights(candidates_df, u_probs, metrics["total"])

    match_weight_sql = " + ".join(
        f"{literal(level_weights)}[pattern[{index}]]"
        for index, level_weights in enumerate(weights.tolist())
    )
    with Scratch() as scratch:
        edges_df = candidates_df.filter(
            f"{literal(prior)} + {match_weight_sql} > discount"
        ).select("id", "other")
        clustered_df = _join_without_broadcast(
            profiles, connected_components(edges_df, scratch), "id", "left"
        )
        clusters = Lookup(
            clustered_df.selectExpr(
                f"cells AS {join_key}", "coalesce(component_id, id) AS cluster_id"
            ),
            [join_key],
        )
    weight_rows = (
        {"column_name": field.name, "agreement": agreement, "bits": bits}
        for field, level_weights in zip(fields, weights.tolist())
        for agreement, bits in zip(_AGREEMENT_PRIORS, level_weights)
    )
    weights = create_local_dataframe(
        df.sparkSession,
        weight_rows,
        "column_name string, agreement string, bits double",
    )
    return LinkageResult(clusters.join(normalised_df).drop(join_key), weights)


def _join_without_broadcast(
    left_df: DataFrame, right_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join, since both sides grow with the input and neither is safe to broadcast.

    Spark underestimates their sizes because it uses the compressed input files and ignores rows added by explode.
    """
    return left_df.join(right_df.hint("merge"), key, how)


def _build_sort_keys(columns: Sequence[int]) -> list[str]:
    """Build the SQL sort key for each blocking pass.

    Each key starts with up to two values in sorted order, so it tolerates a swap of them and errors in other columns.
    """
    keys = []
    for leading in combinations(columns[:KEY_COLUMNS], 2 if len(columns) > 2 else 1):
        prefix, suffix = (
            [f"cells[{index}]" for index in columns if (index in leading) == is_leading]
            for is_leading in (True, False)
        )
        key = f"concat(sort_array(array({', '.join(prefix)})), array({', '.join(suffix)}))"
        keys.append(f"IF(concat({', '.join(prefix)}) IS NULL, NULL, {key})")
    return keys


def _generate_candidate_pairs(
    profiles: DataFrame, keys: Sequence[str], neighbours: int
) -> DataFrame:
    """Return the pairs of profiles at most `neighbours` positions apart when sorted by any of the SQL `keys`."""
    sort_keys_df = profiles.selectExpr(
        "id", f"posexplode(array({', '.join(keys)})) AS (pass, key)"
    ).filter("key IS NOT NULL")
    ranked_df = with_row_number(sort_keys_df, ["pass", "key", "id"]).select(
        "position", "id"
    )
    neighbours_df = ranked_df.selectExpr(
        f"explode(sequence(position + 1, position + {neighbours:d})) AS position",
        "id AS other",
    )
    pairs = _join_without_broadcast(neighbours_df, ranked_df, "position").filter(
        "id != other"
    )
    return pairs.selectExpr(
        "least(id, other) AS id", "greatest(id, other) AS other"
    ).distinct()


def _with_term_frequencies(profiles: DataFrame, total: int) -> DataFrame:
    """Add a `shares` array with each value's relative frequency in its column across all profiles."""
    values_df = profiles.selectExpr("id", "posexplode(cells) AS (column, value)")
    frequencies = Lookup(
        aggregate_by(values_df, ["column", "value"], share=f"count(1) / {total}"),
        ["column", "value"],
    )
    frequency_array_sql = "sort_array(collect_list(struct(column, share))).share"
    profile_frequencies_df = aggregate_by(
        frequencies.join(values_df, null_safe=True), ["id"], shares=frequency_array_sql
    )
    return materialize(_join_without_broadcast(profiles, profile_frequencies_df, "id"))


def _compared(pairs: DataFrame, profiles: DataFrame, width: int) -> DataFrame:
    """Join each pair to its profiles, `a` and `b`, and add a `pattern` array of per-column agreement levels."""

    def agreement_level_sql(index: int) -> str:
        a, b = f"a.cells[{index}]", f"b.cells[{index}]"
        conditions = (
            f"{a} = {b}",
            f"levenshtein({a}, {b}, 2) BETWEEN 1 AND (greatest(length({a}), length({b})) + 8) DIV 12",
            f"array_contains(b.cells, {a}) AND array_contains(a.cells, {b})",
            f"{a} != {b}",
        )
        branches = (
            f"WHEN {condition} THEN {level}"
            for level, condition in enumerate(conditions)
        )
        return f"CASE {' '.join(branches)} ELSE {_MISSING_LEVEL} END"

    structs_df = profiles.selectExpr("id", "struct(cells, shares)")
    joined_df = _join_without_broadcast(
        _join_without_broadcast(pairs, structs_df.toDF("id", "a"), "id"),
        structs_df.toDF("other", "b"),
        "other",
    )
    return with_sql_columns(
        joined_df, pattern=f"array({', '.join(map(agreement_level_sql, range(width)))})"
    )


def _compute_frequency_adjustments(pairs: DataFrame, u_probs: np.ndarray) -> DataFrame:
    """Return each pair's pattern and `discount`, the penalty in bits for agreeing on unusually frequent values."""
    baseline_rates = np.pad(
        u_probs[:, :-1], ((0, 0), (0, 2)), constant_values=1
    ).tolist()
    penalty_exprs = (
        f"greatest(log2(greatest(a.shares[{index}], b.shares[{index}]) / {literal(level_rates)}[pattern[{index}]]), 0)"
        for index, level_rates in enumerate(baseline_rates)
    )
    return pairs.selectExpr(
        "id", "other", "pattern", f"round({' + '.join(penalty_exprs)}) AS discount"
    )


def _learn_weights(
    candidates_df: DataFrame, u_probs: np.ndarray, total: int
) -> tuple[float, np.ndarray]:
    """Estimate the prior log2 odds of a match and the match weight of each agreement level in each column.

    Blocking biases candidates towards agreement. The model therefore covers all pairs, assuming that only candidates
    can match and that all other pairs agree at the chance rates in `u_probs`.
    """
    width = len(u_probs)
    initial_m_probs = np.array(list(_AGREEMENT_PRIORS.values()))
    patterns, discounts, counts = _count_agreement_patterns(candidates_df, width)
    m_probs = np.tile(initial_m_probs, (width, 1))
    match_count = total / 10
    for _ in range(_ITERATIONS):
        prior = math.log2((match_count + 1) / (math.comb(total, 2) + 2))
        weights = np.pad(np.log2(m_probs / u_probs), ((0, 0), (0, 1)))
        expected_matches = counts / (
            1
            + np.exp2(
                discounts - prior - weights[np.arange(width), patterns].sum(axis=1)
            )
        )
        m_probs = _compute_agreement_rates(patterns, expected_matches, initial_m_probs)
        match_count = expected_matches.sum()
    return prior, weights


def _count_agreement_patterns(
    pairs: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the distinct combinations of pattern and discount, with the number of pairs for each."""
    rows = sorted(pairs.groupBy("pattern", "discount").count().collect())
    matrix = np.array([[*pattern, *rest] for pattern, *rest in rows], np.int64).reshape(
        -1, width + 2
    )
    return matrix[:, :width], matrix[:, -2], matrix[:, -1]


def _compute_agreement_rates(
    patterns: np.ndarray, counts: np.ndarray, unseen: np.ndarray
) -> np.ndarray:
    """Compute each agreement level's rate per column, among pairs where both values are present.

    `unseen` holds the pseudocounts for additive smoothing.
    """
    smoothed_counts = (
        np.array(
            [
                np.bincount(levels, counts, _MISSING_LEVEL + 1)[:_MISSING_LEVEL]
                for levels in patterns.T
            ]
        )
        + unseen
    )
    return smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
