"""Computes the connected components of a graph represented as an edge list."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableaudit.operators.frames import with_sql_columns, aggregate_by
from tableaudit.operators.lookup import fully_salted_join
from tableaudit.sources.scratch import Scratch

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, scratch: Scratch, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each vertex `id` in the two-column `edges_df` to the smallest id in its component, as `component_id`.

    The smallest vertex of each component is omitted. Each iteration contracts hash partitions of about
    `links_per_task` edges, each within a task, and then runs a large-star and a small-star step (Kiveris et al.,
    2014), until every component is a star. This takes O(log^2 n) iterations in the worst case.
    """
    edges_df = scratch.store(_orient_edges(edges_df))
    while True:
        contracted_df = scratch.store(
            _contract_partitions(
                edges_df, max(math.ceil(edges_df.count() / links_per_task), 1)
            )
        )
        if _is_star_forest(contracted_df):
            return contracted_df.toDF("id", "component_id")
        large_star_df = scratch.store(_large_star(contracted_df))
        scratch.discard(edges_df, contracted_df)
        edges_df = scratch.store(_small_star(large_star_df))
        scratch.discard(large_star_df)


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoints_df = edges_df.toDF("a", "b").filter("a != b")
    return endpoints_df.selectExpr(
        "bigint(greatest(a, b)) AS child", "bigint(least(a, b)) AS parent"
    )


def _contract_partitions(edges_df: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each vertex to the smallest vertex reachable within its partition of the edges."""

    def contract(partition: pa.Table) -> pa.Table:
        ids, indices = np.unique(
            np.concatenate([partition["child"], partition["parent"]]),
            return_inverse=True,
        )
        endpoints = indices.reshape(2, -1)
        roots = np.arange(len(ids))
        while np.any(endpoints[0] != endpoints[1]):
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while np.any((next_roots := roots[roots]) != roots):
                roots = next_roots
            endpoints = roots[endpoints]
        return pa.table({"child": ids, "parent": ids[roots]}).filter(ids != ids[roots])

    grouped_edges = with_sql_columns(
        edges_df, part=f"pmod(xxhash64(child, parent), {num_partitions})"
    ).groupBy("part")
    return grouped_edges.applyInArrow(
        contract, "child bigint, parent bigint"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every child vertex has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, child, true, parent, false) AS (id, is_child)"
    )
    return (
        not aggregate_by(
            endpoints_df, ["id"], unsettled="bool_or(is_child) AND count(1) > 1"
        )
        .filter("unsettled")
        .count()
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reattach the children of each vertex to its smallest neighbour, if that is smaller than the vertex."""
    endpoints_df = edges_df.selectExpr("explode(array(child, parent)) AS id", "parent")
    min_neighbour_df = aggregate_by(
        endpoints_df, ["id"], least="min(parent)"
    ).withColumnRenamed("id", "parent")
    return (
        fully_salted_join(edges_df, min_neighbour_df, ["parent"], "child")
        .selectExpr("child", "least AS parent")
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each vertex and all its parents to its smallest parent."""
    min_parent_df = aggregate_by(edges_df, ["child"], least="min(parent)")
    return _orient_edges(
        fully_salted_join(edges_df, min_parent_df, ["child"], "parent")
        .select("parent", "least")
        .union(min_parent_df)
    ).distinct()
