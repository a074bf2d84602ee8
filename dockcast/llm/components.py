"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Before each step, every task contracts bounded batches of edges into stars. A dense component therefore
enters the joins with about one edge per node, regardless of its original edge count.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import chain, cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from dockcast.llm.tasks import map_partitions
from dockcast.operators.joins import salted_join
from dockcast.session import store_coalesced

# A task holds at most two ids in memory per edge in a batch, about 30 MB in total.
_EDGES_PER_BATCH = 250_000


def _union_find_stars(edges: Iterable[tuple]) -> Iterator[tuple]:
    """Pair each non-root node with its root (the component's smallest id), using union-find with path halving."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return ((node, find_root(node)) for node in parents)


def _contract_edges(edges: DataFrame, edges_per_batch: int) -> DataFrame:
    """Replace each batch of ``edges`` within a partition with stars that preserve connectivity."""

    def contract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first_edge in rows:
            yield from _union_find_stars(
                chain([first_edge], islice(rows, edges_per_batch - 1))
            )

    return map_partitions(
        edges, contract_partition, ", ".join(map(" ".join, edges.dtypes))
    )


def _with_min_neighbour(directed_edges: DataFrame) -> DataFrame:
    """Add the node's ``smallest`` neighbour to each edge. The join is salted to avoid skew on high-degree nodes."""
    node_stats = directed_edges.groupBy("node").agg(
        F.min("other").alias("smallest"), count("*").alias("weight")
    )
    return salted_join(directed_edges, node_stats, ["node"], weights=node_stats)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(struct("node", "other"), reverse_edge)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("other") > col("node")
    )
    return larger_neighbours.select(
        col("other").alias("node"), least("node", "smallest").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = when(col("other") == col("smallest"), col("node")).otherwise(col("other"))
    return _with_min_neighbour(edges).select(
        child.alias("node"), col("smallest").alias("other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("smallest"), count("*").alias("degree"))
    )
    return (
        nodes.filter((col("smallest") < col("node")) & (col("degree") > 1)).count() == 0
    )


def connected_components(
    pairs: DataFrame, edges_per_batch: int = _EDGES_PER_BATCH
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by the component's smallest id.

    The smallest node of each component is omitted from the result. Iteration stops once the edges form stars or
    fit in a single batch. Every step is materialized in the shared directory, so losing an executor recomputes
    at most one step.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("other")
    )
    edges = store_coalesced(edges.filter(col("node") != col("other")))
    steps = cycle((_large_star, _small_star))
    while (num_batches := math.ceil(edges.count() / edges_per_batch)) > 1:
        num_partitions = max(
            2 * num_batches, pairs.sparkSession.sparkContext.defaultParallelism
        )
        edges = store_coalesced(
            _contract_edges(
                edges.distinct().repartition(num_partitions, "node"), edges_per_batch
            ).distinct()
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = store_coalesced(next(steps)(edges))
    return store_coalesced(_contract_edges(edges.coalesce(1), edges_per_batch)).toDF(
        "node", "component"
    )
