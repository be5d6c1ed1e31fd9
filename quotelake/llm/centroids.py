"""Cluster vectors around centroids, searched through a vantage-point tree.

Components become integers on a fixed grid, so every distance, sum and mean is
exact and ties are real ties.  Each round builds a vantage-point tree over the
centroids and broadcasts it.  A search visits the tree's nodes best first, by
the least distance that a node's centroids can have, and stops once no node
left can hold a centroid that is nearer or equally near.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.tables import stored

GRID = 64              # steps of the integer grid in one unit
EDGE = 1 << 26         # grid values end here, so that squared distances fit 64 bits
LEAF = 2               # centroids that a node of the tree holds without dividing them
SLICE = 4_096          # vectors searched together
SLACK = 1e-9           # share by which bounds are lowered, far above the rounding of square roots


@dataclass
class Node:
    """Centroids ``members`` to compare with, and two children with their distances from the first member."""

    members: np.ndarray
    children: list[tuple[float, float, int]]


def vantage_tree(centroids: np.ndarray) -> list[Node]:
    """Nodes of a vantage-point tree, the root first.

    The first centroid of a node is its vantage point.  The others are divided
    at the median of their distance from it, and each half keeps the least and
    the greatest of these distances.
    """
    nodes: list[Node] = []

    def build(members: np.ndarray) -> int:
        place = len(nodes)
        if len(members) <= LEAF:
            nodes.append(Node(members, []))
            return place
        node = Node(members[:1], [])
        nodes.append(node)
        apart = np.sqrt(squared_distances(centroids[members[1:]], centroids[members[0]]).astype(float))
        ranked = np.argsort(apart, kind="stable")
        for half in np.array_split(ranked, 2):
            node.children.append((apart[half].min(), apart[half].max(), build(members[1:][half])))
        return place

    build(np.arange(len(centroids)))
    return nodes


def squared_distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, centroids: np.ndarray, tree: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the centroid nearest to each vector; of equally near ones, the smallest number.

    Every vector has its own queue, a row of ``bounds``.  In each step all
    vectors take the most promising node of their queue, and those that took
    the same node are compared with its centroids together.
    """
    n = len(vectors)
    best = np.full(n, np.iinfo(np.int64).max)
    cluster = np.full(n, len(centroids))
    bounds = np.full((n, len(tree)), np.inf)
    bounds[:, 0] = 0
    searching = np.arange(n)
    while len(searching):
        node_of = bounds[searching].argmin(axis=1)
        bound = bounds[searching, node_of]
        going = bound <= np.sqrt(best[searching].astype(float))  # an equal bound may hide a tie
        searching, node_of = searching[going], node_of[going]
        bounds[searching, node_of] = np.inf
        for place in np.unique(node_of).tolist():
            rows, node = searching[node_of == place], tree[place]
            for number in node.members.tolist():
                distance = squared_distances(vectors[rows], centroids[number])
                better = (distance < best[rows]) | ((distance == best[rows]) & (number < cluster[rows]))
                best[rows[better]], cluster[rows[better]] = distance[better], number
                if node.children:  # then the vantage point is the only member
                    apart = np.sqrt(distance.astype(float))
                    for low, high, child in node.children:
                        bounds[rows, child] = np.maximum(np.maximum(apart - high, low - apart) - SLACK * (apart + high), 0)
    return cluster, best


def on_grid(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id`` and the integer ``grid`` values of usable vectors; see :func:`cluster_vectors`."""
    usable = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    grid = F.transform("embedding", lambda x: F.greatest(F.lit(-EDGE), F.least(F.lit(EDGE), F.floor(x * GRID))).cast("int"))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .where(usable).select("vec_id", grid.alias("grid")))


def _slices(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part = batch.slice(at, SLICE)
            yield part.column(0), part.column(1).flatten().to_numpy().reshape(-1, dimensions).astype(np.int64)


def _sums(grid: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Count and componentwise sum of each cluster's vectors; at most one row per centroid reaches the driver."""
    k, dimensions = centroids.shape
    shared = grid.sparkSession.sparkContext.broadcast((centroids, vantage_tree(centroids)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for _, vectors in _slices(batches, dimensions):
            cluster, _ = nearest(vectors, *shared.value)
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            count += np.bincount(cluster, minlength=k)
            total[present] += np.add.reduceat(vectors[order], first, axis=0)
        used = np.flatnonzero(count)
        yield pa.record_batch([pa.array(used), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))],
                              ["cluster", "n", "total"])

    parts = grid.mapInArrow(work, "cluster long, n long, total array<long>")
    rows = parts.groupBy("cluster").agg(F.sum("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(dimensions)])).collect()
    return {row[0]: (row[1], row[2]) for row in rows}


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, seed: int = 1) -> DataFrame:
    """Assign every usable vector to one of ``k`` clusters.

    Reads ``vec_id`` and ``embedding``; other columns are ignored.  Vectors
    with another number of components, or with one that is null or not finite,
    are left out.  A component x counts as floor(64 x), held within
    :data:`EDGE`.  The first centroids are the ``k`` vectors whose id has the
    smallest SHA-256 together with ``seed`` (fewer if there are fewer vectors);
    a null id comes last and repeated ids are ordered by their components.
    Each of ``rounds`` rounds assigns all vectors to the nearest centroid, the
    smallest number among equals, and moves every centroid that has vectors to
    the floor of their mean.

    Returns a row per vector: ``vec_id, cluster, distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all), ``centroid_sha256`` (of the centroid's components joined by
    commas) and ``centroid``.  Vectors never leave their tasks: a round sends
    one row of sums per cluster to the driver.
    """
    grid = stored(on_grid(vectors, dimensions), "vector-grid")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = grid.orderBy(order.asc_nulls_last(), "grid").limit(k).select("grid").collect()
    centroids = np.array([row[0] for row in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        for cluster, (count, total) in _sums(grid, centroids).items():
            centroids[cluster] = [component // count for component in total]
    shared = grid.sparkSession.sparkContext.broadcast((centroids, vantage_tree(centroids)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, part in _slices(batches, dimensions):
            cluster, distance = nearest(part, *shared.value)
            yield pa.record_batch([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = stored(grid.mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector-clusters")
    inertia = {row[0]: row[1] for row in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    described = grid.sparkSession.createDataFrame(
        [(cluster, own, sum(inertia.values()), centroids[cluster].tolist()) for cluster, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (assigned.join(F.broadcast(described), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                    F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"), "centroid"))
