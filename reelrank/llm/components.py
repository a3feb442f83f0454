"""Connected components of a graph of 64-bit node ids, as Spark jobs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.storage import stored

EDGE_SCHEMA = "node long, parent long"
GATHER_EDGES = 1_000_000
#: Edges that a task holds before it contracts them, unless more are left then.
HELD_EDGES = 250_000


def star_forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from every node to the smallest node of its component (itself left out)."""
    nodes, places = np.unique(np.concatenate((left, right)), return_inverse=True)
    left, right = places[:len(left)], places[len(left):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, before[left], low)
        np.minimum.at(label, before[right], low)
        label = label[label]
        if (label == before).all() and (label[left] == label[right]).all():
            break
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Contract all edges of a task, as many at a time as the result so far has or more."""
    waiting, size, limit = [], 0, HELD_EDGES
    for batch in batches:
        waiting.append((batch["node"].to_numpy(), batch["parent"].to_numpy()))
        size += len(batch)
        if size > limit:
            waiting = [star_forest(*map(np.concatenate, zip(*waiting)))]
            size = len(waiting[0][0])
            limit = max(HELD_EDGES, 2 * size)
    if waiting:
        node, parent = star_forest(*map(np.concatenate, zip(*waiting)))
        yield pd.DataFrame({"node": node, "parent": parent})


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to its smallest neighbour."""
    both = edges.union(edges.select("parent", "node"))
    lowest = both.groupBy("node").agg(F.least(F.min("parent"), F.col("node")).alias("lowest"))
    return (both.where("parent > node").join(lowest, "node")
            .select(F.col("parent").alias("node"), F.col("lowest").alias("parent")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    moved = edges.join(lowest, "node")
    return (moved.select("node", F.col("lowest").alias("parent"))
            .union(moved.where("parent > lowest")
                   .select(F.col("parent").alias("node"), F.col("lowest").alias("parent")))
            .distinct())


def connected_components(edges: DataFrame, gather_edges: int = GATHER_EDGES) -> DataFrame:
    """Map nodes to the smallest node of their component.

    Takes edges ``(node, parent)`` in any order, repeats allowed.  Returns
    ``(node, parent)`` for every node that is not itself the smallest.  Edges are
    contracted where they lie, then in ever fewer tasks of about ``gather_edges``
    while that at least halves them.  Up to ``gather_edges`` remaining edges are
    finished by one task, more by alternating star rounds over the cluster.
    """
    edges = stored(edges.mapInPandas(_contract, EDGE_SCHEMA), "edges")
    count = edges.count()
    while count > gather_edges:
        edges = stored(edges.coalesce(math.ceil(count / max(1, gather_edges))).mapInPandas(_contract, EDGE_SCHEMA), "edges")
        before, count = count, edges.count()
        if 2 * count > before:
            break
    seen = None
    while True:
        count, digest = edges.agg(
            F.count("*"), F.expr("bit_xor(xxhash64(node, parent))")).first()
        if count <= gather_edges:
            return stored(edges.coalesce(1).mapInPandas(_contract, EDGE_SCHEMA), "components")
        if (count, digest) == seen:
            return edges
        seen = (count, digest)
        edges = stored(_small_star(_large_star(edges)), "edges")
