"""Connected components of large graphs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.staging import staged


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over one partition's edges: each node with the smallest node it is joined to here."""
    root: dict[bytes, bytes] = {}

    def find(x: bytes) -> bytes:
        top = x
        while (up := root.setdefault(top, top)) != top:
            top = up
        while root[x] != top:
            root[x], x = top, root[x]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    joined = [(x, find(x)) for x in root]
    joined = [(x, top) for x, top in joined if x != top]
    yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in joined], pa.binary()), pa.array([x for _, x in joined], pa.binary())], ["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Group the nodes (binary, in no meaningful order) of the edges (a, b).

    Each partition first thins its edges to a forest by union-find. Then every node
    moves to the smallest of its neighbours and itself until no edge is left; as
    digests are in random order, each round leaves a fraction of the nodes.

    Returns (node, component); nodes without an edge to another aren't in it.
    """
    edges = staged(edges.select("a", "b").where("a != b").mapInArrow(_forest, "a binary, b binary"), "edges")
    moves = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = staged(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "moves")
        moves.append(move)
        to = lambda name: move.select(F.col("node").alias(name), F.col("component").alias(f"{name}_to"))
        edges = staged(edges.join(to("a"), "a").join(to("b"), "b").where("a_to != b_to")
                       .select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(), "edges")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves[0]
    for move in moves[1:]:
        later = move.select(F.col("node").alias("component"), F.col("component").alias("later"))
        found = found.join(later, "component", "left").select("node", F.coalesce("later", "component").alias("component"))
    return staged(found, "components")
