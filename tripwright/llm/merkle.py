"""A Merkle manifest of a table: one digest for all rows, and for each row a proof that it is among them.

Rows are leaves of a tree for each group, such as a source; 16 consecutive nodes make one
node of the next level, and the roots of the groups make a tree in the same way. Work goes
by superblocks, which are 4,096 consecutive nodes or three levels: each is reduced to one
node that stands for it outside. On the way back, a superblock's rows meet the few outer nodes that
its proofs need, so no task sees more of the tree than one superblock and a path to the root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.rows import numbered
from tripwright.llm.staging import staged

FAN = 16
#: Levels, and so nodes, of a superblock.
LEVELS = 3
BLOCK = FAN**LEVELS

#: A tree's nodes of one level: _size is how many the whole tree has there.
_NODES = "_tree string, _place long, _size long, _digest string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of a row's fields: for each its length in bytes, a colon and its text, or - for null."""
    text = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def levels_of(nodes: list[str], size: int) -> list[list[str]]:
    """A superblock's levels from its nodes up to the one that stands for it.

    size: nodes that the whole tree has on the lowest level. A lone node is its tree's root.
    """
    levels = [nodes]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([digest("".join(below[i: i + FAN])) for i in range(0, len(below), FAN)])
        size = -(-size // FAN)
    return levels


def siblings(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    """The nodes before and after the path from a superblock's node `at`, level by level."""
    out = []
    for nodes in levels[:-1]:
        run = at - at % FAN
        out.append(("".join(nodes[run: at]), "".join(nodes[at + 1: run + FAN])))
        at //= FAN
    return out


def fold(node: str, proof: list[tuple[str, str]]) -> str:
    """The root that a node and the siblings on its path lead to."""
    for before, after in proof:
        node = digest(before + node + after)
    return node


def _block() -> Column:
    return F.floor(F.col("_place") / BLOCK).cast("long").alias("_block")


def _reduced(nodes: DataFrame) -> DataFrame:
    """One node for each superblock."""

    def reduce(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part, size = part.sort_values("_place"), int(part._size.iloc[0])
        return pd.DataFrame({"_tree": [key[0]], "_place": [key[1]], "_size": [-(-size // BLOCK)],
                             "_digest": levels_of(part._digest.tolist(), size)[-1]})

    return nodes.select("_tree", "_place", "_size", "_digest").groupBy("_tree", _block()).applyInPandas(reduce, _NODES)


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, those that stand for their superblocks, and so on until each tree has one."""
    tiers = [nodes]
    while (tiers[-1].agg(F.max("_size")).first()[0] or 0) > 1:
        tiers.append(staged(_reduced(tiers[-1]), "merkle-nodes"))
    return tiers


_PROOF = "array<struct<before: string, after: string>>"


def _pairs(proof) -> list[tuple[str, str]]:
    return [(step["before"], step["after"]) for step in proof]


def _outer(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """_tree, _place and _proof of the nodes, from the same of the superblocks that hold them."""

    def join(part: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("_place")
        levels, rest = levels_of(part._digest.tolist(), int(part._size.iloc[0])), _pairs(outer._proof.iloc[0])
        return pd.DataFrame({"_tree": part._tree, "_place": part._place, "_proof": [siblings(levels, i) + rest for i in range(len(part))]})

    return (nodes.select("_tree", "_place", "_size", "_digest").groupBy("_tree", _block())
            .cogroup(above.groupBy("_tree", F.col("_place").alias("_block")))
            .applyInPandas(join, f"_tree string, _place long, _proof {_PROOF}"))


def merkle_manifest(docs: DataFrame, leaf: Column, received: Column | None = None, group_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """For each row its leaf, the roots above it, its proof's digest, and whether a received copy is in the manifest.

    leaf: the row's digest, as leaf_digest() gives it. received: the same of the copy to verify; the
    row itself without it. Returns id_col, leaf, subroot (its group's root), root, proof_sha256
    (of the siblings on its way to the root), folded_root (from the received leaf and those
    siblings) and verified.

    Leaves stand in order of id, nulls first; those with equal ids in order of their
    digests, so that the roots don't depend on the order of rows. Null is a group of its own, before
    all others. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = staged(docs.select(F.col(id_col).alias("_id"), tree.alias("_tree"), leaf.alias("_digest"), (leaf if received is None else received).alias("_received")),
                    "merkle-leaves")
    leaves = staged(numbered(leaves, "_tree", ["_id", "_digest", "_received"], "_place", "_size"), "merkle-leaves")
    tiers = _tiers(leaves)
    groups = tiers[-1].select(F.lit("").alias("_tree"), F.col("_tree").alias("_group"), "_digest")
    groups = staged(numbered(groups, "_tree", ["_group"], "_place", "_size"), "merkle-groups")
    tops = _tiers(groups)
    top = tops[-1].first()  # one node, or none of an empty table
    root = top._digest if top else ""
    above = tops[-1].select("_tree", "_place", F.array().cast(_PROOF).alias("_proof"))
    for nodes in reversed(tops[:-1]):
        above = _outer(nodes, above)
    above = (groups.join(above, ["_tree", "_place"])
             .select(F.col("_group").alias("_tree"), F.lit(0).cast("long").alias("_place"), "_proof", F.col("_digest").alias("_subroot")))
    subroots = above.select("_tree", "_subroot")
    above = above.drop("_subroot")
    for nodes in reversed(tiers[1:-1]):
        above = _outer(nodes, above)
    above = above.join(subroots, "_tree")

    def finish(part: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("_place")
        levels = levels_of(part._digest.tolist(), int(part._size.iloc[0]))
        rest = _pairs(outer._proof.iloc[0])
        proofs = [siblings(levels, i) + rest for i in range(len(part))]
        folded = [fold(node, proof) for node, proof in zip(part._received, proofs)]
        return pd.DataFrame({
            "_id": part._id, "leaf": part._digest, "subroot": outer._subroot.iloc[0], "root": root,
            "proof_sha256": [digest("".join(before + after for before, after in proof)) for proof in proofs],
            "folded_root": folded, "verified": [found == root for found in folded]})

    # as text, since pandas would make floating-point numbers of integers beside nulls
    leaves = leaves.withColumn("_id", F.col("_id").cast("string"))
    return (leaves.groupBy("_tree", _block()).cogroup(above.groupBy("_tree", F.col("_place").alias("_block")))
            .applyInPandas(finish, "_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
            .withColumn("_id", F.col("_id").cast(docs.schema[id_col].dataType)).withColumnRenamed("_id", id_col))
