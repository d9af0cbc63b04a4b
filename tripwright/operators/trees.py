"""Squared-error regression trees and forests with exact splits.

A tree is a table of nodes that keeps each node's mean label and number of rows, also of
nodes that are split further. The same tree therefore answers for every smaller depth
and every larger minimum split size: rows just stop earlier on their way down. A search grows one
tree for each minimum leaf size, and a forest once for all its depths and tree counts.

Each tree grows in a task of its own on at most ``MAX_ROWS`` rows, picked by the hash of
their id, which bounds the task and the model on any amount of data; up to that many rows every split is that of
an exhaustive search. A single tree then takes its means from all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tripwright.operators.preprocess import Recipe
from tripwright.schema import MODEL_CATEGORICAL, MODEL_NUMERIC

#: The most rows that a tree grows on.
MAX_ROWS = 1 << 17
#: Deeper than any tree of MAX_ROWS rows can be.
UNLIMITED = MAX_ROWS


@dataclass(frozen=True)
class Tree:
    """Nodes from the root on. Rows with feature <= threshold go to `left`, others to the node after it."""

    feature: np.ndarray  # -1 in leaves
    threshold: np.ndarray
    left: np.ndarray
    size: np.ndarray
    value: np.ndarray

    def step(self, x: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The children to which rows at split nodes go."""
        return self.left[at] + (x[np.arange(len(at)), self.feature[at]] > self.threshold[at])

    def leaf(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        at, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(rows := rows[self.feature[at[rows]] >= 0]):
            at[rows] = self.step(x[rows], at[rows])
        return at

    def predict(self, x: np.ndarray, limits: list[tuple[int, int]]) -> np.ndarray:
        """For each (max_depth, min_split), what the tree grown within these limits predicts."""
        out = np.full((len(limits), len(x)), self.value[0])
        at, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        depth = 0
        while len(rows := rows[self.feature[at[rows]] >= 0]):
            size = self.size[at[rows]]
            at[rows] = self.step(x[rows], at[rows])
            # sizes fall on the way down, so a row that stopped once never goes on
            for found, (max_depth, min_split) in zip(out, limits):
                if depth < max_depth:
                    on = rows[size >= min_split]
                    found[on] = self.value[at[on]]
            depth += 1
        return out


def grow(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, max_depth: int = UNLIMITED, min_leaf: int = 1,
         min_split: int = 2) -> Tree:
    """Grow a tree level by level; each split is the one that lowers the squared error most.

    weight: how often each row counts, as in a bootstrap sample. Equal input gives an equal
    tree, also where splits are equally good. Nodes that no split improves are leaves.
    """
    weight = np.ones(len(y)) if weight is None else weight
    kept = weight > 0
    x, y, weight = x[kept], y[kept], weight[kept].astype(float)
    if not len(y):
        return Tree(*[np.array([v]) for v in (-1, 0.0, 0, 0, 0.0)])
    centre = np.average(y, weights=weight)
    y = y - centre
    least = 1e-12 * max((weight * y**2).sum(), 1e-300)
    low, high = x.min(axis=0), x.max(axis=0)
    # features with two values need no order, only sums over the rows with the higher one
    flags = np.flatnonzero(((x == low) | (x == high)).all(axis=0))
    wide = np.setdiff1d(np.arange(x.shape[1]), flags)
    if not len(wide):
        flags, wide = flags[1:], flags[:1]
    flagged = (x[:, flags] > low[flags]) * weight[:, None]
    # for each of the others all rows, by node and within a node by value
    columns = np.ascontiguousarray(x[:, wide].T)
    order = np.argsort(columns, axis=1, kind="stable")
    node = np.zeros(len(y), np.int64)
    levels, n_nodes, depth = [], 1, 0
    while True:
        rows = order[0]
        segment = node[rows]
        first = np.flatnonzero(np.diff(segment, prepend=-1))
        n = np.add.reduceat(weight[rows], first)
        total = np.add.reduceat((weight * y)[rows], first)
        feature, threshold, left = np.full(len(n), -1), np.zeros(len(n)), np.zeros(len(n), np.int64)
        if depth < max_depth and (n >= max(min_split, 2)).any():
            value = np.take_along_axis(columns, order, axis=1)
            below = np.cumsum(weight[order], axis=1)
            sums = np.cumsum((weight * y)[order], axis=1)
            before = first[1:] - 1
            below -= np.concatenate([np.zeros((len(order), 1)), below[:, before]], axis=1)[:, segment]
            sums -= np.concatenate([np.zeros((len(order), 1)), sums[:, before]], axis=1)[:, segment]
            can = np.zeros(value.shape, bool)
            can[:, :-1] = value[:, :-1] < value[:, 1:]
            gain = _gain(below, sums, n[segment], total[segment], min_leaf, can)
            by = gain.argmax(axis=0)
            gain = gain[by, np.arange(len(segment))]
            most = np.maximum.reduceat(gain, first)
            at = np.flatnonzero(gain == most[segment])
            at = at[np.unique(segment[at], return_index=True)[1]]
            feature, lower, upper = wide[by[at]], value[by[at], at], value[by[at], np.minimum(at + 1, len(segment) - 1)]
            if len(flags):
                gain = _gain(np.add.reduceat(flagged[rows], first), np.add.reduceat((flagged * y[:, None])[rows], first),
                             n[:, None], total[:, None], min_leaf, True)
                by = gain.argmax(axis=1)
                gain = gain.max(axis=1)
                better = gain > most
                most = np.maximum(most, gain)
                feature, lower, upper = (np.where(better, f[flags[by]], v) for f, v in ((np.arange(x.shape[1]), feature), (low, lower), (high, upper)))
            split = (most - total**2 / n > least) & (n >= min_split)
            middle = lower + (upper - lower) / 2
            threshold = np.where(split, np.where(middle < upper, middle, lower), 0)
            feature = np.where(split, feature, -1)
            left[split] = n_nodes + 2 * np.arange(split.sum())
        levels.append((feature, threshold, left, n, total / n + centre))
        split = feature >= 0
        if not split.any():
            return Tree(*map(np.concatenate, zip(*levels)))
        on = split[node]
        on[node < 0] = False
        child = np.where(on, 2 * (np.cumsum(split) - 1)[node] + (x[np.arange(len(x)), feature[node]] > threshold[node]), -1)
        order = order[on[order]].reshape(len(order), -1)
        n_children = 2 * int(split.sum())
        key = child[order].astype(np.uint16 if n_children < 1 << 16 else np.int64)
        order = np.take_along_axis(order, np.argsort(key, axis=1, kind="stable"), axis=1)
        node = child
        n_nodes += n_children
        depth += 1


def _gain(below: np.ndarray, sums: np.ndarray, n: np.ndarray, total: np.ndarray, min_leaf: int, can: np.ndarray | bool) -> np.ndarray:
    """How good it is to split off `below` rows with this sum of labels from n with `total`; -inf where it can't be done."""
    above = n - below
    can = can & (below >= max(min_leaf, 1)) & (above >= max(min_leaf, 1))
    return np.where(can, sums**2 / np.where(can, below, 1) + (total - sums) ** 2 / np.where(can, above, 1), -np.inf)


def bootstrap(n: int, seed: int, tree: int) -> np.ndarray:
    """How often each of n rows is in a tree's bootstrap sample."""
    return np.bincount(np.random.default_rng([seed, tree]).integers(0, n, n), minlength=n) if n else np.zeros(0)


def sample(rows: DataFrame, label: str, columns: tuple[str, ...] = (), max_rows: int = MAX_ROWS) -> pd.DataFrame:
    """Model inputs, label and further columns of at most max_rows rows, picked by the hash of _row_id, in its order.

    Counts by the leading bits of the hash tell which rows can be among them, so that only these are sorted.
    """
    picked = F.xxhash64("_row_id")
    leading = F.shiftright(picked, 52)
    enough, last = 0, None
    for last, n in sorted(rows.groupBy(leading.alias("leading")).count().collect()):
        enough += n
        if enough >= max_rows:
            break
    wanted = rows.where(leading <= F.lit(last)).select("_row_id", *columns, *MODEL_NUMERIC, *MODEL_CATEGORICAL, F.col(label).cast("double").alias("_label"))
    return wanted.orderBy(picked, "_row_id").limit(max_rows).toArrow().to_pandas().sort_values("_row_id", ignore_index=True)


def forest_predictions(trees: list[Tree], x: np.ndarray, settings: list[tuple[int, int | None]]) -> np.ndarray:
    """For each (num_trees, max_depth), what the forest of the first trees cut at that depth predicts."""
    depths = sorted({depth for _, depth in settings}, key=lambda d: d or UNLIMITED)
    total, out = np.zeros((len(depths), len(x))), np.zeros((len(settings), len(x)))
    for i, tree in enumerate(trees, 1):
        total += tree.predict(x, [(depth or UNLIMITED, 2) for depth in depths])
        for found, (num_trees, depth) in zip(out, settings):
            if num_trees == i:
                found[:] = total[depths.index(depth)] / i
    return out


def run_tasks(spark: SparkSession, n: int, task, schema: str) -> DataFrame:
    """Run task(i), which returns a pandas frame, for 0 <= i < n, each as a Spark task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in batch.id:
                yield task(int(i))

    return spark.range(0, n, 1, n).mapInPandas(run, schema)


TREE_SCHEMA = "tree int, feature array<int>, threshold array<double>, left array<int>, size array<double>, value array<double>"


def _tree_frame(i: int, tree: Tree) -> pd.DataFrame:
    return pd.DataFrame({"tree": [i]} | {name: [getattr(tree, name)] for name in ("feature", "threshold", "left", "size", "value")})


def trees_of(table: DataFrame) -> list[Tree]:
    """The trees of a table with TREE_SCHEMA, in order."""
    found = table.toArrow().sort_by("tree").select(["feature", "threshold", "left", "size", "value"])
    return [Tree(*[np.asarray(v.values) for v in row]) for row in zip(*[column for column in found.columns])]


def trees_table(spark: SparkSession, trees: list[Tree]) -> DataFrame:
    """Trees as a table with TREE_SCHEMA. They reach the tasks by broadcast, as a large forest is too big for task descriptions."""
    shared = spark.sparkContext.broadcast(trees)
    return run_tasks(spark, len(trees), lambda i: _tree_frame(i, shared.value[i]), TREE_SCHEMA)


def grow_forest(rows: DataFrame, recipe: Recipe, num_trees: int, max_depth: int | None, label: str, seed: int = 42) -> list[Tree]:
    """Bagged trees that consider every feature at each split; more trees begin with the same ones."""
    spark = rows.sparkSession
    data = spark.sparkContext.broadcast(sample(rows, label))

    def task(i: int) -> pd.DataFrame:
        part = data.value
        return _tree_frame(i, grow(recipe.matrix(part), part._label.to_numpy(), bootstrap(len(part), seed, i), max_depth or UNLIMITED))

    return trees_of(run_tasks(spark, num_trees, task, TREE_SCHEMA))


def grow_tree(rows: DataFrame, recipe: Recipe, max_depth: int, min_leaf: int, min_split: int, label: str) -> Tree:
    """One tree whose sizes and means are those of all rows."""
    spark = rows.sparkSession
    data = spark.sparkContext.broadcast(sample(rows, label))

    def task(i: int) -> pd.DataFrame:
        part = data.value
        return _tree_frame(i, grow(recipe.matrix(part), part._label.to_numpy(), None, max_depth, min_leaf, min_split))

    tree = trees_of(run_tasks(spark, 1, task, TREE_SCHEMA))[0]
    grown = spark.sparkContext.broadcast(tree)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"leaf": grown.value.leaf(recipe.matrix(batch)), "total": batch._label}).groupby("leaf").total.agg(["size", "sum"]).reset_index()

    parts = rows.select(*MODEL_NUMERIC, *MODEL_CATEGORICAL, F.col(label).cast("double").alias("_label")).mapInPandas(count, "leaf long, size long, sum double")
    size, total = np.zeros(len(tree.value)), np.zeros(len(tree.value))
    for r in parts.groupBy("leaf").agg(F.sum("size").alias("n"), F.sum("sum").alias("total")).collect():  # a row for each leaf
        size[r.leaf], total[r.leaf] = r.n, r.total
    for i in np.flatnonzero(tree.feature >= 0)[::-1]:  # children come after their parent
        size[i], total[i] = size[tree.left[i]] + size[tree.left[i] + 1], total[tree.left[i]] + total[tree.left[i] + 1]
    return Tree(tree.feature, tree.threshold, tree.left, size, np.where(size > 0, total / np.maximum(size, 1), tree.value))


def forest_errors(trees: list[Tree], recipe: Recipe, rows: DataFrame, label: str, settings: list[tuple[int, int | None]]) -> list[tuple[float, float]]:
    """MAE and RMSE over all rows for each (num_trees, max_depth)."""
    shared = rows.sparkSession.sparkContext.broadcast(trees)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            error = forest_predictions(shared.value, recipe.matrix(batch), settings) - batch._label.to_numpy()
            yield pd.DataFrame({"setting": range(len(settings)), "n": len(batch), "off": np.abs(error).sum(axis=1), "square": (error**2).sum(axis=1)})

    parts = (rows.select(*MODEL_NUMERIC, *MODEL_CATEGORICAL, F.col(label).cast("double").alias("_label"))
             .mapInPandas(score, "setting int, n long, off double, square double").groupBy("setting"))
    found = parts.agg((F.sum("off") / F.sum("n")).alias("mae"), F.sqrt(F.sum("square") / F.sum("n")).alias("rmse")).orderBy("setting").collect()
    return [(r.mae, r.rmse) for r in found]


def predict_trees(trees: list[Tree], recipe: Recipe, df: DataFrame, out: str = "prediction", leaf: str | None = None) -> DataFrame:
    """df with the trees' mean prediction, and with the first tree's leaf where a name for it is given."""
    df = df.drop(out)
    shared = df.sparkSession.sparkContext.broadcast(trees)  # MAX_ROWS bounds each tree
    inputs = [*MODEL_NUMERIC, *MODEL_CATEGORICAL]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = recipe.matrix(batch.select(inputs).to_pandas())
            total = sum(tree.predict(x, [(UNLIMITED, 2)])[0] for tree in shared.value)
            added = [pa.array(total / len(shared.value), pa.float64())]
            if leaf:
                added.append(pa.array(shared.value[0].leaf(x).astype(float), pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, out, *([leaf] if leaf else [])])

    return df.mapInArrow(predict, StructType([*df.schema, *[StructField(name, DoubleType()) for name in (out, leaf) if name]]))
