"""Trees against a plain recursion, and the tree jobs on the training rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwright.operators import trees as T
from tripwright.plans import modeling as M


@pytest.fixture(scope="module")
def S(spark, sf_small):
    return M.training_rows(spark, sf_small)


def plain(x, y, weight, max_depth, min_leaf, min_split):
    """Predictions for x of a tree grown by trying every split of every node."""
    out = np.zeros(len(x))

    def node(inside, depth):
        w, label = weight * inside, y
        n, mean = w.sum(), (w * label).sum() / w.sum()
        best = (1e-9, None)
        for f in range(x.shape[1]) if depth < max_depth and n >= min_split else ():
            values = np.unique(x[w > 0, f])
            for low, high in zip(values, values[1:]):
                left = w * (x[:, f] <= low)
                if min_leaf <= left.sum() <= n - min_leaf:
                    gain = (left * label).sum() ** 2 / left.sum() + ((w - left) * label).sum() ** 2 / (n - left.sum()) - n * mean**2
                    best = max(best, (gain, (f, (low + high) / 2)), key=lambda b: b[0])
        if best[1] is None:
            out[inside] = mean
            return
        goes = x[:, best[1][0]] <= best[1][1]
        node(inside & goes, depth + 1)
        node(inside & ~goes, depth + 1)

    node(np.ones(len(x), bool), 0)
    return out


@pytest.mark.parametrize(("max_depth", "min_leaf", "min_split", "columns"), [(3, 3, 8, [0, 1, 2]), (99, 1, 2, [1]), (99, 4, 10, [0]), (5, 2, 5, [2]), (2, 5, 2, [3, 1])])
def test_trees_equal_a_plain_recursion(max_depth, min_leaf, min_split, columns):
    rng = np.random.default_rng(5)
    for i in range(10):
        x = np.column_stack([rng.integers(0, 30, 90), rng.normal(size=(90, 2)), rng.integers(0, 2, 90)]).astype(float)[:, columns]
        y, weight = rng.normal(size=90) + x[:, 0], T.bootstrap(90, 1, i)
        want = plain(x, y, weight, max_depth, min_leaf, min_split)
        tree = T.grow(x, y, weight, max_depth, min_leaf, min_split)
        assert np.allclose(tree.predict(x, [(T.UNLIMITED, 2)])[0], want) and np.allclose(tree.value[tree.leaf(x)], want)


def test_one_tree_serves_all_depths_and_split_sizes():
    rng = np.random.default_rng(6)
    x = np.column_stack([rng.normal(size=(400, 2)).round(1), rng.integers(0, 2, (400, 2))])
    y = rng.normal(size=400) + x[:, 0]
    limits = [(d, s) for d in (0, 1, 4, 9, T.UNLIMITED) for s in (2, 7, 50)]
    for found, (depth, split) in zip(T.grow(x, y, min_leaf=2).predict(x, limits), limits):
        assert (found == T.grow(x, y, None, depth, 2, split).predict(x, [(T.UNLIMITED, 2)])[0]).all()
    trees = [T.grow(x, y, T.bootstrap(400, 1, i)) for i in range(4)]
    for found, (n, depth) in zip(T.forest_predictions(trees, x, settings := [(1, 2), (4, None), (3, 2)]), settings):
        assert np.allclose(found, np.mean([t.predict(x, [(depth or T.UNLIMITED, 2)])[0] for t in trees[:n]], axis=0))


def test_trees_without_a_choice():
    for y, weight in (([], []), ([2.0], [1]), ([2.0, 2.0], [1, 1]), ([1.0, 3.0], [0, 0])):
        tree = T.grow(np.zeros((len(y), 2)), np.array(y), np.array(weight))
        assert len(tree.value) == 1 and tree.value[0] == (2 if sum(weight) else 0)


def test_a_large_forest_reaches_the_tasks_by_broadcast(spark):
    rng = np.random.default_rng(1)
    trees = [T.grow(rng.normal(size=(50, 3)), rng.normal(size=50)) for _ in range(3)]
    table = T.trees_table(spark, trees)
    assert not any(name in table._jdf.queryExecution().toString() for name in ("LocalRelation", "LocalTableScan", "ExistingRDD"))
    for a, b in zip(T.trees_of(table), trees, strict=True):
        assert all((getattr(a, name) == getattr(b, name)).all() for name in ("feature", "threshold", "left", "size", "value"))


def test_sample_takes_the_rows_with_the_least_hashes(S):
    rows = S.unionByName(S.where("_row_id % 5 = 0"))
    hashed = rows.select("_row_id", F.xxhash64("_row_id").alias("hash")).toPandas().sort_values(["hash", "_row_id"])
    for n in (1, 300, len(hashed), 10 * len(hashed)):
        assert list(T.sample(rows, M.LABEL, max_rows=n)._row_id) == sorted(hashed._row_id[:n])
    assert not len(T.sample(rows.limit(0), M.LABEL))
