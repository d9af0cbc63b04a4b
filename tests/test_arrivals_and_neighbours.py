"""Late and re-sent trips on built rows, and neighbours against a full comparison."""

import numpy as np
import pandas as pd
import pytest

from tripwright.operators import knn
from tripwright.operators.linear import solve_lasso
from tripwright.operators.preprocess import Recipe
from tripwright.operators.registry import ModelStore, TripModel
from tripwright.plans import landed
from tripwright.plans import modeling as M
from tripwright.schema import TRIP_COLUMNS
from tripwright.workspace import new_workspace


def _landing(spark, folder, rows):
    """A landing table of (file, line, id, pickup, dropoff, duration) rows."""
    df = spark.createDataFrame(rows, "file_name string, line_no long, id string, pickup_datetime string, dropoff_datetime string, trip_duration long")
    kinds = {"vendor_id": "long", "passenger_count": "long", "store_and_fwd_flag": "string"}
    for c in TRIP_COLUMNS:
        if c not in df.columns:
            df = df.selectExpr("*", f"cast(null as {kinds.get(c, 'double')}) as {c}")
    df.write.parquet(f"{folder}/trip_landing.parquet")
    return str(folder)


def test_late_trips(spark, tmp_path):
    day = lambda d: f"2024-{1 + d // 28:02d}-{1 + d % 28:02d} 10:00:00"
    rows = [("ordinary", i, f"a{i}", day(100 if i >= 2 else 80), None, 1) for i in range(100)]
    rows += [("backfill", i, f"b{i}", day(i), None, 1) for i in range(160)]
    got = {r.file_name: r.late_rows for r in landed.late_trips(spark, _landing(spark, tmp_path, rows)).collect()}
    assert got == {"ordinary": 2, "backfill": 0}


def test_resent_trips(spark, tmp_path):
    rows = [
        ("f", 1, "stored twice", None, "2024-01-01 10:00:00", 5), ("f", 1, "stored twice", None, "2024-01-01 10:00:00", 5),
        ("f", 2, "reformatted", None, "2024-01-01 10:00:00", 5), ("g", 1, " reformatted", None, "01/01/2024 10:00", 5),
        ("f", 3, "corrected", None, "2024-01-01 10:00:00", 5), ("g", 2, "corrected", None, "2024-01-01 10:00:09", 14),
    ]
    got = {r.id: (r.times_sent, r.corrected) for r in landed.resent_trips(spark, _landing(spark, tmp_path, rows)).collect()}
    assert got == {"reformatted": (2, False), "corrected": (2, True)}


@pytest.mark.parametrize("p", [1, 2])
def test_neighbours(spark, monkeypatch, p):
    """Also for queries that are alone in their sign pattern, and with blocks out of reach."""
    rng = np.random.default_rng(4)
    train = rng.normal(2, 0.5, (60, 4)).round(1)
    queries = np.concatenate([rng.normal(2, 0.5, (8, 4)).round(1), [[-3.0, 4.0, -1.0, 2.0], [-9.0, -9.0, -9.0, -9.0]]])
    block = rng.integers(1, 3, 60)
    monkeypatch.setattr(knn, "penalty_table", lambda s, *_: s.createDataFrame(
        [(0, a, 1, b, 1, 0.0 if a == b else 2.0) for a in (1, 2) for b in (1, 2)], "ctx int, qpc bigint, qvc bigint, bpc bigint, bvc bigint, pen double"))
    t = spark.createDataFrame([(0, i, float(i), *map(float, x), int(b), 1) for i, (x, b) in enumerate(zip(train, block))],
                              "ctx int, _row_id long, label double, u0 double, u1 double, u2 double, u3 double, pc long, vc long")
    q = spark.createDataFrame([(0, i, *map(float, x), 1, 1) for i, x in enumerate(queries)], "ctx int, qid long, u0 double, u1 double, u2 double, u3 double, pc long, vc long")
    got = {}
    for r in knn.neighbours(q, t, {}, 5, p).collect():
        got.setdefault(r.qid, {})[r["rank"]] = r.dist
    for i, x in enumerate(queries):
        gap, pen = np.abs(train - x), np.where(block == 1, 0, 2)
        dist = gap.sum(axis=1) + pen if p == 1 else np.sqrt((gap**2).sum(axis=1) + pen)
        assert np.allclose([got[i][k] for k in range(1, 6)], np.sort(dist)[:5])


@pytest.mark.parametrize("p", [1, 2])
def test_neighbours_across_tiles(spark, monkeypatch, p):
    """Whichever tiles the nearest rows are in, ties go to the smaller _row_id."""
    monkeypatch.setattr(knn, "TILE_ROWS", 50)
    monkeypatch.setattr(knn, "SHOWN", 1)
    recipe = Recipe("option1", {}, {}, {"passenger_count": [1, 2], "vendor_id": [0, 1]}, False)
    rng = np.random.default_rng(5)
    u = rng.normal(0, 0.7, (900, 4)).round(1)
    u[:100] = u[0]
    codes = np.column_stack([rng.choice([1, 2], 900, p=[0.98, 0.02]), rng.integers(0, 2, 900)])
    rows = pd.DataFrame(u, columns=["u0", "u1", "u2", "u3"]).assign(ctx=0, pc=codes[:, 0], vc=codes[:, 1])
    asked = rows.iloc[::9].assign(qid=range(100))
    found = knn.neighbours(spark.createDataFrame(asked), spark.createDataFrame(rows.assign(_row_id=range(900), label=1.0)), {0: recipe}, 5, p)
    got = found.orderBy("qid", "rank").toPandas()
    gap, pen = np.abs(u[::9, None] - u), 2.0 * (codes[::9, None] != codes).sum(axis=2)
    total = pen * 0
    for i in range(4):
        total = total + (gap[:, :, i] if p == 1 else gap[:, :, i] ** 2)
    dist = total + pen if p == 1 else np.sqrt(total + pen)
    assert got._row_id.tolist() == np.argsort(dist, axis=1, kind="stable")[:, :5].ravel().tolist()


def test_lasso_does_not_return_unfinished_weights():
    x = np.random.default_rng(0).normal(size=(50, 3))
    x[:, 1] = x[:, 0] + 0.01 * x[:, 1]
    with pytest.raises(ArithmeticError):
        solve_lasso(x.T @ x, x.T @ x[:, 2] + x.T @ x[:, 0], 50, 0.001, max_sweeps=1)


def test_neighbour_model_predicts_the_same_after_loading(spark, sf_small):
    rows = M.training_rows(spark, sf_small).orderBy("_row_id").limit(300).toPandas()
    train = spark.createDataFrame(rows, M.training_rows(spark, sf_small).schema)
    recipe = M.fit_recipe_all(train, "option1")
    model = TripModel("KNN", recipe, examples=train, params={"k": 3, "weights": "uniform", "p": 2})
    store = ModelStore(spark, new_workspace(spark, "neighbour-test").models)
    store.save(model)
    queries = M.holdout_rows(spark, sf_small).limit(40).toPandas()
    asked = spark.createDataFrame(pd.concat([queries, queries[:5]]), M.holdout_rows(spark, sf_small).schema)
    got = store.load("KNN").predict(asked).toPandas()
    assert len(got) == len(queries) + 5

    def encoded(frame):
        numbers = [(frame[c] - recipe.scale[c][0]) / recipe.scale[c][1] for c in recipe.numeric]
        return np.column_stack(numbers + [frame[c] == v for c in recipe.categorical for v in recipe.categories[c]]).astype(float)

    distance = np.linalg.norm(encoded(got)[:, None] - encoded(rows)[None], axis=2)
    nearest = np.argsort(distance, axis=1, kind="stable")[:, :3]
    assert np.allclose(got.prediction, rows[M.LABEL].to_numpy()[nearest].mean(axis=1))
