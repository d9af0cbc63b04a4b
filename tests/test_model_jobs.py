"""Model jobs against NumPy on the same training rows."""

import numpy as np
import pandas as pd
import pytest
from tripwright.operators import tuning as TU
from tripwright.plans import experiments as E
from tripwright.plans import modeling as M
from tripwright.plans.error_report import error_breakdown
from tripwright.plans.ingest import store_rows
from tripwright.schema import COORDINATES, MODEL_CATEGORICAL
from tripwright.workspace import new_workspace


@pytest.fixture(scope="module")
def S(spark, sf_small):
    return M.folded_rows(spark, sf_small).toPandas().sort_values("_row_id", ignore_index=True)


@pytest.fixture(scope="module")
def H(spark, sf_small):
    return M.holdout_rows(spark, sf_small).toPandas()


def encoded(train: pd.DataFrame, rows: pd.DataFrame, recipe: str) -> np.ndarray:
    """Inputs of complete rows, encoded as fitted on train."""
    x = train[COORDINATES].to_numpy(float)
    low, median, high = np.quantile(x, [0.25, 0.5, 0.75], axis=0)
    centre, spread = {"option1": (x.mean(axis=0), x.std(axis=0)), "option2": (median, high - low),
                      "option3": (x.min(axis=0), np.ptp(x, axis=0))}[recipe]
    flags = [rows[c].to_numpy() == v for c in MODEL_CATEGORICAL for v in np.unique(train[c])[int(recipe == "option2"):]]
    return np.column_stack([(rows[COORDINATES].to_numpy(float) - centre) / spread, *flags])


def solved(x: np.ndarray, y: np.ndarray, alpha: float = 0.0) -> tuple[float, np.ndarray]:
    """Intercept and weights of ridge regression, or of least squares with the smallest weights."""
    cx, cy = x - x.mean(axis=0), y - y.mean()
    weights = np.linalg.lstsq(cx, cy, rcond=1e-10)[0] if not alpha else np.linalg.solve(cx.T @ cx + alpha * np.eye(x.shape[1]), cx.T @ cy)
    return y.mean() - x.mean(axis=0) @ weights, weights


def errors(S: pd.DataFrame, rows: pd.DataFrame) -> tuple[float, float]:
    start, weights = solved(encoded(S, S, "option1"), S[M.LABEL].to_numpy())
    off = start + encoded(S, rows, "option1") @ weights - rows[M.LABEL]
    return np.abs(off).mean(), np.sqrt((off**2).mean())


def test_recipes(spark, sf_small, S):
    got = M.preprocess_recipes(spark, sf_small).toPandas()
    for recipe, part in got.groupby("recipe"):
        assert np.allclose(np.stack(part.sort_values("_row_id").features), encoded(S, S, recipe), atol=1e-9)
    for drop in (False, True):
        flags = M.one_hot(spark, sf_small, drop).toPandas().sort_values("_row_id")
        assert (np.stack(flags.indicators) == encoded(S, S, "option2" if drop else "option1")[:, 4:]).all()


def test_ridge_search(spark, sf_small, S):
    got = M.grid_search(spark, sf_small).toPandas()
    assert len(got) == 3 * len(TU.RIDGE_ALPHAS) and got.is_best.sum() == 1
    for r in got.itertuples():
        maes = []
        for fold in range(5):
            train, test = S[S.fold != fold], S[S.fold == fold]
            start, weights = solved(encoded(train, train, r.recipe), train[M.LABEL].to_numpy(), r.alpha)
            maes.append(np.abs(start + encoded(train, test, r.recipe) @ weights - test[M.LABEL]).mean())
        assert r.mean_mae == pytest.approx(np.mean(maes), rel=1e-6) and r.std_mae == pytest.approx(np.std(maes), rel=1e-4)


def test_training_and_evaluation(spark, sf_small, S, H):
    mae, rmse = errors(S, S)
    trained = M.train_job(spark, sf_small).first()
    assert (trained.family, trained.recipe, trained.n_rows) == ("LR", "option1", len(S))
    assert (trained.train_mae, trained.train_rmse) == pytest.approx((mae, rmse), rel=1e-6)
    mae, rmse = errors(S, H)
    evaluated = M.evaluate_job(spark, sf_small).first()
    assert evaluated.n_scored == len(H) and (evaluated.mae, evaluated.rmse) == pytest.approx((mae, rmse), rel=1e-6)
    metrics = {r.metric: (r.value, r.n) for r in M.regression_metrics(spark, sf_small).collect()}
    assert metrics == {"MAE": (pytest.approx(mae, rel=1e-6), len(H)), "RMSE": (pytest.approx(rmse, rel=1e-6), len(H))}
    with pytest.raises(ValueError, match="empty store slice"):
        M.train_job(spark, sf_small, "LR", 10**9)


def test_errors_by_dimension(spark, sf_small, S, H):
    got = error_breakdown(spark, sf_small).toPandas()
    mae, _ = errors(S, H)
    for dimension, part in got.groupby("dimension"):
        assert part.n_scored.sum() == len(H) and (part.mae * part.n_scored).sum() / len(H) == pytest.approx(mae, rel=1e-6)
    start, weights = solved(encoded(S, S, "option1"), S[M.LABEL].to_numpy())
    off = start + encoded(S, H, "option1") @ weights - H[M.LABEL]
    values = {"hour": H.hour.astype(str), "is_jamm": H.is_jamm.map({True: "true", False: "false"}), "km": np.floor(np.expm1(H.log_haversine) + 1e-9).astype(int).astype(str)}
    for dimension, value in values.items():
        part = got[got.dimension == dimension].set_index("value")
        assert part.rmse.to_dict() == {v: pytest.approx(np.sqrt((o**2).mean()), rel=1e-6) for v, o in off.groupby(value)}


def test_ledger(spark, sf_small, S):
    ridge, plain = M.model_ledger(spark, sf_small).orderBy("saved_at").collect()
    assert (ridge.family, plain.family, ridge.n_train, plain.n_train) == ("Ridge", "LR", len(S), len(S))
    assert float(ridge.best_params["alpha"]) in TU.RIDGE_ALPHAS and ridge.cv_mae > 0
    assert (plain.best_params, plain.cv_mae) == ({}, None) and plain.feature_names[:4] == COORDINATES


def test_history(spark, sf_small, H):
    """Made-up requests: refused ones leave no row, the others train on their own slice."""
    store = store_rows(spark, sf_small)
    n = store.count()
    rows = [(1, "LR", False, 0, None, "mae"), (2, "XGB", False, 0, None, "MAE"), (3, "Ridge", False, 0, n + 50, "RMSE"), (4, "RF", True, 0, None, "MAE"),
            (5, "DT", False, n // 2, None, "MAE"), (6, "LR", False, n, None, "MAE"), (7, "LR", False, 5, 2, "MAE"), (8, "LR", False, -1, None, "MAE"),
            (9, "LR", False, 0, None, None), (10, None, False, 0, n // 2, "RMSE"), (11, "KNN", True, 0, None, "MAE")]
    requests = spark.createDataFrame(rows, "request_id long, model_family string, warm_start boolean, slice_start long, slice_end long, metric string")
    ws = new_workspace(spark, "history-test")
    got = E.run_history(spark, requests, store, M.holdout_rows(spark, sf_small), ws).collect()
    assert [(r.iteration, r.request_id) for r in got] == [(1, 1), (2, 3), (3, 5), (4, 10)]
    slices = {1: (0, None), 3: (0, None), 5: (n // 2, None), 10: (0, n // 2)}
    assert [r.n_train for r in got] == [M.training_frame(M.store_slice(store, *slices[r.request_id])).count() for r in got]
    assert {r.n_scored for r in got} == {len(H)} and all(0 < r.mae < r.rmse for r in got)
    assert spark.read.parquet(ws.ledger).count() == spark.read.parquet(ws.experiments).count() == 4
    assert spark.read.parquet(ws.quality_history).select("run_id").distinct().count() == 4
    refused = {r.request_id: r.reason for r in spark.read.parquet(ws.path("rejected_train_requests")).collect()}
    assert refused == {2: "unknown_family", 4: "bad_warm_start", 6: "empty_slice", 7: "inverted_slice", 8: "negative_slice", 9: "unknown_metric", 11: "bad_warm_start"}
