"""Model jobs against NumPy closed forms on the same training rows."""

import numpy as np
import pytest

from tripwright.operators import linear as L
from tripwright.plans import modeling as M
from tripwright.schema import COORDINATES


@pytest.fixture(scope="module")
def S(spark, sf_small):
    return M.training_rows(spark, sf_small).toPandas().sort_values("_row_id").reset_index(drop=True)


def _option1(S):
    X = [(S[c] - S[c].mean()) / S[c].std(ddof=0) for c in COORDINATES]
    names = list(COORDINATES)
    for c in ("passenger_count", "vendor_id"):
        for v in sorted(S[c].unique()):
            X.append((S[c] == v).astype(float))
            names.append(f"{c}={v}")
    return np.column_stack(X), names


def test_scalers_match_numpy(spark, sf_small, S):
    got = M.scale_standard(spark, sf_small).toPandas().sort_values("_row_id")
    for c in COORDINATES:
        want = (S[c] - S[c].mean()) / S[c].std(ddof=0)
        assert np.allclose(got[c].to_numpy(), want.to_numpy(), rtol=1e-9, atol=1e-9)
    rob = M.scale_robust(spark, sf_small).toPandas().sort_values("_row_id")
    for c in COORDINATES:
        q25, q50, q75 = np.quantile(S[c], [0.25, 0.5, 0.75])
        assert np.allclose(rob[c].to_numpy(), ((S[c] - q50) / (q75 - q25)).to_numpy(), rtol=1e-9, atol=1e-9)
    mm = M.scale_minmax(spark, sf_small).toPandas().sort_values("_row_id")
    for c in COORDINATES:
        want = (S[c] - S[c].min()) / (S[c].max() - S[c].min())
        assert np.allclose(mm[c].to_numpy(), want.to_numpy(), rtol=1e-9, atol=1e-9)


def test_fit_linear_is_min_norm_least_squares(spark, sf_small, S):
    X, names = _option1(S)
    y = S.log_trip_duration.to_numpy()
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.pinv(Xc) @ yc
    b = y.mean() - X.mean(0) @ w
    got = {r.term: r.coefficient for r in M.fit_linear(spark, sf_small).collect()}
    assert list(got)[:1] == ["intercept"]
    assert np.isclose(got["intercept"], b, rtol=1e-7, atol=1e-7)
    for n, wi in zip(names, w):
        assert np.isclose(got[n], wi, rtol=1e-6, atol=1e-7), n


def test_fit_ridge_matches_closed_form(spark, sf_small, S):
    X, names = _option1(S)
    y = S.log_trip_duration.to_numpy()
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + 1.0 * np.eye(X.shape[1]), Xc.T @ yc)
    got = {r.term: r.coefficient for r in M.fit_ridge(spark, sf_small, 1.0).collect()}
    assert np.isclose(got["intercept"], y.mean() - X.mean(0) @ w, rtol=1e-8)
    for n, wi in zip(names, w):
        assert np.isclose(got[n], wi, rtol=1e-6, atol=1e-9), n


def test_lasso_reaches_its_minimum(spark, sf_small, S):
    X, _ = _option1(S)
    y = S.log_trip_duration.to_numpy()
    n = len(y)
    Xc, yc = X - X.mean(0), y - y.mean()
    row = M.fit_lasso(spark, sf_small, 0.01).first()
    # A proximal-gradient solution checked independently.
    w = np.zeros(X.shape[1])
    step = n / np.linalg.eigvalsh(Xc.T @ Xc).max()
    for _ in range(20000):
        g = w - step * (Xc.T @ (Xc @ w - yc)) / n
        w = np.sign(g) * np.maximum(np.abs(g) - step * 0.01, 0)
    obj = ((yc - Xc @ w) ** 2).sum() / (2 * n) + 0.01 * np.abs(w).sum()
    assert row.objective <= obj * (1 + 1e-6)


def test_fold_sizes():
    sizes = {}
    for rank in range(13):
        q, r = divmod(13, 5)
        f = rank // (q + 1) if rank < r * (q + 1) else r + (rank - r * (q + 1)) // q
        sizes[f] = sizes.get(f, 0) + 1
    assert [sizes[i] for i in range(5)] == [3, 3, 3, 2, 2]


def test_assign_folds_contiguous(spark, sf_small, S):
    f = M.assign_folds(spark, sf_small).toPandas().sort_values("_row_id")
    n = len(S)
    q, r = divmod(n, 5)
    expect = [q + 1] * r + [q] * (5 - r)
    assert list(f.fold.value_counts().sort_index()) == expect
    assert list(f.fold) == sorted(f.fold)


def test_cross_validate_matches_numpy(spark, sf_small, S):
    folds = M.assign_folds(spark, sf_small).toPandas().set_index("_row_id").fold
    S2 = S.assign(fold=S._row_id.map(folds))
    got = {r.fold: r for r in M.cross_validate(spark, sf_small).collect()}
    for f in range(5):
        tr, te = S2[S2.fold != f], S2[S2.fold == f]
        X, names = _option1(tr)
        y = tr.log_trip_duration.to_numpy()
        w = np.linalg.pinv(X - X.mean(0)) @ (y - y.mean())
        b = y.mean() - X.mean(0) @ w
        cols = []
        for c in COORDINATES:
            cols.append((te[c] - tr[c].mean()) / tr[c].std(ddof=0))
        for c in ("passenger_count", "vendor_id"):
            for v in sorted(tr[c].unique()):
                cols.append((te[c] == v).astype(float))
        pred = b + np.column_stack(cols) @ w
        mae = np.abs(pred - te.log_trip_duration.to_numpy()).mean()
        assert got[f].n_test == len(te)
        assert np.isclose(got[f].mae, mae, rtol=1e-7)


def test_roundtrip_predicts_identically(spark, sf_small):
    rows = M.model_roundtrip(spark, sf_small).collect()
    pred = {r.id: r.prediction for r in M.predict(spark, sf_small).collect()}
    assert rows and all(r.by_family == r.by_latest for r in rows)
    assert all(abs(r.by_family - pred[r.id]) < 1e-9 for r in rows)


def test_unknown_metric_and_model(spark, sf_small):
    from tripwright.operators.registry import ModelStore
    with pytest.raises(ValueError):
        M.check_metric("MAPE")
    assert M.check_metric("rmse") == "RMSE"
    ws = M.shared_store(spark, sf_small)
    with pytest.raises(KeyError):
        ModelStore(spark, ws.path("no_models_here")).load("LR")


def test_recommend_rules(spark, sf_small):
    row = M.recommend_model(spark, sf_small).first()
    assert row.chosen in row.candidates
    assert row.candidates == sorted(row.candidates)
    assert "Ridge" in row.candidates


def test_lasso_solver_soft_threshold():
    sxx = np.array([[4.0]])
    sxy = np.array([2.0])
    w = L.solve_lasso(sxx, sxy, n=4.0, alpha=0.25)
    assert np.isclose(w[0], 0.25)
