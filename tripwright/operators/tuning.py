"""Cross-validated fitting of the preprocessing recipes and linear models.

A fold's training side is "every other fold", so every statistic is computed
once per fold in a grouped aggregate and the training side's value is the
merge of the other folds' values: sums add, minima and maxima combine, value
counts add (for exact medians and quartiles), category sets unite. The
context ``ALL`` (-1) merges every fold and is the refit on all rows.

Scoring a search evaluates, for each row, all settings of its own fold at
once: an Arrow-batched ``mapInPandas`` multiplies the batch's encoded inputs
by the coefficient matrix of its fold and returns partial error sums, which a
grouped aggregate adds up. The data is read once for the whole grid.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.functions.stats import bracket_ranks, ranked_quantiles
from tripwright.operators import linear as L
from tripwright.operators.preprocess import RECIPE_STEPS, RECIPES, Recipe
from tripwright.schema import MODEL_CATEGORICAL, MODEL_NUMERIC

ALL = -1


def _contexts_of(fold: F.Column, folds: list[int]) -> F.Column:
    """Contexts in which a row of ``fold`` is a training row: ALL and every other fold."""
    return F.filter(F.array(*[F.lit(c) for c in [ALL] + list(folds)]), lambda c: c != fold)


@dataclass
class ContextRecipes:
    """Fitted recipes per training context, plus the shared input layout."""

    recipes: dict[int, dict[str, Recipe]]
    shift: dict[str, float]
    categories: dict[str, list[int]]

    def z_names(self) -> list[str]:
        names = list(MODEL_NUMERIC)
        for c in MODEL_CATEGORICAL:
            names += [f"{c}={v}" for v in self.categories[c]]
        return names

    def z_columns(self) -> list:
        cols = [F.col(c).cast("double") - F.lit(self.shift[c]) for c in MODEL_NUMERIC]
        for c in MODEL_CATEGORICAL:
            cols += [F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in self.categories[c]]
        return cols

    def affine(self, recipe: Recipe) -> tuple[np.ndarray, np.ndarray]:
        """(M, t) with encoded x = M z + t for this recipe."""
        znames = self.z_names()
        feats = recipe.feature_names()
        M = np.zeros((len(feats), len(znames)))
        t = np.zeros(len(feats))
        for i, c in enumerate(MODEL_NUMERIC):
            m, sd = recipe.scale[c]
            M[i, i] = 1.0 / sd
            t[i] = (self.shift[c] - m) / sd
        for i, name in enumerate(feats[len(MODEL_NUMERIC):], start=len(MODEL_NUMERIC)):
            M[i, znames.index(name)] = 1.0
        return M, t


def _bracketed_counts(rows: DataFrame, fold_col: str, brackets: dict[str, np.ndarray]) -> DataFrame:
    """How often each fold has a value of each column, in parts to add up: ``_v``, ``_out`` and ``_c`` as ranked_quantiles() takes them.

    brackets: (lower, upper) bounds per column. A value outside all of them counts as the bound below it. Batches
    are counted before any row is passed on.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c, pairs in brackets.items():
                own = batch.filter(batch[c].is_valid())
                value, edges = own[c].to_numpy(zero_copy_only=False), np.append(-np.inf, np.sort(pairs, axis=None))
                # an upper bound reaches as far as the widest bracket that begins no later
                lower, upper = (np.append(-np.inf, x) for x in pairs[np.argsort(pairs[:, 0])].T)
                out = ~(value <= np.maximum.accumulate(upper)[np.searchsorted(lower, value, "right") - 1])
                kept = np.where(out, edges[np.searchsorted(edges, value, "right") - 1], value)
                found = pd.DataFrame({"fold": own[fold_col].to_numpy(zero_copy_only=False), "_v": kept, "_out": out}).groupby(["fold", "_v", "_out"]).size().reset_index(name="_c")
                yield pa.RecordBatch.from_arrays([pa.array(found.fold, pa.int32()), pa.array([c] * len(found), pa.string()), pa.array(found._v, pa.float64()),
                                                  pa.array(found._out, pa.bool_()), pa.array(found._c, pa.int64())], [fold_col, "column_name", "_v", "_out", "_c"])

    return rows.select(F.col(fold_col).cast("int").alias(fold_col), *[F.col(c).cast("double").alias(c) for c in brackets]).mapInArrow(
        count, f"`{fold_col}` int, column_name string, _v double, _out boolean, _c long")


def _quartiles(rows: DataFrame, contexts: list[int], fold_col: str, accuracy: int = 10000) -> dict[tuple[int, str], dict[str, float]]:
    """Exact quartiles of each numeric input over the training rows of each context.

    One pass brackets them for all contexts. The next counts, per fold, the values inside any bracket of
    their column, and only these few counts are merged into contexts.
    """
    probs, names = [0.25, 0.5, 0.75], ["q25", "q50", "q75"]
    edges = rows.agg(*[F.percentile_approx(F.when(F.col(fold_col) != ctx, F.col(c)), bracket_ranks(probs, accuracy), accuracy).alias(f"{ctx}_{c}")
                       for ctx in contexts for c in MODEL_NUMERIC], F.count("*").alias("n")).first()
    whole = edges["n"] <= 2 * accuracy  # a context has at least half of the rows
    brackets = {c: np.array([edge for ctx in contexts for edge in edges[f"{ctx}_{c}"] or []], float).reshape(-1, 2) for c in MODEL_NUMERIC}
    counts = (_bracketed_counts(rows, fold_col, {c: np.array([[-np.inf, np.inf]]) if whole else b for c, b in brackets.items()})
              .groupBy(fold_col, "column_name", "_v", "_out").agg(F.sum("_c").alias("_c")))
    merged = counts.withColumn("context", F.explode(_contexts_of(F.col(fold_col), contexts[1:])))
    return {(r["context"], r["column_name"]): r for r in ranked_quantiles(merged, probs, ["context", "column_name"], names).collect()}


def fit_context_recipes(rows: DataFrame, folds: list[int], fold_col: str = "fold",
                        names: Sequence[str] = RECIPES) -> ContextRecipes:
    """Fit the recipes ``names`` on every training context of complete rows.

    ``rows`` must hold the six model inputs with no missing value (clean rows); the fills are for
    rows to predict later.
    """
    contexts = [ALL] + list(folds)
    if not folds:
        rows = rows.withColumn(fold_col, F.lit(-2))
    base = rows.select(fold_col, *MODEL_NUMERIC, *MODEL_CATEGORICAL)
    shift_row = base.agg(*[F.avg(c).alias(c) for c in MODEL_NUMERIC]).first()
    shift = {c: float(shift_row[c] or 0.0) for c in MODEL_NUMERIC}
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in MODEL_NUMERIC:
        x = F.col(c) - F.lit(shift[c])
        aggs += [F.sum(x).alias(f"s_{c}"), F.sum(x * x).alias(f"ss_{c}"), F.min(c).alias(f"mn_{c}"),
                 F.max(c).alias(f"mx_{c}")]
    aggs += [F.collect_set(c).alias(f"cat_{c}") for c in MODEL_CATEGORICAL]
    quart = _quartiles(base, contexts, fold_col) if {"option1", "option2"} & set(names) else {}
    per_fold = {r[fold_col]: r for r in base.groupBy(fold_col).agg(*aggs).collect()}
    fold_keys = sorted(per_fold)
    out: dict[int, dict[str, Recipe]] = {}
    for ctx in contexts:
        members = [k for k in fold_keys if k != ctx] if ctx != ALL else fold_keys
        n = sum(per_fold[k]["n"] for k in members)
        if n == 0:
            continue
        stats = {}
        for c in MODEL_NUMERIC:
            s = sum(per_fold[k][f"s_{c}"] or 0.0 for k in members)
            ss = sum(per_fold[k][f"ss_{c}"] or 0.0 for k in members)
            mean_shifted = s / n
            var = max(ss / n - mean_shifted ** 2, 0.0)
            q = quart.get((ctx, c))
            stats[c] = {
                "mean": shift[c] + mean_shifted, "sd": float(np.sqrt(var)),
                "min": min(per_fold[k][f"mn_{c}"] for k in members), "max": max(per_fold[k][f"mx_{c}"] for k in members),
                "q25": q["q25"] if q else None, "q50": q["q50"] if q else None, "q75": q["q75"] if q else None,
            }
        cats = {c: sorted({int(v) for k in members for v in (per_fold[k][f"cat_{c}"] or [])}) for c in MODEL_CATEGORICAL}
        out[ctx] = {}
        for name in names:
            fill, scaler, drop_first = RECIPE_STEPS[name]
            fills = {c: {"median": stats[c]["q50"], "mean": stats[c]["mean"], "zero": 0.0}[fill] for c in MODEL_NUMERIC}
            scale = {}
            for c in MODEL_NUMERIC:
                st = stats[c]
                if scaler == "standard":
                    m, sd = st["mean"], st["sd"]
                elif scaler == "robust":
                    m, sd = st["q50"], st["q75"] - st["q25"]
                else:
                    m, sd = st["min"], st["max"] - st["min"]
                scale[c] = (float(m), 1.0 if not sd else float(sd))
            out[ctx][name] = Recipe(name, {c: float(v) for c, v in fills.items()}, scale, cats, drop_first)
    all_cats = out[ALL][names[0]].categories if ALL in out else {c: [] for c in MODEL_CATEGORICAL}
    return ContextRecipes(out, shift, all_cats)


@dataclass
class Setting:
    recipe: str
    kind: str  # ols, ridge or lasso
    alpha: float = 0.0


def fit_settings(cr: ContextRecipes, moments: dict, settings: list[Setting], contexts: list[int]):
    """Coefficients in z space per (context, setting index): (beta0, beta, fit, recipe)."""
    folds = [k for k in moments]
    fits = {}
    for ctx in contexts:
        members = [k for k in folds if k != ctx] if ctx != ALL else folds
        m = None
        for k in members:
            m = moments[k] if m is None else m + moments[k]
        # Lasso paths run from the largest penalty down, each fit warm-starting the next.
        order = sorted(range(len(settings)), key=lambda i: (settings[i].recipe, settings[i].kind, -settings[i].alpha))
        last: dict[tuple, np.ndarray] = {}
        for i in order:
            st = settings[i]
            recipe = cr.recipes[ctx][st.recipe]
            M, t = cr.affine(recipe)
            mx, my, sxx, sxy, syy = L.transform_moments(m, M, t)
            fit = L.fit_from_centred(mx, my, sxx, sxy, st.kind, st.alpha, m.n, last.get((st.recipe, st.kind)))
            if st.kind == "lasso":
                last[(st.recipe, st.kind)] = fit.weights
            beta = M.T @ fit.weights
            beta0 = fit.intercept + float(fit.weights @ t)
            fits[(ctx, i)] = (beta0, beta, fit, recipe, (mx, my, sxx, sxy, syy, m.n))
    return fits


_SCORE_SCHEMA = T.StructType([
    T.StructField("fold", T.IntegerType()), T.StructField("setting", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("sum_abs", T.DoubleType()), T.StructField("sum_sq", T.DoubleType()),
])


def score_folds(rows: DataFrame, cr: ContextRecipes, fits: dict, n_settings: int, label: str = "log_trip_duration",
                fold_col: str = "fold") -> pd.DataFrame:
    """MAE and RMSE of every setting on every fold (its rows scored by the other folds' fit)."""
    zcols = cr.z_columns()
    d = len(zcols)
    frame = rows.select(F.col(fold_col).cast("int").alias("fold"), F.col(label).cast("double").alias("y"),
                        *[z.alias(f"z{i}") for i, z in enumerate(zcols)])
    coef = {}
    for (ctx, i), (b0, b, *_rest) in fits.items():
        if ctx == ALL:
            continue
        coef.setdefault(ctx, [np.zeros(n_settings), np.zeros((n_settings, d))])
        coef[ctx][0][i] = b0
        coef[ctx][1][i] = b

    def score(batches):
        for pdf in batches:
            out = []
            for f, g in pdf.groupby("fold"):
                if f not in coef:
                    continue
                b0, B = coef[f]
                Z = g[[f"z{i}" for i in range(d)]].to_numpy(dtype=float)
                E = b0[None, :] + Z @ B.T - g["y"].to_numpy(dtype=float)[:, None]
                for s in range(n_settings):
                    out.append((int(f), s, len(g), float(np.abs(E[:, s]).sum()), float((E[:, s] ** 2).sum())))
            if out:
                yield pd.DataFrame(out, columns=["fold", "setting", "n", "sum_abs", "sum_sq"])

    sums = frame.mapInPandas(score, _SCORE_SCHEMA).groupBy("fold", "setting").agg(
        F.sum("n").alias("n"), F.sum("sum_abs").alias("sum_abs"), F.sum("sum_sq").alias("sum_sq")).toPandas()
    sums["mae"] = sums.sum_abs / sums.n
    sums["rmse"] = np.sqrt(sums.sum_sq / sums.n)
    return sums


def search(rows: DataFrame, settings: list[Setting], k: int = 5, label: str = "log_trip_duration", recipes: ContextRecipes | None = None):
    """Cross-validate every setting; returns (per-setting summary, fold scores, fits, context recipes).

    recipes: as fit_context_recipes() gives them for these rows and folds, where they are known.
    """
    folds = list(range(k))
    cr = recipes or fit_context_recipes(rows, folds, names=sorted({s.recipe for s in settings}))
    moments = L.moments_by(rows, cr.z_columns(), F.col(label).cast("double"), "fold")
    fits = fit_settings(cr, moments, settings, [ALL] + folds)
    scores = score_folds(rows, cr, fits, len(settings), label)
    summary = scores.groupby("setting").agg(mean_mae=("mae", "mean"), std_mae=("mae", lambda v: float(np.std(v))))
    summary = summary.reset_index()
    summary["recipe"] = [settings[i].recipe for i in summary.setting]
    summary["alpha"] = [settings[i].alpha for i in summary.setting]
    summary["rank"] = summary.groupby("recipe")["mean_mae"].rank(method="min").astype(int)
    order = summary.assign(_r=[RECIPES.index(r) for r in summary.recipe]).sort_values(["mean_mae", "_r", "alpha"])
    summary["is_best"] = summary.setting == order.setting.iloc[0]
    return summary, scores, fits, cr


RIDGE_ALPHAS = [1e-4, 1e-2, 1.0, 1e2, 1e4]
LASSO_ALPHAS = [10 ** (-4 + 8 * i / 24) for i in range(25)]
