"""Model jobs: encoding, folds, linear fits, searches, scoring, versions.

Training rows S are the trip store (built from the folder's ingest requests)
through ``clean_trips`` and ``engineer_features``, each row keeping its
``_row_id``. Holdout rows H are ``eval_trips`` cleaned and engineered with
quantiles of their own. Both are written once per Spark application as
tables in the run's workspace, which cuts their lineage before the fits.
"""

from __future__ import annotations

import random
import uuid
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.config import DEFAULTS, TripSettings
from tripwright.operators import clean as C
from tripwright.operators import features as FE
from tripwright.operators import linear as L
from tripwright.operators import profile as P
from tripwright.operators import tuning as TU
from tripwright.operators.folds import assign_folds as _assign_folds
from tripwright.operators.preprocess import RECIPES, Recipe, one_hot_indicators
from tripwright.operators.registry import FAMILIES, ModelStore, TripModel, record_version
from tripwright.plans.ingest import shared_store, store_rows
from tripwright.plans.quality import append_quality_history, quality_report
from tripwright.schema import COORDINATES, TRIP_COLUMNS
from tripwright.sources.tables import holdout_trips
from tripwright.workspace import Workspace, path_exists

LABEL = "log_trip_duration"
_CACHE: dict[tuple, str] = {}
_BOUNDS: dict[tuple, C.Bounds] = {}


def _materialized(spark: SparkSession, key: tuple, path: str, build) -> DataFrame:
    full = (spark.sparkContext.applicationId,) + key
    if full not in _CACHE or not path_exists(spark, _CACHE[full]):
        build().write.mode("overwrite").parquet(path)
        _CACHE[full] = path
    return spark.read.parquet(_CACHE[full])


def _distance_bounds(features: DataFrame, key: tuple) -> C.Bounds:
    full = (features.sparkSession.sparkContext.applicationId,) + key
    if full not in _BOUNDS:
        _BOUNDS[full] = FE.distance_bounds(features)
    return _BOUNDS[full]


def training_frame(store: DataFrame, s: TripSettings = DEFAULTS) -> DataFrame:
    """Store rows -> clean -> engineered, keeping _row_id."""
    return FE.engineer_features(C.clean_trips(store, s), s, keep=["_row_id"])


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """S: the whole store, cleaned and engineered (a table of this application).

    Features are written before the distance trim, so that finding its bounds doesn't derive them again.
    """
    ws = shared_store(spark, data_dir)
    features = _materialized(spark, ("S", data_dir), ws.path("training_features"),
                             lambda: FE.derive_features(C.clean_trips(store_rows(spark, data_dir)), keep=["_row_id"]))
    return C.keep_between(features, "log_haversine", _distance_bounds(features, ("S", data_dir)))


def holdout_frame(raw: DataFrame, duration_bounds=None, distance_bounds=None, s: TripSettings = DEFAULTS) -> DataFrame:
    return FE.engineer_features(C.clean_trips(raw, s, duration_bounds), s, bounds=distance_bounds)


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """H: eval_trips cleaned and engineered with its own quantiles."""
    ws = shared_store(spark, data_dir)
    return _materialized(spark, ("H", data_dir), ws.path("holdout_rows"),
                         lambda: holdout_frame(holdout_trips(spark, data_dir)))


def folded_rows(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    ws = shared_store(spark, data_dir)
    return _materialized(spark, ("folds", data_dir, k), ws.path(f"training_folds_{k}"),
                         lambda: _assign_folds(training_rows(spark, data_dir), k))


def fit_recipe_all(rows: DataFrame, name: str) -> Recipe:
    return TU.fit_context_recipes(rows, [], names=(name,)).recipes[TU.ALL][name]


def fit_linear_model(rows: DataFrame, family: str = "LR", recipe: str = "option1", alpha: float = 0.0) -> tuple[TripModel, tuple]:
    """Fit LR (min-norm OLS), Ridge or Lasso on all ``rows``; returns (model, centred statistics)."""
    kind = {"LR": "ols", "Ridge": "ridge", "Lasso": "lasso"}[family]
    cr = TU.fit_context_recipes(rows, [], names=(recipe,))
    m = L.moments_by(rows, cr.z_columns(), F.col(LABEL).cast("double"), None)
    fits = TU.fit_settings(cr, m, [TU.Setting(recipe, kind, alpha)], [TU.ALL])
    _b0, _beta, fit, rec, stats = fits[(TU.ALL, 0)]
    params = {} if family == "LR" else {"alpha": alpha}
    return TripModel(family, rec, fit, params=params), stats


def _terms(model: TripModel, spark: SparkSession) -> DataFrame:
    names = ["intercept"] + model.recipe.feature_names()
    vals = [model.linear.intercept] + [float(w) for w in model.linear.weights]
    return spark.createDataFrame(list(zip(names, vals)), "term string, coefficient double")


def _errors(model: TripModel, rows: DataFrame) -> DataFrame:
    pred = model.predict(rows)
    e = F.col("prediction") - F.col(LABEL)
    return pred.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"))


METRICS = ("MAE", "RMSE")


def check_metric(name: str) -> str:
    m = (name or "").upper()
    if m not in METRICS:
        raise ValueError(f"unknown metric {name!r}; expected MAE or RMSE (any case)")
    return m


# ---------------------------------------------------------------- encoding jobs

def _scaled(spark, data_dir, kind: str) -> DataFrame:
    S = training_rows(spark, data_dir)
    name = {"standard": "option1", "robust": "option2", "minmax": "option3"}[kind]
    rec = fit_recipe_all(S, name)
    return S.select("_row_id", *[rec.scaled(c).alias(c) for c in COORDINATES])


def scale_standard(spark, data_dir):
    """Coordinates standardized with the training mean and population sd."""
    return _scaled(spark, data_dir, "standard")


def scale_robust(spark, data_dir):
    """Coordinates scaled with the training median and interquartile range."""
    return _scaled(spark, data_dir, "robust")


def scale_minmax(spark, data_dir):
    """Coordinates scaled to the training minimum and maximum."""
    return _scaled(spark, data_dir, "minmax")


def one_hot(spark, data_dir, drop_first: bool = False):
    """Indicators of passenger count and vendor over the sorted training categories."""
    S = training_rows(spark, data_dir)
    rec = fit_recipe_all(S, "option2" if drop_first else "option1")
    return S.select("_row_id", "passenger_count", "vendor_id", one_hot_indicators(rec).alias("indicators"))


def preprocess_recipes(spark, data_dir):
    """Every training row encoded by each of the three recipes."""
    S = training_rows(spark, data_dir)
    cr = TU.fit_context_recipes(S, [])
    parts = [S.select(F.lit(r).alias("recipe"), "_row_id", cr.recipes[TU.ALL][r].features().alias("features"))
             for r in RECIPES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assign_folds(spark, data_dir):
    """Five contiguous folds of the training rows in store order."""
    return folded_rows(spark, data_dir).select("_row_id", "fold")


def holdout_split(spark, data_dir):
    from tripwright.plans.ingest import holdout_split as split
    return split(spark, data_dir)


# ---------------------------------------------------------------- fits

def fit_linear(spark, data_dir):
    """Least-squares coefficients (minimum norm) on the option1 features; the model is stored."""
    S = training_rows(spark, data_dir)
    model, _ = fit_linear_model(S, "LR")
    ws = shared_store(spark, data_dir)
    ModelStore(spark, ws.models).save(model)
    return _terms(model, spark)


def fit_ridge(spark, data_dir, alpha: float = 1.0):
    """Ridge coefficients (unpenalized intercept) on the option1 features."""
    model, _ = fit_linear_model(training_rows(spark, data_dir), "Ridge", alpha=alpha)
    return _terms(model, spark)


def fit_lasso(spark, data_dir, alpha: float = 0.01):
    """Lasso fit on the option1 features: objective, non-zero weights and training MAE."""
    S = training_rows(spark, data_dir)
    model, (mx, my, sxx, sxy, syy, n) = fit_linear_model(S, "Lasso", alpha=alpha)
    ModelStore(spark, shared_store(spark, data_dir).models).save(model)
    obj = L.lasso_objective(sxx, sxy, syy, n, model.linear.weights, alpha)
    mae = _errors(model, S).first()["mae"]
    nz = int(np.count_nonzero(model.linear.weights))
    return spark.createDataFrame([(float(alpha), obj, nz, float(mae))],
                                 "alpha double, objective double, n_nonzero int, train_mae double")


def predict(spark, data_dir):
    """Holdout predictions of the least-squares model trained on the store."""
    model, _ = fit_linear_model(training_rows(spark, data_dir), "LR")
    return model.predict(holdout_rows(spark, data_dir)).select("id", "prediction")


def regression_metrics(spark, data_dir, metrics: tuple[str, ...] = METRICS):
    """MAE and RMSE of holdout predictions in log seconds."""
    names = [check_metric(m) for m in metrics]
    model, _ = fit_linear_model(training_rows(spark, data_dir), "LR")
    e = _errors(model, holdout_rows(spark, data_dir))
    parts = [e.select(F.lit(m).alias("metric"), F.col(m.lower()).alias("value"), F.col("n").cast("bigint"))
             for m in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cross_validate(spark, data_dir, k: int = 5):
    """Per-fold error of least squares with option1 refitted on the other folds."""
    S = folded_rows(spark, data_dir, k)
    summary, scores, fits, cr = TU.search(S, [TU.Setting("option1", "ols")], k)
    total = int(scores.n.sum())
    rows = [(int(r.fold), total - int(r.n), int(r.n), float(r.mae), float(r.rmse))
            for r in scores.sort_values("fold").itertuples()]
    return spark.createDataFrame(rows, "fold int, n_train bigint, n_test bigint, mae double, rmse double")


def _linear_search(spark, data_dir, family: str, alphas: list[float], k: int = 5, store: bool = True):
    S = folded_rows(spark, data_dir, k)
    kind = {"Ridge": "ridge", "Lasso": "lasso"}[family]
    settings = [TU.Setting(r, kind, a) for r in RECIPES for a in alphas]
    summary, scores, fits, cr = TU.search(S, settings, k)
    best = int(summary[summary.is_best].setting.iloc[0])
    _b0, _beta, fit, rec, _ = fits[(TU.ALL, best)]
    model = TripModel(family, rec, fit, params={"alpha": settings[best].alpha})
    if store:
        ws = shared_store(spark, data_dir)
        ModelStore(spark, ws.models).save(model)
        record_version(spark, ws.ledger, model, float(summary[summary.is_best].mean_mae.iloc[0]), S.count())
    table = summary.sort_values(["recipe", "alpha"])
    rows = [(r.recipe, float(r.alpha), float(r.mean_mae), float(r.std_mae), int(r.rank), bool(r.is_best))
            for r in table.itertuples()]
    df = spark.createDataFrame(rows, "recipe string, alpha double, mean_mae double, std_mae double, rank int, "
                                     "is_best boolean")
    return df, model, float(summary[summary.is_best].mean_mae.iloc[0])


def grid_search(spark, data_dir):
    """Ridge penalties x recipes by five-fold MAE; the best is refitted, stored and versioned."""
    return _linear_search(spark, data_dir, "Ridge", TU.RIDGE_ALPHAS)[0]


def lasso_grid_search(spark, data_dir):
    """Lasso penalties x recipes by five-fold MAE; the best is refitted and stored."""
    return _linear_search(spark, data_dir, "Lasso", TU.LASSO_ALPHAS)[0]


# ---------------------------------------------------------------- store of models

def model_roundtrip(spark, data_dir):
    """Least squares saved under 'LR' and 'latest', reloaded by each name in a new session."""
    S = training_rows(spark, data_dir)
    model, _ = fit_linear_model(S, "LR")
    ws = shared_store(spark, data_dir)
    root = ws.path("roundtrip_models")
    ModelStore(spark, root).save(model)
    other = spark.newSession()
    by_family = ModelStore(other, root).load("LR")
    by_latest = ModelStore(other, root).load("latest")
    H = holdout_rows(spark, data_dir)
    a = by_family.predict(H, "by_family")
    b = by_latest.predict(a, "by_latest")
    return b.select("id", "by_family", "by_latest")


def model_ledger(spark, data_dir):
    """Versions appended by a ridge search and a least-squares fit."""
    ws = shared_store(spark, data_dir)
    ledger = ws.path("ledger_" + str(random.randrange(1 << 30)))
    _, ridge, mae = _linear_search(spark, data_dir, "Ridge", TU.RIDGE_ALPHAS, store=False)
    S = training_rows(spark, data_dir)
    n = S.count()
    ModelStore(spark, ws.models).save(ridge)
    record_version(spark, ledger, ridge, mae, n)
    lr, _ = fit_linear_model(S, "LR")
    ModelStore(spark, ws.models).save(lr)
    record_version(spark, ledger, lr, None, n)
    return spark.read.parquet(ledger)


# ---------------------------------------------------------------- recommendation

def recommend_from_profile(store_trips: DataFrame, seed: int = DEFAULTS.seed) -> DataFrame:
    """Candidate families from a raw profile by fixed rules, and one seeded pick."""
    summ = P.dataset_summary(store_trips).first()
    uniq = {r["column_name"]: r["value"] for r in P.uniqueness(store_trips).collect()}
    n, dup, low = summ["n_samples"], summ["duplicate_rate"], summ["low_unique_cols"]
    if n < 1000:
        cand = {"LR", "Ridge"}
    elif dup > 0.30 or low > 2:
        cand = {"Ridge", "Lasso"}
    else:
        cand = {"RF", "Ridge", "DT"}
    mostly = sum(1 for v in uniq.values() if v > 0.95)
    very_low = [c for c, v in uniq.items() if v < 0.05]
    if mostly >= 3:
        cand -= {"RF", "DT"}
        cand |= {"Ridge", "Lasso"}
    if len(very_low) > 2 and ("vendor_id" in very_low or "store_and_fwd_flag" in very_low):
        cand |= {"LR", "Ridge"}
    cands = sorted(cand)
    chosen = random.Random(seed).choice(cands)
    spark = store_trips.sparkSession
    return spark.createDataFrame(
        [(int(n), float(dup), int(low), int(mostly), len(very_low), cands, chosen)],
        "n_samples bigint, duplicate_rate double, low_unique_cols int, n_mostly_unique int, n_very_low_unique int, "
        "candidates array<string>, chosen string")


def recommend_model(spark, data_dir):
    """Model families suggested by the whole store's profile."""
    return recommend_from_profile(store_rows(spark, data_dir).select(*TRIP_COLUMNS))


# ---------------------------------------------------------------- train and evaluate

def store_slice(store: DataFrame, start: int | None, end: int | None) -> DataFrame:
    start = 0 if start is None else start
    if start < 0 or (end is not None and end < start):
        raise ValueError(f"bad store slice [{start}, {end})")
    cond = F.col("_row_id") >= start
    if end is not None:
        cond = cond & (F.col("_row_id") < end)
    return store.where(cond)


class TrainingSlice:
    """A slice of the trip store as models train on it, prepared once for all that do.

    An empty slice is an error.
    """

    def __init__(self, store: DataFrame, ws: Workspace, start: int | None = 0, end: int | None = None) -> None:
        self._path = ws.path(f"train_slice/{uuid.uuid4().hex}")
        self._spark = store.sparkSession
        self.trips = store_slice(store, start, end).select("_row_id", *TRIP_COLUMNS)
        if self.trips.limit(1).count() == 0:
            raise ValueError("empty store slice")
        features = self._written(FE.derive_features(C.clean_trips(self.trips), keep=["_row_id"]), "features")
        self.n_clean = features.count()
        self.rows = C.keep_between(features, "log_haversine", FE.distance_bounds(features))
        self.n_rows = self.rows.count()

    def _written(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self._path}/{name}")
        return self._spark.read.parquet(f"{self._path}/{name}")

    @cached_property
    def folded(self) -> DataFrame:
        """The rows in five folds."""
        return self._written(_assign_folds(self.rows, 5), "folds")

    @cached_property
    def recipes(self) -> TU.ContextRecipes:
        """All recipes as fitted on all rows, and on those outside each fold."""
        return TU.fit_context_recipes(self.folded, list(range(5)))

    @cached_property
    def suggested_family(self) -> str:
        """The family that the profile of these store rows suggests."""
        return recommend_from_profile(self.trips.select(*TRIP_COLUMNS)).first()["chosen"]

    @cached_property
    def report(self) -> DataFrame:
        """The quality report of these rows."""
        return self._written(quality_report(self.trips, self.n_clean), "quality")

    def append_report(self, history_path: str) -> None:
        """Add the report to a history, as that of a run of its own. Appends to one history must not overlap."""
        run = self.report.withColumn("run_id", F.lit(uuid.uuid4().hex)).withColumn("reported_at", F.current_timestamp())
        run.write.mode("append").parquet(history_path)


def fit_slice(spark: SparkSession, part: TrainingSlice, family: str | None = "LR", prior: TripModel | None = None):
    """Fit one family on a store slice: (summary row dict, model, cross-validated MAE).

    A ``prior`` forest is regrown with more trees. Nothing is stored, so several fits may run at once.
    """
    family = part.suggested_family if family is None else family
    if family not in FAMILIES:
        raise ValueError(f"unknown model family {family!r}")
    cv = None
    if family == "LR":
        model, _ = fit_linear_model(part.rows, "LR")
    elif family in ("Ridge", "Lasso"):
        alphas = TU.RIDGE_ALPHAS if family == "Ridge" else TU.LASSO_ALPHAS
        settings = [TU.Setting(r, family.lower(), a) for r in RECIPES for a in alphas]
        summary, _scores, fits, _cr = TU.search(part.folded, settings, 5, recipes=part.recipes)
        best = int(summary[summary.is_best].setting.iloc[0])
        cv = float(summary[summary.is_best].mean_mae.iloc[0])
        _b0, _beta, fit, rec, _ = fits[(TU.ALL, best)]
        model = TripModel(family, rec, fit, params={"alpha": settings[best].alpha})
    else:
        from tripwright.plans import trees_jobs
        model, cv = trees_jobs.search_family(spark, part, family, prior)
    err = _errors(model, part.rows).first()
    return {"family": family, "recipe": model.recipe.name, "n_rows": part.n_rows, "train_mae": err["mae"],
            "train_rmse": err["rmse"]}, model, cv


def train_model(spark: SparkSession, store: DataFrame, ws: Workspace, family: str | None = "LR",
                start: int | None = 0, end: int | None = None, models_root: str | None = None):
    """Fit one family on a store slice, store it under its family and latest, and version it.

    Returns (summary row dict, model).
    """
    part = TrainingSlice(store, ws, start, end)
    summary, model, cv = fit_slice(spark, part, family)
    part.append_report(ws.quality_history)
    ModelStore(spark, models_root or ws.models).save(model)
    record_version(spark, ws.ledger, model, cv, summary["n_rows"])
    return summary, model


def train_job(spark, data_dir, family: str | None = "LR", start: int | None = 0, end: int | None = None):
    """Train a family on a store slice: clean, engineer, fit, store and version it."""
    ws = shared_store(spark, data_dir)
    row, _ = train_model(spark, store_rows(spark, data_dir), ws, family, start, end)
    return spark.createDataFrame([(row["family"], row["recipe"], int(row["n_rows"]), float(row["train_mae"]),
                                   float(row["train_rmse"]))],
                                 "family string, recipe string, n_rows bigint, train_mae double, train_rmse double")


def score_holdout(spark: SparkSession, model: TripModel, raw_holdout: DataFrame, history_path: str | None = None,
                  duration_bounds=None, distance_bounds=None) -> dict:
    """Clean and engineer a labelled holdout (its own quantiles unless bounds are given) and score."""
    cleaned = C.clean_trips(raw_holdout, DEFAULTS, duration_bounds)
    if history_path:
        append_quality_history(raw_holdout, cleaned, history_path)
    rows = FE.engineer_features(cleaned, bounds=distance_bounds)
    e = _errors(model, rows).first()
    return {"n_scored": int(e["n"]), "rmse": e["rmse"], "mae": e["mae"]}


def evaluate_job(spark, data_dir, metric: str = "RMSE"):
    """Least squares trained on the whole store, loaded as latest, scored on the holdout file."""
    check_metric(metric)
    ws = shared_store(spark, data_dir)
    root = ws.path("evaluate_models")
    train_model(spark, store_rows(spark, data_dir), ws, "LR", models_root=root)
    model = ModelStore(spark, root).load("latest")
    r = score_holdout(spark, model, holdout_trips(spark, data_dir), ws.quality_history)
    return spark.createDataFrame([(model.family, r["n_scored"], r["rmse"], r["mae"])],
                                 "model_family string, n_scored bigint, rmse double, mae double")


def evaluate_training_bounds(spark, data_dir):
    """The stored least-squares model on the holdout trimmed with the training side's bounds."""
    store = store_rows(spark, data_dir).select(*TRIP_COLUMNS)
    dur = C.quantile_bounds(C.drop_incomplete(store), "trip_duration", DEFAULTS.duration_quantiles)
    dist = FE.distance_bounds(FE.derive_features(C.clean_trips(store)))
    model, _ = fit_linear_model(training_rows(spark, data_dir), "LR")
    r = score_holdout(spark, model, holdout_trips(spark, data_dir), None, dur, dist)
    return spark.createDataFrame([(r["n_scored"], r["rmse"], r["mae"])], "n_scored bigint, rmse double, mae double")
