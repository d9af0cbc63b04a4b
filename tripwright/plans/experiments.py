"""Experiment history: train requests replayed in order against the store.

The request table is a small control table (one row per request), so the
loop over requests runs on the driver; every step inside it is a Spark job
over the store slice or the holdout. Requests for the same slice share its
prepared rows; each one trains a model of its own.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripwright.operators.registry import FAMILIES, ModelStore, TripModel, record_version
from tripwright.plans.ingest import store_rows
from tripwright.plans.modeling import METRICS, TrainingSlice, _errors, fit_slice, holdout_rows
from tripwright.sources.tables import read_table
from tripwright.workspace import Workspace, new_workspace

#: Requests trained at the same time.
PARALLELISM = 4
HISTORY_SCHEMA = ("iteration bigint, request_id bigint, family string, n_train bigint, n_scored bigint, "
                  "rmse double, mae double")


def check_request(req: Row, n_stored: int) -> str | None:
    """Why a train request is refused, or None when it may run; whether a warm start finds a forest shows later."""
    if req["model_family"] is not None and req["model_family"] not in FAMILIES:
        return "unknown_family"
    if req["metric"] is None or req["metric"].upper() not in METRICS:
        return "unknown_metric"
    if req["warm_start"] and req["model_family"] != "RF":
        return "bad_warm_start"
    start, end = req["slice_start"], req["slice_end"]
    if start is None or start < 0:
        return "negative_slice"
    if end is not None and end < start:
        return "inverted_slice"
    return "empty_slice" if start >= min(n_stored, n_stored if end is None else end) else None


def prepared_slices(store: DataFrame, ws: Workspace, requests: list[Row], n_stored: int) -> dict[int, TrainingSlice]:
    """For each request its store slice with all that its fits share, prepared once for equal slices."""
    bounds = {r["request_id"]: (r["slice_start"], min(n_stored, n_stored if r["slice_end"] is None else r["slice_end"])) for r in requests}
    simple = {bounds[r["request_id"]] for r in requests} - {bounds[r["request_id"]] for r in requests if r["model_family"] != "LR"}
    unnamed = {bounds[r["request_id"]] for r in requests if r["model_family"] is None}

    def prepare(slice_: tuple[int, int]) -> TrainingSlice:
        part = TrainingSlice(store, ws, *slice_)
        part.report
        if slice_ in unnamed:
            part.suggested_family
        if slice_ not in simple:
            part.recipes
        return part

    distinct = sorted(set(bounds.values()))
    with ThreadPoolExecutor(PARALLELISM) as pool:
        parts = dict(zip(distinct, pool.map(prepare, distinct)))
    return {request_id: parts[slice_] for request_id, slice_ in bounds.items()}


def run_history(spark: SparkSession, requests: DataFrame, store: DataFrame, holdout: DataFrame, ws: Workspace) -> DataFrame:
    """Run each train request; append and return the history rows, in request_id order.

    Fits that don't build on one another run at the same time. Their models are stored in request_id
    order, and before a warm start all earlier ones are.
    """
    models = ModelStore(spark, ws.models)
    n_stored = (store.agg(F.max("_row_id")).first()[0] or -1) + 1  # row ids have no gaps
    reasons = {r: check_request(r, n_stored) for r in requests.orderBy("request_id").collect()}
    parts = prepared_slices(store, ws, [r for r, reason in reasons.items() if reason is None], n_stored)
    rows, rejected, running, has_forest = [], [], [], False

    def train(family: str, part: TrainingSlice, prior: TripModel | None):
        summary, model, cv = fit_slice(spark, part, family, prior)
        return summary, model, cv, _errors(model, holdout).first()

    def store_finished() -> None:
        for request_id, part, fit in running:
            summary, model, cv, e = fit.result()
            part.append_report(ws.quality_history)
            models.save(model)
            record_version(spark, ws.ledger, model, cv, summary["n_rows"])
            rows.append((len(rows) + 1, request_id, model.family, int(summary["n_rows"]), int(e["n"]),
                         float(e["rmse"]), float(e["mae"])))
            spark.createDataFrame(rows[-1:], HISTORY_SCHEMA).write.mode("append").parquet(ws.experiments)
        running.clear()

    with ThreadPoolExecutor(PARALLELISM) as pool:
        for req, reason in reasons.items():
            if reason is None and req["warm_start"] and not has_forest:
                reason = "bad_warm_start"
            if reason:
                rejected.append((req["request_id"], reason, dt.datetime.now()))
                continue
            part, prior = parts[req["request_id"]], None
            family = req["model_family"] or part.suggested_family
            if req["warm_start"]:
                store_finished()
                prior = models.load("RF")
            running.append((int(req["request_id"]), part, pool.submit(train, family, part, prior)))
            has_forest = has_forest or family == "RF"
        store_finished()
    if rejected:
        spark.createDataFrame(rejected, "request_id bigint, reason string, recorded_at timestamp").write.mode(
            "append").parquet(ws.path("rejected_train_requests"))
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def experiment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on each request's store slice, score the fixed holdout, one row per accepted request."""
    ws = new_workspace(spark, "experiments")
    return run_history(spark, read_table(spark, data_dir, "train_requests"), store_rows(spark, data_dir),
                       holdout_rows(spark, data_dir), ws)
