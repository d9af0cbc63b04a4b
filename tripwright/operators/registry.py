"""Model store, aliases and version ledger.

A fitted model is saved under ``<root>/<family>/<model_id>``: a one-row JSON
description (family, recipe statistics, linear coefficients) and, beside it,
the node tables of trees and the training rows of nearest neighbours. Names resolve through an append-only alias
table (``family`` and ``latest``); the newest row per alias wins, so saving
never rewrites earlier versions. All writes go through Spark, so the root can
be any shared file system.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.operators.linear import LinearFit
from tripwright.operators.preprocess import Recipe
from tripwright.operators.trees import Tree, predict_trees, trees_of, trees_table
from tripwright.schema import MODEL_CATEGORICAL, MODEL_NUMERIC
from tripwright.workspace import path_exists

#: What nearest neighbours need of a training row.
EXAMPLE_COLUMNS = ["_row_id", *MODEL_NUMERIC, *MODEL_CATEGORICAL, "log_trip_duration"]
FAMILIES = ("LR", "Ridge", "Lasso", "KNN", "DT", "RF")


@dataclass
class TripModel:
    """A fitted family on an encoded recipe."""

    family: str
    recipe: Recipe
    linear: LinearFit | None = None
    trees: list[Tree] | None = None
    examples: DataFrame | None = None  # the training rows, which nearest neighbours predict from
    params: dict = field(default_factory=dict)
    model_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        if self.linear is not None:
            return df.withColumn(out, self.linear.predict(self.recipe.feature_columns()))
        if self.trees is not None:
            return predict_trees(self.trees, self.recipe, df, out)
        if self.examples is not None:
            from tripwright.operators.knn import predict_nearest
            return predict_nearest(self.examples, self.recipe, df, out, **self.params)
        raise ValueError(f"model {self.family} has nothing to predict with")

    def describe(self) -> str:
        d = {"family": self.family, "recipe": self.recipe.to_json(), "params": self.params, "model_id": self.model_id}
        if self.linear is not None:
            d["intercept"] = self.linear.intercept
            d["weights"] = [float(w) for w in self.linear.weights]
        return json.dumps(d, sort_keys=True)


_ALIAS_SCHEMA = T.StructType([
    T.StructField("alias", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("model_id", T.StringType()), T.StructField("saved_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def alias_path(self) -> str:
        return f"{self.root}/_aliases"

    def save(self, model: TripModel, aliases: tuple[str, ...] | None = None) -> str:
        path = f"{self.root}/{model.family}/{model.model_id}"
        self.spark.createDataFrame([(model.describe(),)], "spec string").coalesce(1).write.mode("overwrite").text(
            f"{path}/spec")
        if model.trees is not None:
            trees_table(self.spark, model.trees).write.mode("overwrite").parquet(f"{path}/trees")
        if model.examples is not None:
            model.examples.select(*EXAMPLE_COLUMNS).write.mode("overwrite").parquet(f"{path}/examples")
        now = dt.datetime.now()
        seq = int(now.timestamp() * 1e6)
        names = aliases if aliases is not None else (model.family, "latest")
        if not names:
            return path
        rows = [(a, path, model.model_id, now, seq) for a in names]
        self.spark.createDataFrame(rows, _ALIAS_SCHEMA).write.mode("append").parquet(self.alias_path)
        return path

    def resolve(self, name: str) -> str:
        if not path_exists(self.spark, self.alias_path):
            raise KeyError(f"no model stored under {name!r}")
        row = (self.spark.read.parquet(self.alias_path).where(F.col("alias") == name)
               .agg(F.max_by("path", "seq").alias("path")).first())
        if row is None or row["path"] is None:
            raise KeyError(f"no model stored under {name!r}")
        return row["path"]

    def load(self, name: str) -> TripModel:
        path = self.resolve(name)
        spec = json.loads(self.spark.read.text(f"{path}/spec").first()[0])
        recipe = Recipe.from_json(spec["recipe"])
        linear = None
        if "intercept" in spec:
            linear = LinearFit(spec["intercept"], np.array(spec["weights"]))
        trees = trees_of(self.spark.read.parquet(f"{path}/trees")) if path_exists(self.spark, f"{path}/trees") else None
        rows = self.spark.read.parquet(f"{path}/examples") if path_exists(self.spark, f"{path}/examples") else None
        return TripModel(spec["family"], recipe, linear, trees, rows, spec.get("params", {}), spec["model_id"])


LEDGER_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()), T.StructField("saved_at", T.TimestampType()),
    T.StructField("family", T.StringType()), T.StructField("recipe", T.StringType()),
    T.StructField("best_params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("cv_mae", T.DoubleType()), T.StructField("n_train", T.LongType()),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
])


def version_row(model: TripModel, cv_mae: float | None, n_train: int) -> tuple:
    """The ledger's row for ``model``; feature_names lists every model input, also those a recipe leaves out."""
    return (model.model_id, dt.datetime.now(), model.family, model.recipe.name,
            {k: repr(v) if isinstance(v, float) else str(v) for k, v in model.params.items()},
            None if cv_mae is None else float(cv_mae), int(n_train), replace(model.recipe, drop_first=False).feature_names())


def record_version(spark: SparkSession, ledger_path: str, model: TripModel, cv_mae: float | None,
                   n_train: int) -> DataFrame:
    """Append one version row for ``model`` to the ledger; returns that row."""
    df = spark.createDataFrame([version_row(model, cv_mae, n_train)], LEDGER_SCHEMA)
    df.write.mode("append").parquet(ledger_path)
    return df
