"""Fitted preprocessing of the six model inputs.

Fitting only aggregates: medians and quartiles by the exact quantile walk,
means and spreads by one ``agg``, categories by a distinct aggregate. The
fitted statistics are a few numbers per column, kept on the driver in a small
``Recipe`` value; applying one is a single projection of column expressions,
so encoding stays inside code generation and needs no shuffle.

Recipes (the same three that the tuning jobs search):
  option1: median fill, standard scaling (mean, population sd), one-hot.
  option2: mean fill, robust scaling (median, q75 - q25), one-hot dropping
           each feature's smallest category.
  option3: zero fill, min-max scaling, one-hot.
A spread of 0 is replaced by 1. A category unseen at fit time encodes as all
zeros for that feature.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.functions.columns import is_missing, nan_to_null
from tripwright.functions.stats import exact_quantiles
from tripwright.schema import MODEL_CATEGORICAL, MODEL_NUMERIC

RECIPES = ("option1", "option2", "option3")
RECIPE_STEPS = {
    "option1": ("median", "standard", False),
    "option2": ("mean", "robust", True),
    "option3": ("zero", "minmax", False),
}


def _long(df: DataFrame, columns: list[str]) -> DataFrame:
    parts = ", ".join(f"'{c}', cast(`{c}` as double)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {parts}) as (column_name, value)")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def fit_impute(df: DataFrame, columns: list[str], strategy: str = "median") -> dict[str, float]:
    """Fill value per column: median or mean of present values, or 0."""
    if strategy == "zero":
        return {c: 0.0 for c in columns}
    if strategy == "mean":
        row = df.agg(*[F.avg(nan_to_null(c)).alias(c) for c in columns]).first()
        return {c: (row[c] if row[c] is not None else 0.0) for c in columns}
    if strategy == "median":
        rows = exact_quantiles(_long(df, columns), "value", [0.5], ["column_name"], ["m"]).collect()
        got = {r["column_name"]: r["m"] for r in rows}
        return {c: (got.get(c) if got.get(c) is not None else 0.0) for c in columns}
    raise ValueError(f"unknown imputation strategy {strategy!r}; expected median, mean or zero")


@dataclass
class Recipe:
    """A fitted preprocessing recipe: fills, scaling statistics and categories."""

    name: str
    fills: dict[str, float]
    scale: dict[str, tuple[float, float]]
    categories: dict[str, list[int]]
    drop_first: bool
    numeric: list[str] = field(default_factory=lambda: list(MODEL_NUMERIC))
    categorical: list[str] = field(default_factory=lambda: list(MODEL_CATEGORICAL))

    def kept_categories(self, c: str) -> list[int]:
        cats = self.categories[c]
        return cats[1:] if self.drop_first else cats

    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for c in self.categorical:
            names += [f"{c}={v}" for v in self.kept_categories(c)]
        return names

    def scaled(self, c: str) -> Column:
        x = F.when(is_missing(c), F.lit(self.fills[c])).otherwise(F.col(c).cast("double"))
        m, sd = self.scale[c]
        return (x - F.lit(m)) / F.lit(sd)

    def indicator(self, c: str, v: int) -> Column:
        return F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))

    def feature_columns(self) -> list[Column]:
        cols = [self.scaled(c) for c in self.numeric]
        for c in self.categorical:
            cols += [self.indicator(c, v) for v in self.kept_categories(c)]
        return cols

    def matrix(self, rows: pd.DataFrame) -> np.ndarray:
        """feature_columns() of rows that a task holds: one row each, one column per feature."""
        out = []
        for c in self.numeric:
            x, (m, sd) = rows[c].to_numpy(float, na_value=np.nan), self.scale[c]
            out.append((np.where(np.isnan(x), self.fills[c], x) - m) / sd)
        for c in self.categorical:
            x = rows[c].to_numpy(float, na_value=np.nan)
            out += [(x == v).astype(float) for v in self.kept_categories(c)]
        return np.stack(out, axis=1)

    def features(self) -> Column:
        """All encoded inputs as one array<double> column."""
        return F.array(*self.feature_columns())

    def to_json(self) -> str:
        d = asdict(self)
        d["scale"] = {k: list(v) for k, v in self.scale.items()}
        return json.dumps(d, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "Recipe":
        d = json.loads(text)
        d["scale"] = {k: tuple(v) for k, v in d["scale"].items()}
        return Recipe(**d)


def one_hot_indicators(recipe: Recipe) -> Column:
    cols = []
    for c in recipe.categorical:
        cols += [recipe.indicator(c, v) for v in recipe.kept_categories(c)]
    return F.array(*cols)
