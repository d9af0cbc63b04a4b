"""Data-quality profiles of trip rows.

Each profile is a small DataFrame with one row per profiled column. Column
statistics are computed in one aggregate over the input (partial aggregation
per task), then turned from one wide row into long rows with ``stack``.
Missing means null, or NaN for a double column; empty text is a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.config import DEFAULTS, TripSettings
from tripwright.functions.columns import is_missing, nan_to_null, present, round4, safe_ratio
from tripwright.functions.stats import approx_quantiles, exact_quantiles
from tripwright.schema import CATEGORICAL_ROLE, LONG_COLUMNS, NUMERIC_ROLE, TRIP_COLUMNS


def _stack(wide: DataFrame, columns: list[str], fields: list[str], types: dict[str, str]) -> DataFrame:
    """Turn a one-row frame of ``<field>__<column>`` values into one row per column."""
    parts = []
    for c in columns:
        parts.append(f"'{c}'")
        parts += [f"`{f}__{c}`" for f in fields]
    expr = f"stack({len(columns)}, {', '.join(parts)}) as (column_name, {', '.join(fields)})"
    out = wide.selectExpr(expr)
    return out.select("column_name", *[F.col(f).cast(types[f]).alias(f) for f in fields])


def column_counts(df: DataFrame, columns: list[str] = TRIP_COLUMNS, distinct: bool = True) -> DataFrame:
    """n, present and distinct present values per column, in one pass; without `distinct`, the last are null."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in columns:
        aggs.append(F.count(F.when(present(c), F.lit(1))).alias(f"non_null__{c}"))
        aggs.append((F.count_distinct(nan_to_null(c)) if distinct else F.lit(None)).alias(f"n_unique__{c}"))
    wide = df.agg(*aggs)
    for c in columns:
        wide = wide.withColumn(f"n__{c}", F.col("n"))
    return _stack(wide, columns, ["n", "non_null", "n_unique"],
                  {"n": "bigint", "non_null": "bigint", "n_unique": "bigint"})


def completeness(df: DataFrame, columns: list[str] = TRIP_COLUMNS, counts: DataFrame | None = None) -> DataFrame:
    c = counts if counts is not None else column_counts(df, columns, distinct=False)
    return c.select(
        "column_name", "non_null", (F.col("n") - F.col("non_null")).alias("nulls"),
        round4(safe_ratio(F.col("non_null"), F.col("n"))).alias("value"),
    )


def uniqueness(df: DataFrame, columns: list[str] = TRIP_COLUMNS, counts: DataFrame | None = None) -> DataFrame:
    c = counts if counts is not None else column_counts(df, columns)
    return c.select(
        "column_name", "n_unique", (F.col("n") - F.col("n_unique")).alias("duplicates"),
        round4(safe_ratio(F.col("n_unique"), F.col("n"))).alias("value"),
    )


def quality_summary(df: DataFrame, columns: list[str] = TRIP_COLUMNS, counts: DataFrame | None = None) -> DataFrame:
    """Missing count, completeness and uniqueness per column, sorted by name."""
    c = counts if counts is not None else column_counts(df, columns)
    return c.select(
        "column_name",
        (F.col("n") - F.col("non_null")).alias("nans"),
        round4(safe_ratio(F.col("non_null"), F.col("n"))).alias("completeness"),
        round4(safe_ratio(F.col("n_unique"), F.col("n"))).alias("uniqueness"),
    ).orderBy("column_name")


def batch_quality_summary(rows: DataFrame, batch_col: str = "_batch_id", columns: list[str] = TRIP_COLUMNS) -> DataFrame:
    """quality_summary per batch: rows, missing count, completeness, uniqueness per column."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in columns:
        aggs.append(F.count(F.when(present(c), F.lit(1))).alias(f"non_null__{c}"))
        aggs.append(F.count_distinct(nan_to_null(c)).alias(f"n_unique__{c}"))
    wide = rows.groupBy(batch_col).agg(*aggs)
    parts = []
    for c in columns:
        parts += [f"'{c}'", f"`non_null__{c}`", f"`n_unique__{c}`"]
    long = wide.selectExpr(batch_col, "n", f"stack({len(columns)}, {', '.join(parts)}) as (column_name, non_null, n_unique)")
    return long.select(
        batch_col, "column_name", F.col("n").cast("bigint").alias("batch_rows"),
        (F.col("n") - F.col("non_null")).cast("bigint").alias("nans"),
        round4(safe_ratio(F.col("non_null"), F.col("n"))).alias("completeness"),
        round4(safe_ratio(F.col("n_unique"), F.col("n"))).alias("uniqueness"),
    )


def _normalized(columns: list[str]) -> list:
    return [nan_to_null(c).alias(c) for c in columns]


def duplicate_rows(df: DataFrame, columns: list[str] = TRIP_COLUMNS) -> DataFrame:
    """Rows equal in every column to an earlier row (null equals null, NaN equals NaN)."""
    groups = df.select(*_normalized(columns)).groupBy(*columns).agg(F.count(F.lit(1)).alias("_c"))
    out = groups.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("rows"),
                     F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("duplicate_rows"))
    return out.select(
        F.col("rows").cast("bigint"), F.col("duplicate_rows").cast("bigint"),
        safe_ratio(F.col("duplicate_rows"), F.col("rows")).alias("duplicate_rate"),
    )


def dataset_summary(df: DataFrame, columns: list[str] = TRIP_COLUMNS, low_unique: float = 0.01) -> DataFrame:
    """Sample count, feature count, duplicate rate and nearly constant columns."""
    counts = column_counts(df, columns)
    low = counts.agg(
        F.count(F.when(safe_ratio(F.col("n_unique"), F.col("n")) < low_unique, F.lit(1))).cast("int").alias("low_unique_cols")
    )
    dup = duplicate_rows(df, columns)
    return dup.crossJoin(low).select(
        F.col("rows").alias("n_samples"), F.lit(len(columns)).cast("int").alias("n_features"),
        "duplicate_rate", "low_unique_cols",
    )


def _long_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for present values of numeric columns."""
    parts = ", ".join(f"'{c}', cast(`{c}` as double)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {parts}) as (column_name, value)")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


QUANTILE_FIELDS = ["p5", "p25", "p50", "p75", "p95"]


def numeric_stats(df: DataFrame, columns: list[str] = NUMERIC_ROLE, s: TripSettings = DEFAULTS) -> DataFrame:
    """Mean, sample sd and five exact quantiles of each numeric column."""
    long = _long_numeric(df, columns)
    moments = long.groupBy("column_name").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"))
    qs = exact_quantiles(long, "value", s.summary_quantiles, ["column_name"], QUANTILE_FIELDS).drop("n")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(moments, "column_name", "left").join(qs, "column_name", "left").select(
        "column_name", "mean", "stddev", *QUANTILE_FIELDS)


def approx_numeric_stats(df: DataFrame, columns: list[str] = NUMERIC_ROLE, s: TripSettings = DEFAULTS,
                         relative_error: float = 1e-4) -> DataFrame:
    """Exact means and sketch-based quantiles (rank error <= relative_error * n)."""
    long = _long_numeric(df, columns)
    qs = approx_quantiles(long, "value", s.summary_quantiles, ["column_name"], QUANTILE_FIELDS, relative_error)
    moments = long.groupBy("column_name").agg(F.avg("value").alias("mean"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(moments, "column_name", "left").join(qs.drop("n"), "column_name", "left").select(
        "column_name", "mean", *QUANTILE_FIELDS)


def approx_uniqueness(df: DataFrame, columns: list[str] = TRIP_COLUMNS, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per column; one pass, no shuffle of values."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.approx_count_distinct(nan_to_null(c), rsd).alias(f"n_unique_approx__{c}") for c in columns]
    wide = df.agg(*aggs)
    for c in columns:
        wide = wide.withColumn(f"n__{c}", F.col("n"))
    out = _stack(wide, columns, ["n", "n_unique_approx"], {"n": "bigint", "n_unique_approx": "bigint"})
    return out.select("column_name", "n", "n_unique_approx",
                      round4(safe_ratio(F.col("n_unique_approx"), F.col("n"))).alias("value"))


def _long_categorical(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value text, numeric sort key) for present categorical values."""
    parts = []
    for c in columns:
        key = f"cast(`{c}` as bigint)" if c in LONG_COLUMNS else "cast(null as bigint)"
        parts.append(f"'{c}', cast(`{c}` as string), {key}")
    long = df.selectExpr(f"stack({len(columns)}, {', '.join(parts)}) as (column_name, value, num_key)")
    return long.where(F.col("value").isNotNull())


def value_counts(df: DataFrame, columns: list[str] = CATEGORICAL_ROLE) -> DataFrame:
    """Count of each present value per categorical column (map-side combined)."""
    return _long_categorical(df, columns).groupBy("column_name", "value", "num_key").agg(
        F.count(F.lit(1)).alias("count"))


def _ranked(counts: DataFrame, k: int) -> DataFrame:
    # Ties: smaller value first (integers numerically, text by code point).
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc_nulls_last("num_key"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_values(df: DataFrame, columns: list[str] = CATEGORICAL_ROLE, k: int = 10) -> DataFrame:
    """The k most frequent present values per column, as shares of present values.

    The ``row_number <= k`` filter plans as a per-task group limit before the
    shuffle, so no task ever ranks all distinct values of a column.
    """
    counts = value_counts(df, columns)
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_present"))
    top = _ranked(counts, k).join(totals, "column_name")
    return top.select("column_name", F.col("rank").cast("int"), "value", "count",
                      (F.col("count") / F.col("_present")).alias("share"))


def categorical_stats(df: DataFrame, columns: list[str] = CATEGORICAL_ROLE) -> DataFrame:
    """Distinct count, top value and its share of all rows per categorical column."""
    counts = value_counts(df, columns)
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_unique"))
    top = _ranked(counts, 1).select("column_name", F.col("value").alias("top_value"), F.col("count").alias("_top"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(distinct, "column_name", "left").join(top, "column_name", "left").crossJoin(n)
        .select("column_name", F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"), "top_value",
                F.when(F.col("_top").isNotNull(), F.col("_top") / F.col("_n")).alias("top_freq"))
    )


def summarize(df: DataFrame, s: TripSettings = DEFAULTS) -> DataFrame:
    """Column roles with numeric and categorical statistics, one row per column."""
    num = numeric_stats(df, NUMERIC_ROLE, s)
    cat = categorical_stats(df, CATEGORICAL_ROLE)
    num = num.select("column_name", F.lit("numeric").alias("role"), "mean", "stddev", *QUANTILE_FIELDS,
                     F.lit(None).cast("bigint").alias("n_unique"), F.lit(None).cast("string").alias("top_value"),
                     F.lit(None).cast("double").alias("top_freq"))
    cat = cat.select("column_name", F.lit("categorical").alias("role"),
                     *[F.lit(None).cast("double").alias(c) for c in ["mean", "stddev"] + QUANTILE_FIELDS],
                     "n_unique", "top_value", "top_freq")
    return num.unionByName(cat)


__all__ = [
    "column_counts", "completeness", "uniqueness", "quality_summary", "duplicate_rows", "dataset_summary",
    "numeric_stats", "approx_numeric_stats", "approx_uniqueness", "value_counts", "top_values",
    "categorical_stats", "summarize", "is_missing",
]
