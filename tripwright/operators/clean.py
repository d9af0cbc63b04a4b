"""Cleaning of raw trip rows.

``clean_trips`` runs four steps in a fixed order: drop incomplete rows, trim
durations to their 1% / 99.5% quantiles over the complete rows, cap the
passenger count, and bound the duration to 60 s .. 12 h. The quantiles are
taken before the fixed limits on purpose; moving the limits first would change
them. Quantile bounds are two scalars, so the filters that use them are plain
literal comparisons that Parquet can push down.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.config import DEFAULTS, TripSettings
from tripwright.functions.columns import is_missing, parse_pickup
from tripwright.functions.stats import exact_quantile_values
from tripwright.schema import TRIP_COLUMNS


def drop_incomplete(df: DataFrame, columns: list[str] = TRIP_COLUMNS) -> DataFrame:
    """Keep rows with no null (or NaN) in any of ``columns``."""
    cond = None
    for c in columns:
        m = is_missing(c)
        cond = m if cond is None else (cond | m)
    return df.where(~cond)


@dataclass(frozen=True)
class Bounds:
    lo: float | None
    hi: float | None
    n: int


def quantile_bounds(df: DataFrame, column: str, probs: tuple[float, float]) -> Bounds:
    n, (lo, hi) = exact_quantile_values(df, column, probs)
    return Bounds(lo, hi, n)


def between(column: Column, bounds: Bounds) -> Column:
    """lo <= column <= hi, bounds inclusive; false if unbounded."""
    if bounds.lo is None or bounds.hi is None:
        return F.lit(False)
    return column.between(F.lit(bounds.lo), F.lit(bounds.hi))


def keep_between(df: DataFrame, column: str, bounds: Bounds) -> DataFrame:
    """Rows with lo <= column <= hi, bounds inclusive; no rows if unbounded."""
    return df.where(between(F.col(column), bounds))


def trim_duration(df: DataFrame, s: TripSettings = DEFAULTS, bounds: Bounds | None = None) -> DataFrame:
    """Keep durations between their quantiles over ``df`` (or given bounds)."""
    b = bounds or quantile_bounds(df, "trip_duration", s.duration_quantiles)
    return keep_between(df, "trip_duration", b)


def limit_passengers(df: DataFrame, s: TripSettings = DEFAULTS) -> DataFrame:
    """passenger_count <= 6; zero passes, a missing count is dropped."""
    return df.where(F.col("passenger_count") <= s.max_passengers)


def bound_duration(df: DataFrame, s: TripSettings = DEFAULTS) -> DataFrame:
    """60 <= trip_duration <= 43200; a missing duration is dropped."""
    return df.where(F.col("trip_duration").between(s.min_duration_sec, s.max_duration_sec))


def clean_trips(df: DataFrame, s: TripSettings = DEFAULTS, duration_bounds: Bounds | None = None) -> DataFrame:
    """drop_incomplete, trim_duration, limit_passengers, bound_duration, in order.

    ``duration_bounds`` replaces the bounds fitted on ``df`` (used to score a
    holdout with the training side's bounds).
    """
    complete = drop_incomplete(df)
    trimmed = trim_duration(complete, s, duration_bounds)
    return bound_duration(limit_passengers(trimmed, s), s)


def clean_tests(s: TripSettings, duration_bounds: Bounds) -> dict[str, Column]:
    """What each cleaning step asks of a row, in order, for reporting."""
    return {
        "drop_incomplete": ~functools.reduce(operator.or_, map(is_missing, TRIP_COLUMNS)),
        "trim_duration": between(F.col("trip_duration"), duration_bounds),
        "limit_passengers": F.col("passenger_count") <= s.max_passengers,
        "bound_duration": F.col("trip_duration").between(s.min_duration_sec, s.max_duration_sec),
    }


# Rule codes of validate_trips, in the order they are checked.
RULES = ("coordinates", "duration", "incomplete", "passengers", "pickup_time")


def validate_trips(df: DataFrame, s: TripSettings = DEFAULTS, keep: list[str] = ("file_name", "line_no", "id")) -> DataFrame:
    """Rows breaking a cleaning or parsing rule, with an ascending array of rule codes.

    Missing values break only 'incomplete'. Rows breaking nothing are absent.
    """
    incomplete = None
    for c in TRIP_COLUMNS:
        m = is_missing(c)
        incomplete = m if incomplete is None else (incomplete | m)
    lat_bad = lambda c: F.coalesce(~F.col(c).between(-90.0, 90.0) & ~F.isnan(c), F.lit(False))
    lon_bad = lambda c: F.coalesce(~F.col(c).between(-180.0, 180.0) & ~F.isnan(c), F.lit(False))
    checks = {
        "coordinates": lat_bad("pickup_latitude") | lat_bad("dropoff_latitude")
        | lon_bad("pickup_longitude") | lon_bad("dropoff_longitude"),
        "duration": F.coalesce(~F.col("trip_duration").between(s.min_duration_sec, s.max_duration_sec), F.lit(False)),
        "incomplete": incomplete,
        "passengers": F.coalesce(F.col("passenger_count") > s.max_passengers, F.lit(False)),
        "pickup_time": F.col("pickup_datetime").isNotNull() & parse_pickup().isNull(),
    }
    reasons = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in RULES]), lambda x: x.isNotNull())
    return df.select(*keep, reasons.alias("reasons")).where(F.size("reasons") > 0)
