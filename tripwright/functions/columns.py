"""Scalar column expressions of the trip record.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwright.config import DEFAULTS, TripSettings
from tripwright.schema import DOUBLE_COLUMNS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(name: str) -> Column:
    """True when a trip column is null, or NaN for a double column."""
    c = F.col(name)
    if name in DOUBLE_COLUMNS:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(name: str) -> Column:
    return ~is_missing(name)


def nan_to_null(name: str) -> Column:
    """The column with NaN turned into null (doubles only)."""
    c = F.col(name)
    if name in DOUBLE_COLUMNS:
        return F.when(~F.isnan(c), c)
    return c


def round4(x: Column) -> Column:
    """Round half up to four decimals: floor(x * 1e4 + 0.5) / 1e4."""
    return F.floor(x * F.lit(10000.0) + F.lit(0.5)) / F.lit(10000.0)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


# ---------------------------------------------------------------- geo

def _valid_point(lat: Column, lon: Column) -> Column:
    return (
        lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
        & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    )


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = DEFAULTS.earth_radius_km) -> Column:
    """Great-circle distance in km; null for a missing or out-of-range point."""
    lat1, lon1, lat2, lon2 = (x if isinstance(x, Column) else (F.col(x) if isinstance(x, str) else F.lit(float(x)))
                              for x in (lat1, lon1, lat2, lon2))
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    d = F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))
    return F.when(_valid_point(lat1, lon1) & _valid_point(lat2, lon2), d)


def trip_distance_km(s: TripSettings = DEFAULTS) -> Column:
    return haversine_km("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude",
                        s.earth_radius_km)


def log_distance(s: TripSettings = DEFAULTS) -> Column:
    """ln(1 + km); null when the distance is null."""
    return F.log1p(trip_distance_km(s))


def near_point(lat: str, lon: str, point: tuple[float, float], s: TripSettings = DEFAULTS) -> Column:
    """Within the airport radius (inclusive); a null distance reads false."""
    d = haversine_km(lat, lon, point[0], point[1], s.earth_radius_km)
    return F.coalesce(d <= F.lit(s.airport_radius_km), F.lit(False))


def airport_flag_columns(s: TripSettings = DEFAULTS) -> dict[str, Column]:
    flags = {
        "start_at_airport1": near_point("pickup_latitude", "pickup_longitude", s.airport1, s),
        "end_at_airport1": near_point("dropoff_latitude", "dropoff_longitude", s.airport1, s),
        "start_at_airport2": near_point("pickup_latitude", "pickup_longitude", s.airport2, s),
        "end_at_airport2": near_point("dropoff_latitude", "dropoff_longitude", s.airport2, s),
    }
    flags["is_airport"] = (flags["start_at_airport1"] | flags["end_at_airport1"]
                           | flags["start_at_airport2"] | flags["end_at_airport2"])
    return flags


def grid_bounds(s: TripSettings = DEFAULTS) -> dict[str, float]:
    """Grid edges and steps, computed once in double arithmetic."""
    lat_c, lon_c = s.grid_center
    lat_r, lon_r = s.grid_extent
    min_lat, max_lat = lat_c - lat_r / 2, lat_c + lat_r / 2
    min_lon, max_lon = lon_c - lon_r / 2, lon_c + lon_r / 2
    return {
        "min_lat": min_lat,
        "min_lon": min_lon,
        "step_lat": (max_lat - min_lat) / s.grid_rows,
        "step_lon": (max_lon - min_lon) / s.grid_cols,
    }


def grid_cell(lat: str, lon: str, s: TripSettings = DEFAULTS) -> Column:
    """Row-major cell of a point in the city grid, or -1 outside or missing."""
    b = grid_bounds(s)
    i = F.floor((F.col(lat) - F.lit(b["min_lat"])) / F.lit(b["step_lat"]))
    j = F.floor((F.col(lon) - F.lit(b["min_lon"])) / F.lit(b["step_lon"]))
    inside = (i >= 0) & (i < s.grid_rows) & (j >= 0) & (j < s.grid_cols)
    ok = present(lat) & present(lon)
    return F.when(ok & inside, i * s.grid_cols + j).otherwise(F.lit(-1)).cast("bigint")


# ---------------------------------------------------------------- time

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_US = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})\z"


def parse_pickup(name: str = "pickup_datetime") -> Column:
    """Strictly parse trip time text into a naive timestamp.

    Accepted: ``YYYY-MM-DD HH:MM:SS``, ``YYYY-MM-DDTHH:MM:SS`` and
    ``MM/DD/YYYY HH:MM``, with surrounding spaces removed. Anything else,
    including impossible dates, gives null. No time zone is applied.
    """
    s = F.trim(F.col(name))
    iso = F.expr(f"try_cast(regexp_replace(trim(`{name}`), 'T', ' ') as timestamp_ntz)")
    us = F.try_make_timestamp_ntz(
        F.regexp_extract(s, _US, 3).cast("int"),
        F.regexp_extract(s, _US, 1).cast("int"),
        F.regexp_extract(s, _US, 2).cast("int"),
        F.regexp_extract(s, _US, 4).cast("int"),
        F.regexp_extract(s, _US, 5).cast("int"),
        F.lit(0).cast("decimal(16,6)"),
    )
    return F.when(s.rlike(_ISO), iso).when(s.rlike(_US), us)


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Monday=0..Sunday=6, hour 0-23, month 1-12; null for a null time."""
    return {
        "day_of_week": F.weekday(ts).cast("int"),
        "hour": F.hour(ts).cast("int"),
        "month": F.month(ts).cast("int"),
    }


def rush_hour(hour: Column, s: TripSettings = DEFAULTS) -> Column:
    """True for rush-hour pickups on any weekday; null for a null hour."""
    cond = None
    for lo, hi in s.rush_hours:
        c = hour.between(lo, hi)
        cond = c if cond is None else (cond | c)
    return F.when(hour.isNotNull(), cond)


# ---------------------------------------------------------------- codes

def log_target(name: str = "trip_duration") -> Column:
    """ln(1 + seconds); null for a null or non-positive 1 + seconds."""
    d = F.col(name)
    return F.when(d > -1, F.log1p(d.cast("double")))


def recode_vendor(name: str = "vendor_id") -> Column:
    return (F.col(name) - 1).cast("bigint")


def encode_flag(name: str = "store_and_fwd_flag") -> Column:
    """0 for exactly 'N', 1 for anything else (null and empty included)."""
    return F.when(F.col(name) == F.lit("N"), F.lit(0)).otherwise(F.lit(1)).cast("int")


SQRT_2PI = math.sqrt(2.0 * math.pi)
