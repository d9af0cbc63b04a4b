"""Default settings of the trip pipeline, in one frozen dataclass.

Every operator takes its thresholds as arguments; these are the defaults the
jobs use when nothing else is given.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TripSettings:
    # Duration trim: quantiles of trip_duration over complete rows.
    duration_quantiles: tuple[float, float] = (0.01, 0.995)
    # Distance trim: quantiles of log_haversine over engineered rows.
    distance_quantiles: tuple[float, float] = (0.01, 0.995)
    # Fixed limits applied after the duration trim.
    max_passengers: int = 6
    min_duration_sec: int = 60
    max_duration_sec: int = 43200
    # Rush hours, inclusive ranges of the pickup hour.
    rush_hours: tuple[tuple[int, int], ...] = ((7, 9), (16, 19))
    # Airports as (latitude, longitude) and the radius around them, in km.
    airport1: tuple[float, float] = (40.6413, -73.7781)
    airport2: tuple[float, float] = (40.6895, -74.1745)
    airport_radius_km: float = 2.0
    # City grid: centre, total extent in degrees, and cells per side.
    grid_center: tuple[float, float] = (40.7831, -73.9712)
    grid_extent: tuple[float, float] = (0.15, 0.15)
    grid_rows: int = 7
    grid_cols: int = 7
    # Profile quantiles.
    summary_quantiles: tuple[float, ...] = (0.05, 0.25, 0.5, 0.75, 0.95)
    # Earth radius used by the great-circle distance, in km.
    earth_radius_km: float = 6371.0088
    # Histogram bins and density grid points.
    histogram_bins: int = 50
    density_points: int = 200
    # Folds for cross-validation.
    n_folds: int = 5
    # Rows per block when numbering rows densely; bounds what a task keeps in memory beside its sorted rows.
    index_block_rows: int = 1 << 17
    # Salt buckets that spread one hot file over many join tasks.
    join_salt_buckets: int = 32
    seed: int = 42
    extra: dict = field(default_factory=dict)


DEFAULTS = TripSettings()
