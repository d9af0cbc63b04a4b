"""Feature engineering: the 24-column model frame.

One projection derives every feature from the clean trip columns (so Catalyst
fuses it into a single code-generated stage), rows whose pickup time does not
parse are dropped, and finally log distances are trimmed to their 1% / 99.5%
quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.config import DEFAULTS, TripSettings
from tripwright.functions import columns as X
from tripwright.operators.clean import Bounds, keep_between, quantile_bounds
from tripwright.schema import FEATURE_COLUMNS


def derive_features(df: DataFrame, s: TripSettings = DEFAULTS, keep: list[str] = ()) -> DataFrame:
    """Engineered columns for clean trips whose pickup parses, before the distance trim."""
    ts = X.parse_pickup("pickup_datetime")
    with_ts = df.withColumn("_ts", ts).where(F.col("_ts").isNotNull())
    cal = X.calendar_columns(F.col("_ts"))
    hour = cal["hour"]
    flags = X.airport_flag_columns(s)
    cols = {
        "id": F.col("id"),
        "vendor_id": X.recode_vendor("vendor_id"),
        "pickup_datetime": F.col("_ts"),
        "dropoff_datetime": F.col("dropoff_datetime"),
        "passenger_count": F.col("passenger_count"),
        "pickup_longitude": F.col("pickup_longitude"),
        "pickup_latitude": F.col("pickup_latitude"),
        "dropoff_longitude": F.col("dropoff_longitude"),
        "dropoff_latitude": F.col("dropoff_latitude"),
        "store_and_fwd_flag": X.encode_flag("store_and_fwd_flag"),
        "log_trip_duration": X.log_target("trip_duration"),
        "day_of_week": cal["day_of_week"],
        "hour": hour,
        "month": cal["month"],
        "log_haversine": X.log_distance(s),
        "is_jamm": X.rush_hour(hour, s),
        "is_free": ~X.rush_hour(hour, s),
        **flags,
        "pickup_cell": X.grid_cell("pickup_latitude", "pickup_longitude", s),
        "dropoff_cell": X.grid_cell("dropoff_latitude", "dropoff_longitude", s),
    }
    return with_ts.select(*[F.col(k) for k in keep], *[cols[c].alias(c) for c in FEATURE_COLUMNS])


def distance_bounds(features: DataFrame, s: TripSettings = DEFAULTS) -> Bounds:
    return quantile_bounds(features, "log_haversine", s.distance_quantiles)


def engineer_features(clean: DataFrame, s: TripSettings = DEFAULTS, keep: list[str] = (),
                      bounds: Bounds | None = None) -> DataFrame:
    """Clean trips -> 24 feature columns, trimmed to the log-distance quantiles.

    ``bounds`` replaces the quantiles fitted on this input (used to apply a
    training side's trim to a holdout). Extra ``keep`` columns ride along.
    """
    feats = derive_features(clean, s, keep)
    b = bounds or distance_bounds(feats, s)
    return keep_between(feats, "log_haversine", b)


def split_label(features: DataFrame, label: str = "log_trip_duration") -> DataFrame:
    """label first, then every other column unchanged."""
    rest = [c for c in features.columns if c != label]
    return features.select(F.col(label).alias("label"), *rest)
