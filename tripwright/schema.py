"""Column names and schemas of the trip record and the landed tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven columns of a trip record, in file order.
TRIP_COLUMNS = [
    "id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "store_and_fwd_flag",
    "trip_duration",
]

COORDINATES = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
DOUBLE_COLUMNS = set(COORDINATES)
LONG_COLUMNS = {"vendor_id", "passenger_count", "trip_duration"}
STRING_COLUMNS = {"id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag"}

# Profile roles: strings plus the two coded integers are categorical.
NUMERIC_ROLE = COORDINATES + ["trip_duration"]
CATEGORICAL_ROLE = ["id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "store_and_fwd_flag"]


def _type_of(name: str) -> T.DataType:
    if name in DOUBLE_COLUMNS:
        return T.DoubleType()
    if name in LONG_COLUMNS:
        return T.LongType()
    return T.StringType()


TRIP_SCHEMA = T.StructType([T.StructField(c, _type_of(c), True) for c in TRIP_COLUMNS])

LANDED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), True), T.StructField("line_no", T.LongType(), True)]
    + list(TRIP_SCHEMA.fields)
)

STORE_SCHEMA = T.StructType(
    [T.StructField("_row_id", T.LongType(), True), T.StructField("_batch_id", T.LongType(), True)]
    + list(TRIP_SCHEMA.fields)
)

# Columns of the engineered model frame, in order.
FEATURE_COLUMNS = [
    "id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "store_and_fwd_flag",
    "log_trip_duration",
    "day_of_week",
    "hour",
    "month",
    "log_haversine",
    "is_jamm",
    "is_free",
    "start_at_airport1",
    "end_at_airport1",
    "start_at_airport2",
    "end_at_airport2",
    "is_airport",
    "pickup_cell",
    "dropoff_cell",
]

# Model inputs: four numeric coordinates and two categorical codes.
MODEL_NUMERIC = list(COORDINATES)
MODEL_CATEGORICAL = ["passenger_count", "vendor_id"]
