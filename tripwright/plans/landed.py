"""Jobs over the landed CSV trip rows (``trip_landing``).

Each job reads the folder's tables, runs the library operators and returns a
DataFrame. Row-level jobs keep file_name and line_no so results trace back to
the landed line they came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.config import DEFAULTS
from tripwright.functions import columns as X
from tripwright.functions.stats import exact_quantiles
from tripwright.operators import clean as C
from tripwright.operators import distributions as D
from tripwright.operators import features as FE
from tripwright.operators import profile as P
from tripwright.schema import COORDINATES, TRIP_COLUMNS
from tripwright.sources.tables import landed_trips, read_table
from tripwright.workspace import new_workspace


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_landing")


# ------------------------------------------------------------ row functions

def log_target(spark, data_dir):
    """ln(1 + duration) per landed row."""
    return _landing(spark, data_dir).select("file_name", "line_no", X.log_target().alias("log_trip_duration"))


def parse_timestamp(spark, data_dir):
    """Pickup text parsed strictly to a naive timestamp per landed row."""
    return _landing(spark, data_dir).select("file_name", "line_no", X.parse_pickup().alias("pickup_ts"))


def calendar_features(spark, data_dir):
    """Weekday (Monday 0), hour and month of the parsed pickup per landed row."""
    cal = X.calendar_columns(X.parse_pickup())
    return _landing(spark, data_dir).select("file_name", "line_no", *[v.alias(k) for k, v in cal.items()])


def haversine_km(spark, data_dir):
    """Great-circle pickup-to-dropoff distance per landed row."""
    return _landing(spark, data_dir).select("file_name", "line_no", X.trip_distance_km().alias("distance_km"))


def log_distance(spark, data_dir):
    return _landing(spark, data_dir).select("file_name", "line_no", X.log_distance().alias("log_haversine"))


def rush_hour_flags(spark, data_dir):
    hour = X.calendar_columns(X.parse_pickup())["hour"]
    jam = X.rush_hour(hour)
    return _landing(spark, data_dir).select("file_name", "line_no", jam.alias("is_jamm"), (~jam).alias("is_free"))


def airport_flags(spark, data_dir):
    flags = X.airport_flag_columns()
    return _landing(spark, data_dir).select("file_name", "line_no", *[v.alias(k) for k, v in flags.items()])


def recode_vendor(spark, data_dir):
    return _landing(spark, data_dir).select("file_name", "line_no", X.recode_vendor().alias("vendor_code"))


def encode_flag(spark, data_dir):
    return _landing(spark, data_dir).select("file_name", "line_no", X.encode_flag().alias("flag_code"))


def grid_cells(spark, data_dir):
    return _landing(spark, data_dir).select(
        "file_name", "line_no",
        X.grid_cell("pickup_latitude", "pickup_longitude").alias("pickup_cell"),
        X.grid_cell("dropoff_latitude", "dropoff_longitude").alias("dropoff_cell"))


def impute(spark, data_dir, strategy: str = "median"):
    """Missing coordinates filled with the median, mean or zero of present values."""
    from tripwright.operators.preprocess import fit_impute
    land = _landing(spark, data_dir)
    fills = fit_impute(land, COORDINATES, strategy)
    return land.select("file_name", "line_no", *[
        F.when(X.is_missing(c), F.lit(fills[c])).otherwise(F.col(c)).alias(c) for c in COORDINATES])


def validate_trips(spark, data_dir):
    """Landed rows breaking a cleaning or parsing rule, with the rules they break, kept as a quarantine table."""
    path = new_workspace(spark, "validation").rule_breaks
    C.validate_trips(_landing(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------ cleaning

def drop_incomplete(spark, data_dir):
    return C.drop_incomplete(landed_trips(spark, data_dir))


def trim_duration(spark, data_dir):
    return C.trim_duration(C.drop_incomplete(landed_trips(spark, data_dir)))


def limit_passengers(spark, data_dir):
    return C.limit_passengers(landed_trips(spark, data_dir))


def bound_duration(spark, data_dir):
    return C.bound_duration(landed_trips(spark, data_dir))


def clean_trips(spark, data_dir):
    return C.clean_trips(landed_trips(spark, data_dir))


def engineer_features(spark, data_dir):
    return FE.engineer_features(C.clean_trips(landed_trips(spark, data_dir)))


def split_label(spark, data_dir):
    return FE.split_label(engineer_features(spark, data_dir))


def trim_distance(spark, data_dir):
    """Distance-trim bounds over engineered trips and the rows they keep."""
    feats = FE.derive_features(C.clean_trips(landed_trips(spark, data_dir)))
    b = FE.distance_bounds(feats)
    kept = C.keep_between(feats, "log_haversine", b)
    return _bounds_row(spark, feats, kept, b.lo, b.hi)


def approx_trim_distance(spark, data_dir, relative_error: float = 1e-4):
    """The distance trim with sketch quantiles, for inputs too large for exact ones."""
    from tripwright.functions.stats import approx_quantiles
    feats = FE.derive_features(C.clean_trips(landed_trips(spark, data_dir)))
    row = approx_quantiles(feats, "log_haversine", DEFAULTS.distance_quantiles, names=["lo", "hi"],
                           relative_error=relative_error).first()
    b = C.Bounds(row["lo"], row["hi"], row["n"])
    kept = C.keep_between(feats, "log_haversine", b)
    return _bounds_row(spark, feats, kept, b.lo, b.hi)


def _bounds_row(spark, rows_in: DataFrame, rows_out: DataFrame, lo, hi) -> DataFrame:
    a = rows_in.agg(F.count(F.lit(1)).alias("rows_in"))
    b = rows_out.agg(F.count(F.lit(1)).alias("rows_out"))
    return a.crossJoin(b).select("rows_in", F.lit(lo).cast("double").alias("lo"), F.lit(hi).cast("double").alias("hi"),
                                 "rows_out")


def cleaning_report(spark, data_dir):
    """Rows and columns after every cleaning and feature stage."""
    from tripwright.plans.quality import cleaning_report as report
    return report(landed_trips(spark, data_dir))


# ------------------------------------------------------------ profiles

def completeness(spark, data_dir):
    return P.completeness(landed_trips(spark, data_dir))


def uniqueness(spark, data_dir):
    return P.uniqueness(landed_trips(spark, data_dir))


def quality_summary(spark, data_dir):
    return P.quality_summary(landed_trips(spark, data_dir))


def duplicate_rows(spark, data_dir):
    return P.duplicate_rows(landed_trips(spark, data_dir))


def dataset_summary(spark, data_dir):
    return P.dataset_summary(landed_trips(spark, data_dir))


def numeric_stats(spark, data_dir):
    return P.numeric_stats(landed_trips(spark, data_dir))


def categorical_stats(spark, data_dir):
    return P.categorical_stats(landed_trips(spark, data_dir))


def top_values(spark, data_dir):
    return P.top_values(landed_trips(spark, data_dir))


def approx_uniqueness(spark, data_dir):
    return P.approx_uniqueness(landed_trips(spark, data_dir))


def approx_numeric_stats(spark, data_dir):
    return P.approx_numeric_stats(landed_trips(spark, data_dir))


# ------------------------------------------------------------ distributions

def _calendar(spark, data_dir):
    return D.calendar_input(C.clean_trips(landed_trips(spark, data_dir)))


def trip_counts(spark, data_dir):
    return D.trip_counts(_calendar(spark, data_dir))


def hourly_profile(spark, data_dir):
    return D.hourly_profile(_calendar(spark, data_dir))


def weekday_duration(spark, data_dir):
    return D.weekday_duration(_calendar(spark, data_dir))


def histogram(spark, data_dir):
    return D.histogram(_calendar(spark, data_dir))


def density_curve(spark, data_dir):
    return D.density_curve(_calendar(spark, data_dir))


def box_stats(spark, data_dir):
    return D.box_stats(_calendar(spark, data_dir))


def rush_airport_summary(spark, data_dir):
    return D.rush_airport_summary(engineer_features(spark, data_dir))


def cell_flow_matrix(spark, data_dir):
    return D.cell_flow_matrix(engineer_features(spark, data_dir))




# ------------------------------------------------------------ arrival checks

def late_trips(spark, data_dir):
    """Per landed file: trips picked up well before the file's main period.

    Late trips lie before that period, so up to half of a file's rows may be late without moving its
    median out of it. The period reaches about as far back from the median as on from there; a trip is late if it
    lies more than a day and a quarter of that span before. Rows whose pickup does not parse are counted apart.
    """
    land = _landing(spark, data_dir).select("file_name", X.parse_pickup().alias("_ts"))
    epoch = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', _ts)")
    secs = land.select("file_name", epoch.cast("double").alias("_s"))
    period = exact_quantiles(secs, "_s", [0.5, 0.99], ["file_name"], ["_median", "_end"]).drop("n")
    j = secs.join(F.broadcast(period), "file_name", "left")  # a row for each file
    late = F.col("_s") < F.col("_median") - (F.col("_end") - F.col("_median")) * 1.25 - 86400
    return j.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count("_s").alias("parsed_rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
    ).withColumn("late_share", F.when(F.col("parsed_rows") > 0, F.col("late_rows") / F.col("parsed_rows")))


def resent_trips(spark, data_dir):
    """Trip ids sent more than once (ids compared after trimming spaces), and whether values changed.

    One row per re-sent id: how many lines of files carry it, in how many files, and how many
    distinct durations and dropoff times. A line stored twice was sent once, and a time
    written in another form is the same time.
    """
    land = _landing(spark, data_dir).select(
        F.trim("id").alias("_id"), "file_name", "line_no", "trip_duration", X.parse_pickup("dropoff_datetime").alias("_dropoff"))
    g = land.groupBy("_id").agg(
        F.count_distinct("file_name", "line_no").alias("times_sent"), F.count_distinct("file_name").alias("files"),
        F.count_distinct("trip_duration").alias("durations"), F.count_distinct("_dropoff").alias("dropoffs"))
    return g.where(F.col("times_sent") > 1).select(
        F.col("_id").alias("id"), "times_sent", "files", "durations", "dropoffs",
        ((F.col("durations") > 1) | (F.col("dropoffs") > 1)).alias("corrected"))
