"""Where a stored model errs: its holdout error by what is known of a trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.columns import trip_distance_km
from tripwright.plans.modeling import LABEL, fit_linear_model, holdout_rows, training_rows

DIMENSIONS = ("day_of_week", "hour", "month", "is_jamm", "is_airport", "passenger_count", "vendor_id", "store_and_fwd_flag", "pickup_cell", "dropoff_cell")


def errors_by_dimension(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """One row per dimension and value: trips, mean label and prediction, MAE and RMSE in log space.

    km is the distance in whole kilometres, rounded down. One pass counts every dimension, combined
    before the shuffle, so a frequent value is no burden.
    """
    error = F.col(prediction) - F.col(LABEL)
    values = [F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("value"))
              for name, value in [*((d, F.col(d)) for d in DIMENSIONS), ("km", F.floor(trip_distance_km()))]]
    return (scored.select(F.col(LABEL).alias("_label"), F.col(prediction).alias("_prediction"), error.alias("_error"), F.inline(F.array(*values)))
            .groupBy("dimension", "value").agg(
                F.count("*").alias("n_scored"), F.avg("_label").alias("mean_label"), F.avg("_prediction").alias("mean_prediction"),
                F.avg(F.abs("_error")).alias("mae"), F.sqrt(F.avg(F.col("_error") * F.col("_error"))).alias("rmse")))


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of the least-squares model by time, distance, place, airport, passengers and vendor."""
    model, _ = fit_linear_model(training_rows(spark, data_dir), "LR")
    return errors_by_dimension(model.predict(holdout_rows(spark, data_dir)))
