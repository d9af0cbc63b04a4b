"""Trips scored with a stored model as they arrive, before their duration is known."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.columns import is_missing, recode_vendor
from tripwright.operators.registry import TripModel
from tripwright.schema import MODEL_CATEGORICAL, MODEL_NUMERIC

INPUTS = [*MODEL_NUMERIC, *MODEL_CATEGORICAL]


def score_trips(trips: DataFrame, model: TripModel) -> DataFrame:
    """For every trip, as sent: how many inputs are missing, and its predicted duration in log space and in seconds.

    Missing coordinates take their training median, missing and unknown codes count as none of the
    known ones, so every trip has a prediction. A duration too long for a double is infinite.
    """
    missing = functools.reduce(operator.add, [is_missing(c).cast("int") for c in INPUTS])
    rows = trips.select("id", *INPUTS, missing.alias("n_missing")).withColumn("vendor_id", recode_vendor("vendor_id"))
    return model.predict(rows, "log_duration").select("id", "n_missing", "log_duration", (F.exp("log_duration") - 1).alias("seconds"))


def score_arrivals(spark: SparkSession, model: TripModel, trips_path: str, out_path: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Score all trips that landed in trips_path since the last run, and return all scored so far.

    Progress is checkpointed and the output keeps a log of its finished files, so a run that is
    stopped and started again neither loses nor repeats a trip.
    """
    reader = spark.readStream.schema(spark.read.parquet(trips_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (score_trips(reader.parquet(trips_path), model).writeStream.format("parquet").option("path", out_path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out_path)
