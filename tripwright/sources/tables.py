"""Access to the landed tables of a data folder (one Parquet file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.schema import TRIP_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def landed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven trip columns of every landed CSV row, repeats included."""
    return read_table(spark, data_dir, "trip_landing").select(*TRIP_COLUMNS)


def holdout_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled holdout file's eleven trip columns."""
    return read_table(spark, data_dir, "eval_trips").select(*TRIP_COLUMNS)
