"""tripwright: a Spark-native pipeline for taxi trip records.

Trips land as CSV, JSON or Parquet files. The library loads requested slices
into an append-only trip store, profiles and cleans them, derives calendar and
geospatial features, and fits, tunes, versions and scores trip-duration
regressors, all as DataFrame / Spark SQL / MLlib / Structured Streaming jobs.
"""

__version__ = "0.1.0"
