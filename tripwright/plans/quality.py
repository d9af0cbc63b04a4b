"""Quality reports: cleaning stage report, quality history, the quality pass.

The quality history is an append-only table: every run appends one row per
profiled column with the run's input and cleaned shapes. Earlier runs are
never rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.config import DEFAULTS, TripSettings
from tripwright.functions.columns import log_distance, parse_pickup, round4, safe_ratio
from tripwright.operators import clean as C
from tripwright.operators import distributions as D
from tripwright.operators import features as FE
from tripwright.operators import profile as P
from tripwright.schema import FEATURE_COLUMNS, TRIP_COLUMNS


def cleaning_report(raw: DataFrame, s: TripSettings = DEFAULTS, durations: C.Bounds | None = None) -> DataFrame:
    """Row and column counts after each cleaning step and each feature step.

    A trip leaves at the first step it fails, so one pass counts how many steps each passes. The two
    quantile trims need their bounds first; those of the durations can be given.
    """
    durations = durations or C.quantile_bounds(C.drop_incomplete(raw), "trip_duration", s.duration_quantiles)
    clean = C.clean_trips(raw, s, durations)
    distances = FE.distance_bounds(FE.derive_features(clean, s), s)
    tests = C.clean_tests(s, durations) | {"features": parse_pickup().isNotNull(), "trim_distance": C.between(log_distance(s), distances)}
    failed = F.coalesce(*[F.when(~F.coalesce(test, F.lit(False)), F.lit(i)) for i, test in enumerate(tests.values(), 2)], F.lit(len(tests) + 2))
    counted = raw.select(failed.alias("_left")).agg(*[F.count(F.when(F.col("_left") > i, True)).alias(f"_{i}") for i in range(1, len(tests) + 2)])
    steps = [F.struct(F.lit(i).alias("stage_order"), F.lit(name).alias("stage"), F.col(f"_{i}").alias("rows"),
                      F.lit(len(FEATURE_COLUMNS if name in ("features", "trim_distance") else TRIP_COLUMNS)).alias("cols"))
             for i, name in enumerate(["input", *tests], 1)]
    return counted.select(F.inline(F.array(*steps)))


def quality_report(raw: DataFrame, cleaned_rows: int, run_id: str | None = None,
                   columns: list[str] = TRIP_COLUMNS, counts: DataFrame | None = None) -> DataFrame:
    """One quality-history row per column: shapes, completeness and uniqueness.

    counts: the rows' column_counts(), where they are known.
    """
    n, present, unique = F.col("n"), F.col("non_null"), F.col("n_unique")
    return (counts if counts is not None else P.column_counts(raw, columns)).select(
        F.lit(run_id or uuid.uuid4().hex).alias("run_id"), F.current_timestamp().alias("reported_at"),
        n.alias("input_rows"), F.lit(len(columns)).cast("int").alias("input_cols"),
        F.lit(int(cleaned_rows)).cast("bigint").alias("cleaned_rows"), F.lit(len(columns)).cast("int").alias("cleaned_cols"),
        "column_name", "non_null", (n - present).alias("nulls"), round4(safe_ratio(present, n)).alias("completeness"),
        "n_unique", (n - unique).alias("duplicates"), round4(safe_ratio(unique, n)).alias("uniqueness"))


def append_quality_history(raw: DataFrame, cleaned: DataFrame | int, history_path: str,
                           run_id: str | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Append this run's report to the history table; returns the run's rows.

    cleaned: the clean rows, or how many there are. counts: the column_counts() of ``raw``, where they are known.
    """
    rid = run_id or uuid.uuid4().hex
    report = quality_report(raw, cleaned if isinstance(cleaned, int) else cleaned.count(), rid, counts=counts)
    report.write.mode("append").parquet(history_path)
    spark = raw.sparkSession
    return spark.read.parquet(history_path).where(F.col("run_id") == rid)


def quality_pass(raw: DataFrame, history_path: str, tables_path: str | None = None,
                 s: TripSettings = DEFAULTS) -> DataFrame:
    """Profile raw trips, clean them, profile the clean rows, append a report.

    Writes the raw quality summary, the cleaning report and the distribution
    tables (before and after cleaning, tagged by stage) under ``tables_path``;
    returns the clean rows. Distinct values and duration bounds, which take the most, are found once.
    """
    durations = C.quantile_bounds(C.drop_incomplete(raw), "trip_duration", s.duration_quantiles)
    cleaned = C.clean_trips(raw, s, durations)
    found = P.column_counts(raw)
    counts = raw.sparkSession.createDataFrame(found.collect(), found.schema)  # a row for each column
    if tables_path:
        P.quality_summary(raw, counts=counts).write.mode("overwrite").parquet(f"{tables_path}/quality_summary")
        cleaning_report(raw, s, durations).write.mode("overwrite").parquet(f"{tables_path}/cleaning_report")
        for stage, rows in (("raw", raw), ("clean", cleaned)):
            cal = D.calendar_input(rows, s)
            for name, fn in (("trip_counts", D.trip_counts), ("hourly_profile", D.hourly_profile),
                             ("weekday_duration", D.weekday_duration), ("histogram", D.histogram),
                             ("density_curve", D.density_curve), ("box_stats", D.box_stats)):
                fn(cal).write.mode("overwrite").parquet(
                    f"{tables_path}/{name}/stage={stage}")
    append_quality_history(raw, cleaned, history_path, counts=counts)
    return cleaned
