"""Loading requested slices of landed files into the trip store.

Plan (one pass over the file rows, whatever the number of requests):

1. File facts: per landed file, its format (which table holds it), its
   position count n (largest line number) and its row count; a grouped
   aggregate with map-side combine.
2. Request validation: requests join the file facts and the manifest; each
   gets a status and its slice normalized by list-slice rules.
3. Slice join: file rows join the accepted slices on (file, format) and a
   salt, so that one hot file (a backfill can hold a large share of all rows)
   is spread over many join tasks; the position range is a filter after the
   equi-join. Each row meets at most the few requests that name its file.
4. Dense row ids: ``dense_index`` numbers the joined rows in (request_id,
   position) order from block counts, never sorting everything in one task.
5. The store is written partitioned by ``_batch_id`` = request_id with
   dynamic partition overwrite, so a rerun replaces, never duplicates.
6. One audit row per accepted request and one rejection row per refused
   request are appended to their tables; non-JSON lines are quarantined.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.config import DEFAULTS, TripSettings
from tripwright.functions.columns import nan_to_null
from tripwright.functions.stats import dense_index
from tripwright.sources.landing import normalize_bound, parse_trip_json
from tripwright.sources.store import STORE_COLUMNS, TripStore
from tripwright.sources.tables import read_table
from tripwright.schema import TRIP_COLUMNS
from tripwright.workspace import Workspace, new_workspace, path_exists


def landed_sources(spark: SparkSession, data_dir: str):
    """(csv rows, json lines) of the landed tables."""
    return read_table(spark, data_dir, "trip_landing"), read_table(spark, data_dir, "trip_json_lines")


def file_rows(csv_rows: DataFrame, json_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Storable rows of every landed file with their position, plus the JSON quarantine."""
    csv = csv_rows.select("file_name", (F.col("line_no") - 1).alias("position"), F.lit("csv").alias("format"),
                          *TRIP_COLUMNS)
    parsed, quarantine = parse_trip_json(json_lines)
    js = parsed.select("file_name", (F.col("line_no") - 1).alias("position"), F.lit("json").alias("format"),
                       *TRIP_COLUMNS)
    return csv.unionByName(js), quarantine


def file_facts(csv_rows: DataFrame, json_lines: DataFrame) -> DataFrame:
    """Per file: format ('csv' preferred when both tables hold it), n_positions, file_rows."""
    def facts(df, fmt, prio):
        return df.groupBy("file_name").agg(
            F.max("line_no").alias("n_positions"), F.count(F.lit(1)).alias("file_rows")).select(
            "file_name", F.lit(fmt).alias("format"), F.lit(prio).alias("_prio"), "n_positions", "file_rows")
    both = facts(csv_rows, "csv", 0).unionByName(facts(json_lines, "json", 1))
    best = both.groupBy("file_name").agg(F.min_by(F.struct("format", "n_positions", "file_rows"), "_prio").alias("f"))
    return best.select("file_name", "f.format", "f.n_positions", "f.file_rows")


def validate_requests(requests: DataFrame, facts: DataFrame, manifest: DataFrame | None) -> DataFrame:
    """Status and normalized slice of every request.

    status is the first of: missing (no rows and not in the manifest), empty
    (no rows), bad_format (coalesce(source_type, 'csv') differs exactly from
    the file's format), empty_slice, ok.
    """
    r = requests.join(facts, "file_name", "left")
    if manifest is not None:
        r = r.join(manifest.select("file_name", F.lit(True).alias("_listed")).distinct(), "file_name", "left")
    else:
        r = r.withColumn("_listed", F.lit(None).cast("boolean"))
    n = F.coalesce(F.col("n_positions"), F.lit(0))
    start = normalize_bound(F.col("slice_start"), n)
    end = normalize_bound(F.coalesce(F.col("slice_end"), n), n)
    status = (
        F.when(F.col("format").isNull() & F.col("_listed").isNull(), "missing")
        .when(F.col("format").isNull(), "empty")
        .when(F.coalesce(F.col("source_type"), F.lit("csv")) != F.col("format"), "bad_format")
        .when(end <= start, "empty_slice")
        .otherwise("ok")
    )
    has_bounds = F.col("format").isNotNull() & (F.coalesce(F.col("source_type"), F.lit("csv")) == F.col("format"))
    return r.select(
        "request_id", "file_name", "format", n.cast("bigint").alias("n_positions"), status.alias("status"),
        F.when(has_bounds, start).cast("bigint").alias("start_pos"),
        F.when(has_bounds, end).cast("bigint").alias("end_pos"),
        "source_type", "slice_start", "slice_end", F.coalesce(F.col("file_rows"), F.lit(0)).alias("file_rows"),
    )


def slice_rows(rows: DataFrame, accepted: DataFrame, s: TripSettings = DEFAULTS) -> DataFrame:
    """File rows inside each accepted slice, tagged with the request id (salted join)."""
    salts = s.join_salt_buckets
    spans = accepted.select("request_id", "file_name", "format", "start_pos", "end_pos").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    keyed = rows.withColumn("_salt", F.pmod(F.xxhash64("position"), F.lit(salts)).cast("int"))
    joined = keyed.join(spans, ["file_name", "format", "_salt"], "inner").where(
        (F.col("position") >= F.col("start_pos")) & (F.col("position") < F.col("end_pos")))
    return joined.drop("_salt", "start_pos", "end_pos")


def number_rows(sliced: DataFrame, base: int = 0, s: TripSettings = DEFAULTS) -> DataFrame:
    """Store rows: dense _row_id in (request_id, position) order, _batch_id = request_id."""
    batches = sliced.withColumn("_batch_id", F.col("request_id").cast("bigint"))
    return dense_index(batches, ["_batch_id"], "position", "_row_id", s.index_block_rows, base).select(*STORE_COLUMNS)


def batch_audit_rows(store_rows: DataFrame, validation: DataFrame, elapsed_sec: float, base: int = 0) -> DataFrame:
    """One audit row per accepted request from the rows it stored.

    db_total_size is a running sum of batch sizes over the accepted requests
    (one row per request, not per trip row). num_duplicates counts rows equal
    in all trip columns to an earlier row of the same batch.
    """
    norm = [nan_to_null(c).alias(c) for c in TRIP_COLUMNS]
    groups = store_rows.select("_batch_id", *norm).groupBy("_batch_id", *TRIP_COLUMNS).agg(
        F.count(F.lit(1)).alias("_c"))
    per_batch = groups.groupBy("_batch_id").agg(
        F.sum("_c").alias("batch_size"), F.sum(F.col("_c") - 1).alias("num_duplicates"))
    acc = validation.where(F.col("status") == "ok").select(
        F.col("request_id"), "file_name", F.col("file_rows").alias("csv_total_size"), "slice_start", "slice_end")
    j = acc.join(per_batch, acc.request_id == per_batch._batch_id, "left").drop("_batch_id")
    j = j.withColumn("batch_size", F.coalesce("batch_size", F.lit(0)).cast("bigint")).withColumn(
        "num_duplicates", F.coalesce("num_duplicates", F.lit(0)).cast("bigint"))
    run = Window.orderBy("request_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = j.withColumn("db_total_size", (F.lit(int(base)) + F.sum("batch_size").over(run)).cast("bigint"))
    ratio = F.when(F.col("db_total_size") == 0, F.lit(0.0)).otherwise(
        F.floor(F.lit(10000.0) * F.col("batch_size") / F.col("db_total_size") + F.lit(0.5)) / F.lit(100.0))
    return j.select(
        "request_id", "file_name", "batch_size", "db_total_size", ratio.alias("batch_ratio"),
        F.col("csv_total_size").cast("bigint"), "slice_start", "slice_end", "num_duplicates",
        F.current_timestamp().alias("audited_at"), F.lit(float(elapsed_sec)).alias("elapsed_sec"))


def run_ingest(spark: SparkSession, requests: DataFrame, csv_rows: DataFrame, json_lines: DataFrame,
               manifest: DataFrame | None, ws: Workspace, base: int = 0, s: TripSettings = DEFAULTS) -> DataFrame:
    """Load ``requests`` into the store of ``ws`` in request_id order; return their validation.

    ``base`` is the number of rows stored by earlier requests.
    """
    t0 = time.time()
    rows, quarantine = file_rows(csv_rows, json_lines)
    facts = file_facts(csv_rows, json_lines)
    validation = _materialize(spark, validate_requests(requests, facts, manifest), ws.path("validation"))
    accepted = validation.where(F.col("status") == "ok")
    store = TripStore(spark, ws.store)
    store.write(number_rows(slice_rows(rows, accepted, s), base, s))
    elapsed = time.time() - t0
    stored = store.read().join(accepted.select(F.col("request_id").alias("_batch_id")), "_batch_id", "left_semi")
    batch_audit_rows(stored, validation, elapsed, base).write.mode("append").parquet(ws.audit)
    validation.where(F.col("status") != "ok").select(
        "request_id", "file_name", "source_type", "slice_start", "slice_end", F.col("status").alias("reason"),
        F.current_timestamp().alias("recorded_at")).write.mode("append").parquet(ws.rejected)
    quarantine.write.mode("overwrite").parquet(ws.quarantine)
    return validation


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a small intermediate table and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_store(spark: SparkSession, data_dir: str, label: str = "ingest") -> Workspace:
    """Run every ingest request of the folder into a fresh workspace; return it."""
    ws = new_workspace(spark, label)
    csv_rows, json_lines = landed_sources(spark, data_dir)
    run_ingest(spark, read_table(spark, data_dir, "ingest_requests"), csv_rows, json_lines,
               read_table(spark, data_dir, "landing_files"), ws)
    return ws


_SHARED: dict[tuple[str, str], Workspace] = {}


def shared_store(spark: SparkSession, data_dir: str) -> Workspace:
    """The store of a folder's ingest requests, built once per Spark application.

    The landed tables are immutable inputs, so jobs that only read the store
    can share one build instead of loading the same requests again.
    """
    key = (spark.sparkContext.applicationId, data_dir)
    ws = _SHARED.get(key)
    if ws is None or not path_exists(spark, ws.audit):
        ws = build_store(spark, data_dir, "store")
        _SHARED[key] = ws
    return ws


def store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store built from the folder's ingest requests."""
    return TripStore(spark, shared_store(spark, data_dir).store).read()


def latest_audit(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The audit table with the latest row per request."""
    a = spark.read.parquet(ws.audit)
    w = Window.partitionBy("request_id").orderBy(F.desc("audited_at"))
    return a.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


# ---------------------------------------------------------------- jobs

def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every requested slice into the store, in request order; the final store."""
    return TripStore(spark, build_store(spark, data_dir).store).read()


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ingest request's status, normalized slice and the rows it would load."""
    csv_rows, json_lines = landed_sources(spark, data_dir)
    rows, _ = file_rows(csv_rows, json_lines)
    v = validate_requests(read_table(spark, data_dir, "ingest_requests"), file_facts(csv_rows, json_lines),
                          read_table(spark, data_dir, "landing_files"))
    counts = slice_rows(rows, v.where(F.col("status") == "ok")).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_rows"))
    return v.join(counts, "request_id", "left").select(
        "request_id", "file_name", "format", "n_positions", "status", "start_pos", "end_pos",
        F.when(F.col("status") == "ok", F.coalesce("_rows", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        .alias("slice_rows"))


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit row of every accepted ingest request."""
    return latest_audit(spark, build_store(spark, data_dir, "audit"))


def fetch_range(spark: SparkSession, data_dir: str, start: int = 100, end: int | None = None) -> DataFrame:
    """Stored rows from ``start`` (inclusive) to ``end`` (exclusive, open if None)."""
    return TripStore(spark, shared_store(spark, data_dir).store).fetch_range(start, end)


def table_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows held in the store."""
    store = store_rows(spark, data_dir)
    return store.agg(F.count(F.lit(1)).alias("rows"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last fifth of the store by _row_id as holdout, the rest as training."""
    store = store_rows(spark, data_dir)
    n = store.agg(F.count(F.lit(1)).alias("_n"))
    return store.select("_row_id").crossJoin(n).select(
        "_row_id", F.when(F.col("_row_id") >= F.floor(F.lit(0.8) * F.col("_n")), "holdout").otherwise("train")
        .alias("part"))


def append_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed CSV file, whole and in file-name order, appended as one batch each."""
    ws = new_workspace(spark, "append")
    land = read_table(spark, data_dir, "trip_landing")
    files = land.select("file_name").distinct()
    order = files.withColumn("_batch", F.row_number().over(Window.orderBy("file_name")).cast("bigint"))
    batches = land.join(order, "file_name").select("_batch", "line_no", *TRIP_COLUMNS)
    store = TripStore(spark, ws.store)
    store.append_batches(batches, "_batch", "line_no")
    return store.read()
