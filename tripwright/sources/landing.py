"""Readers for landed trip files: CSV, JSON lines and Parquet.

All readers apply the declared trip schema instead of inferring one, so a
value is never silently re-typed, and each keeps the landed file name so rows
can be traced back to their file and line.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.schema import LANDED_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA

# Marks a quoted empty CSV field while parsing, so it reads as empty text
# while an unquoted empty field reads as null.
EMPTY_MARK = "\u0000empty\u0000"


class SchemaMismatch(ValueError):
    """A landed file does not carry the declared columns and types."""


# ------------------------------------------------------------------ CSV

def csv_headers(spark: SparkSession, root: str) -> DataFrame:
    """First line of every CSV file under ``root``: (path, header)."""
    lines = (
        spark.read.option("recursiveFileLookup", "true").text(root)
        .select("value", F.col("_metadata.file_path").alias("path"),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("_mid"))
        .where(F.col("block") == 0)
    )
    return lines.groupBy("path").agg(F.min_by("value", "_mid").alias("header"))


def read_trip_csv(spark: SparkSession, root: str, schema: T.StructType = TRIP_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Read landed trip CSV files with a header row under the declared schema.

    Files sit under ``root`` in ``file_name=<landed name>`` folders. A file
    whose header is not exactly the schema's column names is rejected.
    Returns ``(rows, rejected)``: rows carry file_name and the typed trip
    columns; rejected lists (path, header) of refused files. Empty fields read
    as null, a quoted empty field as empty text, ``NaN`` as NaN.
    """
    expected = ",".join(f.name for f in schema.fields)
    headers = csv_headers(spark, root)
    rejected = headers.where(F.col("header") != F.lit(expected))
    rows = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("basePath", root)
        .option("emptyValue", EMPTY_MARK)
        .csv(root)
        .withColumn("_path", F.col("_metadata.file_path"))
    )
    good = rows.join(rejected.select(F.col("path").alias("_path")), "_path", "left_anti")
    cols = [F.when(F.col(f.name) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields]
    return good.select("file_name", *cols), rejected


# ------------------------------------------------------------------ JSON

def _json_field(name: str, raw: F.Column) -> F.Column:
    """Convert a JSON field read as text to the trip type of ``name``."""
    dtype = TRIP_SCHEMA[name].dataType
    if isinstance(dtype, T.StringType):
        return raw
    return F.expr(f"try_cast(_j.`{name}` as {dtype.simpleString()})")


def parse_trip_json(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse JSON trip lines (file_name, line_no, body) against the trip schema.

    A body must be one JSON object; field names match exactly; a missing field
    or JSON null reads null; a number written as a JSON string converts when
    its whole text is a valid value, else null; extra fields are ignored.
    Returns ``(rows, quarantine)``; quarantine holds file_name, line_no and
    body of every line that is not a JSON object.
    """
    text_schema = T.StructType(
        [T.StructField(c, T.StringType(), True) for c in TRIP_COLUMNS]
        + [T.StructField("_corrupt", T.StringType(), True)]
    )
    opts = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}
    body = F.trim(F.col("body"))
    parsed = lines.withColumn("_j", F.from_json("body", text_schema, opts))
    is_object = (
        F.col("_j").isNotNull() & F.col("_j._corrupt").isNull()
        & body.startswith("{") & body.endswith("}")
    )
    flagged = parsed.withColumn("_ok", F.coalesce(is_object, F.lit(False)))
    rows = flagged.where("_ok").select(
        "file_name", "line_no", *[_json_field(c, F.col(f"_j.{c}")).alias(c) for c in TRIP_COLUMNS]
    )
    quarantine = flagged.where(~F.col("_ok")).select("file_name", "line_no", "body")
    return rows, quarantine


def read_trip_json(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Read landed files of JSON lines, as parse_trip_json() does; line_no only orders a file's lines."""
    lines = spark.read.text(root).select("file_name", F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("body"))
    return parse_trip_json(lines)


_DOCUMENT_OPTIONS = {"allowSingleQuotes": "false"}


def read_trip_documents(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Read JSON files that each hold one document: an array of trips, or a map of columns.

    In the second layout each of the eleven trip fields maps positions, as text, to values.
    Fields are converted as by ``parse_trip_json``. Files sit under ``root`` in ``file_name=<landed name>``
    folders. Returns ``(rows, rejected)``: rows carry file_name, layout ('records' or 'columns'), position
    from 0 and the trip columns; rejected lists the paths of documents in neither layout. One document
    is parsed in one task; the values of a map of columns are put together to rows by a shuffle.
    """
    text = F.col("value")
    files = (spark.read.text(root, wholetext=True)
             .select("file_name", F.col("_metadata.file_path").alias("path"), F.regexp_extract(text, r"^\s*(\S)", 1).alias("_opens"), "value"))
    texts = T.StructType([T.StructField(c, T.StringType()) for c in TRIP_COLUMNS])
    records = files.where("_opens = '['").select("file_name", "path", F.from_json(text, T.ArrayType(texts), _DOCUMENT_OPTIONS).alias("_all"))
    good = F.col("_all").isNotNull() & ~F.exists("_all", lambda one: one.isNull())
    by_record = records.where(good).select("file_name", "path", F.lit("records").alias("layout"), F.posexplode("_all").alias("position", "_j"))

    maps = T.StructType([T.StructField(c, T.MapType(T.StringType(), T.StringType())) for c in TRIP_COLUMNS])
    columns = files.where("_opens = '{'").select("file_name", "path", F.from_json(text, maps, _DOCUMENT_OPTIONS).alias("_all"))
    whole = functools.reduce(operator.and_, [F.col("_all")[c].isNotNull() & F.forall(F.map_keys(F.col("_all")[c]), lambda k: k.rlike("^[0-9]+$"))
                                             for c in TRIP_COLUMNS])
    whole = F.coalesce(whole, F.lit(False))

    def entries(c: str) -> F.Column:
        return F.transform(F.map_entries(F.col("_all")[c]), lambda e: F.struct(F.lit(c).alias("field"), e["key"].alias("key"), e["value"].alias("text")))

    value = F.struct(*[F.max(F.when(F.col("field") == c, F.col("text"))).alias(c) for c in TRIP_COLUMNS])
    by_column = (columns.where(whole).select("file_name", "path", F.inline(F.flatten(F.array(*map(entries, TRIP_COLUMNS))))).groupBy("file_name", "path", F.col("key").cast("int").alias("position"))
                 .agg(value.alias("_j")).select("file_name", "path", F.lit("columns").alias("layout"), "position", "_j"))
    rows = by_record.unionByName(by_column).select("file_name", "layout", F.col("position").cast("long").alias("position"),
                                                   *[_json_field(c, F.col("_j")[c]).alias(c) for c in TRIP_COLUMNS])
    rejected = (files.where("_opens not in ('[', '{')").select("path").unionByName(records.where(~good).select("path"))
                .unionByName(columns.where(~whole).select("path")))
    return rows, rejected


# ------------------------------------------------------------------ Parquet

def read_trip_parquet(spark: SparkSession, paths: list[str], schema: T.StructType = LANDED_SCHEMA) -> DataFrame:
    """Scan landed Parquet files, refusing any whose schema differs.

    Each file's footer schema is checked before reading (metadata only). A
    missing column or a column of another type raises ``SchemaMismatch``
    rather than being cast.
    """
    want = {f.name: f.dataType for f in schema.fields}
    for p in paths:
        got = {f.name: f.dataType for f in spark.read.parquet(p).schema.fields}
        missing = sorted(set(want) - set(got))
        wrong = sorted(c for c in want if c in got and got[c] != want[c])
        if missing or wrong:
            raise SchemaMismatch(f"{p}: missing columns {missing}, differently typed {wrong}")
    return spark.read.schema(schema).parquet(*paths).select(*[f.name for f in schema.fields])


# ------------------------------------------------------------------ slices

def normalize_bound(bound: F.Column, n: F.Column) -> F.Column:
    """List-slice rule: a negative bound adds n, then clip to [0, n]."""
    b = F.when(bound < 0, bound + n).otherwise(bound)
    return F.least(F.greatest(b, F.lit(0)), n)


def slice_file_rows(rows: DataFrame, file_name: str, start: int | None, end: int | None) -> DataFrame:
    """Rows of one landed file with start <= position < end (list-slice rules).

    position = line_no - 1; n = the file's largest line_no. Copies of a line
    stay. An unknown or empty file is an error; an empty range returns no rows.
    """
    one = rows.where(F.col("file_name") == F.lit(file_name))
    n = one.agg(F.max("line_no")).first()[0]
    if n is None:
        raise ValueError(f"file {file_name!r} has no rows")
    n = int(n)

    def norm(b, default):
        if b is None:
            return default
        b = b + n if b < 0 else b
        return min(max(b, 0), n)

    s, e = norm(start, 0), norm(end, n)
    pos = F.col("line_no") - 1
    return one.where((pos >= s) & (pos < e))


# ------------------------------------------------------------------ any format

def read_landed(spark: SparkSession, source_type: str | None, root: str) -> tuple[DataFrame, DataFrame]:
    """Read landed trip files of a declared format, null meaning csv: (rows, rejected files or lines).

    json is one object a line, json_document one document a file. Any other format is an error.
    """
    readers = {"csv": read_trip_csv, "json": read_trip_json, "json_document": read_trip_documents}
    reader = readers.get("csv" if source_type is None else source_type)
    if reader is None:
        raise ValueError(f"unknown source format {source_type!r}; expected one of {sorted(readers)}")
    return reader(spark, root)
