"""Ingest jobs against a one-request-at-a-time restatement of the rules."""

import math

import pandas as pd
import pytest
from tripwright.plans import ingest as I
from tripwright.sources.store import TripStore


def _pd(spark, d, name):
    return spark.read.parquet(f"{d}/{name}.parquet").toPandas()


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    return (1, str(v))


def _same_multiset(a, b):
    ka = sorted(tuple(_key(x) for x in r) for r in a)
    kb = sorted(tuple(_key(x) for x in r) for r in b)
    assert ka == kb


def test_rerun_adds_nothing(spark, sf_small):
    ws = I.build_store(spark, sf_small, "rerun")
    store = TripStore(spark, ws.store)
    first = store.count()
    csv_rows, json_lines = I.landed_sources(spark, sf_small)
    I.run_ingest(spark, spark.read.parquet(f"{sf_small}/ingest_requests.parquet"), csv_rows, json_lines,
                 spark.read.parquet(f"{sf_small}/landing_files.parquet"), ws)
    assert store.count() == first
    assert sorted(r[0] for r in store.read().select("_row_id").collect()) == list(range(first))


def test_append_batch(spark, sf_small):
    got = I.append_batch(spark, sf_small).toPandas()
    land = _pd(spark, sf_small, "trip_landing")
    order = {f: i + 1 for i, f in enumerate(sorted(land.file_name.unique()))}
    assert sorted(got._row_id) == list(range(len(land)))
    want = land.assign(_batch_id=land.file_name.map(order)).sort_values(["_batch_id", "line_no"], kind="stable")
    g = got.sort_values("_row_id")
    assert list(g._batch_id) == list(want._batch_id)
    assert list(g.id) == list(want.id)


def test_append_rejects_schema_mismatch(spark):
    from tripwright.sources.store import SchemaMismatch, check_batch_schema
    from tripwright.schema import TRIP_SCHEMA
    from pyspark.sql import types as T
    bad = T.StructType([f for f in TRIP_SCHEMA.fields if f.name != "id"])
    with pytest.raises(SchemaMismatch):
        check_batch_schema(bad)
    retyped = T.StructType([T.StructField(f.name, T.StringType()) if f.name == "trip_duration" else f
                            for f in TRIP_SCHEMA.fields])
    with pytest.raises(SchemaMismatch):
        check_batch_schema(retyped)
