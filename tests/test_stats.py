"""Order statistics and dense numbering against plain NumPy on built rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwright.functions.stats import dense_index, exact_quantiles
from tripwright.operators.tuning import ALL, _bracketed_counts, _quartiles
from tripwright.schema import MODEL_NUMERIC, TRIP_SCHEMA
from tripwright.sources.store import TripStore

PROBS = [0.0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.995, 1.0]


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = rnd.choice([1, 2, None])
        v = rnd.choice([rnd.random() * 100, float(rnd.randint(0, 20)), None, float("nan")])
        rows.append((g, v))
    rows += [(3, 5.0)] * 50 + [(4, 1.5)]  # a constant group and a single-value group
    return rows


@pytest.mark.parametrize("accuracy", [30, 300, 20000])
def test_exact_quantiles_match_numpy(spark, accuracy):
    rows = _rows()
    df = spark.createDataFrame(rows, "g int, v double")
    names = [f"q{i}" for i in range(len(PROBS))]
    got = {r["g"]: r for r in exact_quantiles(df, "v", PROBS, ["g"], names, accuracy=accuracy).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([v for k, v in rows if k == g and v is not None and not math.isnan(v)])
        want = np.quantile(vals, PROBS)
        assert got[g]["n"] == len(vals)
        for i, name in enumerate(names):
            assert abs(got[g][name] - want[i]) <= 1e-9 * max(1.0, abs(want[i])), (g, PROBS[i])
    whole = exact_quantiles(df, "v", PROBS, [], names, accuracy=accuracy).first()
    vals = np.array([v for _, v in rows if v is not None and not math.isnan(v)])
    assert np.allclose([whole[n] for n in names], np.quantile(vals, PROBS), rtol=1e-12, atol=1e-12)


def test_dense_index_is_dense_and_ordered(spark):
    rows = [(k, pos) for k in (3, 1, 2) for pos in range(0, 500, 3)] + [(1, 3)]  # one copied line
    df = spark.createDataFrame(rows, "k long, pos long")
    got = dense_index(df, ["k"], "pos", "rid", block_rows=16, base=10).orderBy("rid").collect()
    assert [r.rid for r in got] == list(range(10, 10 + len(rows)))
    keys = [(r.k, r.pos) for r in got]
    assert keys == sorted(keys)


def test_numbered_rows_are_stored_as_they_lie(spark, tmp_path):
    store = TripStore(spark, str(tmp_path / "store"))
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA.fields]
    store.write(spark.range(0, 900, 1, 3).select(F.col("id").alias("_row_id"), F.lit(7).cast("long").alias("_batch_id"), *empty))
    files = store.read().groupBy(F.input_file_name()).agg(F.min("_row_id"), F.max("_row_id"), F.count("*")).collect()
    assert sorted(tuple(f)[1:] for f in files) == [(0, 299, 300), (300, 599, 300), (600, 899, 300)]


@pytest.mark.parametrize("accuracy", [200, 10000])
def test_quartiles_of_each_training_side_match_numpy(spark, accuracy):
    rng = np.random.default_rng(4)
    values = np.round(rng.normal(0, 1, (4000, len(MODEL_NUMERIC))), 2)
    fold = np.arange(4000) % 3
    rows = spark.createDataFrame([(int(f), *map(float, v)) for f, v in zip(fold, values)], ["fold", *MODEL_NUMERIC])
    found = _quartiles(rows, [ALL, 0, 1, 2], "fold", accuracy)
    for context in (ALL, 0, 1, 2):
        for i, c in enumerate(MODEL_NUMERIC):
            got = [found[context, c][q] for q in ("q25", "q50", "q75")]
            assert np.allclose(got, np.quantile(values[fold != context, i], [0.25, 0.5, 0.75]), rtol=0, atol=1e-12)


def test_values_are_counted_before_they_leave_their_batch(spark):
    rows = spark.range(0, 8000, 1, 2).select((F.col("id") % 2).alias("fold"), F.col("id").cast("double").alias("x"))
    found = _bracketed_counts(rows, "fold", {"x": np.array([[10.0, 20.0], [12.0, 13.0], [18.0, 25.0]])}).collect()
    assert len(found) < 30
    assert sorted(r._v for r in found if not r._out) == list(range(10, 26))
    assert {(r._v, r._out) for r in found if r._out} == {(-math.inf, True), (25.0, True)}
    assert sum(r._c for r in found) == 8000
