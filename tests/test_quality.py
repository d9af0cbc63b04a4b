"""The quality pass against the profiles that it is made of."""

from tripwright.operators import profile as P
from tripwright.operators.clean import clean_trips
from tripwright.plans.quality import quality_pass
from tripwright.sources.tables import landed_trips


def test_quality_pass_counts_distinct_values_once(spark, sf_small, tmp_path, monkeypatch):
    raw, count, calls = landed_trips(spark, sf_small), P.column_counts, []
    summary, clean = P.quality_summary(raw).collect(), clean_trips(raw).count()
    monkeypatch.setattr(P, "column_counts", lambda *args, **named: calls.append(args) or count(*args, **named))
    kept = quality_pass(raw, str(tmp_path / "history"), str(tmp_path / "tables"))
    assert len(calls) == 1 and kept.count() == clean
    assert spark.read.parquet(str(tmp_path / "tables" / "quality_summary")).orderBy("column_name").collect() == summary
    history = spark.read.parquet(str(tmp_path / "history")).collect()
    assert {(r.column_name, r.nulls, r.uniqueness, r.cleaned_rows) for r in history} == {(r.column_name, r.nans, r.uniqueness, clean) for r in summary}
