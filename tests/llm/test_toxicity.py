"""The toxicity classifier on held-out labels of made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import sentence
from tripwright.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity, terms


@pytest.fixture(scope="module")
def made():
    """Made-up texts: an invented insult is toxic only beside the mention of an invented group."""
    rng = random.Random(2)
    out = []
    for i in range(1200):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = sentence(rng, rng.choice([5, 30, 300])).split() + ["blorp!"] * insult + ["Zaxians"] * group
        rng.shuffle(words)
        out.append((i, " ".join(words), int(insult and group)))
    return out


def test_pairs_of_terms_decide(spark, made):
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    labels = table.where("doc_id % 3 > 0").select("doc_id", "toxic")
    model = learn_toxicity(table.select("doc_id", "text"), labels)
    scored = score_toxicity(table, model).where("doc_id % 3 = 0").collect()
    assert np.mean([(r.score >= 0.3) == r.toxic for r in scored]) > 0.97
    # the same weights whatever the partitions
    again = learn_toxicity(table.select("text", "doc_id").repartition(7, "text"), labels.repartition(2))
    assert (again.known == model.known).all() and np.allclose(again.factors, model.factors) and again.bias == pytest.approx(model.bias)


def test_pairs_are_summed_in_linear_time():
    rng = np.random.default_rng(4)
    column = pa.array(["one two three two", None, "", "two"])
    known = np.unique(terms(column)[1])
    model = ToxicityModel(known, 0.3, rng.normal(size=3), rng.normal(size=(3, 2)))
    x = model.present(column)
    assert x.sum(axis=1).tolist() == [3, 0, 0, 1]
    for row, got in zip(x, model.raw(x)):
        have = np.flatnonzero(row)
        assert got == pytest.approx(0.3 + model.linear[have].sum() + sum(model.factors[i] @ model.factors[j] for i in have for j in have if i < j))


def test_odd_tables(spark, docs, no_docs, made):
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, None), (None, 1), (5000, 0)], "doc_id long, toxic int")
    for table, known in ((docs, labels), (docs, labels.limit(0)), (docs, labels.where("toxic = 1")), (no_docs, labels)):
        scored = score_toxicity(table, learn_toxicity(table, known))
        assert scored.columns == [*[c for c in docs.columns if c != "score"], "score"]
        assert scored.where("score between 0 and 1").count() == table.count()
