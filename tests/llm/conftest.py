"""Small made-up documents, with every odd row that real tables have."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, shard string, score string, leaks int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["river", "stone", "cloud", "Ember", "wheel", "moss", "lantern", "quiet", "harbour", "Thistle", "copper", "ünder"]) for _ in range(n))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [sentence(rng, rng.choice([1, 2, 5, 40, 80])) for _ in range(60)]
    base = sentence(rng, 90)
    texts += [base, base, base + " coda", base.replace("river", "River", 1), f"  {base}\n", sentence(rng, 30) + " " + base]
    texts += [None, "", " \t\n", "\x00", "same", "same ", "SAME", sentence(rng, 30_000)]
    out = [(i, t, "en", None if i % 11 == 0 else f"src{i % 4}", "x", "y", i) for i, t in enumerate(texts)]
    return out + [out[3], out[60], (None, base, None, None, None, None, None), (None, None, None, None, None, None, None), (900, texts[10], None, "src1", None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
