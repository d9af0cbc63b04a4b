"""Corpus jobs over small made-up tables, their columns restated in plain Python, and the whole pipeline."""

import hashlib
import random
import re
from zlib import crc32

import pytest

import corpus_pipeline
from tests.llm.conftest import sentence
from tripwright.llm import jobs

SPACE = r"[\x20\x09-\x0D]+"


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts by doc_id, some with made-up credentials."""
    rng = random.Random(9)
    out = {i: sentence(rng, rng.choice([3, 20, 60])) for i in range(80)}
    out |= {80: None, 81: "", 82: " \n", 83: f" {out[5]}\t", 84: out[5], 85: f"{out[7]} {out[70]}", 86: "é token = 'abcdef123456' AKIA" + "B2" * 9 + " 0123456789abcdef0",
            87: "Password:" + "x" * 12 + " api-key=nothing12345 secret: short"}
    return out


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    docs = [(i, t, "en", None if i % 9 == 0 else f"src{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i % 4 > 0), int(i % 5 == 0)) for i in range(0, 80, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, texts[20]), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def by_id(df) -> dict:
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def test_exact_copies(spark, folder, texts):
    got = by_id(jobs.exact_copies(spark, folder))
    plain = {i: re.sub(SPACE, "", t or "") for i, t in texts.items()}
    for i, t in plain.items():
        same = [j for j in plain if plain[j] == t]
        keep = min(same, key=lambda j: (-len(texts[j] or ""), j))
        assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == (keep, len(same), i == keep, sha(t))


def test_repeated_passages(spark, folder, texts):
    got = by_id(jobs.repeated_passages(spark, folder))
    seen: set[bytes] = set()
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        windows = [data[a: a + 50] for a in range(len(data) - 49)]
        gone = {b for a, w in enumerate(windows) if w in seen for b in range(a, a + 50)}
        seen |= set(windows)
        runs = sum(b - 1 not in gone for b in gone)
        kept = bytes(x for b, x in enumerate(data) if b not in gone)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (len(data), len(gone), runs, sha(kept))


def test_secrets(spark, folder, texts):
    rules = [("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 12), ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16)]
    got = by_id(jobs.secrets(spark, folder))
    for i, t in texts.items():
        found = [(m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(rules) for m in re.finditer(pattern, t or "") if len(m[group]) >= least]
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(k == x for _, k, _ in found) for x in range(3)]
        assert got[i].base_sha256 == sha(",".join(f"{rules[k][0]}:{a}:{b}" for a, k, b in sorted(found)))
    assert got[86].n_assign == got[86].n_access == got[86].n_hex == 1


def test_shards_and_scores(spark, folder, texts):
    for i, r in by_id(jobs.balanced_shards(spark, folder)).items():
        data = (texts[i] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, crc32(data), "bytes", None) and 0 <= r.shard < 8
    for job, parts, part, least in ((jobs.quality_scores, 3, 1, 0.5), (jobs.toxicity_scores, 4, 2, 0.3)):
        got = by_id(job(spark, folder))
        assert got.keys() == texts.keys()
        for i, r in got.items():
            assert 0 <= r.score <= 1 and r.predicted == (r.score >= least) and r.held_out == (crc32(str(i).encode()) % parts == part)


def test_pipeline(spark, folder, texts):
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    assert 0 < got.count() <= 2 * len(texts) and got.where("doc_id = 20").count() == 0


def test_stages_take_odd_rows(spark, folder, docs, no_docs):
    clashing = docs.withColumnsRenamed({"lang": "_score", "leaks": "_leaks"}).selectExpr("*", "_leaks AS _slot")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, clashing, folder)
        assert kept.columns == clashing.columns, name
        assert kept.where("_slot <=> _leaks").count() == kept.count() > 0
        assert stage(spark, no_docs, folder).count() == 0, name
