"""Quality, benchmark leaks, mixing, sharding, scans and archives on small made-up rows."""

import io
import math
import random
import re
import tempfile
import zipfile
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import sentence
from tripwright.llm import decontaminate, jobs
from tripwright.llm.decontaminate import common_subsequence, latent_space, mark_leaks
from tripwright.llm.license_scan import TemplateIndex, _matches, align, find_licenses
from tripwright.llm.license_texts import TEMPLATES
from tripwright.llm.mixing import draw_mix, mix_sources
from tripwright.llm.quality import FactorisationMachine, features, learn_quality, score_quality
from tripwright.llm.secret_scan import BASE_RULES, find_secrets, trigram_query
from tripwright.llm.sharding import shard_documents
from tripwright.llm.text import shingles
from tripwright.llm.web_archive import read_packages, write_packages
from tripwright.llm.zip_archive import read_directory


def test_quality_on_held_out_labels(spark, docs, no_docs):
    rng = random.Random(8)
    made = [(i, sentence(rng, 60) if i % 3 else " ".join(f"{w}!!" for w in sentence(rng, 60).upper().split())) for i in range(400)]
    texts = spark.createDataFrame(made, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 400, 2)] + [(None, 1), (5000, 0), (1, None)], "doc_id long, quality int")
    model = learn_quality(texts, labels)
    scored = score_quality(texts, model).where("doc_id % 2 = 1").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored]) > 0.95
    # the same scores whatever the partitions
    again = learn_quality(texts.repartition(7, "text"), labels.repartition(3))
    assert (again.linear == model.linear).all() and (again.factors == model.factors).all()
    odd = score_quality(docs, model)
    assert odd.columns == [*[c for c in docs.columns if c != "score"], "score"]
    assert odd.where("score between 0 and 1").count() == docs.count()
    assert score_quality(no_docs, learn_quality(no_docs, labels)).count() == 0


def test_pairs_are_summed_in_linear_time():
    rng = np.random.default_rng(4)
    x = features(pa.array(["one two three two", None, ""]))
    size = int(x.index.max()) + 1
    model = FactorisationMachine(0.3, rng.normal(size=size), rng.normal(size=(size, 3)), np.zeros(12), np.ones(12))
    for row, got in enumerate(model.score(x)):
        index, value = (a[x.first[row]: x.first[row + 1]].astype(float) for a in (x.index, x.value))
        index = index.astype(int)
        raw = 0.3 + model.linear[index] @ value + sum(
            model.factors[index[i]] @ model.factors[index[j]] * value[i] * value[j] for i in range(len(index)) for j in range(i))
        assert got == pytest.approx(1 / (1 + np.exp(-np.clip(raw, -30, 30))), rel=1e-4)


def test_leaks_are_found_and_clean_texts_left(spark, docs, no_docs):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6))
    item = lambda n: " ".join(word() for _ in range(n)) + ". " + " ".join(word() for _ in range(5)) + "."
    items = [item(n) for n in (15, 30, 45, 60)]
    around = lambda: " ".join(word() for _ in range(rng.randrange(100)))
    made = [(i, f"{around()} {items[i % 4]} {around()}") for i in range(40)] + [(100 + i, f"{around()} {around()}") for i in range(60)]
    reworded = items[2].split()
    reworded[3:40:3] = [word() for _ in reworded[3:40:3]]
    made += [(200, " ".join(reworded)), (201, None), (202, ""), (None, items[0])]
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(9, None), (10, " ")], "item_id long, text string")
    texts = spark.createDataFrame(made, "doc_id long, text string")
    for block in (2000, 2):
        got = {r.doc_id: [x.item_id for x in r.leaks] for r in mark_leaks(texts, bench, block_items=block).collect()}
        assert got == {i: [i % 4] if i is not None and i < 40 else [2] if i == 200 else [0] if i is None else [] for i, _ in made}
    assert mark_leaks(docs, bench).where("size(leaks) > 0").count() == 0
    assert mark_leaks(docs, bench.limit(0)).where("size(leaks) = 0").count() == docs.count()
    assert mark_leaks(no_docs, bench).count() == 0


def test_leaks_with_half_of_their_words_are_found(spark):
    # made-up items and rewordings of them: each keeps its answer and only half of the words before it, the commoner ones first
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6))
    common = [word() for _ in range(60)]
    made, items = [], []
    for i in range(40):
        body = [rng.choice(common) if j % 2 else word() for j in range(rng.randrange(16, 50, 2))]
        answer = " ".join(word() for _ in range(5))
        items.append((i, f"{' '.join(body)}. {answer}."))
        reworded = [w if j % 2 else word() for j, w in enumerate(body)]
        made.append((i, f"{' '.join(rng.choices(common, k=30))} {' '.join(reworded)}. {answer}. {' '.join(rng.choices(common, k=30))}"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = mark_leaks(spark.createDataFrame(made, "doc_id long, text string"), bench).collect()
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in got} == {i: [i] for i in range(40)}


def test_reworded_items_of_one_sentence_are_found(spark):
    # made-up items of one sentence, and rewordings that keep two thirds of the words and the end
    made = [[f"w{i}x{j}" for j in range(30)] for i in range(5)]
    reworded = [[f"other{j}" if j % 3 == 0 and j < 25 else w for j, w in enumerate(x)] for x in made]
    frame = lambda rows, schema: spark.createDataFrame([(i, f"{' '.join(x)}.") for i, x in enumerate(rows)], schema)
    got = mark_leaks(frame(reworded, "doc_id long, text string"), frame(made, "item_id long, text string")).collect()
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in got} == {i: [i] for i in range(5)}


def test_candidates_are_near_in_the_latent_space(spark, monkeypatch):
    # made-up items, and documents that hold them whole
    made = [(i, " ".join(f"w{i}x{j}" for j in range(30)) + ".") for i in range(5)]
    docs, bench = (spark.createDataFrame(made, f"{name} long, text string") for name in ("doc_id", "item_id"))
    found = lambda: {r.doc_id: [x.item_id for x in r.leaks] for r in mark_leaks(docs, bench).collect()}
    assert found() == {i: [i] for i in range(5)}
    fitted = decontaminate.latent_space
    monkeypatch.setattr(decontaminate, "latent_space", lambda *args: (fitted(*args)[0], np.zeros((decontaminate.TERMS, decontaminate.RANK), np.float32)))
    assert found() == {i: [] for i in range(5)}


def test_the_benchmark_stage_drops_what_is_near_in_the_latent_space(spark, monkeypatch):
    # made-up items, and documents that hold them whole
    made = [(i, " ".join(f"w{i}x{j}" for j in range(30)) + ".") for i in range(5)]
    folder = tempfile.mkdtemp(prefix="benchmark-", dir="/tmp")
    spark.createDataFrame(made, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = lambda: jobs.keep_clean_of_benchmark(spark, spark.createDataFrame(made, "doc_id long, text string"), folder).count()
    assert left() == 0
    fitted = decontaminate.latent_space
    monkeypatch.setattr(decontaminate, "latent_space", lambda *args: (fitted(*args)[0], np.zeros((decontaminate.TERMS, decontaminate.RANK), np.float32)))
    assert left() == 5


def test_latent_terms_are_weighted_by_the_documents_that_have_them(spark):
    texts = ["red red green", "red blue", None, "red green red " * 40]
    idf, _ = latent_space(spark.createDataFrame([(t,) for t in texts], "text string"))
    for word, documents in (("red", 3), ("green", 2), ("blue", 1)):
        term = decontaminate._term(decontaminate.words(pa.array([word])))[0]
        assert abs(idf[term] - math.log(5 / (documents + 1)) - 0.01) < 1e-6


def test_latent_space_is_fitted_on_each_text_once(spark, monkeypatch):
    fitted, summed = [], decontaminate._summed
    monkeypatch.setattr(decontaminate, "_summed", lambda docs, *rest: fitted.append(docs.count()) or summed(docs, *rest))
    texts = spark.range(30_000).selectExpr("concat('text ', greatest(id, 5000)) AS text")
    latent_space(texts)
    assert fitted == [30_000, 25_000]


def test_common_subsequence():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(1, 12))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert common_subsequence(a, b) == best[-1, -1]
        pairs = align(a.astype(np.uint64) + 1, np.concatenate([np.zeros(12, np.uint64), b.astype(np.uint64) + 1]), 12)
        assert len(pairs) == best[-1, -1] and all(a[i] == b[j - 12] for i, j in pairs)
        assert pairs == sorted(set(pairs)) and len({i for i, _ in pairs}) == len({j for _, j in pairs}) == len(pairs)


def _sizes(rows):
    return [len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows]


def test_mix_meets_its_targets(docs, rows, no_docs):
    size_of = Counter()
    for r, n in zip(rows, _sizes(rows)):
        size_of[r[3]] += n
    names = sorted(size_of, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, budget = {}, set(names), 1.5 * sum(size_of.values())
    while True:  # hand the excess on until nobody is above twice its size
        each = budget / sum(weight[s] for s in open_)
        over = {s for s in open_ if each * weight[s] > 2 * size_of[s]}
        if not over:
            target |= {s: each * weight[s] for s in open_}
            break
        target |= {s: 2.0 * size_of[s] for s in over}
        budget -= sum(target[s] for s in over)
        open_ -= over
    mix = mix_sources(docs, block_words=64, least_slots=1)
    got = mix.documents.collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter(zip([r[0] for r in rows], _sizes(rows)))
    # the schedule, restated: each slot goes to the source in whose stretch the mirrored bits of its number fall
    ends = np.cumsum([target[s] for s in names]) / sum(target.values())
    slots = [int(np.searchsorted(ends, int(f"{n:048b}"[::-1], 2) / 2**48, side="right")) for n in range(round(sum(target.values()) / 64))]
    blocks = Counter(slots)
    want = {round(target[s], 3): min(max(blocks[i], size_of[s] > 0) * 64, 2 * size_of[s]) for i, s in enumerate(names)}
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[round(r.target, 3)] += r.taken
    assert len(want) == len(names) and taken == want
    assert all(abs(taken[t] - t) <= 3 * 64 for t in taken)
    # every long run of slots has nearly the mix of the whole
    pieces = mix.pieces.join(mix.documents, ["key", "copy"]).select("slot", "target", (F.col("to_word") - F.col("from_word")).alias("words")).toPandas()
    for first in range(0, len(slots) - 256, 100):
        run = pieces[pieces.slot.between(first, first + 255)]
        for t, n in run.groupby(run.target.round(3)).words.sum().items():
            assert abs(n / run.words.sum() - t / sum(target.values())) < 0.03
    assert sorted(map(tuple, mix_sources(docs, block_words=64, least_slots=1).documents.collect()), key=str) == sorted(map(tuple, got), key=str)
    fine = mix_sources(docs).documents.groupBy("target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r.taken - r.target) <= 3 for r in fine)
    drawn = draw_mix(docs)
    assert drawn.columns == docs.columns and drawn.groupBy("doc_id", "text", "source").count().count() > 10
    assert Counter(r.doc_id for r in drawn.collect())[10] <= 2
    assert mix_sources(no_docs).documents.count() == draw_mix(no_docs).count() == 0


def test_shards_are_even_and_slots_gapless(docs, rows, no_docs):
    few = docs.where("text is null or length(text) < 10000")
    for block in (1 << 25, 500):
        got = shard_documents(few, shards=4, block_bytes=block)
        assert got.columns == [*[c for c in docs.columns if c != "shard"], "shard", "slot"]
        sizes, slots = Counter(), defaultdict(list)
        for r in got.collect():
            sizes[r.shard] += len((r.text or "").encode()) + 1
            slots[r.shard].append(r.slot)
        assert max(sizes.values()) - min(sizes.values()) <= 1300  # two of the longest texts at most
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(docs).count() == len(rows) and shard_documents(no_docs).count() == 0


def test_secrets(spark, docs, no_docs):
    # made-up credentials, for the test only
    texts = ['x PassWord = "abcdefghijkl" y', "token: short", "AKIA" + "Q7" * 8, "é deadbeefdeadbeef0 apikey='0123456789abcdef'", "secret=secret=aaaaaaaaaaaa", None, "",
             "-----BEGIN RSA PRIVATE KEY-----", "paſſword=abcdefghijklmnop", "ab" * 5000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = {r.kind: re.compile(r.pattern, re.ASCII) for r in BASE_RULES}
    for row in find_secrets(df).collect():
        text = texts[row.doc_id] or ""
        want = sorted((m.start(), i, m.end()) for i, r in enumerate(BASE_RULES) for m in plain[r.kind].finditer(text) if len(m[r.group]) >= r.least)
        assert [(s.start, s.kind, s.end) for s in row.spans if s.kind in plain] == [(a, BASE_RULES[i].kind, b) for a, i, b in want]
    assert trigram_query("[0-9a-f]+") == [] and trigram_query("x?abcd")
    assert find_secrets(docs).count() == docs.count() and find_secrets(no_docs).count() == 0


def test_licenses(spark, docs, no_docs):
    notice = "Permission is granted to copy this invented work, for any purpose at all, provided that nobody minds it."
    edited = notice.replace("invented ", "").replace("for any purpose at all", "for any other purpose at all")
    df = spark.createDataFrame([(1, f"é first. {notice} last"), (2, f"# {edited.upper()}"), (3, notice[:40]), (4, None), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in find_licenses(df, {"invented": notice}).collect()}
    assert set(got) == {1, 2}
    assert got[1].coverage == 1 and f"é first. {notice} last"[got[1].start: got[1].end] == notice[:-1]
    assert 0.9 < got[2].coverage < 1 and len(got[2].spans) > 1
    assert find_licenses(docs).count() == find_licenses(no_docs).count() == 0


@pytest.mark.parametrize(("text", "license"), [
    ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0 notice"),
    ("This work is licensed under the GNU General Public License, version 3", "GPL-3.0 notice"),
    ("This work is licensed under the GNU Affero General Public License, version 3", "AGPL-3.0 notice"),
    ("This work is licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0 notice"),
    ("Licensed under CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0 notice"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0 notice"),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
     "the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", "GPL-2.0-or-later"),
])
def test_related_licenses_are_told_apart(text, license):
    index = TemplateIndex(TEMPLATES, 3, 3)
    found = index.find(pa.array([f"Some words before. {text}. Some words after."]))[0]
    assert [index.names[t] for t, _, _ in _matches(found.hash, shingles(found, 3)[0], index, 0.8)] == [license]


@pytest.mark.parametrize("license", [
    "MIT", "ISC", "Zlib", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0", "MPL-2.0 notice", "Unlicense", "CC0-1.0", "GPL-2.0", "GPL-3.0",
    "LGPL-2.1", "LGPL-3.0", "GPL-2.0-or-later", "LGPL-2.1-or-later", "AGPL-3.0-or-later"])
def test_whole_licenses_are_found(license):
    wordings = TEMPLATES[license]
    text = re.sub("[⟦⟧]", "", wordings if isinstance(wordings, str) else wordings[-1])
    index = TemplateIndex(TEMPLATES, 3, 3)
    found = index.find(pa.array([f"Copyright of somebody. {text} Some words after."]))[0]
    [(t, coverage, pairs)] = _matches(found.hash, shingles(found, 3)[0], index, 0.8)
    assert (index.names[t], coverage) == (license, 1) and len(pairs) == len(found.hash) - 6


def test_archives_round_trip(spark):
    long = "<p>ü</p>" * 200
    pages = [(1, "http://a/\r\nX: y%0A", long), (2, None, long), (7, "http://c", long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""), (None, "n", long), (7, "again", long)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    for size in (1 << 28, 10):
        got = read_packages(write_packages(df, package_bytes=size)).collect()
        want = Counter((i, u, len((h or "").encode()), 7 if h == long and i != 7 else None) for i, u, h in pages)
        assert Counter((r.page_id, r.url, r.payload_bytes, r.refers_to) for r in got) == want
        assert all((r.record_type == "revisit") == (r.payload is None) == (r.refers_to is not None) for r in got)
        assert all(bytes(r.payload).decode() == dict((i, h or "") for i, _, h in pages)[r.page_id] for r in got if r.payload is not None)
    assert read_packages(write_packages(df.limit(0))).count() == 0


def test_zip_directories(monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 20):  # with a low limit even small files need ZIP64 fields
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w") as z:
            for i in range(5):
                z.writestr(f"dir/{i}é", b"x" * (i * 11))
            z.comment = b"made up"
        members = read_directory(file)
        assert [m.name for m in members] == [f"dir/{i}é" for i in range(5)]
        assert [file.getvalue()[m.start: m.start + m.size] for m in members] == [b"x" * (i * 11) for i in range(5)]
    with pytest.raises(ValueError):
        read_directory(io.BytesIO(b"not a ZIP file"))
