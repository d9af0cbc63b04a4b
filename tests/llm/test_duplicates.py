"""Exact copies, near copies and repeated passages against plain restatements."""

import hashlib
import random
import re
from collections import Counter

import numpy as np

from tripwright.llm.exact_dedup import frequent_values, mark_copies
from tripwright.llm.near_dedup import drop_near_duplicates, near_duplicates, spanning_links, super_min_hash
from tripwright.llm.substring_dedup import _repeats_of_shard, _Shard, remove_repeats
from tripwright.llm.suffix_array import suffix_array
from tripwright.llm.text import mix


def test_exact_copies(docs, rows):
    groups = {}
    for i, text, *_ in rows:
        key = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()
        groups.setdefault(key, []).append((-len(text or ""), i is None, i))
    want = Counter((i, min(g)[2], len(g), key) for key, g in groups.items() for _, _, i in g)
    for counters in (1000, 20):  # with few counters only the most frequent texts are resolved early
        got = mark_copies(docs, counters=counters).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
        assert Counter(r.text_sha256 for r in got if r.kept) == Counter(list(groups))
        assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_frequent_values_holds_all_above_its_bound(spark):
    rng = random.Random(2)
    values = [b"hot"] * 400 + [b"warm"] * 250 + [rng.randbytes(3) for _ in range(1000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "v binary").repartition(7)
    found = {bytes(r.v) for r in frequent_values(df, "v", 15).collect()}
    assert {b"hot", b"warm"} <= found and len(found) <= 15


def _sets(rows, k):
    out = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out.append({tuple(words[i: i + k]) for i in range(max(1, len(words) - k + 1))} if words else set())
    return out


def test_near_copies(docs, rows):
    k, percent = 3, 85
    sets = _sets(rows, k)
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = Counter((r[0], len(s), smallest[g] if s else r[0]) for r, s, g in zip(rows, sets, group))
    for block in (2_000_000, 200):  # small blocks make families span several
        got = near_duplicates(docs, k=k, percent=percent, block_shingles=block).collect()
        assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_one_of_each_group_stays(docs, rows):
    left = drop_near_duplicates(docs, k=3, percent=85)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert 60 in ids and not {61, 62, 63, 64, 900} & set(ids)
    assert {66, 67, 68} <= set(ids)  # texts without words are in no group


def test_signatures_estimate_similarity():
    elements = mix(np.arange(3000, dtype=np.uint64))
    a, b = np.sort(elements[:2000]), np.sort(elements[1000:])
    one, other = super_min_hash([a, b], 400)
    assert abs((one == other).mean() - 1 / 3) < 0.08
    single = super_min_hash([elements[:1], elements[:1], np.zeros(0, np.uint64)], 40)
    assert (single[0] == single[1]).all() and len(set((single[0] >> np.uint64(32)).tolist())) == 40


def test_spanning_links_join_a_chain():
    chain = [np.arange(i, i + 100, dtype=np.uint64) for i in range(0, 60, 5)]
    links = spanning_links(chain, 85)
    assert len(links) == len(chain) - 1 and all(abs(i - j) == 1 for i, j in links)


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(3)
    for _ in range(200):
        text = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(1, 60)), 0).astype(np.int16)
        assert suffix_array(text, 100).tolist() == sorted(range(len(text)), key=lambda i: tuple(text[i:]))


def test_repeated_passages(docs, rows):
    short = [r for r in rows if len(r[1] or "") < 10_000]
    seen, want = {}, Counter()
    for i, text, *_ in short:
        data = (text or "").encode()
        for j in range(len(data) - 49):
            if i is not None:
                seen[data[j: j + 50]] = min(i, seen.get(data[j: j + 50], i))
    for i, text, *_ in short:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for j in range(len(data) - 49):
            if i is not None and seen[data[j: j + 50]] < i:
                gone[j: j + 50] = b"\1" * 50
        runs = len(re.findall(b"\1+", bytes(gone)))
        want[(i, len(data), sum(gone), runs, bytes(x for x, g in zip(data, gone) if not g))] += 1
    from pyspark.sql import functions as F

    few = docs.where(F.coalesce(F.length("text"), F.lit(0)) < 10_000)
    for shard_bytes in (1 << 24, 2000):
        got = remove_repeats(few, shard_bytes=shard_bytes).collect()
        assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want


def test_a_common_passage_is_kept_once():
    shard, passage = _Shard(), np.frombuffer(b"made up for this test: a passage that every document has", np.uint8)
    for first in range(0, 5000, 1000):
        n = np.full(1000, len(passage))
        shard.add(np.arange(first, first + 1000), np.zeros(1000, int), n, np.full(1000, 20), np.tile(passage, 1000))
    assert bytes(shard.data) == bytes(passage)
    found = [x for part in _repeats_of_shard(shard, 50) for x in zip(*(v.tolist() for v in part))]
    assert found == [(i, 0, len(passage)) for i in range(1, 5000)]


def test_empty_tables(no_docs):
    assert mark_copies(no_docs).count() == near_duplicates(no_docs).count() == remove_repeats(no_docs).count() == 0
    assert drop_near_duplicates(no_docs).count() == 0
