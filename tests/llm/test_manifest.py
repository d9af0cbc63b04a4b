"""The Merkle manifest against a plain recursion over all rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tripwright.llm.merkle import leaf_digest, merkle_manifest

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of some nodes and, for each, the siblings on its way there."""
    if len(nodes) < 2:
        return nodes[0], [[] for _ in nodes]
    runs = [nodes[i: i + 16] for i in range(0, len(nodes), 16)]
    root, above = tree([H(*run) for run in runs])
    return root, [run[:i] + run[i + 1:] + above[r] for r, run in enumerate(runs) for i in range(len(run))]


def manifest(rows: list[tuple], place) -> dict:
    """Leaf, subroot, root and proof of every row; place gives a row's source and its order in it."""
    sources, out = {}, {}
    for row in sorted(rows, key=lambda r: (place(r)[1] is not None, place(r)[1] or 0, leaf(r))):
        sources.setdefault(place(row)[0], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    inner = {s: tree([leaf(r) for r in sources[s]]) for s in names}
    root, outer = tree([inner[s][0] for s in names])
    for s, top in zip(names, outer):
        for row, proof in zip(sources[s], inner[s][1]):
            out.setdefault(row, []).append((leaf(row), inner[s][0], root, H(*proof, *top)))
    return out


def leaf(row: tuple) -> str:
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


@pytest.mark.parametrize("sizes", [[1], [1, 1], [16, 17], [1, 256, 257, 3], [4096, 4097, 2] + [1] * 20])
def test_manifest_equals_a_plain_recursion(spark, sizes):
    rows = [(i * 40 + s, None if s == 1 else f"ß{s}", f"text {i % 7}") for s, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    changed = F.when(F.col("doc_id") % 5 == 0, F.lit("other")).otherwise(F.col("text"))
    fields = ["doc_id", "source"]
    got = merkle_manifest(docs, leaf_digest(*fields, "text"), leaf_digest(*fields, changed)).collect()
    want = manifest(rows, lambda r: (r[1], r[0]))
    by_id = {r[0]: r for r in rows}
    assert sorted(r.doc_id for r in got) == sorted(by_id)
    for r in got:
        assert [(r.leaf, r.subroot, r.root, r.proof_sha256)] == want[by_id[r.doc_id]]
        assert r.verified == (r.folded_root == r.root) == (r.doc_id % 5 != 0)


def test_odd_rows_have_a_place_in_the_manifest(docs, rows, no_docs):
    fields = ["doc_id", "text", "lang", "source", "shard", "score", "leaks"]
    got = merkle_manifest(docs, leaf_digest(*fields)).collect()
    want = sorted(x for found in manifest(rows, lambda r: (r[3], r[0])).values() for x in found)
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == want and all(r.verified for r in got)
    again = merkle_manifest(docs.repartition(2, "text"), leaf_digest(*fields)).collect()
    assert {r.root for r in again} == {r.root for r in got}
    assert merkle_manifest(no_docs, leaf_digest(*fields)).count() == 0
