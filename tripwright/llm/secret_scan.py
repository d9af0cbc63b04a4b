"""Secrets in texts, found through a trigram index that spares most texts most rules."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _parser as regex_tree

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.text import pieces, utf8


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like: matches count if `group` has `least` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    # runs of hex digits; the shorter ones would fail the length anyway
    Rule("hex", r"[0-9a-f]{16,}", 16),
)
TOKEN_RULES = (
    Rule("session", r"ASIA[A-Z0-9]{16}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

#: One clause of a trigram query: some text of these has to occur, hence all trigrams of one of them.
Clause = frozenset[frozenset[bytes]]


def _strings(tree, most: int = 64) -> set[str] | None:
    """Every text that a part of a pattern matches, or None if they are too many or unknown."""
    found = {""}
    for op, arg in tree:
        name = str(op)
        if name == "LITERAL":
            more = {chr(arg)}
        elif name == "SUBPATTERN":
            more = _strings(arg[-1], most)
        elif name == "BRANCH":
            parts = [_strings(x, most) for x in arg[1]]
            more = None if None in parts else set().union(*parts)
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            more = {chr(c) for _, c in arg}
        elif name == "MAX_REPEAT" and arg[1] == 1:
            more = _strings(arg[2], most)
            more = more and more | {""}
        else:
            more = None
        if more is None or len(found) * len(more) > most:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that every match of a pattern satisfies, over ASCII letters in lower case.

    Neighbouring parts with few possible texts are joined, and each such stretch gives a
    clause. No clause: the pattern has no mandatory trigram.
    """
    clauses, run = [], {""}
    for item in [*regex_tree.parse(pattern), None]:
        more = _strings([item]) if item else None
        if more is not None and len(run) * len(more) <= 64:
            run = {a + b for a in run for b in more}
            continue
        texts = [s.lower().encode() for s in run]
        if all(len(s) >= 3 for s in texts):
            clauses.append(frozenset(frozenset(s[i: i + 3] for i in range(len(s) - 2)) for s in texts))
        run = more if more is not None else {""}
    return clauses


class _Index:
    """Which texts of a batch hold which of the trigrams that the rules ask for."""

    def __init__(self, queries: list[list[Clause]]):
        self.trigrams = sorted({t for q in queries for clause in q for one in clause for t in one})
        self.number = np.zeros(1 << 24, np.uint8 if len(self.trigrams) < 256 else np.uint16)
        for i, t in enumerate(self.trigrams, 1):
            self.number[int.from_bytes(t, "big")] = i

    def postings(self, column: pa.Array) -> dict[bytes, set[int]]:
        data, bounds = utf8(column)
        lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int32)
        found = self.number[(lower[:-2] << 16) | (lower[1:-1] << 8) | lower[2:]] if len(lower) > 2 else np.zeros(0, np.uint8)
        at = np.flatnonzero(found)
        row = np.searchsorted(bounds, at, "right") - 1
        inside = at + 2 < bounds[row + 1]
        pairs = np.unique(np.stack([found[at][inside].astype(np.int64), row[inside]], axis=1), axis=0)
        out: dict[bytes, set[int]] = {t: set() for t in self.trigrams}
        for number, r in pairs.tolist():
            out[self.trigrams[number - 1]].add(r)
        return out


def _candidates(query: list[Clause], postings: dict[bytes, set[int]], n: int) -> set[int]:
    rows = set(range(n))
    for clause in query:
        rows &= set().union(*(set.intersection(*(postings[t] for t in one)) for one in clause))
    return rows


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + TOKEN_RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every secret in every whole text.

    A trigram query is derived from each rule's pattern. The texts of a batch are indexed by
    the trigrams asked for, postings are joined as the queries say, and patterns run only on
    the texts left; rules without mandatory trigrams run on all. Matches of a
    kind don't overlap, those of different kinds may.

    Returns (id_col, spans), a row for each input row: spans is an array of (kind, start,
    end) in code points, end exclusive, by start and then as the rules are listed. Null and
    empty texts have none. Repeated rows and null ids are rows like others.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    compiled = [re.compile(r.pattern, re.ASCII) for r in rules]
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(queries)
        for batch in batches:
            for piece in pieces(batch, "text"):
                postings = index.postings(piece["text"])
                todo: dict[int, list[int]] = {}
                for i, query in enumerate(queries):
                    for row in _candidates(query, postings, len(piece)):
                        todo.setdefault(row, []).append(i)
                spans = []
                for row in range(len(piece)):
                    text = piece["text"][row].as_py() if row in todo else None
                    found = [(m.start(), i, m.end()) for i in todo.get(row, []) for m in compiled[i].finditer(text or "")
                             if m.end(rules[i].group) - m.start(rules[i].group) >= rules[i].least]
                    spans.append([{"kind": rules[i].kind, "start": a, "end": b} for a, i, b in sorted(found)])
                yield pa.RecordBatch.from_arrays([piece["id"], pa.array(spans, span)], [id_col, "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(scan, f"`{id_col}` {kind}, spans array<struct<kind: string, start: int, end: int>>")
