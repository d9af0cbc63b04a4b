"""Licence texts and notices inside documents: winnowed fingerprints, then banded alignment."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.license_texts import TEMPLATES
from tripwright.llm.text import Words, pieces, shingles, utf8, words_of_bytes

#: Letters and digits make words here, so that punctuation and quoting don't matter.
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the least hash (the last of equals) in each run of `window` hashes."""
    if len(hashes) <= window:
        return np.array([len(hashes) - 1 - np.argmin(hashes[::-1])]) if len(hashes) else np.zeros(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(np.arange(len(runs)) + window - 1 - np.argmin(runs[:, ::-1], axis=1))


def align(template: np.ndarray, text: np.ndarray, band: int) -> list[tuple[int, int]]:
    """Matched positions of a longest common subsequence that strays at most `band` words off the diagonal.

    text begins `band` words before the place where the template is expected.
    """
    width = 2 * band + 1
    padded = np.concatenate([text, np.zeros(max(0, len(template) + width - len(text)), text.dtype)])
    best = np.zeros((len(template) + 1, width + 2), np.int32)
    for i, word in enumerate(template):
        # column c of row i stands for text position i + c; row i - 1 is shifted by one
        matched = best[i, :width] + (padded[i: i + width] == word)
        best[i + 1, 1: width + 1] = np.maximum.accumulate(np.maximum(matched, best[i, 1: width + 1]))
        best[i + 1, :-1], best[i + 1, -1] = best[i + 1, 1:].copy(), 0
        best[i + 1, width:] = best[i + 1, width - 1]
    pairs, i, c = [], len(template), width - 1
    while i > 0 and c >= 0:
        here = best[i, c]
        if c > 0 and best[i, c - 1] == here:
            c -= 1
        elif c + 1 < width + 1 and best[i - 1, c + 1] == here:
            i, c = i - 1, c + 1
        else:
            if here == 0:
                break
            pairs.append((i - 1, i - 1 + c))
            i -= 1
    return pairs[::-1]


class TemplateIndex:
    """Fingerprints of the templates: for each hash, which templates have it and where."""

    def __init__(self, templates: dict[str, str | list[str]], k: int, window: int):
        wordings = [(name, text) for name, texts in templates.items() for text in ([texts] if isinstance(texts, str) else texts)]
        self.k, self.names, self.words = k, [name for name, _ in wordings], []
        #: For each template the stretches that must match word for word.
        self.exact = [[self.find(pa.array([x]))[0].hash for x in re.findall("⟦(.*?)⟧", text, re.DOTALL)] for _, text in wordings]
        hashes, owner, at = [], [], []
        for i, (_, text) in enumerate(wordings):
            found = self.find(pa.array([re.sub("[⟦⟧]", "", text)]))[0]
            self.words.append(found.hash)
            grams = shingles(found, k)[0]
            chosen = winnow(grams, window)
            hashes.append(grams[chosen])
            owner.append(np.full(len(chosen), i))
            at.append(chosen)
        order = np.argsort(np.concatenate(hashes), kind="stable")
        self.hashes, self.owner, self.at = (np.concatenate(x)[order] for x in (hashes, owner, at))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes & np.uint64((1 << 20) - 1)] = True

    @staticmethod
    def find(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        data, bounds = utf8(column)
        return words_of_bytes(data, bounds, _WORD), data, bounds

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every (position in grams, template, position in it) with the same hash."""
        near = np.flatnonzero(self.maybe[grams & np.uint64((1 << 20) - 1)])
        low, high = np.searchsorted(self.hashes, grams[near], "left"), np.searchsorted(self.hashes, grams[near], "right")
        n = high - low
        entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        return np.repeat(near, n), self.owner[entry], self.at[entry]


def _holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the words of the phrase stand in a row somewhere."""
    return any(np.array_equal(words[i: i + len(phrase)], phrase) for i in np.flatnonzero(words == phrase[0]))


def _matches(words: np.ndarray, grams: np.ndarray, index: TemplateIndex, least: float) -> list[tuple[int, float, list[tuple[int, int]]]]:
    """(template, coverage, matched pairs) in one document, without those inside a longer match."""
    at, owner, inside = index.look_up(grams)
    found = []
    for t in np.unique(owner):
        template = index.words[t]
        band = 4 + len(template) // 10
        starts = np.unique((at - inside)[owner == t])
        last = None
        for start in starts:
            if last is not None and start - last <= band:
                continue
            last = start
            begin = max(0, start - band)
            ahead = max(0, band - start)
            text = np.concatenate([np.zeros(ahead, np.uint64), words[begin: start + len(template) + band + 1]])
            # no alignment matches more words than occur at all
            if len(text) - ahead < least * len(template) or np.isin(template, text).sum() < least * len(template):
                continue
            pairs = [(i, j - ahead + begin) for i, j in align(template, text, band)]
            if len(pairs) >= least * len(template) and all(_holds(words[pairs[0][1]: pairs[-1][1] + 1], x) for x in index.exact[t]):
                found.append((int(t), len(pairs) / len(template), pairs))
    found.sort(key=lambda m: -len(m[2]))
    kept: list = []
    for match in found:
        if not any(k[2][0][1] <= match[2][0][1] and match[2][-1][1] <= k[2][-1][1] for k in kept):
            kept.append(match)
    return sorted(kept, key=lambda m: m[2][0][1])


def find_licenses(
    docs: DataFrame, templates: dict[str, str | list[str]] | None = None, least: float = 0.8, k: int = 3, window: int = 3,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Licence texts and notices in every whole text.

    Winnowed k-word fingerprints of the templates lie in an inverted index, which goes to every
    task with the code; a run of k + window - 1 words of a template can't escape it. Each place
    where a document has one is aligned with the template, word by word within a band, and
    reported if `least` of the template's words match in order, and those between ⟦ and ⟧ in it
    word for word. A licence may have several templates.

    Returns (id_col, license, coverage, start, end, spans), a row for each match: coverage is
    the matched share of the template, spans are the stretches of matched words, all in code
    points with end exclusive. A match inside a longer one isn't reported. Null and empty texts
    have no matches; repeated rows and null ids are rows like others.
    """
    index = TemplateIndex(templates or TEMPLATES, k, window)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                found, data, bounds = index.find(piece["text"])
                grams, first = shingles(found, k)
                hit = np.isin(grams, index.hashes) if len(grams) else np.zeros(0, bool)
                rows, out = np.unique(np.searchsorted(first, np.flatnonzero(hit), "right") - 1), []
                for r in rows:
                    a, b = found.first[r], found.first[r + 1]
                    points = np.concatenate([[0], np.cumsum((data[bounds[r]: bounds[r + 1]] & 0xC0) != 0x80)])
                    start, end = points[found.start[a:b] - bounds[r]], points[found.end[a:b] - bounds[r]]
                    for t, coverage, pairs in _matches(found.hash[a:b], grams[first[r]: first[r + 1]], index, least):
                        at = np.array([j for _, j in pairs])
                        breaks = np.flatnonzero(np.diff(at) > 1)
                        low, high = at[np.concatenate([[0], breaks + 1])], at[np.concatenate([breaks, [len(at) - 1]])]
                        spans = [{"start": int(start[x]), "end": int(end[y])} for x, y in zip(low, high, strict=True)]
                        out.append((r, index.names[t], coverage, int(start[at[0]]), int(end[at[-1]]), spans))
                columns = list(zip(*out, strict=True)) or [[]] * 6
                yield pa.RecordBatch.from_arrays([
                    piece["id"].take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.float64()),
                    pa.array(columns[3], pa.int32()), pa.array(columns[4], pa.int32()), pa.array(columns[5], pa.list_(span))],
                    [id_col, "license", "coverage", "start", "end", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scan, f"`{id_col}` {id_type}, license string, coverage double, start int, end int, spans array<struct<start: int, end: int>>")
