"""Benchmark passages in documents: search in a latent space, then alignment and an answer check."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from tripwright.llm.staging import unused
from tripwright.llm.text import Words, pieces, words

#: Words share so many dimensions of the term space; the latent space has RANK of its directions.
TERMS, RANK = 1 << 13, 32
#: Passages of so many words are what the space is fitted on.
PASSAGE = 32
#: Bytes of text worked on at once.
PIECE = 1 << 19


def _term_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(51)).astype(np.int64)


def _term(found: Words) -> np.ndarray:
    return _term_of(found.hash)


def _summed(docs: DataFrame, text_col: str, shape: tuple[int, int], add: Callable[[np.ndarray, Words], None], parts: int = 64) -> np.ndarray:
    """The sum over all texts of what `add` adds to an array of this shape.

    Tasks add up their texts, and what they found is summed by stretches of rows, so that
    the driver gets one array whatever the number of tasks.
    """
    rows = shape[0] // parts

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.float32)
        for batch in batches:
            for piece in pieces(batch, "text", PIECE):
                add(total, words(piece["text"]))
        yield pa.RecordBatch.from_arrays([
            pa.array(range(parts), pa.int32()), pa.array([total[i * rows: (i + 1) * rows].tobytes() for i in range(parts)], pa.binary())], ["part", "sum"])

    def merge(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.float32).astype(np.float64) for x in table["sum"])
        return pa.table({"part": table["part"][:1], "sum": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    found = texts.mapInArrow(collect, "part int, sum binary").groupBy("part").applyInArrow(merge, "part int, sum binary").collect()
    out = np.zeros(shape, np.float64)
    for r in found:
        out[r["part"] * rows: (r["part"] + 1) * rows] = np.frombuffer(r["sum"], np.float32).reshape(rows, -1)
    return out


def latent_space(docs: DataFrame, text_col: str = "text", seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Inverse document frequencies of the terms, and weights that take terms to latent coordinates.

    Terms are weighted by their inverse document frequency over all documents. The
    space is that of the leading singular vectors of the weighted counts of passages: one
    pass multiplies a random test matrix by A'A, which gives the leading directions and
    their strengths (Nystroem's formula). Directions are scaled to equal strength. The
    passages are those of all documents; a text that many documents share counts once, so
    that it doesn't take over the space.
    """

    def count(total: np.ndarray, found: Words) -> None:
        term = _term(found)
        order = np.argsort(term.astype(np.uint16), kind="stable")  # a radix sort; rows stay in order within a term
        term, row = term[order], found.row[order]
        new = (np.diff(term, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0)
        total[:, 0] += np.bincount(term[new], minlength=TERMS)

    frequency = _summed(docs, text_col, (TERMS, 1), count)[:, 0]
    n = docs.count()
    idf = np.log((n + 1) / (frequency + 1)).astype(np.float32) + np.float32(0.01)
    test = np.random.default_rng(seed).normal(size=(TERMS, RANK)).astype(np.float32)
    weighted = np.concatenate([test * idf[:, None], np.zeros((1, RANK), np.float32)])  # the last row stands for no word

    def multiply(total: np.ndarray, found: Words) -> None:
        if not len(found.hash):
            return
        term = _term(found)
        first = np.unique(np.concatenate([np.arange(a, b, PASSAGE) for a, b in zip(found.first[:-1], found.first[1:], strict=True)]).astype(np.int64))
        length = np.diff(np.append(first, len(term)))
        norm = np.add.reduceat(idf[term] ** 2, first)
        image = np.zeros((len(first), RANK), np.float32)
        for i in range(PASSAGE):  # the i-th words of all passages at once
            image += weighted[np.where(i < length, term[np.minimum(first + i, len(term) - 1)], TERMS)]
        passage = np.repeat(np.arange(len(first)), length)
        for i, direction in enumerate(np.ascontiguousarray((image / norm[:, None]).T)):
            total[:, i] += np.bincount(term, direction[passage], TERMS) * idf

    image = _summed(docs.select(F.col(text_col).cast("string").alias("text")).distinct(), "text", (TERMS, RANK), multiply)
    shift = 1e-6 * np.linalg.norm(image) + 1e-12
    image += shift * test
    core = test.T.astype(np.float64) @ image
    root = np.linalg.cholesky((core + core.T) / 2 + 1e-9 * np.trace(core) * np.eye(RANK))
    vectors, strengths, _ = np.linalg.svd(np.linalg.solve(root, image.T).T, full_matrices=False)
    # few or uniform texts span fewer directions; the rest would be noise
    return idf, (idf[:, None] * vectors * np.where(strengths > 0.01 * strengths[0], 1 / strengths, 0)).astype(np.float32)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with a row of its table in the bits of one integer."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    left = full = (1 << len(a)) - 1
    for word in b.tolist():
        if here := left & places.get(word, 0):
            left = (left + here | left - here) & full
    return len(a) - left.bit_count()


@dataclass(frozen=True)
class Item:
    """A benchmark item: its words and those of its answer, hashed."""

    id: object
    words: np.ndarray
    answer: np.ndarray


def _items(rows: list) -> list[Item]:
    """Items with words.

    Without an answer of its own, an item's last sentence is taken for it. If that has
    fewer than three words or more than half of the item's, its last five words are, or half of a short item.
    """
    out = []
    for r in rows:
        answer = r["answer"]
        if answer is None:
            answer = re.split(r"(?<=[.!?])\s+", r["text"].strip())[-1]
            every = r["text"].split()
            if not 3 <= len(answer.split()) <= len(every) / 2:
                answer = " ".join(every[-min(5, -(-len(every) // 2)):])
        text, last = words(pa.array([r["text"], answer])).hash, words(pa.array([answer])).hash
        text = text[: len(text) - len(last)] if len(last) else text
        if len(text):
            out.append(Item(r["id"], text, last))
    return out


class _Search:
    """Finds the items of one block in documents."""

    def __init__(self, items: list[Item], idf: np.ndarray, space: np.ndarray, cosine: float, copied: float, reworded: float):
        self.items, self.space, self.cosine, self.copied, self.reworded = items, space, cosine, copied, reworded
        self.length = np.array([len(x.words) for x in items], int)
        #: A passage may be longer than its item by a quarter and by the answer.
        self.reach = self.length + self.length // 4 + np.array([len(x.answer) for x in items], int)
        #: The rarer words of each item, in one list by word, and how many of them no accepted passage can lack.
        rare, least = [], []
        for x in items:
            word, first, n = np.unique(x.words, return_index=True, return_counts=True)
            order = np.argsort(-idf[_term_of(x.words[first])], kind="stable")
            covered = np.cumsum(n[order])
            last = int(np.searchsorted(covered, (1 - 0.6 * reworded) * len(x.words)))
            rare.append(word[order[: last + 1]])
            least.append(max(1, int(np.ceil(reworded * len(x.words) - 1e-9)) - len(x.words) + int(covered[last])))
        self.least = np.array(least, int)
        word, item = np.concatenate([np.zeros(0, np.uint64), *rare]), np.repeat(np.arange(len(items)), np.array([len(r) for r in rare], int))
        order = np.argsort(word, kind="stable")
        self.rare_word, self.rare_item = word[order], item[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[word & np.uint64((1 << 20) - 1)] = True

    def rare_places(self, hashes: np.ndarray) -> np.ndarray:
        """item * len(hashes) + place, sorted, for each place with one of the item's rarer words."""
        near = np.flatnonzero(self.maybe[hashes & np.uint64((1 << 20) - 1)])
        low, high = (np.searchsorted(self.rare_word, hashes[near], side) for side in ("left", "right"))
        n = high - low
        entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        return np.sort(self.rare_item[entry] * len(hashes) + np.repeat(near, n))

    def verify(self, item: Item, text: np.ndarray) -> tuple[float, bool] | None:
        """Share of the item's words found in order, and whether its answer is there."""
        share = common_subsequence(item.words, text) / len(item.words)
        if share < self.reworded:
            return None
        answer = not len(item.answer) or common_subsequence(item.answer, text) >= 0.8 * len(item.answer)
        return (share, answer) if share >= self.copied or answer else None

    def likely(self, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, item, place) wherever enough of an item's rarer words stand close together."""
        rare = self.rare_places(found.hash)
        item, place = np.divmod(rare, len(found.hash))
        last = np.arange(len(rare)) + self.least[item] - 1
        inside = np.flatnonzero(last < len(rare))
        last = last[inside]
        near = (item[last] == item[inside]) & (place[last] - place[inside] < self.reach[item[inside]])
        start, stop, item = place[inside[near]], place[last[near]], item[inside[near]]
        row = np.searchsorted(found.first, start, "right") - 1
        whole = stop < found.first[row + 1]
        row, item, middle = row[whole], item[whole], (start + stop)[whole] // 2
        # one place stands for those less than an eighth of the item away
        cell = middle // np.maximum(1, self.length[item] // 8)
        new = (np.diff(cell, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0)
        return row[new], item[new], middle[new]

    def near(self, item: Item, text: np.ndarray) -> float:
        """Cosine between the latent directions of an item and a text."""
        a, b = (self.space[_term_of(x)].sum(axis=0) for x in (item.words, text))
        return float(a @ b / max(np.linalg.norm(a) * np.linalg.norm(b), 1e-18))

    def find(self, found: Words) -> list[dict[int, tuple[float, float, bool]]]:
        """For each row the items it holds: cosine, share and answer of the best place."""
        out: list[dict] = [{} for _ in found.counts]
        if not len(found.hash) or not self.items:
            return out
        for r, i, middle in zip(*(x.tolist() for x in self.likely(found)), strict=True):
            best = out[r].get(i, (0, 0, False))
            if best[1] >= self.copied and best[2]:
                continue
            item, length = self.items[i], int(self.length[i])
            half, reach = -(-length // 2), int(self.reach[i]) + length // 8
            first, end = int(found.first[r]), int(found.first[r + 1])
            near = self.near(item, found.hash[max(first, middle - half): min(end, middle + half)])
            if near < self.cosine:
                continue
            seen = self.verify(item, found.hash[max(first, middle - reach): min(end, middle + reach + 1)])
            if seen and seen > best[1:]:
                out[r][i] = near, *seen
        return out


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
    answer_col: str | None = None, out_col: str = "leaks", cosine: float = 0.2, copied: float = 0.8, reworded: float = 0.5, block_items: int = 2000,
) -> DataFrame:
    """docs with the benchmark items that each whole text holds, word for word or reworded.

    All documents' passages span a latent space (latent_space()). Windows as long as an item are candidates
    if the cosine between their direction and the item's is at least `cosine`. A candidate counts if it has `copied`
    of the item's words in order, or `reworded` of them and also the answer. Directions are only worked out
    where so many of the item's rarer words stand close together as every such passage has that is up to a
    quarter longer than the item. The benchmark goes to the tasks in blocks of about `block_items` items, one after another.

    out_col is an array of (item_id, cosine, share, answer), replaced if it exists, and empty for
    null and empty texts. Items without words match nothing; repeated items are items like others.
    """
    docs = docs.drop(out_col)
    at, base = docs.columns.index(text_col), docs
    id_type = benchmark.schema[item_id_col].dataType
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"), answer.alias("answer"))
    blocks = -(-items.count() // block_items)
    kind = _parse_datatype_string(f"array<struct<item_id: {id_type.simpleString()}, cosine: double, share: double, answer: boolean>>")
    leak_type = to_arrow_type(kind)
    found_cols = unused(docs, *[f"_leaks_{i}" for i in range(blocks)])
    idf, space = latent_space(base, text_col) if blocks else (None, None)
    for block, name in enumerate(found_cols):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id").collect()
        search = _Search(_items(own), idf, space, cosine, copied, reworded)

        def scan(batches: Iterator[pa.RecordBatch], search=search, name=name) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch, text_col, PIECE):
                    leaks = [[{"item_id": search.items[i].id, "cosine": c, "share": s, "answer": a} for i, (c, s, a) in sorted(x.items())]
                             for x in search.find(words(piece.column(at)))]
                    yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(leaks, leak_type)], [*piece.schema.names, name])

        docs = docs.mapInArrow(scan, StructType([*docs.schema, StructField(name, kind)]))
    leaks = F.concat(*found_cols) if found_cols else F.array().cast(kind)
    return docs.select(*base.columns, leaks.alias(out_col))
