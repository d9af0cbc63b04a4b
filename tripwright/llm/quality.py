"""A quality classifier: a factorisation machine over hashed words and structure statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tripwright.llm.text import pieces, utf8, words_of_bytes

#: Words share so many weights.
BUCKETS = 1 << 14

_BYTES = np.arange(256)
_CLASSES = np.stack([
    (_BYTES >= ord("A")) & (_BYTES <= ord("Z")),
    (_BYTES >= ord("a")) & (_BYTES <= ord("z")),
    (_BYTES >= ord("0")) & (_BYTES <= ord("9")),
    np.isin(_BYTES, list(b".,;:'\"()-")),
    np.isin(_BYTES, list(b"!?")),
    np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
    _BYTES == ord("\n"),
    _BYTES >= 128,
]).astype(np.float32)
#: Share of each class of bytes; log bytes, log words, bytes a word, share of distinct words.
STATISTICS = len(_CLASSES) + 4


@dataclass(frozen=True)
class Features:
    """Sparse rows: of row i the features index[first[i]:first[i + 1]] have these values."""

    index: np.ndarray
    value: np.ndarray
    first: np.ndarray


def features(column: pa.Array) -> Features:
    """Features of whole texts: STATISTICS numbers, then each word with one over their count.

    Every occurrence of a word is a feature of its own that shares its bucket's weights.
    Null and empty texts have the statistics alone.
    """
    data, bounds = utf8(column)
    found = words_of_bytes(data, bounds)
    n_bytes, n_words, n = np.diff(bounds), found.counts, len(column)
    stats = np.zeros((n, STATISTICS), np.float32)
    for i, members in enumerate(_CLASSES):
        total = np.concatenate([[0], np.cumsum(members[data], dtype=np.float64)])
        stats[:, i] = np.diff(total[bounds]) / np.maximum(n_bytes, 1)
    rows = found.row
    seen = np.sort((rows.astype(np.uint64) << np.uint64(40)) | (found.hash >> np.uint64(24)))
    new = np.ones(len(seen), bool)
    new[1:] = seen[1:] != seen[:-1]
    distinct = np.bincount((seen[new] >> np.uint64(40)).astype(np.int64), minlength=n)
    stats[:, -4:] = np.stack([np.log1p(n_bytes) / 10, np.log1p(n_words) / 10, n_bytes / np.maximum(n_words, 1) / 10,
                              distinct / np.maximum(n_words, 1)], axis=1)
    first = np.concatenate([[0], np.cumsum(n_words + STATISTICS)])
    index, value = np.empty(first[-1], np.int64), np.empty(first[-1], np.float32)
    at = first[:-1, None] + np.arange(STATISTICS)
    index[at], value[at] = np.arange(STATISTICS), stats
    at = np.arange(len(rows)) + (rows + 1) * STATISTICS
    index[at] = STATISTICS + (found.hash % np.uint64(BUCKETS)).astype(np.int64)
    value[at] = 1 / np.maximum(n_words, 1)[rows]
    return Features(index, value, first)


@dataclass
class FactorisationMachine:
    """Scores w0 + sum w_i x_i + sum over pairs <v_i, v_j> x_i x_j.

    The sum over pairs is half of (sum v_i x_i)^2 - sum (v_i x_i)^2, so that a
    score takes time in proportion to the features of a row.
    """

    bias: float
    linear: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def _standard(self, x: Features) -> np.ndarray:
        value = x.value.copy()
        at = x.first[:-1, None] + np.arange(STATISTICS)
        value[at] = (value[at] - self.centre) / self.spread
        return value

    def _terms(self, x: Features, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        moved = self.factors[x.index] * value[:, None]
        total = np.add.reduceat(moved, x.first[:-1])
        pairs = (total**2 - np.add.reduceat(moved**2, x.first[:-1])).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.linear[x.index] * value, x.first[:-1]) + pairs, total, moved

    def score(self, x: Features) -> np.ndarray:
        """The probability of label 1 for each row."""
        if len(x.first) == 1:
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self._terms(x, self._standard(x))[0].astype(np.float64), -30, 30)))


def fit(rows: list[tuple[Features, np.ndarray]], rank: int = 8, epochs: int = 12, rate: float = 0.02,
        decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Fit by Adam on the log loss; each item of rows is a batch with its 0/1 labels."""
    size = STATISTICS + BUCKETS
    stats = np.concatenate([x.value[x.first[:-1, None] + np.arange(STATISTICS)] for x, _ in rows])
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(size, np.float32), rng.normal(0, 0.05, (size, rank)).astype(np.float32),
                                 stats.mean(axis=0), stats.std(axis=0) + 1e-3)
    share = np.clip(np.concatenate([y for _, y in rows]).mean(), 0.01, 0.99)
    model.bias = float(np.log(share / (1 - share)))
    weights = np.concatenate([model.linear[:, None], model.factors], axis=1)
    mean, square, step = np.zeros_like(weights), np.zeros_like(weights), 0
    values = [model._standard(x) for x, _ in rows]
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            (x, y), value = rows[i], values[i]
            raw, total, moved = model._terms(x, value)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y) / len(y)
            row = np.repeat(np.arange(len(y)), np.diff(x.first))
            pull = (error[row] * value)[:, None] * np.concatenate([np.ones((len(row), 1), np.float32), total[row] - moved], axis=1)
            slope = np.stack([np.bincount(x.index, pull[:, k], size) for k in range(rank + 1)], axis=1) + decay * weights
            step += 1
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weights -= (rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
            model.linear, model.factors = weights[:, 0], weights[:, 1:]
            model.bias -= rate * float(error.sum())
    return model


def _joined(rows: list[Features]) -> Features:
    first = np.concatenate([[0], np.cumsum([len(x.index) for x in rows])])
    return Features(np.concatenate([x.index for x in rows]), np.concatenate([x.value for x in rows]), first)


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_rows: int = 6000, batch_terms: int = 1 << 17) -> FactorisationMachine:
    """Fit the classifier on at most `max_rows` labelled documents, picked by the hash of their id.

    Rows without id or label aren't used; of an id's labels the largest counts. With no
    labelled document at all, every score is one half. Documents are learned from in the order of that hash, in
    batches of about batch_terms features, so the partitions of the tables don't matter.
    """
    picked = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("float").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(picked), "_id")
            .select(F.xxhash64("_id").alias("_key"), "_label", "_text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "_text", 1 << 19):
                x = features(piece["_text"])
                spans = list(zip(x.first[:-1], x.first[1:]))
                yield pa.RecordBatch.from_pydict({
                    "key": piece["_key"], "label": piece["_label"],
                    "places": pa.array([x.index[i:j].astype(np.uint16).tobytes() for i, j in spans], pa.binary()),
                    "value": pa.array([x.value[i:j].tobytes() for i, j in spans], pa.binary())})

    found = sorted(rows.mapInArrow(extract, "key long, label float, places binary, value binary").collect(), key=lambda r: (r.key, r.places, r.value))
    if not found:
        size = STATISTICS + BUCKETS
        return FactorisationMachine(0.0, np.zeros(size, np.float32), np.zeros((size, 1), np.float32), np.zeros(STATISTICS), np.ones(STATISTICS))
    sizes = np.array([len(r.places) // 2 for r in found])
    batch_of = (np.cumsum(sizes) - sizes) // batch_terms
    batches = []
    for batch in np.unique(batch_of):
        part = [found[i] for i in np.flatnonzero(batch_of == batch)]
        texts = [Features(np.frombuffer(r.places, np.uint16).astype(np.int64), np.frombuffer(r.value, np.float32), np.array([0])) for r in part]
        batches.append((_joined(texts), np.array([r.label for r in part], np.float32)))
    return fit(batches)


def score_quality(docs: DataFrame, model: FactorisationMachine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """docs with the probability that a document is of good quality, from its whole text alone.

    Null and empty texts are scored by their statistics, which are those of no text. A
    column called score_col is replaced.
    """
    docs = docs.drop(score_col)
    at = docs.columns.index(text_col)
    schema = StructType([*docs.schema, StructField(score_col, DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text_col, 1 << 19):
                found = pa.array(model.score(features(piece.column(at))), pa.float64())
                yield pa.RecordBatch.from_arrays([*piece.columns, found], [*piece.schema.names, score_col])

    return docs.mapInArrow(score, schema)
