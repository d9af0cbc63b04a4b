"""A toxicity classifier: a factorisation machine over the hashed terms of a text.

Each term has a weight of its own and a short vector; the product of two terms'
vectors says what they mean together. So an insult can count for more beside the
mention of a group than both do apart, which a sum of weights can't express.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tripwright.llm.staging import staged
from tripwright.llm.text import pieces, words

#: Terms are told apart by so many hash values.
BUCKETS = 1 << 18

_BYTES = np.arange(256)
#: Letters, digits and all bytes of other than ASCII characters make terms.
_TERM_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in _BYTES])


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of whole texts, as ascending rows and a hash for each; null has none."""
    found = words(column, _TERM_BYTES)
    both = np.unique(found.row * BUCKETS + (found.hash % np.uint64(BUCKETS)).astype(np.int64))
    return both // BUCKETS, both % BUCKETS


@dataclass
class ToxicityModel:
    """Scores bias + sum of weights + sum over pairs <v_i, v_j> of the known terms in a text.

    The sum over pairs is half of (sum v_i)^2 - sum v_i^2, so a score takes time in
    proportion to the terms of a text.
    """

    known: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def present(self, column: pa.Array) -> np.ndarray:
        """Which known terms each text has, one row a text."""
        place = np.full(BUCKETS, -1)
        place[self.known] = np.arange(len(self.known))
        row, term = terms(column)
        out = np.zeros((len(column), len(self.known)))
        seen = place[term] >= 0
        out[row[seen], place[term[seen]]] = 1
        return out

    def raw(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.factors) ** 2).sum(axis=1) - x @ (self.factors**2).sum(axis=1)
        return self.bias + x @ self.linear + pairs / 2

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for rows as present() gives them."""
        return 1 / (1 + np.exp(-np.clip(self.raw(x), -30, 30)))


def fit(known: np.ndarray, x: np.ndarray, y: np.ndarray, share: float, rank: int = 4, steps: int = 500,
        rate: float = 0.03, decay: float = 3e-4, seed: int = 1) -> ToxicityModel:
    """Fit by Adam on the log loss of all rows at once, so that their order doesn't matter.

    x: which known terms each row has; y: its label; share: of label 1, where the bias starts.
    """
    model = ToxicityModel(known, float(np.log(share / (1 - share))), np.zeros(len(known)),
                          np.random.default_rng(seed).normal(0, 0.05, (len(known), rank)))
    if not len(known) or not len(y):
        return model
    weights = np.concatenate([[model.bias], model.linear, model.factors.ravel()])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        error = (model.score(x) - y) / len(y)
        seen = x.T @ error
        pull = x.T @ (error[:, None] * (x @ model.factors)) - seen[:, None] * model.factors
        slope = np.concatenate([[error.sum()], seen + decay * model.linear, (pull + decay * model.factors).ravel()])
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope**2 - square)
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        model.bias, model.linear = float(weights[0]), weights[1: len(known) + 1]
        model.factors = weights[len(known) + 1:].reshape(-1, rank)
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   max_rows: int = 8000, max_terms: int = 1024, least: float = 3.0) -> ToxicityModel:
    """Fit the classifier on at most `max_rows` labelled documents, picked by the hash of their id.

    The model knows the terms whose share of label 1 is at least `least` standard errors from
    that of all these documents, the `max_terms` most telling ones. The result doesn't depend
    on how the tables are partitioned.

    Rows without id or label aren't used; of an id's labels the largest counts. With no
    label at all, or only one kind, all texts have the same score.
    """
    label = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("_label"))
             .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "_text"):
                row, term = terms(piece["_text"])
                first = pa.array(np.searchsorted(row, np.arange(len(piece) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([piece["_key"], piece["_label"], pa.ListArray.from_arrays(first, pa.array(term, pa.int32()))],
                                                 ["_key", "_label", "_terms"])

    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(label), "_id")
            .select(F.xxhash64("_id").alias("_key"), "_label", "_text"))
    rows = staged(rows.mapInArrow(extract, "_key long, _label int, _terms array<int>"), "labelled-terms")
    n, positive = rows.agg(F.count("*"), F.coalesce(F.sum("_label"), F.lit(0))).first()
    share = float(np.clip(positive / max(n, 1), 0.01, 0.99))
    # half a document is added to the variance, so that a single one never makes a term telling
    apart = (F.sum("_label") - F.count("*") * share) / F.sqrt(F.count("*") * share * (1 - share) + 0.5)
    telling = (rows.select("_label", F.explode("_terms").alias("_term")).groupBy("_term").agg(F.abs(apart).alias("_apart"))
               .where(F.col("_apart") >= least).orderBy(F.desc("_apart"), "_term").limit(max_terms))
    known = np.array(sorted(r._term for r in telling.collect()), int)
    seen = F.array_sort(F.array_intersect("_terms", F.lit(known.tolist()).cast("array<int>")))
    sample = rows.select("_key", "_label", seen.alias("_seen")).orderBy("_key", "_label", "_seen").limit(max_rows).collect()
    x = np.zeros((len(sample), len(known)))
    for i, r in enumerate(sample):
        x[i, np.searchsorted(known, r._seen)] = 1
    return fit(known, x, np.array([r._label for r in sample], float), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """docs with the probability that a document is toxic, from its whole text alone.

    Null and empty texts have the score of a text without any known term. A column called
    score_col is replaced.
    """
    docs = docs.drop(score_col)
    at = docs.columns.index(text_col)
    schema = StructType([*docs.schema, StructField(score_col, DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text_col):
                found = pa.array(model.score(model.present(piece.column(at))), pa.float64())
                yield pa.RecordBatch.from_arrays([*piece.columns, found], [*piece.schema.names, score_col])

    return docs.mapInArrow(score, schema)
