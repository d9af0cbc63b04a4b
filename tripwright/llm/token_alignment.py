"""Which tokens of two tokenizers cover the same text, and how often they do so in a corpus.

A text's tokens are cut into groups wherever tokens of both tokenizers end at the same
byte. All tokens of one side of a group are linked with all of the other.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.staging import staged
from tripwright.llm.text import pieces

#: A single space between a character and a letter: both tokenizers start a token here, whatever is around.
_CUT = re.compile(r"(?<=\S) (?=[^\W\d_])")


#: How a byte-level BPE cuts a text before it merges bytes within each part.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokens:
    """A byte-level BPE vocabulary, from the text of its JSON file. Special tokens are ordinary text."""

    def __init__(self, file: bytes) -> None:
        from tiktoken import Encoding

        described = json.loads(file)
        special = {token["id"] for token in described["added_tokens"]}
        # printable characters stand for their own byte, the characters from 256 on for the other bytes in order
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(own)))}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in described["model"]["vocab"].items() if i not in special}
        self.bytes = [b""] * (max(ranks.values(), default=0) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        # ids are in the order of merges, so they serve as ranks
        self._encoding = Encoding("byte-level", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Tokens of a text that begins with a space."""
        return self._encoding.encode_ordinary(text)


class PieceTokens:
    """A sentence-piece vocabulary with byte fallback, from its model file."""

    def __init__(self, file: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self._tokenizer = SentencePieceProcessor(model_proto=file)
        self.bytes = []
        for i in range(self._tokenizer.get_piece_size()):
            piece = self._tokenizer.id_to_piece(i)
            self.bytes.append(bytes([int(piece[3:5], 16)]) if self._tokenizer.is_byte(i) else piece.replace("▁", " ").encode())

    def encode(self, text: str) -> list[int]:
        """Tokens of a text that begins with a space, which the tokenizer puts there itself."""
        return self._tokenizer.encode(text[1:])


def parts(text: str, size: int = 1 << 18) -> Iterator[str]:
    """Cut a text into parts of about `size` characters whose tokens are those of the whole text.

    Both tokenizers work on a part at a time, so the memory they need doesn't grow with a text.
    """
    start = 0
    while (cut := _CUT.search(text, start + size)) is not None:
        yield text[start: cut.start()]
        start = cut.start()
    yield text[start:]


def groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side are in each group, from the byte offsets where tokens end."""
    a_at, b_at = (dict(zip(ends.tolist(), range(1, len(ends) + 1))) for ends in (a_ends, b_ends))
    shared = list(filter(b_at.__contains__, a_at))  # in ascending order, as a_at's keys are
    return tuple(np.diff(np.fromiter(map(at.__getitem__, shared), np.int64, len(shared)), prepend=0) for at in (a_at, b_at))


def linked(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of all linked tokens: in each group every token of a with every token of b."""
    a_group = np.repeat(np.arange(len(a_sizes)), a_sizes)
    times = b_sizes[a_group]
    b_first = np.cumsum(b_sizes) - b_sizes
    before = np.cumsum(times) - times
    return np.repeat(np.arange(len(a_group)), times), np.arange(times.sum()) + np.repeat(b_first[a_group] - before, times)


class Aligner:
    """Two vocabularies and the tables that aligning needs of them."""

    def __init__(self, byte_file: bytes, piece_file: bytes) -> None:
        self.a, self.b = ByteTokens(byte_file), PieceTokens(piece_file)
        self.a_length, self.b_length = (np.array([len(t) for t in side.bytes]) for side in (self.a, self.b))

    @cached_property
    def _written(self) -> np.ndarray:
        """Each id with what follows it: a comma within a side, a bar after side a, a semicolon after a group."""
        a, b = range(len(self.a.bytes)), range(len(self.b.bytes))
        return np.array([*(f"{i}," for i in a), *(f"{i}|" for i in a), *(f"{i}," for i in b), *(f"{i};" for i in b)], object)

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of a space and the text; none for an empty text and one that a side can't give back."""
        ids = [], []
        for part in parts(f" {text}") if text else ():
            data = part.encode()
            for side, out in zip((self.a, self.b), ids):
                found = side.encode(part)
                if b"".join(map(side.bytes.__getitem__, found)) != data:
                    return np.zeros(0, np.int64), np.zeros(0, np.int64)
                out += found
        return np.array(ids[0], np.int64), np.array(ids[1], np.int64)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens of each side are in each group."""
        return groups(np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b]))

    def digest(self, a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> str:
        """SHA-256 of the groups as a1,a2|b1;a3|b2,b3; that of no tokens is empty."""
        if not len(a):
            return ""
        n_a, n_b = len(self.a.bytes), len(self.b.bytes)
        a_end, b_end = np.cumsum(a_sizes), np.cumsum(b_sizes)
        out = np.empty(len(a) + len(b), np.int64)
        a_written, b_written = a.copy(), 2 * n_a + b
        a_written[a_end - 1] += n_a
        b_written[b_end - 1] += n_b
        out[np.arange(len(a)) + np.repeat(b_end - b_sizes, a_sizes)] = a_written
        out[np.arange(len(b)) + np.repeat(a_end, b_sizes)] = b_written
        return sha256("".join(self._written[out].tolist())[:-1].encode()).hexdigest()


@lru_cache(maxsize=1)
def _aligner(byte_file: bytes, piece_file: bytes) -> Aligner:
    return Aligner(byte_file, piece_file)


def read_file(df: DataFrame, path: str) -> bytes:
    """A small file's content, from the machine that starts the job or from the cluster's file system."""
    try:
        with open(path, "rb") as file:
            return file.read()
    except FileNotFoundError:
        return bytes(df.sparkSession.read.format("binaryFile").load(path).first().content)


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text",
                 block_bytes: int = 1 << 22) -> DataFrame:
    """For each document, how its tokens of two tokenizers are linked, and how usual those links are.

    byte_path, piece_path: the vocabulary files, a byte-level BPE in JSON (a) and a
    sentence-piece model (b). A pair's count is the number of documents in which two ids are linked.
    Returns id_col, n_a, n_b (tokens), n_groups, n_links, n_best (links whose count is the
    highest of their id of a), count_sum (over all links) and groups_sha256.

    Null and empty texts, and those whose tokens don't give the text back, have no tokens:
    zeros and an empty digest. Every row counts as a document, repeated ones too.

    Documents are encoded once, in blocks of about block_bytes. Only a block's
    distinct pairs are shuffled to be counted, so the commonest pair brings one row from each block, not
    one from each document.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((read_file(docs, byte_path), read_file(docs, piece_path)))
    id_type = docs.schema[id_col].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(*files.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in pieces(batch, "_text", block_bytes):
                rows, pairs, digests = [], [], []
                for text in piece["_text"]:
                    a, b = aligner.tokens(text.as_py())
                    a_sizes, b_sizes = aligner.align(a, b)
                    at_a, at_b = linked(a_sizes, b_sizes)
                    rows.append((len(a), len(b), len(a_sizes), len(at_a)))
                    pairs.append(np.unique(a[at_a] << 32 | b[at_b], return_counts=True))
                    digests.append(aligner.digest(a, b, a_sizes, b_sizes))
                known, place, n_docs = np.unique(np.concatenate([p for p, _ in pairs]), return_inverse=True, return_counts=True)
                first = pa.array(np.cumsum([0] + [len(p) for p, _ in pairs]), pa.int32())
                listed = lambda values: pa.ListArray.from_arrays(first, pa.array(values.astype(np.int32)))
                held = pa.RecordBatch.from_pydict(
                    {"_id": piece["_id"]} | {name: pa.array(column, pa.int64()) for name, column in zip(_COUNTS, zip(*rows))}
                    | {"groups_sha256": pa.array(digests, pa.string()), "pair": listed(place), "times": listed(np.concatenate([n for _, n in pairs]))})
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, held.schema) as writer:
                    writer.write_batch(held)
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block], pa.int64()), "pair": pa.array([known], pa.list_(pa.int64())),
                    "n_docs": pa.array([n_docs], pa.list_(pa.int64())), "held": pa.array([sink.getvalue().to_pybytes()], pa.binary())})
                block += 1

    encoded = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInArrow(
        encode, "block long, pair array<long>, n_docs array<long>, held binary")
    blocks = staged(encoded, "aligned-tokens")
    pairs = (blocks.select("block", F.posexplode(F.arrays_zip("pair", "n_docs")).alias("place", "both"))
             .select("block", "place", "both.pair", F.sum("both.n_docs").over(Window.partitionBy("both.pair")).alias("count")))
    pairs = staged(pairs, "token-pairs")
    # one row for each id of a vocabulary
    best = pairs.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("best"))
    pairs = pairs.join(F.broadcast(best), F.shiftright("pair", 32) == F.col("a")).select(
        "block", "place", "count", (F.col("count") == F.col("best")).alias("best"))

    def look_up(block: pa.Table, counts: pa.Table) -> pa.Table:
        with pa.ipc.open_stream(block["held"][0].as_buffer()) as reader:
            held = reader.read_all().combine_chunks()
        order = np.argsort(counts["place"].to_numpy())
        links, first = held["pair"].chunk(0), held["pair"].chunk(0).offsets.to_numpy()
        pair, times = links.values.to_numpy(), held["times"].chunk(0).values.to_numpy()
        for name, value in (("n_best", counts["best"].to_numpy().astype(np.int64)), ("count_sum", counts["count"].to_numpy())):
            total = np.concatenate([[0], np.cumsum(value[order][pair] * times)]) if len(pair) else np.zeros(1, np.int64)
            held = held.append_column(name, pa.array(np.diff(total[first]), pa.int64()))
        return held.select(["_id", *_COUNTS, "n_best", "count_sum", "groups_sha256"])

    longs = ", ".join(f"{name} long" for name in [*_COUNTS, "n_best", "count_sum"])
    return (blocks.select("block", "held").groupBy("block").cogroup(pairs.groupBy("block"))
            .applyInArrow(look_up, f"_id {id_type.simpleString()}, {longs}, groups_sha256 string").withColumnRenamed("_id", id_col))
