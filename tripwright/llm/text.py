"""Words and shingles of whole texts, computed on the bytes of Arrow batches.

A word is a maximal run of characters outside space and tab to carriage return.
All these are ASCII, so that the UTF-8 bytes can be cut without decoding them.
Words are compared with the letters A to Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The characters between words, as a character class for regular expressions.
SPACES = r"\x20\x09-\x0D"

_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        both = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            both.append(np.cumprod(p, dtype=np.uint64))
        _powers = tuple(both)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each row; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]: bounds[-1]], bounds - bounds[0]


def pieces(batch: pa.RecordBatch, text_col: str, max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that a piece holds about max_bytes of text, or one longer row.

    Bounds the memory of array work whatever the size of Arrow batches.
    """
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[text_col]), 0), np.int64)
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > max_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(size)
    if len(sizes) > start:
        yield batch.slice(start)


@dataclass(frozen=True)
class Words:
    """The words of some rows, in order: byte bounds, hash, and where each row's words begin."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def words(column: pa.Array, word_chars: np.ndarray | None = None) -> Words:
    """Find and hash the words of every row.

    word_chars: which bytes make words, where other than all but white space.
    """
    data, bounds = utf8(column)
    return words_of_bytes(data, bounds, word_chars)


def words_of_bytes(data: np.ndarray, bounds: np.ndarray, word_chars: np.ndarray | None = None) -> Words:
    """As words(), of rows given as bytes and offsets."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = (data != 0x20) & (data - np.uint8(0x09) >= 5) if word_chars is None else word_chars[data]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    start = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    end = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    # a word's hash is a difference of prefix sums, shifted back to the start of the text
    power, inverse = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    sums[1:] = data + ((data - np.uint8(ord("A")) < 26).view(np.uint8) << np.uint8(5))
    sums[1:] += np.uint64(1)
    sums[1:] *= power[:n]
    np.cumsum(sums, out=sums)
    hashes = mix((sums[end] - sums[start]) * inverse[start])
    return Words(start, end, hashes, np.searchsorted(start, bounds))


def shingles(found: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of k consecutive words, and where each row's shingles begin.

    A row with 1 to k - 1 words has one shingle of all its words; one without
    words has none. Repeated shingles stay.
    """
    counts = found.counts
    n = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], n)
    length = np.repeat(np.minimum(counts, k), n)
    out = length.astype(np.uint64)
    for i in range(k):
        word = found.hash[np.minimum(at + i, max(len(found.hash) - 1, 0))]
        out = np.where(i < length, out * np.uint64(0xD6E8FEB86659FD93) + word, out)
    return mix(out), first
