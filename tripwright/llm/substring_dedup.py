"""Removal of long byte strings that an earlier document has too, by suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.staging import staged
from tripwright.llm.suffix_array import common_prefixes, suffix_array
from tripwright.llm.text import mix, pieces, utf8

#: Bytes of an anchor: of all such strings in a window, that with the least hash decides on its shard.
ANCHOR = 8
#: Bytes of stretches that a shard takes in at once.
SHARD_PART = 1 << 24
_PLACE = np.uint64((1 << 31) - 1)


def _stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut the windows of `length` bytes into runs with the same anchor: (row, start, stop, anchor, hash).

    Equal windows have equal anchors at the same distance, whatever surrounds them.
    """
    n, span = len(data), length - ANCHOR + 1
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    grams = np.ndarray(n - ANCHOR + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
    least = (mix(grams) & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if span > width:
        least = np.minimum(least[: width - span], least[span - width:])
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(least)]
    start = np.flatnonzero(np.arange(len(least)) + length <= bounds[row + 1])
    anchor = (least[start] & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(new[1:], len(start)) - 1
    return row[start[new]], start[new], start[last] + length, anchor[new], (least[start[new]] >> np.uint64(31)).astype(np.int64)


def _gather(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    return data[np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)]


def _chunks(size: np.ndarray, most: int = 1 << 20) -> Iterator[slice]:
    """Stretches in turn, about `most` bytes at once, which bounds the memory of work on all of them."""
    cuts = np.searchsorted(np.cumsum(size), np.arange(most, size.sum() + most, most), "right")
    yield from (slice(a, b) for a, b in zip([0, *cuts[:-1]], [*cuts[:-1], len(size)], strict=True) if b > a)


def _repeated(keys: np.ndarray) -> np.ndarray:
    _, which, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[which] > 1


def _hashes(size: np.ndarray, data: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each stretch, which lie one after another in `data`."""
    power = np.cumprod(np.full(256, 0xD6E8FEB86659FD93, np.uint64))
    value, start = size.astype(np.uint64), np.cumsum(size) - size
    for part in _chunks(size):
        first = start[part] - start[part][0]
        own = data[start[part][0]: start[part][0] + size[part].sum()]
        value[part] += np.add.reduceat(mix(own + np.uint64(1)) * power[np.arange(len(own)) - np.repeat(first, size[part])], first)
    return value


class _Shard:
    """The stretches of a shard. Of equal ones the bytes are kept once, so that a very common passage takes little memory."""

    def __init__(self) -> None:
        self.copies: list[tuple[np.ndarray, ...]] = []  # doc, place and hash of every stretch
        self.hash, self.size, self.anchor, self.data = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint8)

    def add(self, doc: np.ndarray, at: np.ndarray, size: np.ndarray, anchor: np.ndarray, data: np.ndarray) -> None:
        value = _hashes(size, data)
        self.copies.append((doc, at, value))
        size, data = np.concatenate([self.size, size]), np.concatenate([self.data, data])
        self.hash, one = np.unique(np.concatenate([self.hash, value]), return_index=True)
        self.size, self.anchor, self.data = size[one], np.concatenate([self.anchor, anchor])[one], _gather(data, (np.cumsum(size) - size)[one], size[one])


def _repeats_of_shard(shard: _Shard, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(doc, start, stop) of the windows that also start in a smaller doc, joined within a stretch."""
    doc, at, value = map(np.concatenate, zip(*shard.copies, strict=True))
    which = np.searchsorted(shard.hash, value)
    del value
    first = np.cumsum(shard.size) - shard.size
    padded = np.append(shard.data, np.zeros(8, np.uint8))
    words = np.ndarray(len(shard.data) + 1, "<u8", padded, strides=(1,))
    # a window reaches half of what isn't anchor to the left of it, or to the right
    half = (length - ANCHOR) // 2
    likely = np.bincount(which, minlength=len(first)) > 1
    for offset in (-half, ANCHOR):
        inside = np.flatnonzero((shard.anchor + offset >= 0) & (shard.anchor + offset + half <= shard.size))
        place, key = first[inside] + shard.anchor[inside], words[first[inside] + shard.anchor[inside]]
        for i in [*range(0, half - 7, 8), half - 8]:
            key = mix(key) + words[place + offset + i]
        likely[inside[_repeated(key)]] = True
    if not likely.any():
        return
    kept = likely[which]
    doc, at, which = doc[kept], at[kept], (np.cumsum(likely) - 1)[which[kept]]

    # equal stretches are sorted once, for the smallest of their documents
    own_size, own_data = shard.size[likely], _gather(shard.data, first[likely], shard.size[likely])
    owner = np.full(len(own_size), np.iinfo(np.int64).max)
    np.minimum.at(owner, which, doc)
    begin = np.cumsum(own_size) - own_size

    # 1 ends a stretch and 0 the text; bytes follow
    text = np.ones(len(own_data) + len(own_size) + 1, np.int16)
    place = np.arange(len(own_data)) + np.repeat(np.arange(len(own_size)), own_size)
    text[place], text[-1] = own_data.astype(np.int16) + 2, 0
    stretch, offset = np.full(len(text), -1), np.zeros(len(text), np.int64)
    stretch[place], offset[place] = np.repeat(np.arange(len(own_size)), own_size), np.arange(len(own_data)) - np.repeat(begin, own_size)
    order = suffix_array(text, length)
    order = order[(stretch[order] >= 0) & (offset[order] + length <= own_size[stretch[order]])]
    packed = np.append(own_data, np.zeros(8, np.uint8))
    group = np.flatnonzero(~common_prefixes(packed, begin[stretch[order]] + offset[order], length))
    smallest = np.full(len(own_data), np.iinfo(np.int64).max)
    smallest[begin[stretch[order]] + offset[order]] = np.repeat(np.minimum.reduceat(owner[stretch[order]], group), np.diff(np.append(group, len(order))))

    for part in _chunks(own_size[which]):
        own_doc, own_at, begins, windows = doc[part], at[part], begin[which[part]], own_size[which[part]] - length + 1
        entry = np.repeat(np.arange(len(own_doc)), windows)
        step = np.arange(len(entry)) - np.repeat(np.cumsum(windows) - windows, windows)
        hit = np.flatnonzero(smallest[begins[entry] + step] < own_doc[entry])
        if len(hit):
            new = np.flatnonzero(np.append(True, (np.diff(hit) > 1) | (np.diff(entry[hit]) > 0)))
            last = np.append(new[1:], len(hit)) - 1
            yield own_doc[entry[hit[new]]], own_at[entry[hit[new]]] + step[hit[new]], own_at[entry[hit[last]]] + step[hit[last]] + length


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", shard_bytes: int = 1 << 21) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts in a document with a smaller id.

    Texts are taken as UTF-8 bytes, null as none. Strings are those of the input, they may
    overlap, and none crosses documents. Repeats within a document or among rows with the
    same id stay, and rows without an id are left as they are.

    1. A string's anchor is the substring of eight bytes in it with the least hash. Runs of strings with
       the same anchor travel together to the anchor's shard, so that equal strings meet.
    2. A shard keeps equal runs once, drops what can't repeat and sorts the rest in a suffix array; neighbours
       that share `length` bytes are one string, and its smallest document keeps it.
    3. The stretches to remove go to their documents, which are cut.

    Returns (id_col, n_bytes, n_removed, n_spans, kept), a row for each input row; n_spans counts
    maximal removed runs, kept is binary, as a cut may part a character.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, total // shard_bytes)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=5)
        for batch in batches:
            for piece in pieces(batch, "text", 1 << 22):
                data, bounds = utf8(piece["text"])
                row, start, stop, anchor, value = _stretches(data, bounds, length)
                by_shard = np.argsort(value % shards, kind="stable")
                row, start, stop, anchor, shard = row[by_shard], start[by_shard], stop[by_shard], anchor[by_shard], (value % shards)[by_shard]
                ids = np.asarray(piece["id"])
                out = {"shard": [], "n": [], "size": [], "places": [], "data": []}
                for a, b in zip(first := np.flatnonzero(np.diff(shard, prepend=-1)), np.append(first[1:], len(shard)), strict=True):
                    own = slice(a, b)
                    size = stop[own] - start[own]
                    places = b"".join([ids[row[own]].astype(np.int64).tobytes(), (start[own] - bounds[row[own]]).astype(np.int32).tobytes(),
                                       size.astype(np.uint8).tobytes(), (anchor[own] - start[own]).astype(np.uint8).tobytes()])
                    out["shard"].append(int(shard[a]))
                    out["n"].append(int(b - a))
                    out["size"].append(int(size.sum()))
                    out["places"].append(codec.compress(places, asbytes=True))
                    out["data"].append(codec.compress(_gather(data, start[own], size).tobytes(), asbytes=True))
                yield pa.RecordBatch.from_pydict(out, pa.schema([("shard", pa.int64()), ("n", pa.int64()), ("size", pa.int64()), ("places", pa.binary()), ("data", pa.binary())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, waiting = _Shard(), [[], [], [], [], []], 0
        for batch in batches:
            for i in range(len(batch)):
                n, size, places, data = (batch[name][i].as_py() for name in ("n", "size", "places", "data"))
                places = pa.decompress(places, n * 14, "zstd", asbytes=True)
                for part, (kind, a, b) in zip(parts, ((np.int64, 0, 8), (np.int32, 8, 12), (np.uint8, 12, 13), (np.uint8, 13, 14))):
                    part.append(np.frombuffer(places[a * n: b * n], kind).astype(np.int64))
                parts[4].append(np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), np.uint8))
                waiting += size
                if waiting > SHARD_PART:
                    shard.add(*map(np.concatenate, parts))
                    parts, waiting = [[], [], [], [], []], 0
        if waiting:
            shard.add(*map(np.concatenate, parts))
        for doc, start, stop in _repeats_of_shard(shard, length):
            yield pa.record_batch({"id": pa.array(doc, pa.int64()), "start": pa.array(start, pa.int32()), "stop": pa.array(stop, pa.int32())})

    dealt = texts.where("id is not null").mapInArrow(deal, "shard long, n long, size long, places binary, data binary")
    found = staged(dealt.groupBy("shard").applyInArrow(search, "id long, start int, stop int"), "repeats")
    cuts = found.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                data, bounds = utf8(piece["text"])
                spans = piece["cuts"].flatten()
                row = np.repeat(np.arange(len(piece)), np.asarray(piece["cuts"].value_lengths().fill_null(0)))
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, bounds[row] + np.asarray(spans.field("start")), 1)
                np.add.at(change, bounds[row] + np.asarray(spans.field("stop")), -1)
                gone = np.cumsum(change[:-1]) > 0
                start = gone & ~np.append(False, gone[:-1])[: len(gone)]
                start[bounds[:-1][np.diff(bounds) > 0]] |= gone[bounds[:-1][np.diff(bounds) > 0]]
                removed, runs = (np.diff(np.append(0, np.cumsum(x))[bounds]) for x in (gone, start))
                left = np.append(0, np.cumsum(np.diff(bounds) - removed)).astype(np.int32)
                kept = pa.Array.from_buffers(pa.binary(), len(piece), [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
                yield pa.RecordBatch.from_arrays([piece["id"], pa.array(np.diff(bounds)), pa.array(removed.astype(np.int64)), pa.array(runs.astype(np.int64)), kept],
                                                 [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(cuts, "id", "left").select("id", "text", "cuts").mapInArrow(
        cut, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary")
