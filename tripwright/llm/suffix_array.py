"""Suffix arrays by induced sorting, one character's bucket at a time on whole arrays."""

from __future__ import annotations

import numpy as np


def _append(order: np.ndarray, found: np.ndarray, chars: np.ndarray, edge: np.ndarray, step: int) -> None:
    """Put suffixes into their characters' buckets, in turn, from each bucket's edge on."""
    by_char = np.argsort(chars, kind="stable")
    n = np.bincount(chars, minlength=len(edge))
    rank = np.arange(len(found)) - np.repeat(np.cumsum(n) - n, n)
    at = edge[chars[by_char]]
    order[at + rank if step > 0 else at - 1 - rank] = found[by_char]
    edge += step * n


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sort all suffixes, given the leftmost-smaller ones in order.

    first: where each character's bucket begins, and the end of the last. Suffixes larger than
    their right neighbour follow from those before them, left to right; the smaller
    ones from those behind them, right to left.
    """
    order = np.full(len(text), -1, np.int64)
    seed_chars = text[seeds]
    seeds_of = np.searchsorted(seed_chars, np.arange(len(first)))
    head, tail = first[:-1].copy(), first[1:].copy()

    def follow(batch: np.ndarray, kind: np.ndarray, edge: np.ndarray, step: int) -> None:
        left = batch[batch > 0] - 1
        left = left[kind[left]]
        if len(left):
            _append(order, left, text[left], edge, step)

    larger = ~smaller
    for c in range(len(head)):
        done = first[c]
        while done < head[c]:
            batch, done = order[done: head[c]], head[c]
            follow(batch, larger, head, 1)
        follow(seeds[seeds_of[c]: seeds_of[c + 1]], larger, head, 1)
    for c in reversed(range(len(tail))):
        done = first[c + 1]
        while done > tail[c]:
            batch, done = order[tail[c]: done][::-1], tail[c]
            follow(batch, smaller, tail, -1)
        follow(order[first[c]: head[c]][::-1], smaller, tail, -1)
    order[0] = len(text) - 1
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, in order of their first `depth` characters at least.

    text: small integers above 0, but for a single 0 at the end.

    Suffixes are larger or smaller than their right neighbour; a smaller one after a larger one
    is leftmost-smaller. The stretches between these are sorted by inducing from their first
    characters and get names. The shorter text of these names is sorted by pairs, fours,
    eights of names until `depth` is reached, and this order induces that of all suffixes.
    """
    n = len(text)
    change = np.diff(text.astype(np.int32))
    next_change = np.minimum.accumulate(np.where(change != 0, np.arange(n - 1), n)[::-1])[::-1]
    smaller = np.append(change[next_change] > 0, True)
    leftmost = np.flatnonzero(smaller & np.append(False, ~smaller[:-1]))
    first = np.concatenate([[0], np.cumsum(np.bincount(text))])
    if len(leftmost) < 2:
        return _induce(text, smaller, leftmost, first)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")], first)
    order = order[is_leftmost[order]]

    number = np.zeros(n, np.int64)
    number[leftmost] = np.arange(len(leftmost))
    length = np.append(np.diff(leftmost) + 1, 1)
    power = np.cumprod(np.full(n, 0x9E3779B97F4A7C15, np.uint64))
    sums = np.append(np.uint64(0), np.cumsum((text.astype(np.uint64) + np.uint64(7)) * power))
    del power
    # sums of two stretches are compared after moving them to the same power
    inverse = np.cumprod(np.full(n, pow(0x9E3779B97F4A7C15, -1, 2**64), np.uint64))
    value = (sums[np.minimum(leftmost + length, n)] - sums[leftmost]) * inverse[leftmost]
    del sums, inverse
    by_order = number[order]
    new = (np.diff(value[by_order]) != 0) | (np.diff(length[by_order]) != 0)
    rank = np.empty(len(leftmost), np.int64)
    rank[by_order] = np.append(0, np.cumsum(new))
    names = 1
    while 2 * names < depth and rank.max() + 1 < len(rank):
        later = np.append(rank[names:] + 1, np.zeros(min(names, len(rank)), np.int64))[: len(rank)]
        key = rank * (len(rank) + 2) + later
        by_order = np.argsort(key)
        rank[by_order] = np.append(0, np.cumsum(np.diff(key[by_order]) != 0))
        names *= 2
    return _induce(text, smaller, leftmost[np.argsort(rank, kind="stable")], first)


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix in `order` shares its first `depth` bytes with the one before it.

    Compared in the order of the text, eight bytes at a time. Every suffix must have `depth`
    bytes, and data 8 more at its end.
    """
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    before = np.full(len(data), -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before >= 0)
    for offset in [*range(0, depth - 7, 8), depth - 8]:
        at = at[words[at + offset] == words[before[at] + offset]]
    shared = np.zeros(len(data), bool)
    shared[at] = True
    return shared[order]
