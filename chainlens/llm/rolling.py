"""Hashes of every fixed-length window of a long sequence, and the runs of windows that share a minimum.

A batch of documents is one array of 64-bit symbols (byte codes or word hashes)
with the positions where documents start. Window hashes come from one prefix
sum, so their cost does not depend on the window length.

To find strings of ``length`` symbols that occur more than once without
shuffling a row for each position, windows are grouped by the smallest hash
among the ``gram``-symbol strings inside them: equal windows always share it,
and neighbouring windows mostly do, so one row stands for a run of windows.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)

#: One random 64-bit value per byte code.
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of ``values[j] * base**j`` over the first i symbols, for i from 0 to n."""
    room = 1 << max(16, len(values).bit_length())
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(int(_BASE), room)[: len(values)], out=out[1:])
    return out


def spans_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the symbols of each span, the same wherever the span stands."""
    room = 1 << max(16, (len(sums) - 1).bit_length())
    return mixed((sums[ends] - sums[starts]) * _powers(int(_INVERSE), room)[starts])


def windows_hash(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` symbols from each position; shorter than the input by ``length - 1``."""
    n = len(sums) - length  # windows: one more than symbols minus length
    if n <= 0:
        return np.zeros(0, np.uint64)
    room = 1 << max(16, (len(sums) - 1).bit_length())
    return mixed((sums[length:] - sums[:n]) * _powers(int(_INVERSE), room)[:n])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of each value over all of it."""
    part = h >> np.uint64(31)
    out = np.bitwise_xor(h, part, out=part)
    out *= _MIX
    return out ^ (out >> np.uint64(29))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value among ``width`` consecutive ones, from each position that has so many."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out


def runs(sums: np.ndarray, doc_starts: np.ndarray, length: int, gram: int):
    """Runs of neighbouring windows of one document that share their smallest gram hash.

    ``doc_starts`` holds the first position of each document and the total length.
    Returns (key, document index, first window start, number of windows, twin):
    ``twin`` tells whether the smallest string stands in the run more than once, as
    it must if two windows of the run are equal.
    """
    n = len(sums) - 1
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64, bool))
    grams, width = windows_hash(sums, gram), length - gram + 1
    least = sliding_min(grams, width)
    # the last length - 1 positions of a document start no window: mark them as a value of their own
    sizes = np.diff(doc_starts)
    whole = np.maximum(sizes - length + 1, 0)
    edges = np.zeros(n + 1, np.int32)
    np.add.at(edges, doc_starts[:-1][whole > 0], 1)
    np.add.at(edges, (doc_starts[:-1] + whole)[whole > 0], -1)
    valid = np.cumsum(edges[: len(least)]) > 0
    begins = np.empty(len(least), bool)
    begins[0] = True
    np.not_equal(least[1:], least[:-1], out=begins[1:])
    begins[1:] |= valid[1:] != valid[:-1]
    inside = doc_starts[:-1][doc_starts[:-1] < len(least)]
    begins[inside] = True
    at = np.flatnonzero(begins)
    count = np.diff(np.append(at, len(least)))
    keep = valid[at]
    at, count = at[keep], count[keep]
    view = np.lib.stride_tricks.sliding_window_view(grams, width)
    twin = np.zeros(len(at), bool)
    for i in range(0, len(at), 4096):
        a, b = at[i : i + 4096], (at + count - 1)[i : i + 4096]
        twin[i : i + 4096] = a + view[a].argmin(1) != b + width - 1 - view[b][:, ::-1].argmin(1)
    return least[at], np.searchsorted(doc_starts, at, side="right") - 1, at, count, twin
