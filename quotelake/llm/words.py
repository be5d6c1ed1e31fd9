"""Words and word windows of whole texts, computed on the bytes of an Arrow column.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Words and windows are represented by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
STEP = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def powers(base: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64, from its zeroth."""
    factors = np.full(BLOCK + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts and ends in them."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


@dataclass
class Words:
    """``hashes`` of all words in order; words ``first[i]`` up to ``first[i + 1]`` are text i's."""

    hashes: np.ndarray
    first: np.ndarray


def words_of(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Hash every word of every text."""
    solid = ~SPACE[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(_hash_spans(data, start, end), np.searchsorted(start, bounds))


def _hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of each span, from running sums over blocks of whole spans."""
    out = np.empty(len(start), dtype=np.uint64)
    inverse = pow(BASE, -1, 1 << 64)
    done = 0
    while done < len(start):
        low = start[done]
        upto = int(np.searchsorted(end, low + BLOCK, side="right"))
        if upto <= done:  # one word longer than a block
            piece, value = data[low:end[done]], 0
            for at in range(0, len(piece), BLOCK):
                part = piece[at:at + BLOCK].astype(np.uint64) + np.uint64(1)
                value = (value * STEP + int((part * powers(BASE)[:len(part)]).sum())) % (1 << 64)
            out[done] = value
            done += 1
            continue
        block = data[low:end[upto - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(block * powers(BASE)[:len(block)], out=sums[1:])
        a, b = start[done:upto] - low, end[done:upto] - low
        out[done:upto] = (sums[b] - sums[a]) * powers(inverse)[a]
        done = upto
    return mix(out)


def windows_of(words: Words, width: int, short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words inside a text.

    Returns the hashes and where each text's windows start.  With ``short``, a
    text of fewer words has one window of all its words.
    """
    count = np.diff(words.first)
    n = np.maximum(count - width + 1, 0)
    if short:
        n = np.where((count > 0) & (n == 0), 1, n)
    first = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], n)
    stop = np.repeat(words.first[1:], n)
    total = np.repeat(np.minimum(count, width).astype(np.uint64), n)
    for k in range(width):
        inside = at + k < stop
        value = words.hashes[np.minimum(at + k, len(words.hashes) - 1)] if len(at) else total[:0]
        total = total * np.uint64(STEP) + np.where(inside, value, np.uint64(0))
    return mix(total), first
