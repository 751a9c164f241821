"""Hashes of all words of an Arrow column of texts, computed on whole blocks of bytes at once.

A word is a run of bytes other than space and the control characters 9 to 13.  Its hash is a polynomial in its
bytes modulo 2**64, taken from running sums over the block, then mixed.  Equal words have equal hashes everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SAME = np.arange(1, 257, dtype=np.uint64)
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), _SAME + np.uint64(32), _SAME)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finisher)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def power(base: int) -> np.ndarray:
        factors = np.full(size, base % 2**64, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    return power(_BASE), power(pow(_BASE, -1, 2**64))


def _hash_block(data: np.ndarray, cuts: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word in ``data``; a word never goes on over a position in ``cuts``."""
    inside = ~_IS_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begin, end = cuts[cuts < len(data)], cuts[cuts > 0] - 1
    first[begin] = inside[begin]
    last[end] = inside[end]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    size = BLOCK_BYTES if len(data) <= BLOCK_BYTES else 1 << int(len(data)).bit_length()
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER if lower else _SAME)[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), starts, ends


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut one long text between words into blocks of about BLOCK_BYTES."""
    at = 0
    while at < len(data):
        end = min(len(data), at + BLOCK_BYTES)
        while end < len(data):
            gaps = np.flatnonzero(_IS_SPACE[data[end : end + BLOCK_BYTES]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(len(data), end + BLOCK_BYTES)
        yield at, end
        at = end


def hashed_words(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: index of its first text, the word hashes, the bounds of each text's words in them
    (one more entry than texts), and each word's first and end byte within its text.  Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        to = min(to, len(texts))
        block, own = data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        if len(block) > BLOCK_BYTES:
            parts = [(a, *_hash_block(block[a:b], np.array([0, b - a]), lower)) for a, b in _pieces(block)]
            hashes = np.concatenate([p[1] for p in parts])
            starts = np.concatenate([p[2] + p[0] for p in parts])
            ends = np.concatenate([p[3] + p[0] for p in parts])
        elif len(block):
            hashes, starts, ends = _hash_block(block, own, lower)
        else:
            hashes, starts, ends = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        bounds = np.searchsorted(starts, own)
        base = np.repeat(own[:-1], np.diff(bounds))
        yield at, hashes, bounds, starts - base, ends - base
        at = to


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words: one entry per start, fewer than words by ``size - 1``."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total += hashes[k : k + count] * np.uint64(pow(_BASE, 2 * k + 3, 2**64))
    return mix(total)
