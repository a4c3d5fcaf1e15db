"""Rolling (Rabin-Karp) hashes of words and word windows, computed over whole arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_BLOCK = 1 << 20


@lru_cache(maxsize=16)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % (1 << 64), dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for every range: one pass of prefix sums,
    then the power of the range's position is divided out (modulo 2**64)."""
    size = 1 << max(12, len(values).bit_length())
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, size)[: len(values)], dtype=np.uint64, out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * _powers(pow(base, -1, 1 << 64), size)[starts])


def _blank(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of all texts, and where each text's words begin.

    The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    hashes, places, start = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while start < len(data):
        end = min(start + _BLOCK, len(data))
        while end < len(data) and not _blank(data[end : end + 1])[0]:  # blocks end between two words
            gap = np.flatnonzero(_blank(data[end : end + 4096]))
            end += int(gap[0]) if len(gap) else min(4096, len(data) - end)
        block = data[start:end]
        inside = np.zeros(len(block) + 2, dtype=np.int8)
        inside[1:-1] = ~_blank(block)
        edges = np.flatnonzero(np.diff(inside))
        hashes.append(_range_hashes(block.astype(np.uint64) + np.uint64(1), edges[::2], edges[1::2], _BYTE_BASE))
        places.append(edges[::2] + start)
        start = end
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def window_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash for each run of ``width`` consecutive words of one text.

    Returns the hashes, the number of each window's text, and its first word
    counted within that text.
    """
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = bounds[:-1][text] + start
    return _range_hashes(words, first, first + width, _WORD_BASE), text, start
