"""Words of whole text columns as 64-bit hashes, computed with numpy over the Arrow buffers.

A word is a run of bytes other than ASCII white space; A-Z count as a-z. The hash of
a word is a polynomial of its bytes, taken from running sums over the buffer, so
no Python object is made for any word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_SOLID = np.ones(256, bool)
_SOLID[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_CODE = np.random.default_rng(20240304).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_CODE[ord("A"):ord("Z") + 1] = _CODE[ord("a"):ord("z") + 1]

_powers = np.zeros((2, 0), np.uint64)


def _power_tables(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        _powers = np.stack([np.multiply.accumulate(np.full(n, base, np.uint64)) for base in (_BASE, _INVERSE)])
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows in them; a null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and the position of its first byte, in text order.

    ``offsets`` are the places where a word ends even without white space, such as row ends.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    solid = _SOLID[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = solid[cuts]
    last[cuts - 1] = solid[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + WINDOW, "right")))
        span = ends[j - 1] - base
        power, inverse = _power_tables(max(WINDOW, int(span)) + 1)
        sums = np.zeros(span + 1, np.uint64)
        np.cumsum(_CODE[data[base:base + span]] * power[:span], out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - base] - sums[starts[i:j] - base]) * inverse[starts[i:j] - base]
        i = j
    return mix(hashes), starts


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words per row, as sorted hashes, and the row offsets in them.

    A row with fewer words has its whole word sequence as one shingle; a row without words has none.
    """
    data, offsets = buffer(texts)
    words, starts = word_hashes(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    hashes = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        hashes = mix(hashes * _BASE + words[k:k + len(hashes)]) if k else words[:len(hashes)].copy()
    out, counts = [], np.zeros(len(texts) + 1, np.int64)
    for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if b - a >= size:
            own = np.sort(hashes[a:b - size + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            own = words[a:a + 1] + np.uint64(b - a)
            for k in range(a + 1, b):
                own = mix(own * _BASE + words[k])
        else:
            continue
        out.append(own)
        counts[row + 1] = len(own)
    return np.concatenate(out) if out else np.zeros(0, np.uint64), np.cumsum(counts)
