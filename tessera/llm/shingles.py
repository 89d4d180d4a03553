"""Shingle sets and MinHash signatures of whole texts, computed on Arrow batches with NumPy.

ASCII letters count without regard to case.  A shingle is a run of ``width``
consecutive words; a shorter text has one shingle, its whole word sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 21
_random = np.random.default_rng(7)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_SALT = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SALT[65:91] = _SALT[97:123]
_SALT[_BLANK] = 0
_PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(2)
def _powers(base: int, count: int) -> np.ndarray:
    values = np.full(count, base, np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word in UTF-8 bytes, worked off in chunks that end between words."""
    hashes, starts, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(data):
        end = at + CHUNK
        while end < len(data) and not _BLANK[data[end]]:
            end += 1
        part = data[at:end]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], _BLANK[part], [True]])))
        first, last = edges[::2], edges[1::2]
        size = max(CHUNK, 1 << (len(part) - 1).bit_length()) if len(part) > CHUNK else CHUNK
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_SALT[part] * _powers(int(_ODD), size)[:len(part)])])
        hashes.append(mixed((total[last] - total[first]) * _powers(int(_INVERSE), size)[first]))
        starts.append(first + at)
        at = end
    return np.concatenate(hashes), np.concatenate(starts)


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, in order; none for a text without words."""
    encoded = [(text or "").encode() for text in texts]
    bounds = np.cumsum([0, *(len(x) + 1 for x in encoded)])
    hashes, starts = word_hashes(np.frombuffer(b"\n".join([*encoded, b""]), np.uint8))
    cuts = np.searchsorted(starts, bounds)
    full = max(0, len(hashes) - width + 1)
    shingles = np.full(full, width, np.uint64)
    for place in range(width):
        shingles += hashes[place:place + full] * _PLACES[place]
    shingles = mixed(shingles)
    for first, last in zip(cuts[:-1], cuts[1:]):
        count = last - first
        if count >= width or not count:
            yield np.unique(shingles[first:last - width + 1]) if count else shingles[:0]
        else:
            yield mixed(np.array([count + np.sum(hashes[first:last] * _PLACES[:count])], np.uint64))


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """MinHash signature of each non-empty set: per coordinate, the least value of one random order."""
    if not sets:
        return np.empty((0, coordinates), np.int64)
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    seeds = mixed(np.arange(1, coordinates + 1, dtype=np.uint64) * _ODD)
    least = [np.minimum.reduceat((values ^ seed) * (seed | np.uint64(1)), starts) for seed in seeds]
    return mixed(np.stack(least, axis=1)).view(np.int64)


def batches(table: pa.RecordBatch, size: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose ``size`` column (text) holds about ``limit`` bytes each."""
    lengths = pc.fill_null(pc.binary_length(table[size]), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(lengths) // limit
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(table)]
    for first, last in zip(cuts, cuts[1:]):
        if last > first:
            yield table.slice(first, last - first)
