"""Hashed words and word shingles of whole texts, computed batch by batch with numpy.

A word is a maximal run of bytes other than space and ``\\t``..``\\r``, with A-Z
lower-cased.  Words and shingles are represented by 64-bit hashes.  A text with
fewer words than a shingle takes is one shingle made of all its words; a text
without words has none.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes hashed at once, so that the scratch arrays stay in the processor's cache.
BLOCK = 1 << 15

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: One random number per byte value; in the second table A-Z count as a-z.
SYMBOLS = np.random.default_rng(20240611).integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED = SYMBOLS.copy()
FOLDED[65:91] = SYMBOLS[97:123]
#: Bytes that separate words, and in the second table also digits and ASCII punctuation.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


class Words(NamedTuple):
    """``hashes[bounds[i]:bounds[i + 1]]`` are the words of text ``i``; starts and ends are byte positions."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins and ends (null: empty)."""
    flat = texts.cast(pa.large_binary())
    if flat.null_count:
        flat = flat.fill_null(b"")
    _, offsets, data = flat.buffers()
    bounds = np.frombuffer(offsets, np.int64)[flat.offset : flat.offset + len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes, from prefix sums of ``symbol * base ** position``; spans ascend and don't overlap."""
    hashes = np.empty(len(starts), np.uint64)
    up, down = powers(_BASE, min(BLOCK, len(raw))), powers(_BASE_INVERSE, min(BLOCK, len(raw)))
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, "right")))
        part = raw[starts[i] : ends[j - 1]]
        if len(part) > len(up):
            up, down = powers(_BASE, len(part)), powers(_BASE_INVERSE, len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(symbols[part] * up[: len(part)], out=sums[1:])
        s, e = starts[i:j] - starts[i], ends[i:j] - starts[i]
        hashes[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(hashes)


def hash_words(texts: pa.Array, breaks: np.ndarray = SPACE, symbols: np.ndarray = FOLDED) -> Words:
    raw, bounds = text_bytes(texts)
    solid = ~breaks[raw]
    before = np.ones(len(raw) + 1, bool)  # before[i]: no word runs on from byte i-1 to byte i
    before[1:] = ~solid
    before[bounds] = True
    starts = np.flatnonzero(solid & before[:-1])
    after = before[1:].copy()
    after[:-1] |= ~solid[1:]
    ends = np.flatnonzero(solid & after) + 1
    hashes = hash_spans(raw, starts, ends, symbols)
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends)


def combine(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words."""
    last = len(words) - n + 1
    if last <= 0:
        return np.zeros(0, np.uint64)
    out = words[:last].copy()
    for k in range(1, n):
        out *= np.uint64(_BASE)
        out += words[k : k + last]
    return mix(out)


def shingle_lists(texts: pa.Array, n: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text the hashes of its shingles in text order, repeats included."""
    words = hash_words(texts)
    runs = combine(words.hashes, n)
    out = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        out.append(runs[a : b - n + 1] if b - a >= n else combine(words.hashes[a:b], b - a) if b > a else runs[:0])
    return out


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    fresh = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=fresh[1:])
    return ordered[fresh]


def first_and_group(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position of each distinct hash, and for every hash which of these it equals."""
    slots = (hashes >> np.uint64(42)).astype(np.int64)
    seat = np.zeros(1 << 22, np.int32)
    seat[slots] = np.arange(len(hashes), dtype=np.int32)
    same = seat[slots]
    clash = np.flatnonzero(hashes[same] != hashes)  # different hashes in one slot
    if len(clash):
        _, one, which = np.unique(hashes[clash], return_index=True, return_inverse=True)
        same[clash] = clash[one][which]
    chosen = np.zeros(len(hashes), bool)
    chosen[same] = True
    return np.flatnonzero(chosen), (np.cumsum(chosen) - 1)[same]


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of runs that begin at ``starts``, end to end."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20):
    """The batch in runs of rows with at most ``limit`` bytes of text each (one row at least)."""
    sizes = np.cumsum(np.diff(text_bytes(batch.column(column))[1]))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(sizes, (sizes[i - 1] if i else 0) + limit, "right")))
        yield batch.slice(i, j - i)
        i = j
