"""Hashes of the words of whole text columns, computed for many texts at once.

Words are what stands between the white space characters of ASCII; A-Z are lower-cased.
Equal words have equal 64-bit hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes worked on at once; the temporary arrays hold about fifty times as much.
BLOCK = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

BASE = 0x9E3779B97F4A7C15 | 1


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]))


POWER, INVERSE = _powers(BASE, BLOCK), _powers(pow(BASE, -1, 1 << 64), BLOCK)


def _hash_words(data: np.ndarray) -> np.ndarray:
    """One hash for each word of some bytes."""
    letters = ~SPACE[data]
    edges = np.flatnonzero(np.diff(letters, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    n = len(data)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * POWER[:n])])
    return mix((total[ends] - total[starts]) * INVERSE[starts])


def _long_text(data: np.ndarray) -> np.ndarray:
    """As _hash_words, for text beyond a block: cut at white space; a word beyond a block is hashed in parts."""
    parts, at = [], 0
    while at < len(data):
        cut = min(at + BLOCK, len(data))
        if cut < len(data) and len(spaces := np.flatnonzero(SPACE[data[at:cut]])):
            cut = at + spaces[-1] + 1
        found = _hash_words(data[at:cut])
        if at and not SPACE[data[at - 1]] and not SPACE[data[at]]:
            parts[-1][-1:] = mix(parts[-1][-1:] * np.uint64(31) + found[:1])
            found = found[1:]
        if len(found):
            parts.append(found)
        at = cut
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order; none for a null text."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    valid = texts.is_valid().to_numpy(zero_copy_only=False)
    k = 0
    while k < len(texts):
        end = k
        while end < len(texts) and offsets[end + 1] - offsets[k] + end - k < BLOCK:
            end += 1
        if end == k:
            yield _long_text(data[offsets[k] : offsets[k + 1]]) if valid[k] else np.zeros(0, np.uint64)
            k += 1
            continue
        # A space between the texts keeps their words apart.
        ends = offsets[k + 1 : end + 1] - offsets[k]
        joined = np.insert(data[offsets[k] : offsets[end]], ends, 32)
        hashes = _hash_words(joined)
        letters = ~SPACE[joined]
        words = np.cumsum(letters & ~np.concatenate([[False], letters[:-1]]))
        until = words[ends + np.arange(end - k)]
        start = 0
        for i, stop in enumerate(until.tolist()):
            yield hashes[start:stop] if valid[k + i] else np.zeros(0, np.uint64)
            start = stop
        k = end


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """A hash for each run of ``size`` words; of a shorter text, one for all its words."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    h = np.full(n, size, np.uint64)
    for i in range(size):
        h = h * np.uint64(BASE) + words[i : i + n]
    return mix(h)
