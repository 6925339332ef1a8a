"""Hashed word shingles of a text, computed with whole-array steps.

A word is a run of bytes between separators.  Words are hashed with a
polynomial over random byte values, five neighbouring words form a shingle,
and a shingle is one 64-bit hash.  Two different shingles share a hash with
a chance of about 1 in 10^19.
"""

from __future__ import annotations

import numpy as np

#: Words in a shingle.
WORDS = 5
#: Bytes hashed at a time, so that one very long text needs bounded memory.
BLOCK_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_STEP, -1, 1 << 64)
_RANDOM = np.random.default_rng(20240229).integers(1, 1 << 63, size=256 + WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM[256 : 256 + WORDS]

_bytes = np.arange(256)
#: Separators: space and the control characters from tab to carriage return.
SPACES = (_bytes == 0x20) | ((_bytes >= 0x09) & (_bytes <= 0x0D))
#: Separators that also hold every ASCII character other than letters and digits.
NOT_ALPHANUMERIC = (_bytes < 128) & ~np.array([chr(b).isalnum() for b in range(256)])
_lowered = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes)
_BYTE_VALUES = _RANDOM[:256][_lowered]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's step and of its inverse, for ``n`` places."""
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", _STEP), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _block_words(data: np.ndarray, separators: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str | None, separators: np.ndarray = SPACES) -> np.ndarray:
    """One hash per word of ``text``, in order; A-Z count as a-z."""
    if not text:
        return np.empty(0, np.uint64)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if len(data) <= BLOCK_BYTES:
        return _block_words(data, separators)
    found, start = [], 0
    while start < len(data):
        end = min(start + BLOCK_BYTES, len(data))
        while end < len(data) and not separators[data[end]]:  # never cut a word
            end += 1
        found.append(_block_words(data[start:end], separators))
        start = end
    return np.concatenate(found)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for every ``n`` neighbouring words, with ``n`` below five."""
    places = len(words) - n + 1
    total = np.full(max(places, 0), n, np.uint64)
    for i in range(n if places > 0 else 0):
        total = total + words[i : places + i] * _PLACES[i]
    return mix(total)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """The distinct shingles of a word sequence, sorted.

    Fewer than five words give one shingle, the whole sequence; no words
    give none.
    """
    n = len(words)
    if n == 0:
        return words
    if n < WORDS:
        return sequence_hashes(words, n)
    total = words[: n - WORDS + 1] * _PLACES[0]
    for i in range(1, WORDS):
        total = total + words[i : n - WORDS + 1 + i] * _PLACES[i]
    return np.unique(mix(total))
