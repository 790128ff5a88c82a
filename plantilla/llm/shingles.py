"""Word shingles of a text as 64-bit fingerprints, computed on whole arrays."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_WORD = ~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    up, down = np.full(n, _BASE), np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


# Enough for most texts, at 1 MB; a longer text gets powers of its own, which go with it.
_POWERS = powers(1 << 16)


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word of ``text``, in order; words are separated by ASCII white space."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    up, down = _POWERS if len(raw) < len(_POWERS[0]) else powers(len(raw) + 1)
    inside = np.zeros(len(raw) + 2, bool)
    np.take(_WORD, raw, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(np.take(_BYTES, raw) * up[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingles(text: str | None, width: int) -> np.ndarray:
    """The distinct shingles of ``width`` words, sorted.

    A shorter text is one shingle as a whole; a null text or one without words has none.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out *= _BASE
        out += words[i : i + n]
    out = np.sort(mix(out))
    new = np.ones(n, bool)
    np.not_equal(out[1:], out[:-1], out=new[1:])
    return out[new]
