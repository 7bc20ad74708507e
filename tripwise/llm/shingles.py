"""Hashed sets of five-word shingles, computed over many texts at once.

Texts are lower-cased in A-Z and split at ASCII white space. A word's hash mixes two polynomials over
its bytes modulo a prime (modulo a power of two, regular long words would collide); a shingle's hash
mixes those of its words. A text with fewer words is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WORDS = 5
CHUNK_BYTES = 1 << 19
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB,
                               0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]
_PRIME = 2**31 - 1
_BASES = (0x4C957F2F, 0x5851F42D)
_LETTERS = np.random.RandomState(7).randint(1, _PRIME, (2, 256)).astype(np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out, known = np.ones(n, np.uint64), 1
    while known < n:
        more = out[:min(known, n - known)]
        out[known:known + len(more)] = more * np.uint64(pow(base, known, _PRIME)) % np.uint64(_PRIME)
        known *= 2
    return out


class _Powers:
    """Powers of the bases and of their inverses modulo the prime, for the longest chunk so far."""

    known = [(np.ones(1, np.uint64),) * 2] * len(_BASES)

    @classmethod
    def first(cls, n: int) -> list[tuple[np.ndarray, np.ndarray]]:
        if len(cls.known[0][0]) < n:
            cls.known = [(_powers(b, n), _powers(pow(b, -1, _PRIME), n)) for b in _BASES]
        return [(up[:n], down[:n]) for up, down in cls.known]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX[1]
    x = (x ^ (x >> np.uint64(29))) * _MIX[2]
    return x ^ (x >> np.uint64(32))


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its hash."""
    letters = np.frombuffer(data, np.uint8)
    edges = np.diff(np.concatenate([[True], _IS_SPACE[letters], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    prime, hashes = np.uint64(_PRIME), np.zeros(len(starts), np.uint64)
    sums = np.zeros(len(letters) + 1, np.uint64)
    for values, (up, down) in zip(_LETTERS, _Powers.first(len(letters) + 1)):
        terms = values[letters]
        terms *= up[:-1]
        # Folding keeps the rest modulo the prime and makes the terms small enough to add up.
        high = terms >> np.uint64(31)
        terms &= prime
        terms += high
        np.cumsum(terms, out=sums[1:])
        part = (sums[ends] - sums[starts]) % prime * down[starts] % prime
        hashes = (hashes << np.uint64(32)) | part
    return starts, mixed(hashes)


def _chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8").lower()
        if held and size + len(data) > CHUNK_BYTES:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield held


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text, its distinct shingle hashes in order; empty for a text without words."""
    for chunk in _chunks(texts):
        starts, words = _word_hashes(b"\n".join(chunk))
        limits = np.searchsorted(starts, np.cumsum([0] + [len(x) + 1 for x in chunk]))
        grams = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for i, factor in enumerate(_MIX):
            grams += words[i:i + len(grams)] * factor
        grams = mixed(grams)
        for low, high in zip(limits[:-1].tolist(), limits[1:].tolist()):
            if high - low >= WORDS:
                yield np.unique(grams[low:high - WORDS + 1])
            elif high > low:
                few = words[low:high] * np.array(_MIX[:high - low])
                yield mixed(few.sum(keepdims=True) + np.uint64(high - low))
            else:
                yield grams[:0]
