"""Hashes of the words and word shingles of many texts at once, with NumPy.

Words are maximal runs without the six ASCII white-space characters; ``A-Z``
count as ``a-z``. A word's hash is a sum of random per-byte numbers times powers
of an odd base, taken from running sums over the joined bytes of all texts, so
no step handles single words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

U = np.uint64
_RNG = np.random.Generator(np.random.PCG64(20_011))
_BYTE = _RNG.integers(1, 2**63, 256, dtype=U) * U(2) + U(1)
_PLACE = _RNG.integers(1, 2**63, 8, dtype=U) * U(2) + U(1)
_BASE = int(_RNG.integers(1, 2**62)) * 4 + 1
_INVERSE = pow(_BASE, -1, 2**64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
SLICE_BYTES = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> U(30))
    x = x * U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U(27))
    x = x * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


_powers = [np.ones(1, U), np.ones(1, U)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, U)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def slices(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as lower-cased bytes, about ``SLICE_BYTES`` at a time
    (one text may be longer), each with the index of its first text."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        if held and size + len(data) > SLICE_BYTES:
            yield first, held
            first, held, size = i, [], 0
        held.append(data)
        size += len(data)
    if held:
        yield first, held


def word_hashes(data: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one
    more entry than texts)."""
    joined = np.frombuffer(b" " + b" ".join(data) + b" ", np.uint8)
    space = _IS_SPACE[joined]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    begins, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(joined))
    sums = np.cumsum(_BYTE[joined] * up)
    hashes = mix((sums[ends - 1] - sums[begins - 1]) * down[begins])
    starts = np.cumsum([1, *(len(d) + 1 for d in data)])
    return hashes, np.searchsorted(begins, starts)


def shingle_sets(data: list[bytes], width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.
    A text with fewer words has its whole word sequence as the one member; a
    text without words has none."""
    words, starts = word_hashes(data)
    runs = np.zeros(max(len(words) - width + 1, 0), U)
    for k in range(width):
        runs = runs + words[k : k + len(runs)] * _PLACE[k]
    runs = mix(runs)
    sets = []
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= width:
            sets.append(np.unique(runs[a : b - width + 1]))
        elif b > a:
            whole = (words[a:b] * _PLACE[: b - a]).sum(dtype=U) + U(int(b - a))
            sets.append(mix(np.array([whole], U)))
        else:
            sets.append(np.empty(0, U))
    return sets
