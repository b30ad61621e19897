"""Word shingles of texts as 64-bit hashes, computed for whole batches with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; ``A-Z`` are lower-cased first. A text's shingles
are its runs of five words; a text of one to four words has one shingle, the
whole of it. All bytes of a batch are hashed together, so the cost per text is
a few array operations, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Words in one shingle.
SHINGLE_WORDS = 5
#: Bytes of text hashed at once; one longer text is hashed alone.
SLICE_BYTES = 1 << 18

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_random = np.random.default_rng(20240229)
_BYTE_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_PLACE = _random.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | _U(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


class Shingler:
    """Turns texts into sorted arrays of distinct shingle hashes."""

    def __init__(self) -> None:
        self._up = self._down = _powers(_BASE, 1)

    def sets(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """One sorted array of distinct hashes per text; empty without a word."""
        part, size = [], 0
        for text in texts:
            raw = (text or "").encode("utf-8", "surrogatepass")
            if part and size + len(raw) >= SLICE_BYTES:
                yield from self._slice(part)
                part, size = [], 0
            part.append(raw)
            size += len(raw) + 1
        if part:
            yield from self._slice(part)

    def _slice(self, raw: list[bytes]) -> Iterator[np.ndarray]:
        data = np.frombuffer(b" ".join([b"", *raw, b""]), np.uint8)
        if len(data) > len(self._up):
            self._up, self._down = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
        space = _IS_SPACE[data]
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        first, last = edge[::2], edge[1::2]
        total = np.cumsum(_BYTE_VALUE[data] * self._up[: len(data)], dtype=np.uint64)
        word = mixed((total[last - 1] - total[first - 1]) * self._down[first])
        starts = np.cumsum([1, *(len(t) + 1 for t in raw)])
        bounds = np.searchsorted(first, starts)
        runs = max(0, len(word) - SHINGLE_WORDS + 1)
        joined = np.zeros(runs, np.uint64)
        for k, place in enumerate(_PLACE):
            joined += word[k : k + runs] * place
        joined = mixed(joined)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(joined[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mixed((word[a:b] * _PLACE[: b - a]).sum(keepdims=True, dtype=np.uint64) + _U(b - a))
            else:
                yield np.zeros(0, np.uint64)
