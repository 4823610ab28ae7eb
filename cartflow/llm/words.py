"""Words of many texts at once, as NumPy arrays.

A word is a run of bytes other than space and the five control characters from tab to carriage
return. Other white space, such as a no-break space, belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_RANDOM = np.random.Generator(np.random.PCG64(20240305))
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _STEP)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


@dataclass
class Words:
    """Words of several texts, one after another.

    ``data`` holds the joined bytes; word ``i`` is ``data[start[i]:end[i]]`` with hash ``code[i]``;
    text ``t`` begins at byte ``offset[t]`` and has the words from ``first[t]`` up to ``first[t + 1]``.
    """

    data: bytes
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray
    offset: np.ndarray

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def word_codes(raw: np.ndarray, start: np.ndarray, end: np.ndarray, block: int = 1 << 18) -> np.ndarray:
    """A 64-bit hash for each word, working through blocks of about ``block`` bytes."""
    out = np.empty(len(start), dtype=np.uint64)
    lo = 0
    while lo < len(start):
        hi = max(lo + 1, int(np.searchsorted(end, start[lo] + block, side="right")))
        length = end[lo:hi] - start[lo:hi]
        ends = np.cumsum(length)
        within = np.arange(ends[-1]) - np.repeat(ends - length, length)
        at = within + np.repeat(start[lo:hi], length)
        value = _BYTE_CODES[raw[at]] * _powers(int(length.max()))[within]
        out[lo:hi] = np.add.reduceat(value, ends - length)
        lo = hi
    return mix(out)


def words_of(texts: Sequence[bytes | None], between: np.ndarray = SPACE, hashed: int | None = None) -> Words:
    """The words of ``texts``; a null text has none.

    ``between`` flags the bytes that separate words, a line feed among them. With ``hashed``, a word's
    code covers only so many of its first bytes.
    """
    texts = [t or b"" for t in texts]
    data = b"\n".join(texts) + b"\n"
    raw = np.frombuffer(data, dtype=np.uint8)
    space = between[raw]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edge = np.concatenate([[0], edge])
    start, end = edge[0::2], edge[1::2]
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    until = end if hashed is None else np.minimum(end, start + hashed)
    return Words(data, start, end, word_codes(raw, start, until), np.searchsorted(start, begins), begins)


def in_blocks(texts: Sequence[bytes | None], size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``size`` bytes each, to bound the memory of a batch."""
    lo, total = 0, 0
    for i, t in enumerate(texts):
        total += len(t or b"") + 64
        if total >= size:
            yield lo, i + 1
            lo, total = i + 1, 0
    if lo < len(texts):
        yield lo, len(texts)


def gram_codes(code: np.ndarray, n: int) -> np.ndarray:
    """A hash for each ``n`` consecutive words; fewer words give none."""
    size = len(code) - n + 1
    if size <= 0:
        return np.empty(0, dtype=np.uint64)
    power = _powers(n)
    out = np.zeros(size, dtype=np.uint64)
    for j in range(n):
        out += code[j : j + size] * power[j]
    return mix(out)
