"""A compressed full-text index over words, and matching statistics by backward search."""

from __future__ import annotations

import numpy as np

DEPTHS = (1, 2, 4, 8, 16, 32, 64)


class WaveletTree:
    """Rank queries over a sequence of small integers, one packed bit vector for each level."""

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        self.size = len(symbols)
        self.levels = []
        for shift in range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1):
            bit = (symbols >> shift) & 1
            packed = np.packbits(np.pad(bit.astype(np.uint8), (0, -self.size % 64 + 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]).astype(np.int32)
            self.levels.append((shift, packed, before, self.size - int(bit.sum())))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])
        self.base = self._descend(np.arange(alphabet), np.zeros(alphabet, dtype=np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, packed, before, zeros in self.levels:
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & below)
            at = np.where((symbol >> shift) & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before position ``at``."""
        return self._descend(symbol, at) - self.base[symbol]


class FMIndex:
    """Backward search for matches of up to ``longest`` (63 at most) symbols in ``text``.

    Symbol 0 separates texts and never matches. Suffixes are ordered by their first 64 symbols, which
    is enough for matches of that length and needs few sorting rounds.
    """

    def __init__(self, text: np.ndarray, longest: int) -> None:
        if not 0 < longest < DEPTHS[-1]:
            raise ValueError("matches of 1 to 63 symbols can be searched")
        self.longest, n = longest, len(text)
        self.alphabet = int(text.max(initial=0)) + 1
        ranks = [np.pad(text.astype(np.int64) + 1, (0, DEPTHS[-1]))]
        for half in DEPTHS[:-1]:
            r = ranks[-1]
            key = r[:n] * (int(r.max()) + 1) + r[half : half + n]
            ranks.append(np.pad(np.unique(key, return_inverse=True)[1] + 1, (0, DEPTHS[-1])))
        self.suffixes = np.argsort(ranks[-1][:n], kind="stable")
        a, b = self.suffixes[:-1], self.suffixes[1:]
        common = np.zeros(max(n - 1, 0), dtype=np.int64)
        for depth, r in zip(DEPTHS[::-1], ranks[::-1], strict=True):
            more = (common + depth <= DEPTHS[-1]) & (r[np.minimum(a + common, n)] == r[np.minimum(b + common, n)])
            common += depth * more
        # shared[i]: symbols that suffix i has in common with the one before it.
        self.shared = np.concatenate([[0], np.minimum(common, longest), [0]])[: n + 1]
        self.tree = WaveletTree(text[self.suffixes - 1], self.alphabet)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.alphabet))[:-1]])
        self._bound_parents()

    def _bound_parents(self) -> None:
        """For each border between suffixes, the nearest borders with less in common."""
        at = np.arange(len(self.shared))
        self.left, self.right = np.zeros_like(at), np.full_like(at, len(at) - 1)
        for depth in range(1, self.longest + 1):
            here = np.flatnonzero(self.shared == depth)
            less = np.flatnonzero(self.shared < depth)
            where = np.searchsorted(less, here)
            self.left[here], self.right[here] = less[where - 1], less[np.minimum(where, len(less) - 1)]

    def _trim(self, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The smallest wider range, whose suffixes have fewer symbols in common."""
        edge = np.where(self.shared[lo] >= self.shared[hi], lo, hi)
        kept = self.shared[edge]
        root = kept == 0
        return np.where(root, 0, self.left[edge]), np.where(root, len(self.suffixes), self.right[edge]), kept

    def matches(self, query: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Matching statistics of texts joined in ``query``, text ``t`` ending before ``ends[t]``.

        For each position: the length of the longest match that starts there (at most ``longest``)
        and the first suffix of its range. All texts are searched side by side, from their last
        symbol to their first.
        """
        length = np.zeros(len(query), dtype=np.int64)
        first = np.zeros(len(query), dtype=np.int64)
        begins = np.concatenate([[0], ends[:-1]])
        at, lo = ends - 1, np.zeros(len(ends), dtype=np.int64)
        hi, size = np.full(len(ends), len(self.suffixes)), np.zeros(len(ends), dtype=np.int64)
        live = at >= begins
        while live.any():
            if not live.all():
                at, lo, hi, size, begins = at[live], lo[live], hi[live], size[live], begins[live]
            # A match of full length gives up its last symbol before it takes the next one.
            symbol = query[at]
            known = (symbol > 0) & (symbol < self.alphabet)
            c = np.where(known, symbol, 0)
            both = self.tree.rank(np.tile(c, 2), np.concatenate([lo, hi])) + np.tile(self.smaller[c], 2)
            new_lo, new_hi = both[: len(at)], both[len(at) :]
            hit = known & (new_lo < new_hi)
            up_lo, up_hi, up_size = self._trim(lo, hi)
            stuck = ~hit & ((size == 0) | ~known)
            lo = np.where(hit, new_lo, np.where(stuck, 0, up_lo))
            hi = np.where(hit, new_hi, np.where(stuck, len(self.suffixes), up_hi))
            size = np.where(hit, size + 1, np.where(stuck, 0, up_size))
            over = size > self.longest
            if over.any():
                lo[over], hi[over] = self.range_at(lo[over])
                size[over] = self.longest
            length[at[hit]], first[at[hit]] = size[hit], lo[hit]
            at = at - (hit | stuck)
            live = at >= begins
        return length, first

    def range_at(self, suffix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that share their first ``longest`` symbols with ``suffix``."""
        if not hasattr(self, "_starts"):
            self._starts = np.append(np.flatnonzero(self.shared[:-1] < self.longest), len(self.suffixes))
        group = np.searchsorted(self._starts, suffix, side="right") - 1
        return self._starts[group], self._starts[group + 1]
