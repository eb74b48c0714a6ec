"""A trie in two flat arrays, which numpy can walk for millions of positions at once.

Keys are phrases of word numbers. A number is read as a fixed count of bytes, so that every state has at
most 256 children. The child of state ``s`` behind byte ``b`` lies at ``base[s] + b``, and belongs to ``s``
only if ``check`` says so there.
"""

from __future__ import annotations

import numpy as np

_ROOT, _DEAD = 0, 1
_FREE, _TAKEN = -1, -2
_SYMBOLS = 256


class DoubleArray:
    def __init__(self, phrases: np.ndarray):
        """``phrases`` has one row per phrase, filled up with -1 behind its last word."""
        self.base = np.zeros(2 * _SYMBOLS, np.int32)
        self.check = np.full(2 * _SYMBOLS, _FREE, np.int32)
        self.check[[_ROOT, _DEAD]] = _TAKEN
        self.shifts = [8 * i for i in reversed(range(max(1, (int(phrases.max(initial=0)).bit_length() + 7) // 8)))]
        self._random = np.random.default_rng(1)
        states = np.full(len(phrases), _ROOT)
        for column in phrases.T:
            inside = np.flatnonzero(column >= 0)
            for shift in self.shifts:
                edges, which = np.unique(states[inside] * _SYMBOLS + (column[inside] >> shift & 255), return_inverse=True)
                states[inside] = self._place(edges // _SYMBOLS, edges % _SYMBOLS)[which]
        # The row of the phrase that ends in a state, or -1.
        self.phrase = np.full(len(self.base), -1, np.int32)
        self.phrase[states] = np.arange(len(phrases))

    def _grow(self, more: int) -> None:
        self.base = np.concatenate([self.base, np.zeros(more, np.int32)])
        self.check = np.concatenate([self.check, np.full(more, _FREE, np.int32)])

    def _place(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Find room for the children of new states, given by parent; returns where each child lies."""
        first = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]][:len(parents)])
        sizes = np.diff(np.r_[first, len(parents)])
        places = np.empty(len(parents), np.int64)
        # States with many children choose first, while much is free.
        for least in (64, 16, 4, 1):
            open_ = np.flatnonzero((sizes >= least) & (sizes < (4 * least if least < 64 else _SYMBOLS + 1)))
            while len(open_):
                count = sizes[open_]
                begin = np.cumsum(count) - count
                edge = np.repeat(first[open_] - begin, count) + np.arange(count.sum())
                self._grow(int(count.sum()) + (_SYMBOLS if least < 64 else _SYMBOLS * len(open_)))
                base = self._random.integers(0, len(self.base) - _SYMBOLS, len(open_))
                at = np.repeat(base, count) + symbols[edge]
                owner = np.full(len(self.base), -1, np.int32)
                owner[at] = np.repeat(np.arange(len(open_)), count)
                fits = (self.check[at] == _FREE) & (owner[at] == np.repeat(np.arange(len(open_)), count))
                placed = np.logical_and.reduceat(fits, begin)
                done = np.repeat(placed, count)
                places[edge[done]] = at[done]
                self.check[at[done]] = parents[edge[done]]
                self.base[parents[first[open_[placed]]]] = base[placed]
                open_ = open_[~placed]
        return places

    def walk(self, words: np.ndarray, length: int):
        """Read ``length`` words from every position on, all positions together, word by word.

        Yields, for 1, 2, ... words, the positions still inside the trie and their states.
        """
        at, states = np.arange(len(words)), np.full(len(words), _ROOT, np.int32)
        for n in range(length):
            inside = at < len(words) - n
            at, states = at[inside], states[inside]
            word = words[at + n]
            for shift in self.shifts:
                after = self.base[states] + (word >> shift & 255)
                states = np.where(self.check[after] == states, after, _DEAD)
            inside = (states != _DEAD) & (word >= 0) & (word >> self.shifts[0] < _SYMBOLS)
            at, states = at[inside], states[inside]
            yield at, states
