"""A double-array trie over lists of numbers, walked from all positions of a sequence at once."""

from __future__ import annotations

import numpy as np


class DoubleArrayTrie:
    """State ``s`` goes on to ``base[s] + digit``, if that state's ``check`` is ``s``.

    State 0 is the root and word ``w`` alone leads to state ``w + 1``. Each further
    word takes two steps, one for each half of its number: with so few digits the
    states' next steps interlock, and the arrays stay about as long as the trie has
    states. Longer phrases are added length by length.
    """

    def __init__(self, n_words: int):
        self.half = (max(n_words - 1, 1).bit_length() + 1) // 2
        self.end = n_words + 1
        self.check = np.full(self.end, 0, np.int32)
        self.base = np.zeros(self.end, np.int32)

    def _room(self, end: int) -> None:
        more = end - len(self.check)
        if more > 0:
            more = max(more, len(self.check))
            self.check = np.append(self.check, np.full(more, -1, np.int32))
            self.base = np.append(self.base, np.zeros(more, np.int32))

    def _free_base(self, digits: np.ndarray, window: int = 4096) -> int:
        """A base from which every one of the sorted ``digits`` leads to a free state near the end of the arrays."""
        self._room(self.end + (2 << self.half))
        start = max(self.end - window, 0)
        free = start + np.flatnonzero(self.check[start:self.end + 1] < 0)
        fits = (self.check[free[:, None] + (digits - digits[0])] < 0).all(1)
        return int(free[fits.argmax()] - digits[0])

    def _step(self, states: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Let each of ``states``, which had no next step yet, go on with its ``digits``; returns the new states."""
        order = np.lexsort((digits, states))
        parents, first, size = np.unique(states[order], return_index=True, return_counts=True)
        new = np.zeros(len(states), np.int64)
        # States with many next steps are placed first; those with one fill the gaps.
        for i in np.argsort(-size, kind="stable")[:np.count_nonzero(size > 1)]:
            rows = order[first[i]:first[i] + size[i]]
            self.base[parents[i]] = base = self._free_base(digits[rows])
            new[rows] = base + digits[rows]
            self.check[new[rows]] = parents[i]
            self.end = max(self.end, int(new[rows[-1]]) + 1)
        rows = order[first[size == 1]]
        self._room(self.end + len(rows))
        gaps = np.flatnonzero(self.check < 0)[:len(rows)]
        self.base[states[rows]], self.check[gaps], new[rows] = gaps - digits[rows], states[rows], gaps
        self.end = max(self.end, int(gaps.max(initial=0)) + 1)
        return new

    def add(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Let each of ``states``, which had no next word yet, go on with its ``words``; returns the new states."""
        upper, pair = np.unique(states.astype(np.int64) << self.half | words >> self.half, return_inverse=True)
        halfway = self._step(upper >> self.half, upper & ((1 << self.half) - 1))
        return self._step(halfway[pair], words & ((1 << self.half) - 1))

    def walk(self, words: np.ndarray, length: int) -> np.ndarray:
        """For every position, the state after ``length`` words from there, or -1; a negative word fits nothing."""
        starts = np.flatnonzero(words >= 0)
        states = words[starts].astype(np.int64) + 1
        for step in range(1, length):
            inside = starts + step < len(words)
            starts, states = starts[inside], states[inside]
            word = words[starts + step]
            for shift in (self.half, 0):
                digit = word >> shift & ((1 << self.half) - 1)
                ahead = np.where(word >= 0, self.base[states] + digit, -1)
                ahead[ahead >= len(self.check)] = -1
                known = (ahead >= 0) & (self.check[ahead] == states)
                starts, states, word = starts[known], ahead[known].astype(np.int64), word[known]
        out = np.full(len(words), -1, np.int64)
        out[starts] = states
        return out
