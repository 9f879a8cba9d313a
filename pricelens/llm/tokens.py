"""Encoding texts word by word, each distinct word once.

The tokenizers used here never join text across a word boundary, so a text's
ids are its words' ids in a row. Words repeat far more often than texts, and
the library is asked only for words that a worker has not met yet.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

from pricelens.llm.words import Words

#: Distinct words whose ids a worker keeps before it starts afresh.
REMEMBERED = 1_000_000


class WordEncoder:
    """Ids of texts given as lists of words.

    ``encode_words`` returns the ids of a list of words in a row, and for each
    id the place of its word in the list.
    """

    def __init__(self, encode_words: Callable[[list], tuple[np.ndarray, np.ndarray]], remembered: int = REMEMBERED):
        self.encode_words, self.remembered = encode_words, remembered
        self._forget()

    def _forget(self) -> None:
        self.place: dict = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.start = np.zeros(1, np.int64)

    def _learn(self, words: set) -> None:
        new = list(words.difference(self.place))
        if new and len(self.place) + len(new) > self.remembered:
            self._forget()
            new = list(words)
        if not new:
            return
        ids, of = self.encode_words(new)
        known, at = len(self.place), self.start[len(self.place)]
        while at + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while known + len(new) >= len(self.start):
            self.start = np.concatenate([self.start, np.zeros_like(self.start)])
        self.ids[at:at + len(ids)] = ids
        self.start[known + 1:known + 1 + len(new)] = at + np.cumsum(np.bincount(of, minlength=len(new)))
        self.place.update(zip(new, range(known, known + len(new)), strict=True))

    def _ids(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words in a row, and where each word's ids end."""
        first = self.start[places]
        ends = np.concatenate([[0], np.cumsum(self.start[places + 1] - first)])
        return self.ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], np.diff(ends))], ends

    def encode_split(self, words: Words) -> list[np.ndarray]:
        """The ids of each text that was split into ``words``."""
        distinct = words.distinct.to_pylist()
        self._learn(set(distinct))
        known = np.fromiter(map(self.place.__getitem__, distinct), np.int64, len(distinct))
        ids, ends = self._ids(known[words.codes])
        return np.split(ids, ends[words.ends[1:-1]])

    def encode_all(self, texts: list[list], words_at_once: int = 200_000) -> list[np.ndarray]:
        """The ids of each text."""
        out, part, count = [], [], 0
        for n, text in enumerate(texts, 1):
            part.append(text)
            count += len(text)
            if count < words_at_once and n < len(texts):
                continue
            words = list(chain.from_iterable(part))
            self._learn(set(words))
            places = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
            ids, ends = self._ids(places)
            out += np.split(ids, ends[np.cumsum([len(t) for t in part])[:-1]])
            part, count = [], 0
        return out
