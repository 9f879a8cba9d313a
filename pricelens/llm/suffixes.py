"""Repeated strings of a block of texts, from its Burrows-Wheeler transform.

The suffixes of all texts are sorted, each text ending in a mark of its own.
Common prefixes of neighbouring suffixes then come out in increasing order of
length: breadth first, every interval of suffixes that share a string is
extended backwards by each byte that precedes them (after Beller et al.,
"Computing the longest common prefix array based on the Burrows-Wheeler
transform", 2013). The search stops at the minimum length; neighbours without
a value by then share at least that many bytes.
"""

from __future__ import annotations

import numpy as np


def _ties_and_groups(key: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], key[1:] != key[:-1]])


def suffix_order(symbols: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted suffixes and each suffix's place among them.

    ``symbols`` are bytes plus one, 0 marks the end of a text, and ``end`` is the
    place of each symbol's end mark. Marks are smaller than bytes and ordered by place.
    """
    n, here = len(symbols), np.arange(len(symbols))
    padded = np.concatenate([symbols, np.zeros(8, np.uint64)])
    key = np.zeros(n, np.uint64)
    for step in range(7):
        # Nothing behind a text's end counts.
        key = (key << np.uint64(9)) | np.where(here + step < end, padded[step:step + n], np.uint64(0))
    order = np.argsort(key, kind="stable")
    new = _ties_and_groups(key[order])
    new[:np.count_nonzero(symbols == 0)] = True
    place = np.empty(n, np.int64)
    place[order] = np.maximum.accumulate(np.where(new, here, 0))
    sorted_to = 7
    while not new.all():
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        suffix = order[at]
        key = (place[suffix] << 32) | place[np.minimum(suffix + sorted_to, end[suffix])]
        by_key = np.argsort(key)
        order[at] = suffix = suffix[by_key]
        new[at] = first = _ties_and_groups(key[by_key])
        place[suffix] = np.maximum.accumulate(np.where(first, at, 0))
        sorted_to *= 2
    return order, place


def common_prefix_breaks(symbols: np.ndarray, order: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """Whether each sorted suffix shares fewer than ``length`` symbols with the one before it."""
    n, marks = len(order), np.count_nonzero(symbols == 0)
    before = symbols[order - 1]
    back = place[order - 1]
    forth = np.empty(n + 1, np.int64)
    forth[back], forth[n] = np.arange(n), n
    # The next and the previous suffix that the same symbol precedes.
    after = forth[back + 1]
    after[np.append(before, 999)[after] != before] = n
    earlier = np.full(n + 1, -1)
    earlier[after] = np.arange(n)
    # A string never goes on beyond the start of its text.
    after[before == 0], earlier[:n][before == 0] = -1, n
    known = np.zeros(n + 1, bool)
    known[:marks + 1] = known[n] = True
    byte_ends = np.cumsum(np.bincount(symbols.astype(np.int64), minlength=257))
    left = np.concatenate([np.arange(marks), byte_ends[:-1][np.diff(byte_ends) > 0]])
    right = np.concatenate([np.arange(marks), byte_ends[1:][np.diff(byte_ends) > 0] - 1])
    known[right + 1] = True
    for _ in range(length - 1):
        if not len(left):
            break
        size = right - left + 1
        rows = np.arange(size.sum()) + np.repeat(left - np.cumsum(size) + size, size)
        # The first and the last row with a symbol bound the interval that this symbol extends to.
        left, right = (np.sort(back[rows[earlier[rows] < np.repeat(left, size)]]),
                       np.sort(back[rows[after[rows] > np.repeat(right, size)]]))
        fresh = ~known[right + 1]
        left, right = left[fresh], right[fresh]
        known[right + 1] = True
    return known[:n]


def repeated_starts(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where strings of ``length`` bytes start that also start earlier in the same or a previous text.

    Returned as runs of neighbouring starts: the text, the first start and their number.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    begin = np.cumsum(sizes + 1) - sizes - 1
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    symbols = data.astype(np.uint64) + np.uint64(1)
    symbols[begin + sizes] = 0
    order, place = suffix_order(symbols, np.repeat(begin + sizes, sizes + 1))
    groups = np.flatnonzero(common_prefix_breaks(symbols, order, place, length))
    first = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.append(groups, len(order))))
    repeated = np.zeros(len(order) + 1, np.int8)
    repeated[order] = order > first
    edges = np.diff(repeated, prepend=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    text = np.searchsorted(begin, starts, "right") - 1
    return text, starts - begin[text], ends - starts
