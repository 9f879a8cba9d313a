"""Splitting many texts into words with array operations.

The words of a batch become codes into the list of its distinct words, so
Python only handles distinct words, which are far fewer than words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are split at a time; a longer text is a part of its own.
PART_BYTES = 4 << 20
WHITE_SPACE = b" \t\n\v\f\r"


@dataclass
class Words:
    """``codes`` has each word's place in ``distinct``; text ``i`` has the words ``ends[i]`` to ``ends[i + 1]``.

    ``begins`` marks the words that begin a text or follow a stop.
    """

    codes: np.ndarray
    distinct: pa.Array
    ends: np.ndarray
    begins: np.ndarray


def text_parts(texts: pa.Array, most: int = PART_BYTES) -> Iterator[pa.Array]:
    """Cut a column of texts into slices of about ``most`` bytes."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(total, (total[at - 1] if at else 0) + most, "right"))
        end = max(end, at + 1)
        yield texts.slice(at, end - at)
        at = end


def split_words(texts: pa.Array, gaps: bytes = WHITE_SPACE, stops: bytes = b"", lower: bool = False,
                apart: Callable[[np.ndarray], np.ndarray] | None = None) -> Words:
    """The words between ``gaps`` and ``stops``, as UTF-8 bytes; a null text has none.

    ``gaps`` and ``stops`` are ASCII characters; ``lower`` turns A-Z into a-z.
    ``apart`` tells for the bytes of the texts where a new word starts without a gap.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    text = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    inside = np.ones(256, bool)
    inside[list(gaps + stops)] = False

    letter, first = inside[text], np.zeros(len(text) + 1, bool)
    text = table[text] if lower else text
    if apart:
        first[:-1] = apart(text)
    first[offsets] = True
    before, after = np.append(False, letter[:-1]), np.append(letter[1:], False)
    start = np.flatnonzero(letter & (~before[:len(text)] | first[:-1]))
    end = np.flatnonzero(letter & (~after[:len(text)] | first[1:])) + 1
    ends = np.searchsorted(start, offsets)
    begins = np.zeros(len(start) + 1, bool)
    begins[ends] = True
    begins = begins[:-1]
    if stops:
        is_stop = np.zeros(256, bool)
        is_stop[list(stops)] = True
        passed = np.searchsorted(np.flatnonzero(is_stop[text]), start)
        begins[1:] |= passed[1:] != passed[:-1]
    places = np.append(0, np.cumsum(end - start))
    words = pa.Array.from_buffers(pa.large_binary(), len(start),
                                  [None, pa.py_buffer(places), pa.py_buffer(text[letter])]).dictionary_encode()
    return Words(words.indices.to_numpy(), words.dictionary, ends, begins)
