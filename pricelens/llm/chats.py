"""Conversations as token sequences with a loss mask.

Each turn becomes ``<turn>role<text>text</turn>``. The three markers are ids of
their own beyond the tokenizer's vocabulary; roles and texts are encoded apart
from them, so no text can produce a marker. A text that contains a marker's
string gets a backslash after its ``<`` (one more, if there are some already),
which keeps the written form unambiguous too and is undone when it is read.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKERS = ("<turn>", "<text>", "</turn>")
ESCAPE = re.compile(r"<(\\*(?:turn>|text>|/turn>))")
UNESCAPE = re.compile(r"<\\(\\*(?:turn>|text>|/turn>))")
#: Where byte-level tokenizers split a text before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A conversation goes on in a further row after so many tokens, at the end of a turn.
ROW_TOKENS = 1 << 18
#: Turns or conversations that are handled at a time.
BATCH = 500


def escape(text: str) -> str:
    """Mark the strings in ``text`` that look like markers."""
    return ESCAPE.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return UNESCAPE.sub(r"<\1", text)


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes):
    """A byte-level tokenizer without control strings from its rank file's content, and its first free id."""
    from tiktoken import Encoding

    listed = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=listed, special_tokens={}), max(listed.values()) + 1


def _encoded_turns(ranks: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each turn's ids with its markers, little-endian, and the number of ids before its text."""
    tokenizer, first = _tokenizer(ranks)
    turn, text_mark, end = ([first + i] for i in range(3))
    for batch in batches:
        roles: dict = {}
        for at in range(0, batch.num_rows, BATCH):
            part = batch.slice(at, BATCH)
            names = [escape(role or "") for role in part["role"].to_pylist()]
            roles |= {name: tokenizer.encode_ordinary(name) for name in set(names) - roles.keys()}
            ids = [np.array(turn + roles[name] + text_mark + tokenizer.encode_ordinary(escape(text or "")) + end,
                            "<u4").tobytes() for name, text in zip(names, part["text"].to_pylist(), strict=True)]
            before = [len(roles[name]) + 2 for name in names]
            yield pa.record_batch([part["conv_id"], part["turn"], part["role"], pa.array(ids, pa.binary()),
                                   pa.array(before, pa.int32())], ["conv_id", "turn", "role", "ids", "before"])


def _sequences(learned: frozenset, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each conversation's sorted turns; the mask is the running sum of the learned texts' starts and ends."""

    def joined() -> pa.RecordBatch:
        tokens = np.frombuffer(b"".join(ids for ids, _, _ in held), "<u4").astype(np.int32)
        ends = np.cumsum([len(ids) // 4 for ids, _, _ in held])
        change = np.zeros(len(tokens) + 1, np.int64)
        chosen = np.array([role in learned for _, role, _ in held])
        first = ends - [len(ids) // 4 for ids, _, _ in held] + [before for _, _, before in held]
        np.add.at(change, first[chosen], 1)
        np.add.at(change, ends[chosen] - 1, -1)
        mask = np.cumsum(change[:-1]) > 0
        return pa.record_batch([pa.array([conv], pa.int64()), pa.array([start], pa.int64()), pa.array([tokens]),
                                pa.array([mask])], ["conv_id", "start", "token_ids", "loss_mask"])

    conv, start, held, size = None, 0, [], 0
    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name in ("conv_id", "ids", "role", "before")), strict=True):
            if held and (row[0] != conv or size >= ROW_TOKENS):
                yield joined()
                start, held, size = (start + size if row[0] == conv else 0), [], 0
            elif row[0] != conv:
                start = 0
            conv = row[0]
            held.append(row[1:])
            size += len(row[1]) // 4
    if held:
        yield joined()


def format_chats(conversations: DataFrame, ranks: bytes, learned_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``(conv_id, start, token_ids, loss_mask)`` of ``conversations(conv_id, turn, role, text)``.

    ``ranks`` is the content of a byte-level tokenizer's rank file. The mask is
    true for the text, without markers, of turns by ``learned_roles``. A very long
    conversation takes several rows; ``start`` counts its tokens in earlier rows.
    Rows of a conversation are in one partition, in order.

    Turns are ordered by ``turn``, nulls first, then by role and content; repeated
    rows stay. A null text or role is empty. Rows without ``conv_id`` are one
    conversation. Other columns are ignored; an empty table gives no rows.
    """
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                                 F.col("text").cast("string"))
    encoded = turns.mapInArrow(lambda batches: _encoded_turns(ranks, batches),
                               "conv_id long, turn long, role string, ids binary, before int")
    learned = frozenset(learned_roles)
    return encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "ids").mapInArrow(
        lambda batches: _sequences(learned, batches),
        "conv_id long, start long, token_ids array<int>, loss_mask array<boolean>")


def _turns_read(ranks: bytes, ids: np.ndarray, mask: np.ndarray) -> Iterator[tuple[str, str, bool]]:
    """``(role, text, learned)`` of the turns in a row, as written."""
    tokenizer, first = _tokenizer(ranks)
    for start, text, end in np.flatnonzero(ids >= first).reshape(-1, 3).tolist():
        role, words = (tokenizer.decode_bytes(part.tolist()).decode() for part in (ids[start + 1:text], ids[text + 1:end]))
        yield role, words, bool(mask[text + 1:end].any())


def chat_checksums(formatted: DataFrame, ranks: bytes) -> DataFrame:
    """Checksums of what ``format_chats`` wrote, read back from its tokens, one row a conversation.

    ``turns_sha256`` is of each turn's role and text, each followed by a line end;
    ``loss_chars`` and ``loss_sha256`` are of the texts under the mask in a row;
    ``formatted_chars`` counts the written form with markers and escapes. A
    conversation's texts are hashed as they pass, never held together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, done = None, []

        def rows() -> pa.RecordBatch:
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            values = [(c, n, turns.hexdigest(), chars, loss.hexdigest(), size) for c, n, turns, chars, loss, size in done]
            kinds = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*values), kinds, strict=True)],
                                   names)

        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                ids, masks = ([part[name][i].values.to_numpy(zero_copy_only=False) for i in range(part.num_rows)]
                              for name in ("token_ids", "loss_mask"))
                places = (part["conv_id"].to_pylist(), part["start"].to_pylist())
                for conv, start, row_ids, mask in zip(*places, ids, masks, strict=True):
                    if not start:
                        state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                        done.append(state)
                    for role, text, learned in _turns_read(ranks, row_ids, mask):
                        plain = unescape(text)
                        state[1] += 1
                        state[2].update(f"{unescape(role)}\n{plain}\n".encode())
                        state[5] += len(role) + len(text) + sum(map(len, MARKERS))
                        if learned:
                            state[3] += len(plain)
                            state[4].update(plain.encode())
                if len(done) > 1:
                    last = done.pop()
                    yield rows()
                    done = [last]
        if done:
            yield rows()

    return formatted.mapInArrow(run, "conv_id long, n_turns int, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
