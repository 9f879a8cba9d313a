"""Formatted conversations, read back and compared with the made-up turns they came from."""

import hashlib
import os
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricelens.llm import chats
from pricelens.llm.chats import chat_checksums, escape, format_chats, unescape

TURNS = "conv_id long, turn long, role string, text string, start long, ids string"
PARTS = ["<turn>", "</turn>", "<text>", "<", "\\", "<\\turn>", "<\\\\/turn>", "turn>", " Été", "<|endoftext|>", "\n", "👍🏽", "a b"]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@given(st.lists(st.sampled_from(PARTS)).map("".join))
def test_escaped_texts_hold_no_marker_and_come_back(text):
    assert not any(marker in escape(text) for marker in chats.MARKERS)
    assert unescape(escape(text)) == text


@pytest.mark.parametrize("row_tokens", [1 << 18, 5])
def test_conversations_come_back(spark, ranks, monkeypatch, row_tokens):
    monkeypatch.setattr(chats, "ROW_TOKENS", row_tokens)
    r = random.Random(8)
    # Made-up turns, with nulls, repeated turns and strings that look like markers.
    rows = [(conv, turn, r.choice(["user", "assistant", "system", "<turn>", None]),
             r.choice([None, "", "long " * 3000, *["".join(r.choices(PARTS, k=r.randrange(9))) for _ in range(9)]]))
            for conv in range(40) for turn in range(r.randrange(9))]
    rows += [(50, 1, "assistant", "same")] * 3 + [(51, None, "user", "first"), (51, 0, "assistant", "second"),
                                                  (None, 0, "assistant", "no id")]
    formatted = format_chats(spark.createDataFrame([(*row, 9, "x") for row in rows], TURNS).repartition(5), ranks)
    found = {row.conv_id: tuple(row)[1:] for row in chat_checksums(formatted, ranks).collect()}
    wanted = {}
    for conv in {row[0] for row in rows}:
        turns = sorted((row for row in rows if row[0] == conv), key=lambda row: -1 if row[1] is None else row[1])
        every = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        loss = "".join(text or "" for _, _, role, text in turns if role == "assistant")
        size = sum(len(escape(role or "") + escape(text or "")) + 19 for _, _, role, text in turns)
        wanted[conv] = (len(turns), hashlib.sha256(every.encode()).hexdigest(), len(loss),
                        hashlib.sha256(loss.encode()).hexdigest(), size)
    assert found == wanted


def test_mask_covers_the_learned_text_alone(spark, ranks):
    from tokenizers import Tokenizer

    # The same vocabulary in another library's format; its last id is a control string.
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    size = 50_256
    turns = [(1, 0, "user", "hello", 0, ""), (1, 1, "assistant", "good day", 0, "")]
    row = format_chats(spark.createDataFrame(turns, TURNS), ranks).first()
    wanted = [(size, False), *((i, False) for i in encode("user").ids), (size + 1, False),
              *((i, False) for i in encode("hello").ids), (size + 2, False), (size, False),
              *((i, False) for i in encode("assistant").ids), (size + 1, False),
              *((i, True) for i in encode("good day").ids), (size + 2, False)]
    assert list(zip(row.token_ids, row.loss_mask, strict=True)) == wanted


def test_an_empty_table_has_no_conversations(spark, ranks):
    assert chat_checksums(format_chats(spark.createDataFrame([], TURNS), ranks), ranks).count() == 0
