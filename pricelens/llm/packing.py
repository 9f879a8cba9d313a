"""Packing tokenised documents into training sequences of a fixed length.

Minimum bin slack (Gupta and Ho, 1999): fill one sequence at a time with the
combination of pieces that leaves the least room, found by dynamic
programming over the lengths still available, and take those pieces away.
Which piece of a given length is taken makes no difference, so the plan is
made on the number of pieces of each length. That table has at most as many
rows as a sequence has tokens, whatever the corpus size; the pieces
themselves are numbered and placed by Spark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.common import settled
from pricelens.llm.tokens import WordEncoder
from pricelens.llm.words import Words, split_words, text_parts

#: Token id written after each document.
END_ID = 0
#: Bytes of text that are encoded at a time.
PART_BYTES = 2 << 20

#: Words of small Latin letters (two bytes for those beyond ASCII) or of few marks need no normalising.
PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+|[.,!?;:]")
PROBES = ["a", "the", "zqxv", "sequences", "internationalisation", "stra\u00dfe", "\u00e9t\u00e9", "\u00f1", ".", ","]


def marks_apart(text: np.ndarray) -> np.ndarray:
    """Where a Latin letter and an ASCII mark meet, which tokenizers of words never join.

    Apostrophes and the marks of control strings such as ``<|end|>`` stay with their words.
    """
    kind = np.zeros(256, np.uint8)
    kind[list(b"abcdefghijklmnopqrstuvwxyz")] = 1
    kind[list(b".,;:!?()[]{}\"#$%&*+-/=@\\^_`~")] = 2
    found = kind[text]
    # Letters of two bytes from 0xC3 on, all but the signs for times and divided by.
    wide = np.flatnonzero(text[:-1] == 0xC3)
    wide = wide[(text[wide + 1] != 0x97) & (text[wide + 1] != 0xB7)]
    found[wide] = found[wide + 1] = 1
    out = np.zeros(len(text), bool)
    out[1:] = found[1:] * found[:-1] == 2
    return out


def split_texts(texts: pa.Array) -> Words:
    """The words of texts for ``word_encoder``; lower-casing only saves it work.

    Next to control strings, which only count as written, letters stay as they are.
    """
    control = pc.any(pc.match_substring(texts, "<|")).as_py()
    return split_words(texts, lower=not control, apart=marks_apart)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_data: bytes) -> WordEncoder:
    """Ids by a lower-casing tokenizer that drops white space, without special tokens added; words are UTF-8 bytes.

    Plain words go straight to the tokenizer's model, if that gives the same ids.
    A Python worker keeps the encoder, with the words it knows, for its next tasks.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_data)
    model_ids = tokenizer.model.tokenize
    # Byte-level models write bytes that can't be printed as characters from 256 on, in order.
    hidden = [*range(33), *range(127, 161), 173]
    written = {byte: 256 + place for place, byte in enumerate(hidden)}

    def plain_ids(word: bytes) -> list[int]:
        return [token.id for token in model_ids(word.decode("latin-1").translate(written))]

    direct = all(plain_ids(w.encode()) == tokenizer.encode(w, add_special_tokens=False).ids for w in PROBES)

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        plain = [direct and PLAIN.fullmatch(w) is not None for w in words]
        found = [plain_ids(w) for w, p in zip(words, plain, strict=True) if p]
        ids = [np.fromiter(chain.from_iterable(found), np.uint32)]
        places = [np.repeat(np.flatnonzero(plain), [len(x) for x in found])]
        others = np.flatnonzero(~np.array(plain))
        # Slices bound the memory that the library's results take.
        for at in range(0, len(others), 20_000):
            part = others[at:at + 20_000]
            done = tokenizer.encode([words[i].decode("utf-8", "replace") for i in part], is_pretokenized=True,
                                    add_special_tokens=False)
            ids.append(np.array(done.ids, np.uint32))
            places.append(part[np.array(done.word_ids, np.int64)])
        ids, places = np.concatenate(ids), np.concatenate(places).astype(np.int64)
        order = np.argsort(places, kind="stable")
        return ids[order], places[order]

    return WordEncoder(encode)


def tokenised_pieces(docs: DataFrame, tokenizer_data: bytes, max_tokens: int) -> DataFrame:
    """``(doc_id, piece, start, length, token_ids)``: each document's ids and an end id, cut at ``max_tokens``.

    ``token_ids`` holds little-endian unsigned 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_data)
        for batch in batches:
            at = 0
            for texts in text_parts(batch["text"], PART_BYTES):
                part, at = batch.slice(at, len(texts)), at + len(texts)
                rows: dict[str, list] = {"row": [], "piece": [], "start": [], "length": [], "token_ids": []}
                for row, ids in enumerate(encoder.encode_split(split_texts(texts))):
                    data = np.append(ids, END_ID).astype("<u4").tobytes()
                    for piece, start in enumerate(range(0, len(data), 4 * max_tokens)):
                        cut = data[start:start + 4 * max_tokens]
                        for name, value in zip(rows, (row, piece, start // 4, len(cut) // 4, cut), strict=True):
                            rows[name].append(value)
                yield pa.record_batch([part["doc_id"].take(pa.array(rows["row"], pa.int64())),
                                       pa.array(rows["piece"], pa.int32()), pa.array(rows["start"], pa.int64()),
                                       pa.array(rows["length"], pa.int64()), pa.array(rows["token_ids"], pa.binary())],
                                      ["doc_id", "piece", "start", "length", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, token_ids binary")


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, with at most ``counts[length]`` of each.

    Bit ``n`` of a set says that some choice of the lengths seen so far adds up
    to ``n``; long pieces come first, so short ones stay for later gaps.
    """
    reach, steps, full = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, part = min(counts[length], room // length), 1
        while left and not reach >> room:
            # 1, 2, 4, ... copies at once cover every number of copies.
            many = min(part, left)
            steps.append((length, many, reach))
            reach |= (reach << (length * many)) & full
            left, part = left - many, 2 * part
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, many, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + many
            total -= length * many
    return chosen


def packing_plan(counts: dict[int, int], max_tokens: int) -> list[tuple[int, dict[int, int]]]:
    """Sequence patterns as ``(number of sequences, {length: pieces in each})`` that use up ``counts``.

    Each sequence starts with the longest piece left, which only gets harder to
    place. A pattern is repeated for as long as its lengths last, which is what
    filling sequence by sequence would do.
    """
    left, plan = {k: v for k, v in counts.items() if v}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        pattern = fullest_combination({k: v for k, v in left.items() if v}, max_tokens - longest)
        left[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        times = min(left[k] // v for k, v in pattern.items())
        plan.append((times, pattern))
        for length, many in pattern.items():
            left[length] -= times * many
            if not left[length]:
                del left[length]
    return plan


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into as few sequences of at most ``max_tokens`` tokens as the method finds.

    ``tokenizer_path`` is read where this is called and sent to the executors. The
    tokenizer must lower-case texts and drop white space.

    One row per piece: ``doc_id, piece, start, length, token_ids, sequence_id,
    offset``. A document's tokens end with id 0; only documents longer than a
    sequence are cut. The pieces of a sequence follow each other without gaps.
    Null, empty and blank texts are the end id alone. Repeated rows and rows
    without an id are packed like others.
    """
    with open(tokenizer_path, "rb") as file:
        pieces = settled(tokenised_pieces(docs, file.read(), max_tokens), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan, used, slots, sequences = packing_plan(counts, max_tokens), {}, [], 0
    for times, pattern in plan:
        offset = 0
        for length, many in sorted(pattern.items(), reverse=True):
            first = used.get(length, 0)
            used[length] = first + times * many
            slots.append((length, first, used[length], many, sequences, offset))
            offset += length * many
        sequences += times
    spark = docs.sparkSession
    # At most 64 distinct lengths fit a sequence of 2048 and each pattern uses up a length: a bounded table.
    slots = F.broadcast(spark.createDataFrame(
        slots, "length long, first long, last long, many long, sequence long, place long"))

    # Number the pieces of each length: within groups of about the square root of their number, then group by group.
    groups = spark.createDataFrame([(k, int(v**0.5)) for k, v in counts.items()],
                                   "length long, groups long")
    dealt = pieces.join(F.broadcast(groups), "length").withColumn(
        "dealt", F.pmod(F.xxhash64("doc_id", "piece"), "groups"))
    sizes = dealt.groupBy("length", "dealt").count()
    before = F.coalesce(F.sum("count").over(
        Window.partitionBy("length").orderBy("dealt").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("length", "dealt", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "dealt").orderBy("doc_id", "piece", "token_ids")) - 1
    numbered = (dealt.withColumn("within", within).join(starts, ["length", "dealt"])
                .withColumn("number", F.col("before") + F.col("within")))
    at = F.col("number") - F.col("first")
    return (numbered.join(slots, (numbered["length"] == slots["length"]) & (F.col("number") >= F.col("first"))
                          & (F.col("number") < F.col("last")))
            .select("doc_id", "piece", "start", numbered["length"], "token_ids",
                    (F.col("sequence") + F.floor(at / F.col("many"))).alias("sequence_id"),
                    (F.col("place") + at % F.col("many") * numbered["length"]).alias("offset")))
