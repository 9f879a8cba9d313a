"""SentencePiece models run by the ``tokenizers`` library.

The model file is read as plain protobuf fields, and its normaliser, the
marker for spaces, the pieces with their scores and the byte fallback are
rebuilt as a tokenizer, for unigram and BPE models.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.tokens import WordEncoder

MARK = "▁"
#: Numbers that the model format uses.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def protobuf_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """``(field number, value)`` of a protobuf message: numbers for varints, bytes for everything else."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(tag & 7) or varint()
        yield tag >> 3, data[at:at + size]
        at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    charsmap: bytes = b""
    prefix: bool = True
    squeeze: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in protobuf_fields(data):
            if number == 1:
                piece = dict(protobuf_fields(value))
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(protobuf_fields(value))
                model.kind = trainer.get(3, UNIGRAM)
                if trainer.get(24):
                    raise ValueError("models that mark a space at the word's end are not supported")
            elif number == 3:
                spec = dict(protobuf_fields(value))
                model.charsmap, model.prefix, model.squeeze = spec.get(2, b""), bool(spec.get(3, 1)), bool(spec.get(4, 1))
        if model.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        return model

    def tokenizer(self):
        """A tokenizer for text that is normalised and has its spaces marked."""
        from tokenizers import Tokenizer, decoders, models

        by_bytes = any(kind == BYTE for _, _, kind in self.pieces)
        unknown = next(i for i, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN)
        if self.kind == UNIGRAM:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], unk_id=unknown, byte_fallback=by_bytes)
        else:
            usable = {p: s for p, s, kind in self.pieces if kind in (NORMAL, USER_DEFINED)}
            merges = [(-score, len(piece[:i]), piece[:i], piece[i:]) for piece, score in usable.items()
                      for i in range(1, len(piece)) if piece[:i] in usable and piece[i:] in usable]
            model = models.BPE({p: i for i, (p, _, _) in enumerate(self.pieces)}, [x[2:] for x in sorted(merges)],
                               unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=by_bytes)
        made = Tokenizer(model)
        made.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
        return made

    def normalise(self, text: str) -> str:
        if self.charsmap:
            from tokenizers import normalizers

            text = normalizers.Precompiled(self.charsmap).normalize_str(text)
        return re.sub(" +", " ", text.strip(" ")) if self.squeeze else text

    def words(self, text: str) -> list[str]:
        """The normalised text cut before each run of spaces, less the first space of each run.

        Pieces hold the space before a word, never one after a letter, so no piece crosses a cut.
        """
        # A marker in the text itself is no different from the one that stands for a space.
        text = self.normalise(text).replace(MARK, " ")
        if not text:
            return []
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [w[1:] for w in re.findall(" +[^ ]+| +$", " " + text)]
        return text.split(" ")


@lru_cache(maxsize=1)
def load_piece_encoder(data: bytes) -> tuple[PieceModel, WordEncoder, object]:
    """The model, an encoder for its words, and its tokenizer.

    Each new word's ids are compared with the SentencePiece library's own, and a
    difference is an error: ids that only look right would spoil what is trained on them.
    """
    import sentencepiece

    model = PieceModel.parse(data)
    if not model.prefix or any(re.search(f"[^{MARK}]{MARK}", p) for p, _, _ in model.pieces):
        raise ValueError("models whose pieces run across spaces, or that mark no first space, are not supported")
    tokenizer, original = model.tokenizer(), sentencepiece.SentencePieceProcessor(model_proto=data)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        slices = [words[i:i + 5_000] for i in range(0, len(words), 5_000)]
        ids, places = [], []
        for at in range(0, len(slices), 8):
            marked = [[MARK + w.replace(" ", MARK) for w in part] for part in slices[at:at + 8]]
            for n, done in enumerate(tokenizer.encode_batch(marked, is_pretokenized=True, add_special_tokens=False)):
                own = np.array(done.ids, np.uint32)
                of = np.array(done.word_ids, np.int64)
                # A closing space is a word without letters, which the library only encodes after others.
                theirs = [x or [original.piece_to_id(MARK)] for x in original.encode([w.replace(" ", MARK) for w in slices[at + n]], num_threads=1)]
                if own.tolist() != [i for x in theirs for i in x]:
                    cut = np.split(own, np.cumsum(np.bincount(of, minlength=len(theirs)))[:-1])
                    wrong = next(w for w, a, b in zip(slices[at + n], cut, theirs, strict=True) if a.tolist() != b)
                    raise ValueError(f"the rebuilt tokenizer and SentencePiece disagree on {wrong[:100]!r}")
                ids.append(own)
                places.append(of + 5_000 * (at + n))
        return np.concatenate(ids), np.concatenate(places)

    return model, WordEncoder(encode), tokenizer


Batches = Iterator[pa.RecordBatch]
ENCODED = "doc_id long, token_ids array<int>"


def _encoded(batches: Batches, model_data: bytes) -> Batches:
    model, encoder, _ = load_piece_encoder(model_data)
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            ids = encoder.encode_all([model.words(t or "") for t in part["text"].to_pylist()])
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate(ids).astype(np.int32)
            yield pa.record_batch([part["doc_id"], pa.ListArray.from_arrays(ends, flat)], ["doc_id", "token_ids"])


def encode_pieces(docs: DataFrame, model_data: bytes) -> DataFrame:
    """``(doc_id, token_ids)`` of every row of ``docs(doc_id, text)``; a null or empty text has no ids."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _encoded(batches, model_data), ENCODED)


class PieceDecoder:
    """Texts of ids: each piece's own text, as the library decodes it, in a row.

    Byte pieces stand for one byte each. Where they don't add up to characters,
    the library decodes the whole text, as it has a mark for each stray byte.
    """

    def __init__(self, model: PieceModel, tokenizer):
        self.tokenizer = tokenizer
        alone = tokenizer.decode_batch([[i] for i in range(len(model.pieces))], skip_special_tokens=False)
        self.bytes = np.array([bytes([int(piece[3:5], 16)]) if kind == BYTE else text.encode()
                               for (piece, _, kind), text in zip(model.pieces, alone, strict=True)], object)

    def decode(self, ids: np.ndarray) -> str:
        try:
            text = b"".join(self.bytes[ids].tolist()).decode()
        except UnicodeDecodeError:
            text = self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        # The first word's marker stands for no space of the text.
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def load_piece_decoder(data: bytes) -> PieceDecoder:
    model = PieceModel.parse(data)
    return PieceDecoder(model, model.tokenizer())


def _decoded(batches: Batches, model_data: bytes) -> Batches:
    decoder = load_piece_decoder(model_data)
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            ids = [None if x is None else x.values.to_numpy(zero_copy_only=False) for x in part["token_ids"]]
            texts = pa.array([None if x is None else decoder.decode(x) for x in ids], pa.string())
            yield pa.record_batch([part["doc_id"], part["token_ids"], texts], ["doc_id", "token_ids", "text"])


def decode_pieces(encoded: DataFrame, model_data: bytes) -> DataFrame:
    """``(doc_id, token_ids, text)`` of every row of ``encoded(doc_id, token_ids)``.

    The text is the normalised one that the ids stand for; null ids give a null text.
    """
    return encoded.select(F.col("doc_id").cast("long"), "token_ids").mapInArrow(
        lambda batches: _decoded(batches, model_data), f"{ENCODED}, text string")


def encode_and_decode(docs: DataFrame, model_data: bytes) -> DataFrame:
    """What ``decode_pieces(encode_pieces(docs))`` returns, with both steps in one worker.

    Spark would keep two Python workers a task for the two calls, each with a model of its own.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _decoded(_encoded(batches, model_data), model_data), f"{ENCODED}, text string")
