"""Language identification with a string kernel.

Two texts are similar by how many of their byte n-grams (all lengths up to
``MAX_GRAM``) occur in both, normalised by how many each has. A Nyström
approximation describes a text by its kernel with a few landmark texts, and a
ridge regression per language scores that description, so a batch of texts is
scored with two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_GRAM = 4
#: Slots that n-grams are hashed to.
SLOTS = 1 << 16
BATCH = 256
UNDETERMINED = "und"


def gram_presence(texts: list[str]) -> np.ndarray:
    """A row of 0 and 1 per text: which n-gram slots occur in it, case ignored."""
    found = np.zeros((len(texts), SLOTS), np.uint8)
    for row, text in zip(found, texts, strict=True):
        data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
        for start in range(0, len(data), 1 << 20):
            code = piece = data[start:start + (1 << 20) + MAX_GRAM - 1].astype(np.uint32)
            for n in range(1, MAX_GRAM + 1):
                if n > 1:
                    code = (code[:-1] << np.uint32(8)) | piece[n - 1:]
                row[((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(16)] = 1
    return found


@dataclass
class LanguageModel:
    """Languages, landmark texts as packed n-gram presence, and the weights of each landmark per language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, found: np.ndarray) -> np.ndarray:
        """The ridge output of each text (row of presence) for each language."""
        return _kernel(found, np.unpackbits(self.landmarks, axis=1)) @ self.weights


def _kernel(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x, y = x.astype(np.float32), y.astype(np.float32)
    size = np.sqrt(np.outer(x.sum(1), y.sum(1)))
    return (x @ y.T) / np.maximum(size, 1)


def fit_language_model(labelled: DataFrame, texts_per_language: int = 400, landmarks_per_language: int = 16,
                       ridge: float = 0.1) -> LanguageModel:
    """Learn from ``labelled(doc_id, text, lang)``; rows with a null text or language are left out.

    The fit takes up to ``texts_per_language`` texts of each language, chosen by
    a hash of the id. Executors turn them into n-gram bits, so the driver
    receives a fixed number of bytes a text however long the texts are.
    """
    usable = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    # Rows that repeat an id in a language count as one, so that the sample keeps its size.
    chosen = (usable.groupBy("lang", "doc_id").agg(F.xxhash64("doc_id").alias("h"))
              .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("h", "doc_id")))
              .where(F.col("n") <= texts_per_language).select("doc_id", "lang", "n"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                bits = np.packbits(gram_presence(part["text"].to_pylist()), axis=1)
                yield pa.record_batch([part["lang"], part["n"], pa.array([b.tobytes() for b in bits])],
                                      ["lang", "n", "bits"])

    rows = (usable.join(chosen, ["doc_id", "lang"]).groupBy("lang", "n").agg(F.min("text").alias("text"))
            .mapInArrow(run, "lang string, n int, bits binary").toPandas().sort_values(["lang", "n", "bits"]))
    languages = sorted(set(rows["lang"]))
    if not languages:
        return LanguageModel([], np.zeros((0, SLOTS // 8), np.uint8), np.zeros((0, 0), np.float32))
    packed = np.stack([np.frombuffer(b, np.uint8) for b in rows["bits"]])
    landmarks = packed[(rows["n"] <= landmarks_per_language).to_numpy()]
    marks = np.unpackbits(landmarks, axis=1)
    near = np.concatenate([_kernel(np.unpackbits(packed[i:i + BATCH], axis=1), marks)
                           for i in range(0, len(packed), BATCH)]).astype(float)
    value, vector = np.linalg.eigh(_kernel(marks, marks).astype(float))
    kept = value > 1e-6 * value[-1]
    to_features = vector[:, kept] / np.sqrt(value[kept])
    features = near @ to_features
    wanted = (rows["lang"].to_numpy()[:, None] == np.array(languages)[None]).astype(float)
    # Each language weighs the same, however many texts it has.
    weight = (1 / wanted.sum(0))[wanted.argmax(1)][:, None] * len(wanted) / len(languages)
    solved = np.linalg.solve(features.T @ (weight * features) + ridge * np.eye(features.shape[1]),
                             features.T @ (weight * wanted))
    return LanguageModel(languages, landmarks, (to_features @ solved).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row of ``docs(doc_id, text)``, from the whole text alone.

    ``score`` is the winning language's ridge output held between 0 and 1; equal
    outputs go to the first language by name. A null text, one without a letter,
    and any text under a model without languages is ``und`` with score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            texts = batch["text"].to_pylist()
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            written = [i for i, t in enumerate(texts) if model.languages and t and any(map(str.isalpha, t))]
            for at in range(0, len(written), BATCH):
                rows = written[at:at + BATCH]
                out = model.scores(gram_presence([texts[i] for i in rows]))
                best[rows], score[rows] = out.argmax(1), np.clip(out.max(1), 0, 1)
            yield pa.record_batch([batch["doc_id"], pa.array(names[best], pa.string()), pa.array(score)],
                                  ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents that no model learns from, chosen by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
