"""Document quality by ordinal regression on graded ratings.

A cumulative-link (proportional odds) model: one weight per hashed word gives
a text a single quality value, and ordered thresholds cut that value into
grades. It yields the probability of each grade, so documents are selected by
the chance that they reach a grade, and ranked by their expected grade.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 18
TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Words whose slots a worker remembers before it starts afresh.
REMEMBERED = 500_000


class WordSlots(dict):
    """Word to ``begins * SLOTS + slot``: the hash slots of its first four letters and of itself, worked out once a word."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        begins = zlib.crc32(b"\0begins" + word[:4].encode("utf-8", "replace")) % SLOTS
        pair = self[word] = begins * SLOTS + zlib.crc32(word.encode("utf-8", "replace")) % SLOTS
        return pair


def text_slots(text: str | None, slots: WordSlots) -> np.ndarray:
    """The distinct slots of a text's words, their beginnings and its punctuation runs.

    A word that is a twentieth of the text or more has one slot more, and so have
    words said twice running, so that repetition counts beside presence. They
    depend on the text alone, whatever ``slots`` has seen before.
    """
    words = TOKEN.findall((text or "").lower())
    pairs = np.fromiter(map(slots.__getitem__, words), np.int64, len(words))
    found, times = np.unique(pairs, return_counts=True)
    begins, found = np.divmod(found, SLOTS)
    frequent = (found[20 * times >= len(pairs)] * 31 + 7) % SLOTS
    doubled = 20 * np.count_nonzero(pairs[1:] == pairs[:-1]) >= max(len(pairs), 1)
    more = np.array([slots["\0doubled"] % SLOTS] * bool(doubled), np.int64)
    return np.unique(np.concatenate([found, begins, frequent, more]))


@dataclass
class GradeModel:
    """Weights by slot and the thresholds between grades 0, 1, ... in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, value: np.ndarray) -> np.ndarray:
        """The probability that each text reaches grade 1, 2, ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None] - value[:, None], -500, 500)))


def fit_grade_model(rated: DataFrame, grades: int = 3, max_texts: int = 10_000, min_texts: int = 20,
                    rounds: int = 150, penalty: float = 0.4) -> GradeModel:
    """Learn from ``rated(doc_id, text, grade)`` with grades from 0 to ``grades - 1``; rows with others are left out.

    The fit takes about ``max_texts`` rows at most, chosen by a hash of the id,
    as hash slots that the executors compute. Slots seen in fewer than
    ``min_texts`` of them get no weight, and ``penalty`` drives the weights of
    words that tell little to zero. Rows that repeat an id count as one, the worst
    grade first. Grades may be missing; without any rows every text has the same value.
    """
    rated = rated.select("doc_id", "text", "grade").where(F.col("grade").between(0, grades - 1))
    share = min(1.0, max_texts / max(rated.count(), 1))
    chosen = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = WordSlots()
        for batch in batches:
            found = [text_slots(t, slots).astype(np.int32).tobytes() for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], batch["grade"], pa.array(found, pa.binary())],
                                  ["doc_id", "grade", "slots"])

    own = chosen.groupBy("doc_id").agg(F.min(F.struct("grade", "text")).alias("row"))
    rows = (own.select(F.col("doc_id").cast("long"), F.col("row.text").cast("string").alias("text"),
                       F.col("row.grade").cast("int").alias("grade"))
            .mapInArrow(run, "doc_id long, grade int, slots binary").toPandas().sort_values(["doc_id", "slots"]))
    return _fit([np.frombuffer(x, np.int32) for x in rows["slots"]], rows["grade"].to_numpy(int), grades,
                min_texts, rounds, penalty)


def _fit(texts: list[np.ndarray], grade: np.ndarray, grades: int, min_texts: int, rounds: int,
         penalty: float) -> GradeModel:
    """Maximum likelihood by gradient steps with momentum (Adam), each followed by a shrinking of the weights."""
    levels = grades - 1
    column = np.concatenate([np.zeros(0, np.int32), *texts])
    row = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    kept = np.bincount(column, minlength=SLOTS) >= min_texts
    row, column = row[kept[column]], (np.cumsum(kept) - 1)[column[kept[column]]]
    size, rate = int(kept.sum()), 0.05
    # The weights, then the first threshold, then the logarithms of the gaps to the next ones.
    model = np.zeros(size + levels)
    model[size] = -1
    mean, square = np.zeros_like(model), np.zeros_like(model)
    ends, every = np.array([500.0]), np.arange(len(grade))

    def thresholds() -> np.ndarray:
        return model[size] + np.concatenate([[0], np.cumsum(np.exp(model[size + 1:]))])

    for step in range(1, rounds + 1 if len(grade) else 1):
        value = np.bincount(row, model[column], len(grade))
        cuts = np.concatenate([-ends, thresholds(), ends])
        reach = 1 / (1 + np.exp(np.clip(cuts[None] - value[:, None], -500, 500)))
        upper, lower = reach[every, grade], reach[every, grade + 1]
        # Slopes of -log(P(reaches its grade) - P(reaches the next grade)).
        chance = np.maximum(upper - lower, 1e-12) * len(grade)
        by_upper, by_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_cut = np.bincount(grade, by_upper, levels + 1)[1:] - np.bincount(grade, by_lower, levels + 1)[:-1]
        from_cut = np.cumsum(by_cut[::-1])[::-1]
        slope = np.concatenate([np.bincount(column, (by_lower - by_upper)[row], size), from_cut[:1],
                                from_cut[1:] * np.exp(model[size + 1:])])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        model -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        model[:size] = np.sign(model[:size]) * np.maximum(np.abs(model[:size]) - penalty * rate, 0)
    weights = np.zeros(SLOTS, np.float32)
    weights[kept] = model[:size]
    return GradeModel(weights, thresholds())


def grade_documents(docs: DataFrame, model: GradeModel, wanted_grade: int = 1, min_chance: float = 0.5) -> DataFrame:
    """``(doc_id, expected_grade, chance, selected)`` of every row of ``docs(doc_id, text)``.

    ``chance`` is the probability of ``wanted_grade`` or better, and ``selected``
    says whether it is at least ``min_chance``. The whole text counts; a null,
    empty or blank text has no features and gets the thresholds' own chances.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = WordSlots()
        for batch in batches:
            value = np.array([model.weights[text_slots(t, slots)].sum() for t in batch["text"].to_pylist()], float)
            tails = model.tails(value)
            chance = tails[:, wanted_grade - 1]
            yield pa.record_batch([batch["doc_id"], pa.array(tails.sum(1)), pa.array(chance),
                                   pa.array(chance >= min_chance)], ["doc_id", "expected_grade", "chance", "selected"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, expected_grade double, chance double, selected boolean")
