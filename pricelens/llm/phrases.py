"""Phrases whose words occur together far more often than apart, for each language.

Frequent phrases are found by length. A phrase of ``k`` words can only be
frequent if its first and its last ``k - 1`` words are, so the frequent phrases
of one length make the trie that finds the next length's candidates: all text
positions walk through it at once, and two neighbouring positions that both end
in an accepting state hold a candidate. Every task counts its shard of the
texts and Spark adds the shards up. Counts are exact.

Words and phrases below the minimum count never reach the driver. The number of
those above it is checked before they are broadcast; beyond ``TRIE_PHRASES``
Spark counts all phrases by a shuffle instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.common import settled
from pricelens.llm.tries import DoubleArrayTrie
from pricelens.llm.words import split_words, text_parts

GAPS, STOPS = b" \t", b".,;:!?\n\v\f\r"
UNDETERMINED = "und"
#: Phrases of one length that are broadcast at most, about 50 bytes each.
TRIE_PHRASES = 5_000_000
#: Occurrences of candidates that a task adds up before it passes their counts on.
HELD = 2_000_000
#: Rows that a task passes on at a time.
PASSED = 100_000
#: Parts of a language that are ranked apart first.
RANK_PARTS = 32


def _words_by_language(batch: pa.RecordBatch) -> Iterator[tuple]:
    langs = batch["lang"].dictionary_encode()
    for place, lang in enumerate(langs.dictionary.to_pylist()):
        for texts in text_parts(batch["text"].filter(pc.equal(langs.indices, place))):
            yield lang, split_words(texts, GAPS, STOPS, lower=True)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, word, n)`` of each part of the texts; the row without a word has their number."""
    for batch in batches:
        for lang, words in _words_by_language(batch):
            counts = np.append(np.bincount(words.codes, minlength=len(words.distinct)), len(words.codes))
            named = pa.concat_arrays([words.distinct.cast(pa.binary()), pa.nulls(1, pa.binary())]).cast(pa.string())
            yield pa.record_batch([pa.repeat(lang, len(counts)), named, pa.array(counts)], ["lang", "word", "n"])


def _numbered(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A part's word numbers with -1 where no phrase goes on: at stops, between texts, for rare words."""
    out = np.full((len(words), 2), -1, np.int32)
    out[:, 1] = words
    out[~begins, 0] = -2
    out = out[out != -2]
    rare = out < 0
    return out[~(rare & np.append(True, rare[:-1]))] if len(out) else out


def _word_sequences(docs: DataFrame, words: DataFrame) -> tuple[DataFrame, pa.Table]:
    """The texts as ``numbers`` of the frequent ``words``, and those words in the order of their numbers."""
    table = words.orderBy("lang", "word").toArrow()
    langs = table["lang"].combine_chunks().dictionary_encode()
    known = {lang: (int(np.argmax(langs.indices.to_numpy() == i)),
                    table["word"].combine_chunks().filter(pc.equal(langs.indices, i)).cast(pa.binary()))
             for i, lang in enumerate(langs.dictionary.to_pylist())}
    known = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, found in _words_by_language(batch):
                if lang not in known.value:
                    continue
                first, listed = known.value[lang]
                number = pc.index_in(found.distinct.cast(pa.binary()), listed).to_numpy(zero_copy_only=False)
                number = np.where(np.isnan(number), -1, number + first).astype(np.int32)
                data = _numbered(number[found.codes], found.begins).tobytes()
                yield pa.record_batch([pa.array([data], pa.binary())], ["numbers"])

    return settled(docs.mapInArrow(run, "numbers binary"), "word-sequences"), table


def _longer_phrases(sequences: DataFrame, trie: DoubleArrayTrie, length: int, min_count: int) -> DataFrame:
    """``(first, last, a)``: states of a phrase's first and last ``length - 1`` words, and how often it occurs."""
    shared = sequences.sparkSession.sparkContext.broadcast(trie)

    def summed(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.unique(np.concatenate(held), return_counts=True)
        for at in range(0, len(pairs), PASSED):
            part = pairs[at:at + PASSED]
            yield pa.record_batch([pa.array(part >> 32), pa.array(part & 0xFFFFFFFF), pa.array(counts[at:at + PASSED])],
                                  ["first", "last", "a"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for data in batch["numbers"]:
                states = shared.value.walk(np.frombuffer(data.as_buffer(), np.int32), length - 1)
                both = (states[:-1] >= 0) & (states[1:] >= 0)
                held.append(states[:-1][both] << 32 | states[1:][both])
                count += len(held[-1])
                if count >= HELD:
                    yield from summed(held)
                    held, count = [], 0
        if held:
            yield from summed(held)

    return sequences.mapInArrow(run, "first long, last long, a long").groupBy("first", "last").agg(
        F.sum("a").alias("a")).where(F.col("a") >= min_count)


def _by_tries(docs: DataFrame, words: DataFrame, min_count: int, max_words: int) -> DataFrame | None:
    """All frequent phrases as ``(lang, phrase, size, a)``; None if some length has too many to broadcast."""
    sequences, table = _word_sequences(docs, words)
    spark, trie = docs.sparkSession, DoubleArrayTrie(table.num_rows)
    found = words.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), F.col("n").alias("a"))
    # The phrases of the length before, with their states: their words' numbers, one row each.
    phrases, states = np.arange(table.num_rows)[:, None], np.arange(table.num_rows) + 1
    for length in range(2, max_words + 1):
        longer = settled(_longer_phrases(sequences, trie, length, min_count), "phrases")
        count = longer.count()
        if count > TRIE_PHRASES:
            return None
        if not count:
            break
        longer = longer.toArrow()
        place = np.zeros(len(trie.check), np.int32)
        place[states] = np.arange(len(states))
        first, last = longer["first"].to_numpy(), longer["last"].to_numpy()
        phrases = np.column_stack([phrases[place[first]], phrases[place[last], -1]])
        states = trie.add(first, phrases[:, -1])
        text = pc.binary_join_element_wise(*(table["word"].take(pa.array(column)) for column in phrases.T), " ")
        found = found.union(spark.createDataFrame(pa.table(
            [table["lang"].take(pa.array(phrases[:, 0])), text, pa.repeat(length, len(text)), longer["a"]],
            ["lang", "phrase", "size", "a"])))
    return found


def _by_shuffle(docs: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """All frequent phrases as ``(lang, phrase, size, a)``, counted by Spark alone."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    pieces = docs.select("lang", F.explode(F.split(F.translate("text", capitals, capitals.lower()),
                                                   r"[.,;:!?\x0A-\x0D]")).alias("piece"))
    words = pieces.select("lang", F.filter(F.split("piece", r"[ \t]+"), lambda w: w != "").alias("words"))

    def runs(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("words") - size + 1)
        listed = F.transform(starts, lambda i: F.struct(
            F.array_join(F.slice("words", i, size), " ").alias("phrase"), F.lit(size).alias("size")))
        return F.when(F.size("words") >= size, listed)

    every = F.flatten(F.array_compact(F.array(*(runs(size) for size in range(1, max_words + 1)))))
    return (words.select("lang", F.explode(every).alias("run")).groupBy("lang", "run.phrase", "run.size")
            .agg(F.count("*").alias("a")).where(F.col("a") >= min_count))


def _scored(found: DataFrame, totals: DataFrame) -> DataFrame:
    """``(lang, phrase, size, a, l, r, n, score)`` of each phrase at its weakest cut."""
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    cuts = found.where("size > 1").select("*", cut).withColumns({
        "left": F.expr("substring_index(phrase, ' ', cut)"),
        "right": F.expr("substring_index(phrase, ' ', cut - size)")})
    part = found.select(F.col("lang"), F.col("phrase").alias("part"), F.col("a").alias("count"))
    both = (cuts.join(part.withColumnsRenamed({"part": "left", "count": "l"}), ["lang", "left"])
            .join(part.withColumnsRenamed({"part": "right", "count": "r"}), ["lang", "right"])
            .join(totals, "lang"))
    # Decimals of 38 digits hold these products without rounding.
    score = F.expr("(1000BD * cast(a as decimal(17,0)) * cast(n as decimal(17,0))) "
                   "div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return both.groupBy("lang", "phrase", "size", "a", "n").agg(weakest).select(
        "lang", "phrase", "size", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def _inner_phrases(max_words: int) -> Column:
    """The phrases of two or more words within a longer ``phrase`` of ``size`` words."""
    words = F.split("phrase", " ")
    inner = [F.when(F.col("size") >= start + size, F.array_join(F.slice(words, start + 1, size), " "))
             for size in range(2, max_words) for start in range(max_words - size + 1)]
    return F.array_compact(F.array(*inner)) if inner else F.array().cast("array<string>")


def mine_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5, covered_pct: int = 100,
                 top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of ``docs(lang, text)``.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends,
    pieces into words at spaces and tabs. Candidates are phrases of 2 to
    ``max_words`` words within a piece that occur ``a >= min_count`` times,
    overlaps included. Cut in two parts that occur ``l`` and ``r`` times among
    ``n`` words, a phrase scores ``floor(1000 * a * n / (l * r))``; its lowest
    cut counts, ties by the shorter first part. A phrase within a longer one that
    occurs at least ``covered_pct`` percent as often is left out. Ties in score go
    to the more frequent phrase, then to the first in byte order.

    A null language is ``und``. Null, empty and blank texts have no words, repeated
    rows count each time, other columns are ignored, and a language without
    candidates, or an empty table, gives no rows.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang"),
                       F.col("text").cast("string").alias("text"))
    counted = settled(docs.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("n")).where((F.col("n") >= min_count) | F.col("word").isNull()), "word-counts")
    words, totals = counted.where("word is not null"), counted.where("word is null").select("lang", "n")
    found = _by_tries(docs, words, min_count, max_words) if words.count() <= TRIE_PHRASES else None
    if found is None:
        found = _by_shuffle(docs, min_count, max_words)
    found = settled(found, "frequent-phrases")

    longest = found.where("size > 2").select("lang", "size", "a", F.explode(_inner_phrases(max_words)).alias("phrase"))
    longest = longest.where(F.size(F.split("phrase", " ")) < F.col("size")).groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))
    kept = _scored(found, totals).join(longest, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < covered_pct * F.col("a"), F.lit(True)))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # A language's best are the best of its parts' best, so no task ranks a whole language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
