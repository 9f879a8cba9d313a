"""Removing passages that repeat within or across documents, to the byte.

A byte goes if a string of ``length`` bytes that covers it also starts
earlier, in the same document or one with a smaller id. Equal strings contain
the same anchor, the piece of them with the smallest hash, so texts are cut
into runs of starts that share an anchor, and only runs with equal anchors
have to be compared. Copies of a whole run are counted once; the runs that
differ are searched together in a suffix index (``pricelens.llm.suffixes``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.common import has_own_ids, numbered, settled, utf8, whole_groups
from pricelens.llm.suffixes import repeated_starts

#: Share of a string that its anchor takes.
ANCHOR_SHARE = 0.4
#: Bytes of text whose runs a task compares before it passes them on.
PART = 1 << 24
#: An anchor in more runs than this is avoided where a string has another, so that no task
#: gets all contexts of a frequent line. The list is bounded; what it leaves out stays right.
FREQUENT = 2_000
MAX_FREQUENT = 500_000
#: Runs searched in one suffix index at least; runs with one anchor stay together.
INDEXED = 8_000
MARKS = "key long, doc_id long, start long, count int"


def anchor_runs(text: bytes, length: int, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of starts of ``length``-byte strings that share an anchor.

    Returned as first start, number of starts, anchor, and whether the anchor
    occurs twice in the run's strings, without which no string repeats in it.
    """
    size = max(int(length * ANCHOR_SHARE), 1)
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    words = np.ndarray((len(text),), "<u8", text + bytes(8), strides=(1,))
    hashes = np.zeros(len(text) - size + 1, np.uint64)
    for at in range(0, size, 8):
        part = words[at:at + len(hashes)]
        if size - at < 8:
            part = part & np.uint64((1 << (8 * (size - at))) - 1)
        hashes = (hashes ^ part) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    hashes >>= np.uint64(1)
    if len(frequent):
        slots = np.zeros(1 << 16, bool)
        slots[frequent & np.uint64(0xFFFF)] = True
        maybe = np.flatnonzero(slots[hashes & np.uint64(0xFFFF)])
        found = frequent[np.minimum(np.searchsorted(frequent, hashes[maybe]), len(frequent) - 1)] == hashes[maybe]
        hashes[maybe[found]] |= np.uint64(1 << 63)
    width, span, least = length - size + 1, 1, hashes
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    count = np.diff(np.append(start, len(least)))
    covered = count + width - 1
    ends = np.cumsum(covered)
    places = np.arange(ends[-1]) + np.repeat(start - ends + covered, covered)
    times = np.add.reduceat(hashes[places] == np.repeat(least[start], covered), ends - covered, dtype=np.int32)
    return start, count, least[start].view(np.int64), times > 1


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def frequent_anchors(docs: DataFrame, length: int) -> np.ndarray:
    """Sorted anchors found in more than ``FREQUENT`` runs, the ``MAX_FREQUENT`` most frequent at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint64)
        for batch in batches:
            found = [anchor_runs(t or b"", length, none)[2] for t in utf8(batch["text"])]
            anchors, times = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
            often = times >= 4
            yield pa.record_batch([pa.array(anchors[often]), pa.array(times[often])], ["anchor", "n"])

    counts = _documents(docs).mapInArrow(run, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") > FREQUENT).orderBy(F.desc("n"), "anchor").limit(MAX_FREQUENT).toPandas()
    return np.sort(top["anchor"].to_numpy(np.int64).view(np.uint64))


def _runs(docs: DataFrame, length: int, frequent: np.ndarray) -> DataFrame:
    """``(key, content, doc_id, start, count, state)`` of each run of starts.

    State 1: the same run is earlier among the documents that the task compares.
    State 2: a string may repeat within the run. Otherwise 0.
    """

    def part_rows(part: list[tuple[int, bytes]]) -> pa.RecordBatch:
        import xxhash

        digest = xxhash.xxh3_64_intdigest
        columns: list[list] = [[np.zeros(0, np.int64)] for _ in range(6)]
        for doc_id, text in sorted(part, key=lambda x: x[0]):
            start, count, anchor, doubled = anchor_runs(text, length, frequent)
            ends = (start + count + length - 1).tolist()
            content = np.fromiter((digest(text[a:b]) for a, b in zip(start.tolist(), ends, strict=True)),
                                  np.uint64, len(start)).view(np.int64)
            for column, values in zip(columns, (anchor, content, np.full(len(start), doc_id), start, count,
                                                2 * doubled), strict=True):
                column.append(values)
        key, content, doc_id, start, count, state = map(np.concatenate, columns)
        order = np.lexsort((key, content))
        again = order[1:][(content[order[1:]] == content[order[:-1]]) & (key[order[1:]] == key[order[:-1]])]
        # Nothing more is to be found out about these: any task will do.
        state[again], key[again] = 1, content[again] ^ (doc_id[again] * 0x9E3779B1 + start[again])
        return pa.record_batch([pa.array(x) for x in (key, content, doc_id, start, count.astype(np.int32),
                                                      state.astype(np.int8))],
                               ["key", "content", "doc_id", "start", "count", "state"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                part.append((doc_id, text.cast(pa.binary()).as_py()))
                size += len(part[-1][1])
                if size > PART:
                    yield part_rows(part)
                    part, size = [], 0
        if part:
            yield part_rows(part)

    usable = _documents(docs).where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    return usable.mapInArrow(run, "key long, content long, doc_id long, start long, count int, state byte")


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that repeat an earlier one, with a null key, and those to be searched, with their key."""
    for table in whole_groups(batches, ["key"]):
        key, content, state = (table[c].to_numpy() for c in ("key", "content", "state"))
        new_key = np.concatenate([[True], key[1:] != key[:-1]])
        first = new_key | np.concatenate([[True], content[1:] != content[:-1]])
        group = np.cumsum(new_key) - 1
        several = np.bincount(group, first)[group] > 1
        copied = ~first | (state == 1)
        kept = copied | several | (state == 2)
        rows = table.filter(pa.array(kept))
        yield from pa.table([pa.array(key[kept], mask=copied[kept]), rows["doc_id"], rows["start"], rows["count"]],
                            ["key", "doc_id", "start", "count"]).to_batches()


def _strings(length: int):
    """The text of each run that a document's row lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, runs in zip(batch["doc_id"], utf8(batch["text"]), batch["runs"], strict=True):
                starts, counts = (runs.values.field(c).to_pylist() for c in ("start", "count"))
                strings = [text[a:a + n + length - 1] for a, n in zip(starts, counts, strict=True)]
                yield pa.record_batch([runs.values.field("key"), pa.array([doc_id.as_py()] * len(starts), pa.int64()),
                                       runs.values.field("start"), pa.array(strings, pa.binary())],
                                      ["key", "doc_id", "start", "string"])

    return run


def _search(length: int):
    """Starts within the runs' texts whose string is also found earlier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key"], INDEXED):
            doc_id, start = table["doc_id"].to_numpy(), table["start"].to_numpy()
            order = np.lexsort((start, doc_id))
            strings = table["string"].to_pylist()
            text, at, count = repeated_starts([strings[i] for i in order], length)
            yield pa.record_batch([pa.nulls(len(text), pa.int64()), pa.array(doc_id[order[text]]),
                                   pa.array(start[order[text]] + at), pa.array(count.astype(np.int32))],
                                  ["key", "doc_id", "start", "count"])

    return run


def _whole_characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The part of a removed stretch that begins and ends between characters."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def _cut(length: int, whole_characters: bool):
    """Each document without the bytes that its runs of repeated starts cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for text, runs in zip(utf8(batch["text"]), batch["runs"], strict=True):
                text, spans = text or b"", []
                if runs.is_valid:
                    start, count = (runs.values.field(c).to_numpy() for c in ("start", "count"))
                    order = np.argsort(start)
                    start = start[order]
                    end = np.maximum.accumulate((start + count[order] + length - 1).clip(max=len(text)))
                    new = np.concatenate([[True], start[1:] > end[:-1]])
                    spans = list(zip(start[new].tolist(), end[np.append(np.flatnonzero(new)[1:], len(end)) - 1].tolist(),
                                     strict=True))
                if whole_characters:
                    spans = [span for span in (_whole_characters(text, *x) for x in spans) if span[0] < span[1]]
                edges = [0, *(x for span in spans for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((kept, len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                  ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return run


def remove_repeats(docs: DataFrame, length: int = 100, whole_characters: bool = False) -> DataFrame:
    """``(doc_id, kept, n_bytes, n_removed, n_spans, kept_sha256)`` of every row of ``docs(doc_id, text)``.

    ``kept`` holds the UTF-8 bytes left of the text. A cut may fall within a
    character, unless ``whole_characters`` asks to keep those that are only partly
    repeated. Texts are judged as they come, not after removals. Null texts count
    as empty, and texts shorter than ``length`` keep every byte. Every row is a
    document of its own: rows that repeat an id follow each other in an order that
    depends on their content, and rows without an id come last. Other columns are
    ignored.
    """
    docs = _documents(docs)
    if has_own_ids(docs):
        return _without_repeats(docs, length, whole_characters)
    rows = numbered(docs, "number")
    cut = _without_repeats(rows.select(F.col("number").alias("doc_id"), "text"), length, whole_characters)
    return cut.withColumnRenamed("doc_id", "number").join(rows.select("number", "doc_id"), "number").select(cut.columns)


def _without_repeats(docs: DataFrame, length: int, whole_characters: bool) -> DataFrame:
    """``remove_repeats`` for rows with ids of their own."""
    runs = _runs(docs, length, frequent_anchors(docs, length))
    marks = settled(runs.repartition("key").sortWithinPartitions("key", "content", "doc_id", "start")
                    .mapInArrow(_compare_runs, MARKS), "repeated-runs")
    texts = _documents(docs)
    wanted = marks.where("key is not null").groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "start", "count")).alias("runs"))
    found = (texts.join(wanted, "doc_id").mapInArrow(_strings(length), "key long, doc_id long, start long, string binary")
             .repartition("key").sortWithinPartitions("key").mapInArrow(_search(length), MARKS))
    repeated = marks.where("key is null").unionByName(found).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "count")).alias("runs"))
    return texts.join(repeated, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _cut(length, whole_characters), "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
