"""Fixity audit of WARC files that are kept in two places.

Each replica's records are hashed, and the hashes are combined over ordered
offset ranges into a tree per file (Merkle, 1987). Two replicas with equal
roots hold the same bytes. Where roots differ, only the branches that differ
are followed, down to the damaged records.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.common import settled

#: Bytes of a file under one lowest range, and ranges under one range of the next level.
SPAN = 1 << 16
FANOUT = 16
#: How gzip members begin, and the bytes that are unpacked at a time.
GZIP, PIECE = b"\x1f\x8b\x08", 1 << 16


def _gzip_member(content: memoryview, at: int) -> tuple[int, bytes] | None:
    """Where the gzip member at ``at`` ends, and its content; None if it is damaged."""
    member, parts, end = zlib.decompressobj(31), [], at
    try:
        while not member.eof and end < len(content):
            piece = content[end:end + PIECE]
            parts.append(member.decompress(piece))
            end += len(piece)
    except zlib.error:
        return None
    return (end - len(member.unused_data), b"".join(parts)) if member.eof else None


def _gzip_records(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Each gzip member's place in the file and its content; damaged stretches as they are."""
    view, at, good = memoryview(content), 0, 0
    while at >= 0:
        member = _gzip_member(view, at)
        if member:
            if good < at:
                yield good, content[good:at]
            yield at, member[1]
            good = at = member[0]
            if content.startswith(GZIP, at):
                continue
        at = content.find(GZIP, at + 1)
    if good < len(content):
        yield good, content[good:]


def warc_records(content: bytes) -> Iterator[tuple[int, bytes]]:
    """``(offset, record)`` of each record of a WARC file.

    A record runs to the next one's start; bytes after a broken header are one
    last record, so damage there shows too. Of a gzip file, each member is a
    record at its own place in the file, and a damaged stretch is one as it is, up
    to the next whole member.
    """
    if content.startswith(GZIP):
        yield from _gzip_records(content)
        return
    at = 0
    while at < len(content):
        head = content.find(b"\r\n\r\n", at)
        fields = dict(line.lower().partition(b":")[::2] for line in content[at:head].split(b"\r\n")[1:])
        size = fields.get(b"content-length", b"").strip()
        if head < 0 or not content.startswith(b"WARC/", at) or not size.isdigit():
            yield at, content[at:]
            return
        end = head + 8 + int(size)
        yield at, content[at:end]
        at = end


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``(warc_file, offset, record)`` of the WARC files (plain or gzip) under ``path``; a task holds one file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"], strict=True):
                for offset, record in warc_records(content.as_py()):
                    yield pa.record_batch([pa.array([name]), pa.array([offset], pa.int64()), pa.array([record])],
                                          ["warc_file", "offset", "record"])

    files = spark.read.format("binaryFile").load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content").mapInArrow(
        run, "warc_file string, offset long, record binary")


def record_hashes(records: DataFrame) -> DataFrame:
    """``(warc_file, offset, hash)`` with each record's SHA-256; a null record has an empty hash.

    Different records at one offset have one hash together, their own in order.
    """
    own = F.coalesce(F.sha2(F.col("record").cast("binary"), 256), F.lit(""))
    return records.where("warc_file is not null and offset is not null").groupBy(
        F.col("warc_file").cast("string").alias("warc_file"), F.col("offset").cast("long").alias("offset")).agg(
        F.array_join(F.array_sort(F.collect_set(own)), "+").alias("hash"))


def _parents(nodes: DataFrame, place: str, size: int) -> DataFrame:
    """Combine the hashes of nodes, in the order of ``place``, over ranges of ``size`` places."""
    within = F.array_sort(F.collect_set(F.struct(F.col(place).alias("place"), "hash")))
    text = F.array_join(F.transform(within, lambda x: F.concat_ws(":", x["place"], x["hash"])), "\n")
    return nodes.groupBy("warc_file", F.floor(F.col(place) / size).alias("range")).agg(
        F.sha2(text.cast("binary"), 256).alias("hash"))


def merkle_levels(hashes: DataFrame, levels: int) -> list[DataFrame]:
    """The tree over record hashes: ``(warc_file, range, hash)`` from the lowest ranges up to one root a file."""
    tree = [settled(_parents(hashes, "offset", SPAN), "merkle")]
    while len(tree) < levels:
        tree.append(settled(_parents(tree[-1], "range", FANOUT), "merkle"))
    return tree


def _differing(one: DataFrame, two: DataFrame, keys: list[str]) -> DataFrame:
    left = one.withColumnRenamed("hash", "primary_hash")
    return left.join(two.withColumnRenamed("hash", "replica_hash"), keys, "full").where(
        ~F.col("primary_hash").eqNullSafe(F.col("replica_hash")))


def audit_replicas(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """``(warc_file, offset, status, primary_hash, replica_hash)`` of every record on which two replicas disagree.

    Both take ``(warc_file, offset, record)``. ``status`` is ``altered``,
    ``missing`` (not in the replica) or ``extra`` (not in the primary). Rows
    without a file name or offset are left out, and repeated rows count once. Equal
    replicas, and two empty ones, give no rows.

    Records are compared by their offsets: where a loss has moved all later records
    of a plain file, these are reported too. Replicas that were damaged in place, and
    records listed with their original offsets, don't have this.
    """
    hashes = [settled(record_hashes(x), "record-hashes") for x in (primary, replica)]
    end = max(x.agg(F.max("offset")).first()[0] or 0 for x in hashes)
    levels, ranges = 1, end // SPAN
    while ranges:
        levels, ranges = levels + 1, ranges // FANOUT
    trees = [merkle_levels(x, levels) for x in hashes]
    damaged = _differing(trees[0][-1], trees[1][-1], ["warc_file", "range"]).select("warc_file", "range")
    for depth in range(levels - 2, -1, -1):
        above = damaged.withColumnRenamed("range", "above")
        one, two = (t[depth].withColumn("above", F.floor(F.col("range") / FANOUT)).join(
            above, ["warc_file", "above"], "left_semi").drop("above") for t in trees)
        damaged = settled(_differing(one, two, ["warc_file", "range"]).select("warc_file", "range"), "damaged")
    one, two = (x.withColumn("range", F.floor(F.col("offset") / SPAN)).join(
        damaged, ["warc_file", "range"], "left_semi").drop("range").distinct() for x in hashes)
    status = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("primary_hash").isNull(), "extra")
    return _differing(one, two, ["warc_file", "offset"]).select(
        "warc_file", "offset", status.otherwise("altered").alias("status"), "primary_hash", "replica_hash")
