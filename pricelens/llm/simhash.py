"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint of its word shingles; fingerprints
that differ in few bits are linked. The bit differences are searched with a
hierarchical index over Gray-ordered fingerprints (after Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries
Over MapReduce", 2015): neighbours in Gray order share most bits, the bits
that all members of a node share are stored once in the node, and a search
adds up differences on its way down and drops whole nodes once the sum
exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.common import settled, utf8, whole_groups
from pricelens.llm.components import connected_components, merge_links

BITS = 64
FANOUT = 8
#: Index nodes that one round of searches may touch, which bounds a task's memory.
FRONTIER = 4_000_000


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of a text: a bit is 1 if more than half of the shingle hashes have it.

    A-Z count as a-z, words are separated by ASCII white space, and a text with
    fewer words than a shingle is one shingle. No words: 0.
    """
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(min(shingle_words, len(words)))]
    ones, count = np.zeros(BITS, np.int64), len(parts[-1])
    shingles = map(b" ".join, zip(*parts, strict=False))
    digest = xxhash.xxh64_intdigest
    for start in range(0, count, 1 << 16):
        size = min(1 << 16, count - start)
        hashes = np.fromiter((digest(next(shingles), 42) for _ in range(size)), np.uint64, size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the 64 bits held in a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in utf8(batch["text"])], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The place of each code in Gray order."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Search trees over fingerprints sorted by group and Gray rank, one tree a group."""

    def __init__(self, prints: np.ndarray, group: np.ndarray):
        self.prints, self.group = prints, group
        both, either, of = prints, prints, group
        first = np.arange(len(prints))
        last = first + 1
        rows_end = last
        levels = []
        while True:
            shared = ~(both ^ either)
            levels.append({"shared": shared, "pattern": both & shared, "first": first, "last": last, "end": rows_end})
            new = np.concatenate([[True], of[1:] != of[:-1]])
            if new.all():
                break
            starts = np.flatnonzero(new)
            place = np.arange(len(of)) - np.repeat(starts, np.diff(np.append(starts, len(of))))
            first = np.flatnonzero(place % FANOUT == 0)
            last = np.append(first[1:], len(of))
            # What a parent's members all share is compared once, at the parent.
            parent = np.repeat(np.arange(len(first)), last - first)
            both, either = np.bitwise_and.reduceat(both, first), np.bitwise_or.reduceat(either, first)
            levels[-1]["shared"] = levels[-1]["shared"] & (both ^ either)[parent]
            rows_end, of = rows_end[last - 1], of[first]
        self.levels = levels

    def pairs(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row pairs ``i < j`` of one group that differ in at most ``max_bits`` bits, in blocks."""
        top = np.cumsum(np.concatenate([[0], self.group[1:] != self.group[:-1]]))
        size = np.bincount(top)[top]
        block = np.cumsum(size) // FRONTIER
        for rows in np.split(np.arange(len(self.prints)), np.flatnonzero(np.diff(block)) + 1):
            query, node, bits = rows, top[rows], np.zeros(len(rows), np.uint8)
            for depth in range(len(self.levels) - 1, -1, -1):
                level = self.levels[depth]
                bits = bits + np.bitwise_count((self.prints[query] ^ level["pattern"][node]) & level["shared"][node])
                keep = (bits <= max_bits) & (level["end"][node] > query + 1)
                query, node, bits = query[keep], node[keep], bits[keep]
                if depth:
                    first, many = level["first"][node], (level["last"] - level["first"])[node]
                    step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                    query, bits, node = np.repeat(query, many), np.repeat(bits, many), np.repeat(first, many) + step
            yield query, node


def _key_masks(max_bits: int) -> list[int]:
    """Bit masks of which any two codes within ``max_bits`` agree on at least one.

    The code is cut into ``max_bits + 2`` blocks; the differing bits leave two
    of them untouched.
    """
    edges = np.linspace(0, BITS, max_bits + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [x | y for x, y in combinations(blocks, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join the ids of ``prints(id, fingerprint)`` within ``max_bits`` bits.

    The fingerprints are distinct. They meet under each key of two blocks of
    bits; a task joins the sets it finds and returns a link from each member to
    its set's smallest id, not all pairs.
    """
    masks = _key_masks(max_bits)
    keyed = prints.select("id", "fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("band", "key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["band", "key"]):
            ids, codes = table["id"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
            band, key = table["band"].to_numpy(), table["key"].to_numpy()
            group = np.cumsum(np.concatenate([[0], (band[1:] != band[:-1]) | (key[1:] != key[:-1])]))
            order = np.lexsort((gray_rank(codes), group))
            ids, codes = ids[order], codes[order]
            root = np.arange(len(ids))
            for a, b in GrayIndex(codes, group).pairs(max_bits):
                root = merge_links(root, a, b)
            least = ids.copy()
            np.minimum.at(least, root, ids)
            least = least[root]
            linked = least != ids
            yield pa.record_batch([pa.array(ids[linked]), pa.array(least[linked])], ["a", "b"])

    return (keyed.repartition("band", "key").sortWithinPartitions("band", "key")
            .mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable through links. The fingerprint
    is 16 hexadecimal digits. Null, empty and blank texts have fingerprint zero,
    linked like any other. Repeated rows are all returned. A row without an id
    gets its group's component, null if no row of the group has an id.
    """
    prints = settled(fingerprints(docs, shingle_words), "fingerprints")
    classes = settled(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprint-classes")
    groups = connected_components(fingerprint_links(classes.where("id is not null"), max_bits))
    named = classes.join(groups, classes["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
