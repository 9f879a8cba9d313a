"""Steps that the operators on embedding vectors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shards of a small table, and the vectors that a shard of a large one holds.
SHARDS = 8
SHARD_ROWS = 100_000


def usable(vector: str = "embedding") -> Column:
    """Whether a vector has a direction: not null, finite throughout and not all zero."""
    parts = F.col(vector).cast("array<double>")
    finite = F.forall(parts, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(parts, lambda x: x != 0), F.lit(False))


def pieces(rows: int, size: int, least: int = 1) -> int:
    """How many pieces of about ``size`` rows a table is dealt into."""
    return max(least, -(-rows // size))


def dealt(df: DataFrame, name: str, parts: int) -> DataFrame:
    """Number the rows' pieces by a hash of the id, whatever order ids were given in."""
    return df.withColumn(name, F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(parts)).cast("int"))


def copied(df: DataFrame, name: str, parts: int) -> DataFrame:
    """Each row once for every piece of another table."""
    return df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def searched_by_shard(base: DataFrame, queries: DataFrame, shards: int, build: Callable[[pa.Table], object],
                      search: Callable[[object, pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``search(index, queries)`` finds for every query in every shard of ``base``.

    ``build`` makes a shard's index from its rows once, and the queries then
    stream past it in batches, however many there are. Both tables have ``vec_id``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows, index = None, [], None
        for batch in batches:
            kind = batch["shard"].to_numpy() * 2 + batch["asked"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)]
            for at, end in zip(edges, edges[1:], strict=False):
                if at == end:
                    continue
                part = batch.slice(at, end - at)
                if kind[at] // 2 != shard:
                    shard, rows, index = kind[at] // 2, [], None
                if not kind[at] % 2:
                    rows.append(part)
                    continue
                if rows:
                    index, rows = build(pa.Table.from_batches(rows)), []
                if index is not None:
                    yield search(index, part)

    asked = copied(queries, "shard", shards).withColumn("asked", F.lit(1))
    both = dealt(base, "shard", shards).withColumn("asked", F.lit(0)).unionByName(asked, allowMissingColumns=True)
    return both.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "asked").mapInArrow(run, schema)
