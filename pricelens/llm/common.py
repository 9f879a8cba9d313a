"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import run_folder


def settled(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then start from files: they neither repeat the work nor lose it
    with an executor.
    """
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def has_own_ids(docs: DataFrame) -> bool:
    """Whether every row has a ``doc_id`` that no other row has."""
    return docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty()


def numbered(docs: DataFrame, number: str) -> DataFrame:
    """Add column ``number``, which no two rows share and which follows the order of ``doc_id``, nulls last.

    It is ``doc_id`` itself if that is unique already. Otherwise the rows are
    sorted and written once, so that every later read finds the same numbers.
    """
    if has_own_ids(docs):
        return docs.withColumn(number, F.col("doc_id").cast("long"))
    in_order = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64(*docs.columns))
    return settled(in_order.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first longer form of it that is no column of ``df`` yet."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 200_000) -> Iterator[pa.Table]:
    """Join sorted batches into tables of about ``rows`` rows that never cut a group of equal ``keys``."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        last = {k: table[k][-1] for k in keys}
        cut = table.num_rows
        while cut and all(table[k][cut - 1] == v for k, v in last.items()):
            cut -= 1
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
        count = table.num_rows - cut
        rows = max(rows, 2 * count)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def utf8(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text."""
    return column.cast(pa.binary()).to_pylist()
