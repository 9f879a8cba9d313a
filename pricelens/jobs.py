"""The catalogue of runnable jobs, by name.

Each entry is a function ``(spark, tables_root) -> DataFrame`` from
:mod:`pricelens.plans`. The command line (``python -m pricelens``) runs one
by name and writes its result as Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricelens.plans import catalog, cells, fetches, history, ingest, requests, storage

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Every job in the plans modules, keyed by its name without the ``_job`` suffix."""
    out: dict[str, Job] = {}
    for module in (cells, history, catalog, requests, fetches, storage, ingest):
        for attr in sorted(dir(module)):
            if attr.endswith("_job"):
                out[attr[: -len("_job")]] = getattr(module, attr)
    return out
