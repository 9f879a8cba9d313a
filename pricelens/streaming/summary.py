"""A live ingest summary per request, kept current as fetch rows land.

Attempts are reduced to small facts in the stream (status, whether the body
held records, how many) with native expressions; the only Python is the
per-request state update in ``applyInPandasWithState``. A request's state
holds its attempts keyed by fetch id, so a row delivered twice, or replayed
after a restart, counts once, and a row landing late still updates its
request. Each micro-batch emits the updated summaries of the requests it
touched; the current summary of a request is its row from the latest batch.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricelens.operators import fetches as fx
from pricelens.streaming.common import batch_writer, latest_per_key, run_available
from pricelens.streaming.ingest import FETCH_SCHEMA

SUMMARY_SCHEMA = ("request_id long, tasks int, successes int, failed array<string>, records long, "
                  "status string")
STATE_SCHEMA = "attempts string"


def attempt_facts(fetches: DataFrame) -> DataFrame:
    """Per attempt: the keys and the facts the summary needs (no body)."""
    att = fx.with_records(fetches)
    return att.select(
        "request_id", "fetch_id", "comcat_id", "commodity", "attempt",
        F.col("fetched_at").cast("string").alias("fetched_at"), "http_status",
        (F.coalesce(F.col("http_status") == 200, F.lit(False)) & F.col("valid_json")
         & (F.col("n_records") > 0)).alias("has_records"),
        F.coalesce(F.col("n_records"), F.lit(0)).cast("long").alias("n_records"))


def summarize_attempts(attempts: dict) -> tuple[int, int, list[str], int, str]:
    """(tasks, successes, failed names, records, status) from one request's attempts."""
    tasks: dict[str, dict] = {}
    for a in attempts.values():
        t = tasks.setdefault(a["comcat_id"], {"commodity": a["commodity"], "ok": False, "best": None, "n": 0})
        t["ok"] = t["ok"] or bool(a["has_records"])
        if a["http_status"] == 200:
            key = (a["attempt"], a["fetched_at"], a["fetch_id"])
            if t["best"] is None or key > t["best"]:
                t["best"], t["n"] = key, int(a["n_records"])
    successes = sum(1 for t in tasks.values() if t["ok"])
    failed = sorted({t["commodity"] for t in tasks.values() if not t["ok"]})
    records = sum(t["n"] for t in tasks.values() if t["ok"])
    status = "done" if successes > 0 else "done_empty"
    return len(tasks), successes, failed, records, status


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    attempts = json.loads(state.get[0]) if state.exists else {}
    for pdf in batches:
        for rec in pdf.to_dict("records"):
            attempts[str(rec["fetch_id"])] = {
                "fetch_id": int(rec["fetch_id"]), "comcat_id": rec["comcat_id"], "commodity": rec["commodity"],
                "attempt": int(rec["attempt"]), "fetched_at": rec["fetched_at"],
                "http_status": None if pd.isna(rec["http_status"]) else int(rec["http_status"]),
                "has_records": bool(rec["has_records"]), "n_records": int(rec["n_records"])}
    state.update((json.dumps(attempts),))
    tasks, successes, failed, records, status = summarize_attempts(attempts)
    yield pd.DataFrame([{"request_id": int(key[0]), "tasks": tasks, "successes": successes, "failed": failed,
                         "records": records, "status": status}])


def stream_ingest_summary(spark: SparkSession, landing: str, output: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, requests: DataFrame | None = None) -> None:
    """Bring every touched request's summary up to date with what has landed.

    With ``requests``, attempts of requests that are not listed there are left out.
    """
    reader = spark.readStream.schema(FETCH_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = reader.parquet(landing)
    if requests is not None:
        landed = landed.join(requests.select("request_id").distinct(), "request_id", "left_semi")
    facts = attempt_facts(landed)
    summaries = facts.groupBy("request_id").applyInPandasWithState(
        _update, SUMMARY_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    run_available(summaries.writeStream.outputMode("update").foreachBatch(batch_writer(output)), checkpoint)


def current_summaries(spark: SparkSession, output: str) -> DataFrame:
    """Each request's latest summary."""
    return latest_per_key(spark.read.parquet(output), ["request_id"]).select(
        "request_id", "tasks", "successes", "failed", "records", "status")
