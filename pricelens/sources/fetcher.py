"""Fetching price grids: one task per planned (request, commodity).

The fetch plan (see :func:`pricelens.operators.dimensions.plan_fetches`) is
spread over Spark tasks; each task calls a transport for its rows, retrying
a failed call (a timeout or a non-200 status) up to ``retries`` attempts
with a pause between attempts. A status-200 reply ends the task even when
its body is empty or broken: an empty reply is not an error, and one
commodity failing does not stop the others. Every attempt becomes a row of
the fetch log, in the same shape as ``grid_fetches``.

The transport is pluggable: any picklable callable
``transport(task: dict, attempt: int) -> (http_status | None, body | None, error | None)``.
The number of plan partitions caps how many calls run at once. Spark may
re-run a task after a failure, so the log should be written once (it is
the durable record) and everything downstream reads the written log.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

FETCH_LOG_SCHEMA = ("request_id long, comcat_id string, commodity string, attempt int, "
                    "fetched_at timestamp_ntz, http_status int, error string, body string")
DEFAULT_RETRIES = 3
# Pause before attempt 2 and attempt 3, in seconds.
DEFAULT_BACKOFF = (0.5, 1.0)

Transport = Callable[[dict, int], tuple]


def _fetch_partition(transport: Transport, retries: int, backoff: tuple) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for task in pdf.to_dict("records"):
                for attempt in range(1, retries + 1):
                    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                    try:
                        status, body, error = transport(task, attempt)
                    except Exception as exc:
                        status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                    out.append((task["request_id"], task["comcat_id"], task["commodity_name"], attempt,
                                started, status, error, body))
                    if status == 200:
                        break
                    if attempt < retries and backoff:
                        time.sleep(backoff[min(attempt - 1, len(backoff) - 1)])
            yield pd.DataFrame(out, columns=["request_id", "comcat_id", "commodity", "attempt", "fetched_at",
                                             "http_status", "error", "body"])
    return run


def fetch_grids(plan: DataFrame, transport: Transport, retries: int = DEFAULT_RETRIES,
                backoff: tuple = DEFAULT_BACKOFF, parallelism: int | None = None) -> DataFrame:
    """The fetch log of running every planned task through ``transport``."""
    spread = plan.repartition(parallelism, "request_id", "comcat_id") if parallelism else \
        plan.repartition("request_id", "comcat_id")
    return spread.mapInPandas(_fetch_partition(transport, retries, tuple(backoff)), FETCH_LOG_SCHEMA)


class LoggedReplies:
    """A transport that answers from replies already logged for each task.

    Plan rows must carry ``logged``: the task's logged attempts (attempt,
    http_status, body, error). Attempt n gets the reply logged for attempt n;
    an attempt with no logged reply times out.
    """

    def __call__(self, task: dict, attempt: int) -> tuple:
        logged = task.get("logged")
        for reply in ([] if logged is None else list(logged)):
            if int(reply["attempt"]) == attempt:
                status = reply["http_status"]
                return (None if status is None or pd.isna(status) else int(status)), reply["body"], reply["error"]
        return None, None, "no logged reply"
