"""Incremental ingest of landed fetch replies into the stored price table.

Landed fetch-log files are read as a stream. Each fetch id is kept once,
however late it or a copy of it lands: a batch leaves out the ids that earlier
batches have stored. Status-200 replies are unwrapped and their cells typed
exactly as the batch ingest does; invalid bodies go to a quarantine. Each
micro-batch writes its prices, its quarantine and then its ids under folders
named by the batch id, so a batch that is run again replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import trim_ws
from pricelens.functions.prices import parse_price_number, price_from_number
from pricelens.operators import fetches as fx
from pricelens.operators.cleaning import with_periods
from pricelens.sources import fs
from pricelens.streaming.common import run_available

FETCH_SCHEMA = ("fetch_id bigint, request_id bigint, comcat_id string, commodity string, attempt int, "
                "fetched_at timestamp_ntz, landed_at timestamp_ntz, http_status int, error string, body string")
REPLY_COLUMNS = ["fetch_id", "request_id", "comcat_id", "commodity"]
STREAM_COLUMNS = [*REPLY_COLUMNS, "row_order", "region", "level", "period_label", "period", "price"]


def landed_fetches(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of fetch attempts."""
    reader = spark.readStream.schema(FETCH_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def new_fetches(batch: DataFrame, batch_id: int, ids_folder: str) -> DataFrame:
    """The batch's fetches, each id once, without those that earlier batches have stored."""
    spark = batch.sparkSession
    once = batch.dropDuplicates(["fetch_id"])
    if not fs.exists(spark, ids_folder):
        return once
    stored = spark.read.schema("fetch_id bigint, batch_id bigint").parquet(ids_folder)
    return once.join(stored.where(F.col("batch_id") < batch_id), "fetch_id", "left_anti")


def parsed_batch(batch: DataFrame) -> DataFrame:
    """The batch's fetches with ``ok`` for status 200 and, in place of the body, its records."""
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    parsed = fx.with_records(batch.withColumn("body", F.when(ok, F.col("body"))))
    return parsed.select(*REPLY_COLUMNS, ok.alias("ok"), "valid_json", "envelope", "records")


def stream_cells(replies: DataFrame) -> DataFrame:
    """Typed cells of every valid status-200 reply of :func:`parsed_batch`."""
    recs = fx.explode_records(replies.where(F.col("ok") & F.col("valid_json")), REPLY_COLUMNS)
    typed = with_periods(fx.record_cells(recs, REPLY_COLUMNS)).withColumn("_n", parse_price_number("cell"))
    return typed.where(F.col("period").isNotNull()).select(
        *REPLY_COLUMNS, F.col("record_pos").cast("long").alias("row_order"),
        trim_ws("region").alias("region"), "level", "period_label", "period",
        price_from_number("cell", "_n").alias("price"))


def incremental_ingest(spark: SparkSession, landing: str, output: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Ingest everything landed since the last run; resumable from ``checkpoint``."""
    out = output.rstrip("/")
    stream = landed_fetches(spark, landing, max_files_per_trigger)

    def write(landed: DataFrame, batch_id: int) -> None:
        # Prices, quarantine and ids are written from replies that are parsed once.
        batch = parsed_batch(new_fetches(landed, batch_id, f"{out}/ids")).persist()
        try:
            stream_cells(batch).write.mode("overwrite").parquet(f"{out}/prices/batch_id={batch_id}")
            invalid = (batch.where(F.col("ok") & ~F.col("valid_json"))
                       .select("fetch_id", "request_id", "comcat_id", F.lit("invalid_json").alias("reason")))
            invalid.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
            batch.select("fetch_id").write.mode("overwrite").parquet(f"{out}/ids/batch_id={batch_id}")
        finally:
            batch.unpersist()

    run_available(stream.writeStream.foreachBatch(write), checkpoint)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """The stored price table built by :func:`incremental_ingest`."""
    return spark.read.parquet(f"{output.rstrip('/')}/prices").select(*STREAM_COLUMNS)
