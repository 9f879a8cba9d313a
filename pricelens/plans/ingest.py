"""The ingest pipeline: logged grid replies into the stored long price table.

Steps, each a Spark job over whole tables:

1. validate every request's dates and grain;
2. choose the reply used per (request, commodity): the status-200 attempt
   with the highest attempt number, then the latest, then the largest id;
3. unwrap its records (any envelope) and walk each record's period keys
   into cells, keeping gaps;
4. parse period labels and prices; cells whose label does not parse are
   rejected, cells without a valid price keep a null price and a reason;
5. quarantine invalid reply bodies and rejected cells with their reason;
6. write prices partitioned by dataset bucket and commodity (a dataset is
   one request), and the per-request ingest summary;
7. add the raw cells to the dataset store with one catalog entry per request
   listing the commodities actually stored.

Each ingest adds to the store, and a request that is ingested again replaces
its dataset. What else an ingest writes goes to a folder of its own,
``ingests/run=<id>``, under the store's root. The returned DataFrame is the
stored price table of this ingest read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions import trim_ws
from pricelens.functions.prices import parse_price_number, price_from_number, reason_from_number
from pricelens.operators import analytics
from pricelens.operators import dimensions as dims
from pricelens.operators import fetches as fx
from pricelens.operators.cleaning import clean_cells, label_periods
from pricelens.operators.joins import lookup_join
from pricelens.session import run_folder
from pricelens.sources.store import CATALOG_COLUMNS, DatasetStore, bucket_of
from pricelens.sources.tables import read_table

PRICE_COLUMNS = ["request_id", "comcat_id", "commodity", "row_order", "region", "level",
                 "period_label", "period", "price"]
#: The longest reply that Spark's VARIANT type holds.
VARIANT_BYTES = 128 << 20


def parsed_replies(fetches: DataFrame) -> DataFrame:
    """Every distinct attempt without its body: ``chosen``, the records if it is, and what the summary needs.

    ``first_row`` is the place of the reply's first record among all of its request's, by commodity.
    """
    parsed = fx.with_records(fx.marked_replies(fetches)).withColumn(
        "records", F.when(F.col("chosen"), F.col("records")))
    before = Window.partitionBy("request_id").orderBy("comcat_id").rowsBetween(Window.unboundedPreceding, -1)
    return parsed.select(
        "request_id", "comcat_id", "commodity", "fetch_id", "http_status", "chosen", "valid_json", "n_records", "envelope",
        "records", (F.octet_length("body") > VARIANT_BYTES).alias("too_large"), fx.n_rows("records").alias("_rows")
    ).withColumn("first_row", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")


def reply_cells(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw cells of the chosen ones of :func:`parsed_replies`, and the chosen replies whose body is not valid JSON."""
    chosen = replies.where("chosen")
    invalid = (chosen.where(~F.col("valid_json"))
               .select("request_id", "comcat_id", "fetch_id", F.when(F.col("too_large"), "too_large").otherwise("invalid_json").alias("reason")))
    keep = ["request_id", "comcat_id", "commodity", "first_row"]
    return fx.record_cells(fx.explode_records(chosen.where("valid_json"), keep), keep), invalid


def typed_cells(raw: DataFrame) -> DataFrame:
    """Raw reply cells with their period, valid price and reject reason."""
    with_period = lookup_join(raw, label_periods(raw), "period_label", "left")
    numbered = with_period.withColumn("_n", parse_price_number("cell"))
    return numbered.select(
        "request_id", "comcat_id", "commodity", F.col("record_pos").cast("long").alias("row_order"),
        trim_ws("region").alias("region"), "level", "period_label", "cell", "period",
        price_from_number("cell", "_n").alias("price"),
        F.when(F.col("period").isNull(), F.lit("bad_period")).otherwise(reason_from_number("cell", "_n"))
        .alias("reason"))


def catalog_entries(prices: DataFrame, requests: DataFrame, provinces: DataFrame) -> DataFrame:
    """One catalog entry per request with stored prices, listing the commodities stored."""
    names = dims.name_datasets(requests, provinces)
    resolved = dims.resolve_province(requests, provinces)
    per_req = (prices.groupBy("request_id")
               .agg(F.count_distinct("comcat_id", "row_order").alias("rows"),
                    F.array_sort(F.collect_set("commodity")).alias("komoditas")))
    saved_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()
    fallback = F.concat(F.lit("harga_pangan_"), F.coalesce("tanggal_mulai", F.lit("")), F.lit("_sd_"),
                        F.coalesce("tanggal_selesai", F.lit("")), F.lit(".xlsx"))
    return (per_req.join(names, "request_id", "left").join(resolved, "request_id", "left")
            .join(requests.select("request_id", "tanggal_mulai", "tanggal_selesai"), "request_id", "left")
            .select(F.col("request_id").cast("string").alias("id"),
                    F.coalesce("file_name", fallback).alias("name"),
                    F.lit(saved_at).alias("timestamp"), F.col("rows").cast("long").alias("rows"),
                    F.size("komoditas").cast("int").alias("komoditas_count"), "komoditas",
                    F.coalesce("province_name", F.lit("Unknown")).alias("provinsi"))
            .select(*CATALOG_COLUMNS))


def dataset_cells(raw: DataFrame) -> DataFrame:
    """Raw reply cells as the dataset store keeps them: a request's records numbered through its commodities."""
    return raw.select(F.col("request_id").cast("string").alias("dataset_id"),
                      (F.col("first_row") + F.col("record_pos")).cast("long").alias("row_order"),
                      F.col("commodity").alias("komoditas"), F.col("region").alias("name"), "level",
                      "period_label", "cell")


def ingest_price_grids(spark: SparkSession, requests: DataFrame, fetches: DataFrame, provinces: DataFrame,
                       store: DatasetStore) -> DataFrame:
    """Add the replies' prices to ``store`` and return the price table of this ingest."""
    own = f"{store.root}/ingests/run={uuid.uuid4().hex}"
    dims.validate_requests(requests).write.mode("errorifexists").parquet(f"{own}/requests_validated")

    # Reply bodies are moved and parsed once; everything else reads the staged records.
    parsed, staged = parsed_replies(fetches), run_folder(spark, "replies")
    parsed.write.mode("errorifexists").parquet(staged)
    replies = spark.read.schema(parsed.schema).parquet(staged)
    raw, invalid = reply_cells(replies)
    cells = typed_cells(raw)

    rejected = (cells.where(F.col("reason").isNotNull())
                .select("request_id", "comcat_id", F.lit(None).cast("long").alias("fetch_id"),
                        "row_order", "period_label", "cell", "reason"))
    (invalid.select("request_id", "comcat_id", "fetch_id", F.lit(None).cast("long").alias("row_order"),
                    F.lit(None).cast("string").alias("period_label"), F.lit(None).cast("string").alias("cell"),
                    "reason")
     .unionByName(rejected)
     .write.mode("errorifexists").partitionBy("reason").parquet(f"{own}/quarantine"))

    prices = (cells.where(F.col("period").isNotNull())
              .withColumns({"dataset_id": F.col("request_id").cast("string"), "stored_under": F.col("commodity")})
              .withColumn("bucket", bucket_of("dataset_id", store.buckets)))
    (prices.hint("rebalance", "bucket", "stored_under")
     .sortWithinPartitions("dataset_id", "comcat_id", "row_order", "period")
     .write.mode("errorifexists").partitionBy("bucket", "stored_under").parquet(f"{own}/prices"))
    stored = spark.read.schema(prices.schema).parquet(f"{own}/prices")
    fx.summarize_replies(requests, replies).write.mode("errorifexists").parquet(f"{own}/ingest_summary")

    run = store.write_cells(dataset_cells(raw))
    store.register(catalog_entries(stored, requests, provinces), run)
    return stored.select(*PRICE_COLUMNS)


def dataset_dashboard(clean: DataFrame) -> DataFrame:
    """One row per dataset of ``clean`` cells: its size, its latest price index and its top movers."""
    dated = clean.where(F.col("period").isNotNull())
    shape = dated.groupBy("dataset_id").agg(F.count_distinct("row_order").alias("n_rows"),
                                            F.array_sort(F.collect_set("komoditas")).alias("commodities"))
    headline = analytics.price_index_headline(analytics.price_index(clean)).select("dataset_id", "period", "index_value")
    change = F.col("change_pct")
    movers = analytics.price_change(clean).groupBy("dataset_id").agg(
        F.min(F.struct((-change).alias("fall"), "komoditas")).alias("gainer"),
        F.min(F.struct(change.alias("rise"), "komoditas")).alias("loser"))
    return shape.join(headline, "dataset_id", "left").join(movers, "dataset_id", "left").select(
        "dataset_id", "n_rows", "commodities", "period", "index_value",
        F.col("gainer.komoditas").alias("top_gainer"), (-F.col("gainer.fall")).alias("top_gain_pct"),
        F.col("loser.komoditas").alias("top_loser"), F.col("loser.rise").alias("top_loss_pct"))


def ingest_to_dashboard(spark: SparkSession, requests: DataFrame, fetches: DataFrame, provinces: DataFrame,
                        store: DatasetStore) -> DataFrame:
    """Save each request's replies as a dataset of ``store``, load these datasets again and analyse them.

    A request that is ingested again replaces its dataset; other datasets stay as they are.
    """
    saved = ingest_price_grids(spark, requests, fetches, provinces, store)
    loaded = store.read_cells(saved.select(F.col("request_id").cast("string").alias("id")).distinct())
    # Every analysis reads the cells that were cleaned once.
    cleaned, path = clean_cells(loaded), run_folder(spark, "clean-cells")
    cleaned.write.mode("errorifexists").parquet(path)
    names = dims.name_datasets(requests, provinces).select(F.col("request_id").cast("string").alias("dataset_id"),
                                                           F.col("file_name").alias("name"))
    found = dataset_dashboard(spark.read.schema(cleaned.schema).parquet(path)).join(names, "dataset_id", "left")
    return found.select("dataset_id", "name", "n_rows", "commodities", "period", "index_value", "top_gainer",
                        "top_gain_pct", "top_loser", "top_loss_pct")


def ingest_to_dashboard_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """From every logged reply under ``root`` to each request's dashboard, through the store at ``target`` or a new one."""
    return ingest_to_dashboard(spark, read_table(spark, root, "requests"), read_table(spark, root, "grid_fetches"),
                               read_table(spark, root, "provinces"),
                               DatasetStore(spark, target or run_folder(spark, "ingest")))


def ingest_price_grids_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Ingest every logged reply under ``root`` into the store at ``target``, or a new one; returns the stored prices."""
    return ingest_price_grids(spark, read_table(spark, root, "requests"), read_table(spark, root, "grid_fetches"),
                              read_table(spark, root, "provinces"),
                              DatasetStore(spark, target or run_folder(spark, "ingest")))
