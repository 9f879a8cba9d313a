"""The dataset store: saved price cells plus a versioned catalog.

Layout under a store root::

    cells/run=<id>/bucket=<b>/commodity=<name>/part-*.parquet
    catalog/version=<n>/part-*.parquet
    store.json

Every save writes its cells to a new ``run`` folder and then a complete new
catalog version, in which each dataset names the run that holds its cells.
Nothing written before is touched: a save that fails leaves the last version as
it was, a second save of a dataset replaces its cells, and a deleted dataset is
gone with the version that leaves it out. ``compact`` gathers what is still in
use and names the folders that may be removed.

Cells are partitioned by commodity and by a hash bucket of the dataset id
(``pmod(xxhash64(dataset_id), buckets)``) and sorted by dataset and row inside
each file. One folder per dataset would mean one tiny file per dataset and
commodity, which does not survive billions of datasets; buckets keep files
large while a lookup by id still prunes to one bucket folder and, through
Parquet row-group statistics on the sorted ``dataset_id``, to a few row groups.

Plain Parquet has no transactions, so one writer at a time is assumed; of two
that write the same version, the later one fails.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions import trim_ws
from pricelens.operators.cleaning import CELL_COLUMNS, ROW_COLUMNS, distinct_cells, distinct_rows
from pricelens.sources import fs

DEFAULT_BUCKETS = 64
#: Tasks for each bucket from which it is cut into slices.
SLICE_TASKS = 4
UNKNOWN_PROVINCE = "Unknown"
CATALOG_COLUMNS = ["id", "name", "timestamp", "rows", "komoditas_count", "komoditas", "provinsi"]
ENTRIES = ("id string, name string, timestamp string, rows long, komoditas_count int, komoditas array<string>, "
           "provinsi string, run string")
STORED_CELLS = ("dataset_id string, row_order long, komoditas string, name string, level int, period_label string, "
                "cell string, run string, bucket int, commodity string")


def bucket_of(dataset_id: Column | str, buckets: int) -> Column:
    c = F.col(dataset_id) if isinstance(dataset_id, str) else dataset_id
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


class DatasetStore:
    """A store root with its bucket count."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        manifest = f"{self.root}/store.json"
        if fs.exists(spark, manifest):
            self.buckets = int(json.loads(fs.read_text(spark, manifest))["buckets"])
        else:
            self.buckets = buckets or DEFAULT_BUCKETS
            fs.write_text(spark, manifest, json.dumps({"buckets": self.buckets}))

    @property
    def cells_path(self) -> str:
        return f"{self.root}/cells"

    @property
    def catalog_path(self) -> str:
        return f"{self.root}/catalog"

    # -- cells -----------------------------------------------------------
    def write_cells(self, cells: DataFrame) -> str:
        """Write the distinct ones of ``cells`` to a new run folder and return the run.

        They can be read once a catalog entry names the run.
        """
        run = uuid.uuid4().hex
        (self.cells_to_write(cells)
         .write.mode("error").partitionBy("bucket", "commodity").parquet(f"{self.cells_path}/run={run}"))
        return run

    def cells_to_write(self, cells: DataFrame) -> DataFrame:
        """The distinct cells, moved once to the task that writes their bucket and commodity, so that each gets few files."""
        # With many more tasks than buckets, a bucket is cut into slices, so that a very common commodity is shared out.
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        slices = -(-tasks // (SLICE_TASKS * self.buckets))
        placed = cells.withColumns({
            "bucket": bucket_of("dataset_id", self.buckets), "commodity": F.col("komoditas"),
            "slice": F.pmod(F.xxhash64("dataset_id", F.lit("slice")), F.lit(slices))})
        return (distinct_rows(placed, ("bucket", "commodity", "slice"))
                .sortWithinPartitions("bucket", "commodity", "dataset_id", "row_order")
                .select(*ROW_COLUMNS, F.inline_outer("cells"), "bucket", "commodity"))

    def read_cells(self, ids: DataFrame | None = None) -> DataFrame:
        """The cells of all catalogued datasets, or of those in ``ids(id)``."""
        if not fs.exists(self.spark, self.cells_path):
            return self.spark.createDataFrame([], STORED_CELLS).select(*CELL_COLUMNS)
        entries = self.entries() if ids is None else self.entries().join(ids, "id", "left_semi")
        live = entries.select("run", bucket_of("id", self.buckets).alias("bucket"), F.col("id").alias("dataset_id"))
        return (self.spark.read.schema(STORED_CELLS).parquet(self.cells_path)
                .join(live, ["run", "bucket", "dataset_id"], "left_semi").select(*CELL_COLUMNS))

    # -- catalog ---------------------------------------------------------
    def catalog_versions(self) -> list[int]:
        """The versions that were written to the end."""
        return [v for v in self._begun_versions()
                if fs.exists(self.spark, f"{self.catalog_path}/version={v}/_SUCCESS")]

    def _begun_versions(self) -> list[int]:
        return sorted(int(d.split("=", 1)[1]) for d in fs.list_dirs(self.spark, self.catalog_path)
                      if d.startswith("version="))

    def entries(self) -> DataFrame:
        """The latest catalog with the run that holds each dataset's cells; empty for a new store."""
        versions = self.catalog_versions()
        if not versions:
            return self.spark.createDataFrame([], ENTRIES)
        return self.spark.read.schema(ENTRIES).parquet(f"{self.catalog_path}/version={versions[-1]}")

    def read_catalog(self) -> DataFrame:
        return self.entries().select(*CATALOG_COLUMNS)

    def write_entries(self, entries: DataFrame) -> DataFrame:
        """Write ``entries`` as the next complete catalog version and read it back."""
        path = f"{self.catalog_path}/version={max(self._begun_versions(), default=0) + 1}"
        entries.select(*CATALOG_COLUMNS, "run").write.mode("error").parquet(path)
        return self.spark.read.schema(ENTRIES).parquet(path)

    def register(self, catalog: DataFrame, run: str) -> DataFrame:
        """Add catalog rows whose cells are in ``run``, in place of earlier rows of the same ids; returns them."""
        both = self.entries().withColumn("_new", F.lit(0)).unionByName(
            catalog.select(*CATALOG_COLUMNS, F.lit(run).alias("run"), F.lit(1).alias("_new")))
        newest = F.max("_new").over(Window.partitionBy("id"))
        written = self.write_entries(both.withColumn("_newest", newest).where("_new = _newest"))
        return written.where(F.col("run") == run).select(*CATALOG_COLUMNS)


def registrations(cells: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """One registration per stored dataset: row and commodity counts, stored commodities, province.

    The province comes from the existing catalog entry (trimmed), else
    ``Unknown``; the name from the catalog entry, null without one.
    """
    per_ds = (cells.select("dataset_id", "row_order", "komoditas").distinct()
              .groupBy("dataset_id")
              .agg(F.count_distinct("row_order").alias("n_rows"),
                   F.array_sort(F.collect_set("komoditas")).alias("commodities")))
    if catalog is None:
        info = per_ds.select("dataset_id", F.lit(None).cast("string").alias("name"),
                             F.lit(None).cast("string").alias("provinsi"))
    else:
        info = catalog.select(F.col("id").alias("dataset_id"), "name", "provinsi")
    joined = per_ds.join(info, "dataset_id", "left")
    prov = trim_ws("provinsi")
    return joined.select(
        "dataset_id", "name", "n_rows", F.size("commodities").cast("int").alias("commodity_count"),
        "commodities",
        F.when(prov.isNull() | (prov == ""), F.lit(UNKNOWN_PROVINCE)).otherwise(prov).alias("province"),
    )


def save_dataset(store: DatasetStore, cells: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Store the cells, then register each stored dataset in a new catalog version.

    A dataset that was stored before has only the new cells afterwards. Returns
    the registrations (dataset_id, name, n_rows, commodity_count, commodities,
    province) read back from the new catalog version.
    """
    run = store.write_cells(cells)
    saved_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()
    saved = store.register(registrations(cells, catalog).select(
        F.col("dataset_id").alias("id"), "name", F.lit(saved_at).alias("timestamp"),
        F.col("n_rows").cast("long").alias("rows"), F.col("commodity_count").alias("komoditas_count"),
        F.col("commodities").alias("komoditas"), F.col("province").alias("provinsi")), run)
    return saved.select(F.col("id").alias("dataset_id"), "name", F.col("rows").alias("n_rows"),
                        F.col("komoditas_count").alias("commodity_count"), F.col("komoditas").alias("commodities"),
                        F.col("provinsi").alias("province"))


def load_cells(cells: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct cells of the requested ids, and the requested ids that have no cells (the errors)."""
    wanted = ids.select(F.col("id").alias("dataset_id")).distinct()
    loaded = distinct_cells(cells).join(wanted, "dataset_id", "left_semi")
    # Distinct ids, as a join may send this side whole to every task.
    missing = wanted.join(cells.select("dataset_id").distinct(), "dataset_id", "left_anti") \
        .withColumn("error", F.lit("no stored data"))
    return loaded, missing


def load_dataset(store: DatasetStore, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells of the given ids from the store, pruned to their runs and buckets; plus ids without cells."""
    return load_cells(store.read_cells(ids.select("id").distinct()), ids)


def delete_datasets(store: DatasetStore, ids: DataFrame) -> DataFrame:
    """Remove the given datasets with their cells from the store; returns the new catalog.

    This writes only a catalog version, whatever the size of the datasets. Their
    files hold them until the folders that ``compact`` names are removed.
    """
    return store.write_entries(store.entries().join(ids.select("id"), "id", "left_anti")).select(*CATALOG_COLUMNS)


def compact(store: DatasetStore) -> list[str]:
    """Copy the cells in use to one new run; returns the run folders that the latest catalog no longer needs.

    Earlier catalog versions still read from those folders, so removing them is left to the store's owner.
    """
    unused = [d for d in fs.list_dirs(store.spark, store.cells_path) if d.startswith("run=")]
    run = store.write_cells(store.read_cells())
    store.write_entries(store.entries().withColumn("run", F.lit(run)))
    return [f"{store.cells_path}/{d}" for d in unused]


def unknown_province_ids(catalog: DataFrame) -> DataFrame:
    """Catalog ids whose province is missing, blank or ``Unknown``."""
    prov = trim_ws("provinsi")
    return catalog.where(F.col("provinsi").isNull() | (prov == "") | (F.col("provinsi") == UNKNOWN_PROVINCE)) \
        .select("id")
