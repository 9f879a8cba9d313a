"""Catalog and job-history statistics for the storage dashboard.

``datasets`` is the catalog of saved datasets (id, file name, saved time
as text, recorded wide rows, commodity list, province); ``job_records`` is
the runner's history. Aggregates here are single-pass and map-side
combined; global orderings use :func:`pricelens.operators.ranking.global_rank`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.ranking import global_rank

UNKNOWN_PROVINCE = "Unknown"
FINISHED_STATUSES = ("done", "done_empty")
RECENT_JOBS = 5
TOP_N = 5


def catalog_totals(datasets: DataFrame, jobs: DataFrame) -> DataFrame:
    """Number of jobs, number of saved files and total recorded rows (missing as 0), in one pass."""
    both = (datasets.select(F.lit(0).alias("j"), F.lit(1).alias("f"),
                            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("r"))
            .unionByName(jobs.select(F.lit(1).alias("j"), F.lit(0).alias("f"), F.lit(0).cast("long").alias("r"))))
    return both.agg(F.sum("j").cast("long").alias("total_jobs"),
                    F.sum("f").cast("long").alias("total_files"),
                    F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("total_rows"))


def commodity_occurrences(datasets: DataFrame) -> DataFrame:
    """How many times each commodity name is listed across the catalog."""
    return (datasets.select(F.explode("komoditas").alias("komoditas"))
            .where(F.col("komoditas").isNotNull())
            .groupBy("komoditas").agg(F.count(F.lit(1)).alias("occurrences")))


def popular_commodities(datasets: DataFrame) -> DataFrame:
    """Every listed commodity with its occurrences, most frequent first."""
    occ = commodity_occurrences(datasets)
    return global_rank(occ, [F.col("occurrences").desc(), F.col("komoditas").asc()])


def province_counts(datasets: DataFrame) -> DataFrame:
    """Datasets per province, a missing province counted as Unknown."""
    return (datasets.select(F.coalesce(F.col("provinsi"), F.lit(UNKNOWN_PROVINCE)).alias("provinsi"))
            .groupBy("provinsi").agg(F.count(F.lit(1)).alias("n_datasets")))


def popular_provinces(datasets: DataFrame) -> DataFrame:
    """Datasets per province, most first."""
    return global_rank(province_counts(datasets), [F.col("n_datasets").desc(), F.col("provinsi").asc()])


#: A date, with or without a time, and without a zone.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$"


def created_at(timestamp: str = "timestamp") -> Column:
    """When a dataset was saved; null if its text is no date."""
    return F.when(F.col(timestamp).rlike(ISO_DATE_TIME), F.col(timestamp).try_cast("timestamp_ntz"))


def list_datasets(datasets: DataFrame) -> DataFrame:
    """The storage listing: newest first, undated last, ties by id."""
    listed = datasets.select("id", "name", created_at().alias("created_at"),
                             "rows", "komoditas_count", "provinsi")
    ranked = global_rank(listed, [F.col("created_at").desc_nulls_last(), F.col("id").asc()], "position")
    return ranked.select("id", "name", "created_at", "rows", "komoditas_count", "provinsi", "position")


def recent_jobs(jobs: DataFrame, n: int = RECENT_JOBS) -> DataFrame:
    """The n latest submitted jobs, then only the finished ones among them."""
    order = [F.col("submitted_at").desc(), F.col("job_id").desc()]
    latest = jobs.orderBy(*order).limit(n)
    ranked = latest.withColumn("position", F.row_number().over(
        Window.partitionBy(F.lit(1)).orderBy(*order)))
    return (ranked.where(F.col("status").isin(*FINISHED_STATUSES))
            .select("job_id", "submitted_at", "status", "provinsi", "berhasil", "total_rows",
                    "finished_at", "position"))


def _top_names(counts: DataFrame, name_col: str, count_col: str, n: int) -> DataFrame:
    top = counts.orderBy(F.col(count_col).desc(), F.col(name_col).asc()).limit(n)
    ordered = top.agg(F.sort_array(F.collect_list(F.struct((-F.col(count_col)).alias("k"),
                                                           F.col(name_col).alias("v")))).alias("s"))
    return ordered.select(F.transform("s", lambda x: x["v"]).alias("names"))


def dashboard_stats(datasets: DataFrame, jobs: DataFrame, n: int = TOP_N) -> DataFrame:
    """Totals plus the n most popular commodities and provinces, in one row."""
    totals = catalog_totals(datasets, jobs).withColumn("_k", F.lit(1))
    commodities = (_top_names(commodity_occurrences(datasets), "komoditas", "occurrences", n)
                   .select(F.col("names").alias("top_commodities"), F.lit(1).alias("_k")))
    provinces = (_top_names(province_counts(datasets), "provinsi", "n_datasets", n)
                 .select(F.col("names").alias("top_provinces"), F.lit(1).alias("_k")))
    return (totals.join(commodities, "_k").join(provinces, "_k")
            .select("total_jobs", "total_files", "total_rows", "top_commodities", "top_provinces"))


def reconcile_catalog(datasets: DataFrame, cells: DataFrame) -> DataFrame:
    """Datasets missing on either side, and commodities listed but not stored or stored but not listed."""
    stored = (cells.select("dataset_id", "komoditas").distinct()
              .groupBy("dataset_id").agg(F.collect_set("komoditas").alias("stored")))
    listed = datasets.select(F.col("id").alias("dataset_id"), F.col("komoditas").alias("listed"))
    both = listed.join(stored, "dataset_id", "full_outer")
    empty = F.array().cast("array<string>")
    has_both = F.col("listed").isNotNull() & F.col("stored").isNotNull()
    return both.select(
        "dataset_id",
        F.col("listed").isNotNull().alias("in_catalog"),
        F.col("stored").isNotNull().alias("has_cells"),
        F.when(has_both, F.array_sort(F.array_except("listed", "stored"))).otherwise(empty).alias("listed_not_stored"),
        F.when(has_both, F.array_sort(F.array_except("stored", "listed"))).otherwise(empty).alias("stored_not_listed"),
    )


def validate_shape(datasets: DataFrame, cells: DataFrame) -> DataFrame:
    """Each catalogued dataset's recorded row count against the rows and columns read back."""
    shape = (cells.groupBy("dataset_id")
             .agg(F.count_distinct("row_order").alias("stored_rows"),
                  F.count_distinct("period_label").alias("n_labels")))
    joined = datasets.select(F.col("id").alias("dataset_id"), F.col("rows").alias("catalog_rows")) \
        .join(shape, "dataset_id", "left")
    stored = F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long")
    match = F.coalesce(F.col("catalog_rows") == stored, F.lit(False))
    return joined.select(
        "dataset_id", "catalog_rows", stored.alias("stored_rows"),
        F.when(F.col("stored_rows").isNull(), F.lit(0)).otherwise(F.col("n_labels") + 3).cast("int").alias("n_columns"),
        match.alias("match"),
        F.when(stored == 0, "no_rows").when(~match, "row_count_mismatch").alias("issue"),
    )
