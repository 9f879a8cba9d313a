"""Jobs that store, load and export datasets.

Outputs go to a fresh folder under the session's checkpoint root (shared
storage on a cluster) unless a target is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.session import run_folder
from pricelens.sources import store as st
from pricelens.sources import workbooks as wb
from pricelens.sources.tables import read_table


def save_dataset_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store every dataset's cells and register each one in a new catalog version."""
    store = st.DatasetStore(spark, target or run_folder(spark, "store"))
    return st.save_dataset(store, read_table(spark, root, "price_cells"), read_table(spark, root, "datasets"))


def load_dataset_job(spark: SparkSession, root: str, errors: str | None = None) -> DataFrame:
    """Cells of every catalogued dataset; catalogued ids without cells are written as errors."""
    loaded, missing = st.load_cells(read_table(spark, root, "price_cells"), read_table(spark, root, "datasets"))
    missing.write.mode("errorifexists").parquet(errors or run_folder(spark, "load-errors"))
    return loaded


def export_workbooks_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One workbook per dataset; returns the manifest of sheets, which is written beside them."""
    out = target or run_folder(spark, "workbooks")
    manifest = wb.export_workbooks(read_table(spark, root, "price_cells"), out)
    manifest_path = f"{out.rstrip('/')}/_manifest"
    manifest.write.mode("errorifexists").parquet(manifest_path)
    return (spark.read.parquet(manifest_path)
            .select("dataset_id", "sheet_index", "sheet_name", "n_rows", "n_columns"))
