"""Reading the service's stored tables.

Each table is one Parquet dataset under a root folder, named
``<root>/<name>.parquet``. Reads are lazy, so column pruning and filter
push-down reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "provinces", "regencies", "commodities", "seed_cities", "requests",
    "grid_fetches", "datasets", "price_cells", "job_records",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one stored table."""
    return spark.read.parquet(table_path(root, name))
