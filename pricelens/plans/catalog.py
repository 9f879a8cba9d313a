"""Jobs over the catalog (``datasets``) and the runner history (``job_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import catalog
from pricelens.sources.tables import read_table


def catalog_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_totals(read_table(spark, root, "datasets"), read_table(spark, root, "job_records"))


def popular_commodities_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.popular_commodities(read_table(spark, root, "datasets"))


def popular_provinces_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.popular_provinces(read_table(spark, root, "datasets"))


def list_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.list_datasets(read_table(spark, root, "datasets"))


def recent_jobs_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.recent_jobs(read_table(spark, root, "job_records"))


def dashboard_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.dashboard_stats(read_table(spark, root, "datasets"), read_table(spark, root, "job_records"))


def reconcile_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.reconcile_catalog(read_table(spark, root, "datasets"), read_table(spark, root, "price_cells"))


def validate_shape_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.validate_shape(read_table(spark, root, "datasets"), read_table(spark, root, "price_cells"))
