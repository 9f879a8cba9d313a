"""Jobs over the listings (provinces, regencies, commodities, seed cities)
and the ingest requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import dimensions as dims
from pricelens.operators.fetches import replay_grid_fetches
from pricelens.sources.tables import read_table


def normalize_provinces_job(spark: SparkSession, root: str) -> DataFrame:
    return dims.normalize_provinces(read_table(spark, root, "provinces"))


def normalize_regencies_job(spark: SparkSession, root: str) -> DataFrame:
    return dims.normalize_regencies(read_table(spark, root, "regencies"))


def commodity_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return dims.commodity_categories(read_table(spark, root, "commodities"))


def select_commodities_job(spark: SparkSession, root: str) -> DataFrame:
    cats = dims.commodity_categories(read_table(spark, root, "commodities"))
    return dims.select_commodities(read_table(spark, root, "requests"), cats)


def resolve_province_job(spark: SparkSession, root: str) -> DataFrame:
    return dims.resolve_province(read_table(spark, root, "requests"), read_table(spark, root, "provinces"))


def resolve_regencies_job(spark: SparkSession, root: str) -> DataFrame:
    return dims.resolve_regencies(read_table(spark, root, "requests"), read_table(spark, root, "provinces"),
                                  read_table(spark, root, "regencies"))


def recommend_regencies_job(spark: SparkSession, root: str) -> DataFrame:
    return dims.recommend_regencies(read_table(spark, root, "provinces"), read_table(spark, root, "regencies"),
                                    read_table(spark, root, "seed_cities"))


def plan_fetches_job(spark: SparkSession, root: str) -> DataFrame:
    return dims.plan_fetches(read_table(spark, root, "requests"), read_table(spark, root, "provinces"),
                             read_table(spark, root, "regencies"), read_table(spark, root, "commodities"))


def suggest_regencies_job(spark: SparkSession, root: str) -> DataFrame:
    """Regencies to offer while a request's province is typed."""
    return dims.suggest_regencies(read_table(spark, root, "requests"), read_table(spark, root, "provinces"),
                                  read_table(spark, root, "regencies"), read_table(spark, root, "seed_cities"))


def resume_fetches_job(spark: SparkSession, root: str) -> DataFrame:
    """What an interrupted or partly failed run still has to fetch."""
    return dims.open_fetches(plan_fetches_job(spark, root),
                             replay_grid_fetches(read_table(spark, root, "grid_fetches")))


def validate_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return dims.validate_requests(read_table(spark, root, "requests"))


def name_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    return dims.name_datasets(read_table(spark, root, "requests"), read_table(spark, root, "provinces"))
