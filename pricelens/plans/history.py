"""Jobs over the price history of all saved datasets together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import analytics, history, markets
from pricelens.operators import dimensions as dims
from pricelens.operators.catalog import created_at
from pricelens.operators.cleaning import clean_cells, clean_prices, median_prices, parse_periods, placed_cells, suspect_prices
from pricelens.session import run_folder
from pricelens.sources.tables import read_table


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _saved(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "datasets").select("id", created_at().alias("created_at"))


def _dataset_prices(cells: DataFrame) -> DataFrame:
    return history.dataset_prices(placed_cells(cells), parse_periods(cells).select("period_label", "grain"))


def merge_price_history_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The merged price history, written as a table to ``target`` (or a new folder) and read back.

    Its files are sorted by commodity, province and region, so that a reader of one series skips most of them.
    """
    prices = _dataset_prices(read_table(spark, root, "price_cells"))
    merged = history.merge_price_history(prices, _saved(spark, root))
    return _written(merged.sortWithinPartitions(*history.HISTORY_KEY), target or run_folder(spark, "price-history"))


def superseded_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    """Which saved datasets can be deleted without changing the merged price history. Nothing is deleted."""
    cells = read_table(spark, root, "price_cells")
    # The datasets' prices are counted and merged, so they are written in between.
    prices = _written(_dataset_prices(cells), run_folder(spark, "dataset-prices"))
    return history.superseded_datasets(cells, prices, history.merge_price_history(prices, _saved(spark, root)))


def plan_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """What to request next: the months without prices of every listed province and commodity."""
    return history.plan_backfill(placed_cells(read_table(spark, root, "price_cells")),
                                 dims.normalize_provinces(read_table(spark, root, "provinces")),
                                 dims.commodity_categories(read_table(spark, root, "commodities")))


def link_regions_job(spark: SparkSession, root: str) -> DataFrame:
    """The official ids of the region names in saved datasets."""
    return history.link_regions(clean_cells(read_table(spark, root, "price_cells")),
                                read_table(spark, root, "provinces"), read_table(spark, root, "regencies"))


def inflation_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly and yearly inflation of every commodity: nationally, per province and per regency."""
    clean = clean_cells(read_table(spark, root, "price_cells"))
    return history.inflation_report(analytics.rollup_regions(clean))


def _national(spark: SparkSession, root: str) -> DataFrame:
    return history.national_monthly_means(clean_cells(read_table(spark, root, "price_cells")))


def seasonal_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Which calendar months a commodity is dear or cheap in."""
    return history.seasonal_profile(_national(spark, root))


def commodity_group_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """The monthly national price of the dashboard's preset commodity groups."""
    return history.commodity_group_trend(_national(spark, root))


def food_price_index_job(spark: SparkSession, root: str) -> DataFrame:
    """One chained monthly price index of all commodities, nationally."""
    return history.food_price_index(_written(_national(spark, root), run_folder(spark, "monthly-means")))


def suspect_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored prices that are probably wrong by a factor, with the price probably meant."""
    cleaned = clean_prices(read_table(spark, root, "price_cells"))
    return suspect_prices(cleaned, _written(median_prices(cleaned), run_folder(spark, "median-prices")))


def market_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Regencies grouped into markets whose prices for a commodity move together."""
    return markets.market_clusters(analytics.regency_monthly_means(clean_cells(read_table(spark, root, "price_cells"))))
