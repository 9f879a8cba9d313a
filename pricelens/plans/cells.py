"""Jobs over the stored price cells.

Each job reads ``price_cells`` under ``root`` and returns a lazy DataFrame
with the documented columns. Analytics that share inputs build on
:func:`pricelens.operators.cleaning.clean_cells`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import analytics, cleaning, regression, reshape, series
from pricelens.session import run_folder
from pricelens.sources.tables import read_table


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_cells")


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_cells(_cells(spark, root))


def clean_prices_job(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Every distinct cell as a number with its reject reason; rejects are quarantined.

    The quarantine (rejected cells by reason) is written to ``quarantine``,
    or to a fresh folder under the session's checkpoint root.
    """
    cleaned = cleaning.clean_prices(_cells(spark, root))
    cleaning.write_quarantine(cleaned, quarantine or run_folder(spark, "quarantine"))
    return cleaned


def price_reject_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Rejected cells per dataset and reason."""
    return cleaning.price_reject_report(_cells(spark, root))


def parse_periods_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct period label with its date and grain."""
    return cleaning.parse_periods(_cells(spark, root))


def unparsed_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Labels that do not parse as a period, with their cell counts."""
    return cleaning.unparsed_labels(_cells(spark, root))


def split_levels_job(spark: SparkSession, root: str) -> DataFrame:
    return reshape.split_levels(_cells(spark, root))


def rows_per_commodity_job(spark: SparkSession, root: str) -> DataFrame:
    return reshape.rows_per_commodity(_cells(spark, root))


def distinct_commodities_job(spark: SparkSession, root: str) -> DataFrame:
    return reshape.distinct_commodities(_cells(spark, root))


def region_options_job(spark: SparkSession, root: str) -> DataFrame:
    return reshape.region_options(_cells(spark, root))


def dataset_preview_job(spark: SparkSession, root: str) -> DataFrame:
    return reshape.dataset_preview(_cells(spark, root))


def filter_scope_job(spark: SparkSession, root: str, start: dt.date = dt.date(2023, 1, 1),
                     end: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Cells whose period lies in [start, end] (2023 by default)."""
    return reshape.filter_scope(_cells(spark, root), start, end)


def pivot_grid_job(spark: SparkSession, root: str) -> DataFrame:
    """The wide region-by-period layout of every dataset."""
    return reshape.pivot_grid(_cells(spark, root))


def price_change_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_change(_clean(spark, root))


def top_movers_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_movers(analytics.price_change(_clean(spark, root)))


def price_index_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_index(_clean(spark, root))


def price_index_headline_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_index_headline(analytics.price_index(_clean(spark, root)))


def commodity_average_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.commodity_average(_clean(spark, root))


def commodity_average_last_row_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.commodity_average_last_row(_clean(spark, root))


def region_means_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.region_means(_clean(spark, root))


def disparity_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.disparity_matrix(analytics.region_means(_clean(spark, root)))


def resample_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.resample_prices(_clean(spark, root))


def rollup_regions_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rollup_regions(_clean(spark, root))


def price_distribution_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_distribution_quantiles(_clean(spark, root))


def national_top_movers_job(spark: SparkSession, root: str) -> DataFrame:
    """Which commodities rose and fell most nationally, first to last month."""
    return analytics.national_top_movers(_clean(spark, root))


def price_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    """Yearly coefficient of variation of each commodity's monthly national price."""
    return analytics.price_volatility(_clean(spark, root))


def regional_spread_job(spark: SparkSession, root: str) -> DataFrame:
    """Cheapest and dearest regency per commodity and month, and the spread between them."""
    return analytics.regional_spread(_clean(spark, root))


def trend_fit_job(spark: SparkSession, root: str) -> DataFrame:
    return regression.trend_fit(_clean(spark, root))


def forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return regression.forecast(regression.trend_fit(_clean(spark, root)))


def forecast_chart_job(spark: SparkSession, root: str, datasets: list[str] | None = None,
                       commodities: list[str] | None = None, regions: list[str] | None = None) -> DataFrame:
    """Every series' history and eight-period projection, or those of the selected datasets, commodities and regions."""
    cells = _cells(spark, root)
    clean = cleaning.clean_cells(cells if datasets is None else cells.where(F.col("dataset_id").isin(datasets)))
    rows = series.trend_rows(clean)
    for name, chosen in (("komoditas", commodities), ("region", regions)):
        # Only rows are selected: the axis is that of the whole dataset.
        rows = rows if chosen is None else rows.where(F.col(name).isin(chosen))
    return regression.forecast_chart(rows, series.dataset_axes(clean))


def forecast_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    return regression.forecast_backtest(_clean(spark, root))


def trend_series_job(spark: SparkSession, root: str) -> DataFrame:
    return series.trend_series(_clean(spark, root))


def trend_chart_job(spark: SparkSession, root: str, datasets: list[str] | None = None,
                    commodities: list[str] | None = None, regions: list[str] | None = None) -> DataFrame:
    """The trend panel of every dataset and commodity: prices, bands and early warnings of the shown regions."""
    cells = _cells(spark, root)
    cells = cells if datasets is None else cells.where(F.col("dataset_id").isin(datasets))
    return series.drawn_charts(series.stored_rows(cells), series.stored_axes(cells), commodities, regions)


def region_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return series.region_correlation(_clean(spark, root))


def moving_average_job(spark: SparkSession, root: str) -> DataFrame:
    return series.moving_average(series.stored_grid(_cells(spark, root)))


def moving_average_zero_fill_job(spark: SparkSession, root: str) -> DataFrame:
    return series.moving_average(series.stored_grid(_cells(spark, root)), nulls="zero")


def rolling_stddev_job(spark: SparkSession, root: str) -> DataFrame:
    return series.rolling_stddev(series.stored_grid(_cells(spark, root)))


def bollinger_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    bands = series.bollinger_bands(series.stored_grid(_cells(spark, root)))
    return bands.select("dataset_id", "row_order", "period", "price", "middle", "upper", "lower", "alert")


def early_warning_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return series.early_warning_scan(series.bollinger_bands(series.stored_grid(_cells(spark, root))))


def downsample_job(spark: SparkSession, root: str) -> DataFrame:
    return series.downsample(series.stored_grid(_cells(spark, root)))


def analyze_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's six analyses for every dataset, as one long summary table.

    One row per (dataset, analysis, item): movers, index points, trend fits,
    disparity pairs, commodity averages and forecast steps, each with a
    label and a value, so a dashboard can render any dataset from it.
    """
    parts = analytics.analyze_cells(_cells(spark, root))
    s = F.col
    rows = [
        parts["movers"].select("dataset_id", F.lit("movers").alias("analysis"),
                               F.concat_ws(":", s("side"), s("rank").cast("string")).alias("item"),
                               s("komoditas").alias("label"), s("change_pct").alias("value")),
        parts["index"].select("dataset_id", F.lit("index").alias("analysis"),
                              s("period").cast("string").alias("item"), F.lit(None).cast("string").alias("label"),
                              s("index_value").alias("value")),
        parts["trends"].select("dataset_id", F.lit("trends").alias("analysis"),
                               s("row_order").cast("string").alias("item"),
                               F.concat_ws(" / ", s("komoditas"), s("region")).alias("label"),
                               s("slope").alias("value")),
        parts["disparity"].select("dataset_id", F.lit("disparity").alias("analysis"),
                                  F.concat_ws(" -> ", s("region_a"), s("region_b")).alias("item"),
                                  s("severity").alias("label"), s("gap_pct").alias("value")),
        parts["averages"].select("dataset_id", F.lit("averages").alias("analysis"),
                                 s("komoditas").alias("item"), F.lit(None).cast("string").alias("label"),
                                 s("mean_price").alias("value")),
        parts["forecast"].select("dataset_id", F.lit("forecast").alias("analysis"),
                                 F.concat_ws(":", s("row_order").cast("string"), s("h").cast("string")).alias("item"),
                                 s("label"), s("value")),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
