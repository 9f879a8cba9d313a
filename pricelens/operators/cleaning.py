"""Cleaning stored price cells into typed, de-duplicated observations.

``price_cells`` holds one row per cell of a dataset's combined sheet: the
dataset, the wide row (``row_order``), its commodity, region name and level,
the period column label and the raw price text. Identical rows may be stored
twice. ``clean_cells`` is the shared first step of every analytic: one row
per distinct cell with its valid price, reject reason, period date and the
wide row's level.

Partitioning: the cells are hash-partitioned once by dataset and packed into
wide rows by ``(dataset_id, row_order)``. De-duplication and every window,
aggregate or join within a wide row or a dataset then run without another
shuffle; aggregates over several datasets (commodity and month, ...) shuffle
only their partial aggregates. A dataset is one saved sheet, so it is small
beside the table, and workbooks are written one dataset to a task anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import (
    is_national,
    parse_period,
    period_grain,
    trim_ws,
    wide_row_level,
)
from pricelens.functions.prices import parse_price_number, price_from_number, reason_from_number, valid_price
from pricelens.operators.joins import lookup_join

CELL_COLUMNS = ["dataset_id", "row_order", "komoditas", "name", "level", "period_label", "cell"]
CELL_KEY = ["dataset_id", "row_order", "period_label"]
WIDE_ROW = ["dataset_id", "row_order"]
ROW_COLUMNS = [*WIDE_ROW, "komoditas", "name", "level"]
CELL_TEXTS = ["period_label", "cell"]
#: How many times above or below its commodity's median a price is suspect.
SUSPECT_FACTOR = 10.0


def distinct_rows(cells: DataFrame, by: tuple[str, ...] = ("dataset_id",)) -> DataFrame:
    """Wide rows with their distinct ``cells``, an array of period labels and cell texts.

    A wide row whose cells disagree on its commodity, name or level has one row for
    each version. The rows are partitioned ``by`` columns that follow from their own, and keep them.
    """
    return cells.repartition(*by).groupBy(*dict.fromkeys([*ROW_COLUMNS, *by])).agg(
        F.sort_array(F.collect_set(F.struct(*CELL_TEXTS))).alias("cells"))


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One row per stored cell; identical repeats are kept once.

    They are partitioned by dataset, so later work within a dataset or a wide row is shuffle-free.
    """
    return distinct_rows(cells).select(*ROW_COLUMNS, F.inline_outer("cells"))


def label_periods(cells: DataFrame) -> DataFrame:
    """Distinct period labels with their parsed period.

    Labels are few (bounded by the calendar and the label forms), so each is
    parsed once here instead of once per cell.
    """
    labels = cells.groupBy("period_label").agg(F.count(F.lit(1)).alias("_n"))
    # Tying the parse to the aggregate's count (always positive) keeps a
    # filter on the period above the aggregate, so it parses distinct labels
    # instead of being pushed down to every cell.
    return labels.select("period_label", F.when(F.col("_n") > 0, parse_period("period_label")).alias("period"))


def with_periods(cells: DataFrame) -> DataFrame:
    """Cells with their ``period``, via a size-checked lookup of parsed labels."""
    return lookup_join(cells, label_periods(cells), "period_label", "left")


def _with_prices(d: DataFrame) -> DataFrame:
    return (d.withColumn("_number", parse_price_number("cell"))
            .withColumn("price", price_from_number("cell", "_number"))
            .withColumn("reason", reason_from_number("cell", "_number"))
            .drop("_number"))


def clean_cells(cells: DataFrame) -> DataFrame:
    """Distinct cells with ``price``, ``reason``, ``period``, ``row_level``,
    ``is_national`` and ``region`` (the trimmed name).

    What belongs to the wide row is derived before its cells are unpacked. Columns a
    caller does not use are pruned by the optimizer, including the window that
    derives the wide row's level.
    """
    return placed_cells(cells).drop("province")


def placed_cells(cells: DataFrame) -> DataFrame:
    """:func:`clean_cells` with the ``province`` of their dataset: the smallest region name among its province rows."""
    province = F.min(F.when(F.col("row_level") == 1, F.col("region"))).over(Window.partitionBy("dataset_id"))
    rows = (distinct_rows(cells)
            .withColumns({"row_level": wide_row_level("level"), "region": trim_ws("name")})
            .withColumns({"is_national": is_national("row_level", "name"), "province": province}))
    unpacked = rows.select(*ROW_COLUMNS, "row_level", "region", "is_national", "province", F.inline_outer("cells"))
    return _with_prices(lookup_join(unpacked, label_periods(cells), "period_label", "left")).select(
        *CELL_COLUMNS, "price", "reason", "period", "row_level", "region", "is_national", "province")


def clean_prices(cells: DataFrame) -> DataFrame:
    """Every distinct cell read as a number, with the reason it was rejected."""
    return _with_prices(distinct_cells(cells)).select(*CELL_COLUMNS, "price", "reason")


def rejected_cells(cleaned: DataFrame) -> DataFrame:
    """The quarantine: cells whose price was rejected, with the reason."""
    return cleaned.where(F.col("reason").isNotNull())


def write_quarantine(cleaned: DataFrame, path: str) -> None:
    """Store rejected cells under ``path``, one folder per reason."""
    (rejected_cells(cleaned)
     .write.mode("errorifexists").partitionBy("reason").parquet(path))


def price_reject_report(cells: DataFrame) -> DataFrame:
    """Rejected cell counts per dataset and reason."""
    return (clean_prices(cells)
            .where(F.col("reason").isNotNull())
            .groupBy("dataset_id", "reason")
            .agg(F.count(F.lit(1)).alias("n_cells")))


def parse_periods(cells: DataFrame) -> DataFrame:
    """Each distinct period label with its date and grain (null if it does not parse)."""
    labels = cells.select("period_label").distinct()
    return labels.select(
        "period_label",
        parse_period("period_label").alias("period"),
        period_grain("period_label").alias("grain"),
    )


def unparsed_labels(cells: DataFrame) -> DataFrame:
    """Report of labels without a period, with how many cells carry each."""
    counted = cells.groupBy("period_label").agg(F.count(F.lit(1)).alias("n_cells"))
    return counted.where(F.when(F.col("n_cells") > 0, parse_period("period_label")).isNull())


def median_prices(cleaned: DataFrame) -> DataFrame:
    """``(komoditas, median_price)``: the exact median of each commodity's valid prices in ``clean_prices`` rows."""
    # Equal prices are counted before they move, so a commodity's group is as large as its list of prices.
    counted = cleaned.where("price is not null").groupBy("komoditas", "price").agg(F.count("*").alias("n"))
    return counted.groupBy("komoditas").agg(F.percentile("price", 0.5, F.col("n")).alias("median_price"))


def suspect_prices(cleaned: DataFrame, medians: DataFrame, factor: float = SUSPECT_FACTOR) -> DataFrame:
    """Valid prices that are more than ``factor`` times off their commodity's median, with the price probably meant.

    A dot is read as a decimal point, so ``12.500`` counts as 12.5 where 12500 was
    meant. ``suggested_price`` is the price read without dots, if that is plausible.
    The report changes no price.
    """
    def is_off(price: Column) -> Column:
        return (price > F.col("median_price") * factor) | (price < F.col("median_price") / factor)

    off = lookup_join(cleaned.where("price is not null"), medians, "komoditas", "inner").where(is_off(F.col("price")))
    found = off.withColumn("undotted", valid_price(F.translate("cell", ".", "")))
    return found.select("dataset_id", "row_order", "period_label", "komoditas", trim_ws("name").alias("region"), "cell",
                        "price", "median_price", F.when(~is_off(F.col("undotted")), F.col("undotted")).alias("suggested_price"))
