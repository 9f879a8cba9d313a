"""Wide-row views of stored cells: levels, row counts, pickers, previews,
date scoping and the wide export layout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import is_national, parse_period, trim_ws
from pricelens.operators.cleaning import CELL_COLUMNS, ROW_COLUMNS, distinct_cells, distinct_rows, label_periods
from pricelens.operators.joins import lookup_join

PREVIEW_ROWS = 50
REGION_LIMIT = 10
REGION_PRESELECT = 3


def split_levels(cells: DataFrame) -> DataFrame:
    """One row per wide row with its labels and whether it is national."""
    rows = (distinct_cells(cells)
            .groupBy("dataset_id", "row_order")
            .agg(F.first("komoditas").alias("komoditas"), F.first("name").alias("name"),
                 F.min("level").alias("level")))
    return rows.withColumn("is_national", is_national("level", "name"))


def rows_per_commodity(cells: DataFrame) -> DataFrame:
    """Distinct wide rows per dataset and commodity, with the dataset's total."""
    rows = cells.select("dataset_id", "row_order", "komoditas").distinct()
    per_commodity = rows.groupBy("dataset_id", "komoditas").agg(F.count(F.lit(1)).alias("n_rows"))
    per_dataset = (rows.select("dataset_id", "row_order").distinct()
                   .groupBy("dataset_id").agg(F.count(F.lit(1)).alias("dataset_rows")))
    return per_commodity.join(per_dataset, "dataset_id")


def distinct_commodities(cells: DataFrame) -> DataFrame:
    """Each dataset's commodities in first-seen order; the first is the default."""
    first = (cells.where(trim_ws("komoditas") != "")
             .groupBy("dataset_id", "komoditas").agg(F.min("row_order").alias("first_row")))
    pos = F.row_number().over(Window.partitionBy("dataset_id").orderBy("first_row", "komoditas"))
    return (first.withColumn("position", pos)
            .withColumn("is_default", F.col("position") == 1)
            .select("dataset_id", "komoditas", "first_row", "position", "is_default"))


def region_options(cells: DataFrame, limit: int = REGION_LIMIT,
                   preselect: int = REGION_PRESELECT) -> DataFrame:
    """Sorted regional names per dataset and commodity, with default selection and overflow."""
    return region_options_of_rows(split_levels(cells), limit, preselect)


def region_options_of_rows(rows: DataFrame, limit: int = REGION_LIMIT, preselect: int = REGION_PRESELECT) -> DataFrame:
    """:func:`region_options` from wide rows with their ``name`` and ``is_national``."""
    names = (rows.where(~F.col("is_national")).select("dataset_id", "komoditas", trim_ws("name").alias("region"))
             .where(F.col("region") != "").distinct())
    counts = names.groupBy("dataset_id", "komoditas").agg(F.count(F.lit(1)).alias("n_names"))
    ranked = (names.withColumn("position", F.row_number().over(
        Window.partitionBy("dataset_id", "komoditas").orderBy("region")))
        .where(F.col("position") <= limit))
    return (ranked.join(counts, ["dataset_id", "komoditas"])
            .select("dataset_id", "komoditas", "region",
                    F.col("position").cast("int").alias("position"),
                    (F.col("position") <= preselect).alias("selected"),
                    F.greatest(F.col("n_names") - limit, F.lit(0)).cast("int").alias("overflow")))


def dataset_preview(cells: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Cells of the first n wide rows of every dataset, with its total wide row count."""
    dataset = Window.partitionBy("dataset_id")
    # Wide rows are counted and left out before their cells are unpacked.
    placed = distinct_rows(cells).withColumn("_place", F.dense_rank().over(dataset.orderBy("row_order")))
    kept = placed.withColumn("total_rows", F.max("_place").over(dataset).cast("long")).where(F.col("_place") <= n)
    return kept.select(*ROW_COLUMNS, F.inline_outer("cells"), "total_rows").select(*CELL_COLUMNS, "total_rows")


def _year_tokens(start: dt.date, end: dt.date) -> list[str]:
    return [str(y) for y in range(start.year, end.year + 1)]


def filter_scope(cells: DataFrame, start: dt.date, end: dt.date,
                 regions: list[str] | None = None) -> DataFrame:
    """Distinct cells whose period lies in [start, end], with the period added.

    A label can only parse into the range if it names one of the range's
    years, so a cheap ``contains`` on the label is pushed to the Parquet scan
    before the labels are parsed. ``regions`` optionally keeps only those
    trimmed region names.
    """
    years = _year_tokens(start, end)
    pre = F.lit(False)
    for y in years:
        pre = pre | F.col("period_label").contains(y)
    scoped = cells.where(pre)
    if regions:
        scoped = scoped.where(trim_ws("name").isin(list(regions)))
    with_period = lookup_join(distinct_cells(scoped), label_periods(scoped), "period_label", "left")
    return with_period.select(*CELL_COLUMNS, "period").where(F.col("period").between(F.lit(start), F.lit(end)))


def ordered_labels(cells: DataFrame) -> list[str]:
    """Distinct period labels in date order (unparsed labels last), as a column list.

    The list is bounded by the calendar and the label forms, and Spark's
    own pivot also needs it on the driver.
    """
    labels = (cells.select("period_label").distinct()
              .withColumn("period", parse_period("period_label"))
              .orderBy(F.col("period").asc_nulls_last(), "period_label"))
    return [r["period_label"] for r in labels.toLocalIterator()]


def pivot_grid(cells: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """The wide export layout: one row per wide row, one column per period label.

    Columns are ``dataset_id``, ``row_order``, ``Komoditas``, ``name``,
    ``level``, then the labels in date order holding the raw cell text.
    """
    labels = ordered_labels(cells) if labels is None else labels
    placed = with_positions(distinct_cells(cells), labels)
    rows = (placed.groupBy("dataset_id", "row_order")
            .agg(F.first("komoditas").alias("Komoditas"), F.first("name").alias("name"),
                 F.min("level").alias("level"), positioned_cells().alias("_placed")))
    return spread_positions(rows, ["dataset_id", "row_order", "Komoditas", "name", "level"], labels)


def spread_positions(rows: DataFrame, keep: list[str], labels: list[str]) -> DataFrame:
    """The ``keep`` columns, then one column per label from the row's ``_placed`` cells."""
    return rows.select(*keep, in_positions("_placed").alias("_cells")).select(
        *keep, *[F.get("_cells", F.lit(i)).alias(lab) for i, lab in enumerate(labels)])


def with_positions(cells: DataFrame, labels: list[str]) -> DataFrame:
    """Cells with ``_position``, the place of their ``period_label`` in ``labels``, null if it isn't there."""
    places = cells.sparkSession.createDataFrame(list(enumerate(labels)), "_position int, period_label string")
    return lookup_join(cells, places, "period_label", "left")


def positioned_cells() -> Column:
    """Aggregate: a wide row's cells that have a position, in its order."""
    return F.sort_array(F.collect_list(F.when(F.col("_position").isNotNull(), F.struct("_position", "cell"))))


def in_positions(placed: str) -> Column:
    """The cells of :func:`positioned_cells` as an array with nulls in between, so that each column is found at once.

    Of several cells in one position the smallest counts.
    """
    def nulls(n: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("string"), n)

    def with_gap(cell: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(placed, i - 1)["_position"]).otherwise(-1)
        return F.when(cell["_position"] > before, F.concat(nulls(cell["_position"] - before - 1), F.array(cell["cell"])))

    return F.flatten(F.array_compact(F.transform(placed, with_gap)))


def unpivot_wide(wide: DataFrame, labels: list[str]) -> DataFrame:
    """Back from the wide layout to one row per cell (gaps kept as null)."""
    long = wide.unpivot(["dataset_id", "row_order", "Komoditas", "name", "level"],
                        [F.col(f"`{lab}`").cast("string").alias(lab) for lab in labels],
                        "period_label", "cell")
    return long.select("dataset_id", "row_order", F.col("Komoditas").alias("komoditas"),
                       "name", "level", "period_label", "cell")
