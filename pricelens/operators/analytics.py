"""Dashboard analytics over cleaned cells: movers, index, averages, regional means.

Every function takes the output of :func:`pricelens.operators.cleaning.clean_cells`
(or raw ``price_cells`` where noted) and works on all datasets at once.
Aggregations use Spark's partial (map-side) aggregation, so a hot key such
as one very common commodity is combined before it is shuffled. Per-dataset
bounds are one row per dataset and are joined back on ``dataset_id``;
adaptive execution broadcasts them when they are small and splits skewed
partitions when they are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.cleaning import clean_cells

# Thresholds of the disparity flags, in percent of the first region's mean.
DISPARITY_WARNING_PCT = 10.0
DISPARITY_DANGER_PCT = 20.0


def _valid(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("price").isNotNull() & F.col("period").isNotNull())


def dataset_period_bounds(clean: DataFrame) -> DataFrame:
    """First and last period of every dataset, over all its cells."""
    return (clean.where(F.col("period").isNotNull())
            .groupBy("dataset_id")
            .agg(F.min("period").alias("first_period"), F.max("period").alias("last_period")))


def price_change(clean: DataFrame) -> DataFrame:
    """Percent change of every national wide row between its dataset's first and last period."""
    bounds = dataset_period_bounds(clean).where(F.col("first_period") < F.col("last_period"))
    nat = clean.where(F.col("is_national") & F.col("price").isNotNull())
    at_ends = (nat.join(bounds, "dataset_id")
               .where((F.col("period") == F.col("first_period")) | (F.col("period") == F.col("last_period"))))
    per_row = (at_ends.groupBy("dataset_id", "row_order")
               .agg(F.first("komoditas").alias("komoditas"),
                    F.first("region").alias("region"),
                    F.first("first_period").alias("first_period"),
                    F.first("last_period").alias("last_period"),
                    F.max(F.when(F.col("period") == F.col("first_period"), F.col("price"))).alias("first_price"),
                    F.max(F.when(F.col("period") == F.col("last_period"), F.col("price"))).alias("last_price")))
    return (per_row.where(F.col("first_price").isNotNull() & F.col("last_price").isNotNull())
            .withColumn("change_pct",
                        (F.col("last_price") - F.col("first_price")) / F.col("first_price") * 100.0)
            .select("dataset_id", "row_order", "komoditas", "region", "first_period",
                    "last_period", "first_price", "last_price", "change_pct"))


def top_movers(changes: DataFrame, k: int = 3) -> DataFrame:
    """Per dataset the k biggest gainers and k biggest losers among price changes.

    No sign filter: a row can be on both sides. Gainers tie by smaller
    ``row_order``, losers by larger. The rank filter lets Spark keep only k
    rows per dataset before the shuffle.
    """
    by_ds = Window.partitionBy("dataset_id")
    gain = (changes.withColumn("rank", F.row_number().over(
        by_ds.orderBy(F.col("change_pct").desc(), F.col("row_order").asc())))
        .where(F.col("rank") <= k).withColumn("side", F.lit("gainer")))
    lose = (changes.withColumn("rank", F.row_number().over(
        by_ds.orderBy(F.col("change_pct").asc(), F.col("row_order").desc())))
        .where(F.col("rank") <= k).withColumn("side", F.lit("loser")))
    cols = ["dataset_id", "side", "rank", "row_order", "komoditas", "change_pct"]
    return gain.select(*cols).unionByName(lose.select(*cols))


def price_index(clean: DataFrame) -> DataFrame:
    """Mean of all valid prices per dataset and period, over every row, level and commodity."""
    return (_valid(clean).groupBy("dataset_id", "period")
            .agg(F.avg("price").alias("index_value"), F.count("price").alias("n_prices")))


def price_index_headline(index: DataFrame) -> DataFrame:
    """Each dataset's index at its latest period."""
    latest = (index.groupBy("dataset_id")
              .agg(F.max_by(F.struct("period", "index_value"), "period").alias("h")))
    return latest.select("dataset_id", "h.period", "h.index_value")


def commodity_average(clean: DataFrame) -> DataFrame:
    """Mean valid price per dataset and commodity, pooled over all rows and periods."""
    return (clean.where(F.col("price").isNotNull())
            .groupBy("dataset_id", "komoditas")
            .agg(F.avg("price").alias("mean_price"), F.count("price").alias("n_prices")))


def commodity_average_last_row(clean: DataFrame) -> DataFrame:
    """The mean of each commodity's last wide row that has any valid price."""
    per_row = (clean.where(F.col("price").isNotNull())
               .groupBy("dataset_id", "row_order", "komoditas")
               .agg(F.avg("price").alias("mean_price")))
    last = (per_row.groupBy("dataset_id", "komoditas")
            .agg(F.max_by(F.struct("row_order", "mean_price"), "row_order").alias("r")))
    return last.select("dataset_id", "komoditas", "r.row_order", "r.mean_price")


def region_means(clean: DataFrame) -> DataFrame:
    """Mean valid price per regional name across commodities at each dataset's latest period."""
    # The latest period is that of all the dataset's cells, so every region's periods are summed up and then compared.
    regional = F.when(~F.col("is_national"), F.col("price"))
    periods = (clean.where(F.col("period").isNotNull()).groupBy("dataset_id", "region", "period")
               .agg(F.avg(regional).alias("mean_price"), F.count(regional).alias("n_prices"))
               .withColumn("_latest", F.max("period").over(Window.partitionBy("dataset_id"))))
    return (periods.where((F.col("period") == F.col("_latest")) & (F.col("n_prices") > 0))
            .select("dataset_id", "region", "period", "mean_price", "n_prices"))


def disparity_matrix(means: DataFrame, warning_pct: float = DISPARITY_WARNING_PCT,
                     danger_pct: float = DISPARITY_DANGER_PCT) -> DataFrame:
    """Asymmetric percentage gap for every ordered pair of a dataset's regions.

    The input is one row per (dataset, region). A dataset's regions, at most the rows
    of one sheet, are listed and paired with each other, so the input is read once.
    """
    regions = means.groupBy("dataset_id").agg(F.collect_list(F.struct("region", "mean_price")).alias("regions"))
    pairs = regions.select("dataset_id", "regions", F.explode("regions").alias("a")).select(
        "dataset_id", "a", F.explode("regions").alias("b"))
    gap = F.abs(F.col("mean_a") - F.col("mean_b")) / F.col("mean_a") * 100.0
    return (pairs.select("dataset_id", F.col("a.region").alias("region_a"), F.col("b.region").alias("region_b"),
                         F.col("a.mean_price").alias("mean_a"), F.col("b.mean_price").alias("mean_b"))
            .where(F.col("region_a") != F.col("region_b"))
            .withColumn("gap_pct", gap)
            .withColumn("severity",
                        F.when(F.col("gap_pct") > danger_pct, "danger")
                        .when(F.col("gap_pct") > warning_pct, "warning")
                        .otherwise("normal"))
            .select("dataset_id", "region_a", "region_b", "gap_pct", "severity"))


def resample_prices(clean: DataFrame, unit: str = "month") -> DataFrame:
    """Mean valid price per wide row and calendar bucket (month by default)."""
    bucket = F.trunc("period", unit) if unit in ("month", "year", "quarter") else F.date_trunc(unit, "period").cast("date")
    return (_valid(clean).withColumn("month", bucket)
            .groupBy("dataset_id", "row_order", "month")
            .agg(F.first("komoditas").alias("komoditas"),
                 F.first("region").alias("region"),
                 F.first("row_level").alias("level"),
                 F.avg("price").alias("mean_price"),
                 F.count("price").alias("n_prices"))
            .select("dataset_id", "row_order", "komoditas", "region", "level", "month",
                    "mean_price", "n_prices"))


def _regency_prices(clean: DataFrame) -> DataFrame:
    province = (clean.where(F.col("row_level") == 1)
                .groupBy("dataset_id").agg(F.min("region").alias("province")))
    return (_valid(clean).where(F.col("row_level") == 2)
            .join(province, "dataset_id")
            .select("komoditas", F.trunc("period", "month").alias("month"), "province",
                    F.col("region").alias("regency"), "price"))


def regency_monthly_means(clean: DataFrame) -> DataFrame:
    """The regency rows of :func:`rollup_regions` alone."""
    return (_regency_prices(clean).groupBy("komoditas", "month", "province", "regency")
            .agg(F.avg("price").alias("mean_price")))


def rollup_regions(clean: DataFrame) -> DataFrame:
    """Regency, province and national monthly means per commodity in one table.

    Built from regency observations only; a dataset's province is the
    smallest trimmed name among its province rows. One grouping-sets
    aggregate computes all three levels in a single pass.
    """
    grouped = (_regency_prices(clean).groupingSets(
        [["komoditas", "month", "province", "regency"], ["komoditas", "month", "province"],
         ["komoditas", "month"]],
        "komoditas", "month", "province", "regency")
        .agg(F.avg("price").alias("mean_price"), F.count("price").alias("n_prices"),
             F.grouping("province").alias("gp"), F.grouping("regency").alias("gr")))
    level = F.when(F.col("gp") == 1, 0).when(F.col("gr") == 1, 1).otherwise(2)
    return grouped.select("komoditas", "month", level.alias("level"), "province", "regency",
                          "mean_price", "n_prices")


QUANTILE_PROBES = (0.05, 0.25, 0.5, 0.75, 0.95)


def price_distribution_quantiles(clean: DataFrame) -> DataFrame:
    """Five quantiles of valid prices per commodity and region, over all datasets.

    Prices are counted per value first, so a large group is reduced before it
    moves, and ranks come from running sums of the counts: the answers are
    observed prices and do not depend on how the rows are partitioned.
    """
    group = Window.partitionBy("komoditas", "region")
    counts = (clean.where(F.col("price").isNotNull()).groupBy("komoditas", "region", "price").agg(F.count("*").alias("n"))
              .withColumn("rank", F.sum("n").over(group.orderBy("price")))
              .withColumn("total", F.sum("n").over(group)))
    return counts.groupBy("komoditas", "region").agg(
        F.max("total").alias("n_prices"),
        *[F.min(F.when(F.col("rank") >= q * F.col("total"), F.col("price"))).alias(f"q{100 * q:02.0f}")
          for q in QUANTILE_PROBES])


def national_top_movers(clean: DataFrame, k: int = 3) -> DataFrame:
    """Commodities that rose and fell most nationally, month over month across all datasets."""
    monthly = (_valid(clean).where(F.col("is_national"))
               .groupBy("komoditas", F.trunc("period", "month").alias("month"))
               .agg(F.avg("price").alias("mean_price")))
    ends = (monthly.groupBy("komoditas")
            .agg(F.count(F.lit(1)).alias("n_months"),
                 F.min_by(F.struct("month", "mean_price"), "month").alias("f"),
                 F.max_by(F.struct("month", "mean_price"), "month").alias("l"))
            .where(F.col("n_months") >= 2)
            .select("komoditas", F.col("f.month").alias("first_month"),
                    F.col("l.month").alias("last_month"), F.col("f.mean_price").alias("first_mean"),
                    F.col("l.mean_price").alias("last_mean")))
    changes = ends.withColumn(
        "change_pct", (F.col("last_mean") - F.col("first_mean")) / F.col("first_mean") * 100.0)
    cols = ["side", "rank", "komoditas", "first_month", "last_month", "first_mean", "last_mean", "change_pct"]

    def side(name: str, order):
        top = changes.orderBy(order, F.col("komoditas").asc()).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(
            Window.partitionBy(F.lit(name)).orderBy(order, F.col("komoditas").asc())))
        return ranked.withColumn("side", F.lit(name)).select(*cols)

    return side("gainer", F.col("change_pct").desc()).unionByName(
        side("loser", F.col("change_pct").asc()))


PRICE_ROW = ["dataset_id", "row_order", "komoditas", "region", "is_national"]


def packed_prices(clean: DataFrame) -> DataFrame:
    """Cleaned cells as wide rows with one array of periods and one of prices, far smaller than their cells."""
    cells = F.sort_array(F.collect_list(F.struct("period", "period_label", "price")))
    return clean.groupBy(*PRICE_ROW).agg(cells.alias("cells")).select(
        *PRICE_ROW, F.col("cells.period").alias("period"), F.col("cells.price").alias("price"))


def unpacked_prices(packed: DataFrame) -> DataFrame:
    """Back from :func:`packed_prices` to cells, with their ``position`` by period and label in place of the label."""
    return packed.select(*PRICE_ROW, F.posexplode(F.arrays_zip("period", "price")).alias("position", "cell")).select(
        *PRICE_ROW, "position", "cell.period", "cell.price")


def analyze_cells(cells: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's six analyses over the given cells, sharing one cleaning.

    The cleaned prices are checkpointed once (to the session's checkpoint
    folder, which is shared storage on a cluster), so the six analyses read
    them instead of each cleaning the raw cells again. So are the trends and
    price changes, of which each is used twice.
    """
    from pricelens.operators.regression import forecast, trend_fit
    from pricelens.session import checkpoint_root

    checkpoint_root(cells.sparkSession)
    packed = packed_prices(clean_cells(cells)).checkpoint()
    clean = unpacked_prices(packed)
    # Where a row's or dataset's cells are needed together, the rows' arrays are moved, not their cells.
    together = unpacked_prices(packed.repartition("dataset_id"))
    fits = trend_fit(together).checkpoint()
    changes = price_change(clean).checkpoint()
    means = region_means(together)
    return {
        "movers": top_movers(changes),
        "index": price_index(clean),
        "trends": fits,
        "disparity": disparity_matrix(means),
        "averages": commodity_average(clean),
        "forecast": forecast(fits),
    }


__all__ = [
    "analyze_cells", "commodity_average", "commodity_average_last_row", "dataset_period_bounds",
    "disparity_matrix", "national_top_movers", "price_change", "price_distribution_quantiles",
    "price_index", "price_index_headline", "price_volatility", "region_means", "regional_spread", "resample_prices", "rollup_regions",
    "top_movers",
]


def price_volatility(clean: DataFrame) -> DataFrame:
    """How unstable each commodity's national price was, per calendar year.

    Monthly national means (valid prices of national rows, all datasets)
    per commodity; per commodity and year with at least 3 such months:
    their mean, population standard deviation and coefficient of variation
    (deviation / mean * 100), plus the months counted.
    """
    monthly = (_valid(clean).where(F.col("is_national"))
               .groupBy("komoditas", F.trunc("period", "month").alias("month"))
               .agg(F.avg("price").alias("mean_price")))
    yearly = (monthly.groupBy("komoditas", F.year("month").alias("year"))
              .agg(F.count(F.lit(1)).alias("n_months"), F.avg("mean_price").alias("mean_price"),
                   F.stddev_pop("mean_price").alias("sd_price"))
              .where(F.col("n_months") >= 3))
    return yearly.select("komoditas", "year", F.col("n_months").cast("int").alias("n_months"), "mean_price",
                         "sd_price", (F.col("sd_price") / F.col("mean_price") * 100.0).alias("cv_pct"))


def regional_spread(clean: DataFrame) -> DataFrame:
    """Per commodity and month, the cheapest and dearest regency and the spread between them.

    Regency means are the mean valid price of level-2 rows per (commodity,
    month, trimmed regency name) over all datasets. Months with at least two
    regencies give one row: the cheapest (lowest mean, ties to the smaller
    name) and the dearest (highest mean, ties to the larger name), their
    means and ``spread_pct`` = (max - min) / min * 100.
    """
    means = (_valid(clean).where(F.col("row_level") == 2)
             .groupBy("komoditas", F.trunc("period", "month").alias("month"), "region")
             .agg(F.avg("price").alias("mean_price")))
    ends = (means.groupBy("komoditas", "month")
            .agg(F.count(F.lit(1)).alias("n_regions"),
                 F.min(F.struct("mean_price", "region")).alias("lo"),
                 F.max(F.struct("mean_price", "region")).alias("hi"))
            .where(F.col("n_regions") >= 2))
    return ends.select("komoditas", "month", F.col("n_regions").cast("int").alias("n_regions"),
                       F.col("lo.region").alias("cheapest"), F.col("lo.mean_price").alias("min_price"),
                       F.col("hi.region").alias("dearest"), F.col("hi.mean_price").alias("max_price"),
                       ((F.col("hi.mean_price") - F.col("lo.mean_price")) / F.col("lo.mean_price") * 100.0)
                       .alias("spread_pct"))
