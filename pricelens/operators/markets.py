"""Markets: regencies whose prices for a commodity move together.

Correlations are computed for blocks of series with matrix products. A block
returns the groups that its links form instead of the links, so the output
stays as small as the input however many regencies move together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import checkpoint_root

MIN_MONTHS = 12
MIN_CORRELATION = 0.9
#: Series compared in one task: about twice as many.
BLOCK_SERIES = 512
_PAIRS_AT_ONCE = 20_000
_GROUPS = "komoditas string, block string, province string, regency string, first_province string, first_regency string"


def _correlates(prices: np.ndarray, a: np.ndarray, b: np.ndarray, limit: float) -> np.ndarray:
    """Whether the series ``a[i]`` and ``b[i]`` correlate above ``limit``, each pair centred on its shared months."""
    x, y = prices[a], prices[b]
    shared = ~(np.isnan(x) | np.isnan(y))
    n = shared.sum(axis=1, keepdims=True)
    moves = []
    constant = np.zeros(len(a), dtype=bool)
    for values in (x, y):
        values = np.where(shared, values, np.nan)
        low, high = np.nanmin(values, axis=1), np.nanmax(values, axis=1)
        constant |= high - low <= 1e-12 * high  # Means of equal prices can differ in their last digits.
        moves.append(np.where(shared, values - np.nansum(values, axis=1, keepdims=True) / n, 0.0))
    dx, dy = moves
    spread = np.sqrt((dx * dx).sum(axis=1) * (dy * dy).sum(axis=1))
    return ~constant & ((dx * dy).sum(axis=1) > limit * spread)


def linked_series(prices: np.ndarray, min_months: int, limit: float) -> np.ndarray:
    """Which series (rows of ``prices``, NaN for gaps) are linked, as a symmetric matrix.

    Matrix products give all correlations at once. Pairs near the limit, and pairs
    that hardly vary in their shared months, are computed again one by one.
    """
    known = ~np.isnan(prices)
    mask = known.astype(float)
    centred = prices - np.nanmean(prices, axis=1, keepdims=True)
    scale = np.nanmax(np.abs(centred), axis=1, keepdims=True)
    x = np.where(known, centred / np.where(scale > 0, scale, 1.0), 0.0)
    n = mask @ mask.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sums = x @ mask.T
        spread = (x * x) @ mask.T - sums * sums / n
        correlation = (x @ x.T - sums * sums.T / n) / np.sqrt(spread * spread.T)
    enough = n >= min_months
    np.fill_diagonal(enough, False)
    flat = np.minimum(spread, spread.T) < 1e-6
    links = enough & ~flat & (correlation > limit)
    a, b = np.nonzero(np.triu(enough & (flat | (np.abs(correlation - limit) < 1e-6))))
    for at in range(0, len(a), _PAIRS_AT_ONCE):
        i, j = a[at:at + _PAIRS_AT_ONCE], b[at:at + _PAIRS_AT_ONCE]
        links[i, j] = links[j, i] = _correlates(prices, i, j, limit)
    return links


def first_members(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row reachable from it."""
    first = np.arange(len(links))
    while True:
        near = np.where(links, first, len(links)).min(axis=1, initial=len(links))
        found = np.minimum(first, near)
        found = found[found]
        if (found == first).all():
            return first
        first = found


def _group_block(min_months: int, limit: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def group(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(["province", "regency"], ignore_index=True)
        months = np.concatenate(series["months"].to_list())
        axis, column = np.unique(months, return_inverse=True)
        prices = np.full((len(series), len(axis)), np.nan)
        prices[np.repeat(np.arange(len(series)), series["months"].str.len()), column] = np.concatenate(series["prices"].to_list())
        links = linked_series(prices, min_months, limit)
        rows = np.flatnonzero(links.any(axis=1))
        firsts = series.iloc[first_members(links)[rows]]
        return pd.DataFrame({"komoditas": key[0], "block": key[1],
                             "province": series["province"].to_numpy()[rows], "regency": series["regency"].to_numpy()[rows],
                             "first_province": firsts["province"].to_numpy(), "first_regency": firsts["regency"].to_numpy()})
    return group


def _merge_groups(groups: DataFrame) -> DataFrame:
    """Join the groups of different blocks that share a regency; ``first`` becomes the whole cluster's first member."""
    in_block = Window.partitionBy("komoditas", "block", "first_province", "first_regency")
    of_regency = Window.partitionBy("komoditas", "province", "regency")
    now = groups.withColumn("first", F.struct(F.col("first_province").alias("province"), F.col("first_regency").alias("regency")))
    while True:
        now = (now.withColumn("before", F.col("first")).withColumn("first", F.min("first").over(of_regency))
               .withColumn("first", F.min("first").over(in_block)).checkpoint())
        if now.where("first != before").isEmpty():
            return now.select("komoditas", "province", "regency", "first").distinct()


def market_clusters(monthly: DataFrame, min_months: int = MIN_MONTHS, min_correlation: float = MIN_CORRELATION,
                    block_series: int = BLOCK_SERIES) -> DataFrame:
    """Clusters of regencies linked, directly or through others, by the movement of a commodity's price.

    ``monthly`` is the result of :func:`pricelens.operators.analytics.regency_monthly_means`.
    Two regencies are linked if their prices share at least ``min_months`` months and
    correlate above ``min_correlation`` there; a constant price correlates with nothing.
    A cluster is named by its first member. Regencies without a link are left out.
    """
    checkpoint_root(monthly.sparkSession)
    month = F.year("month") * 12 + F.month("month")
    series = (monthly.groupBy("komoditas", "province", "regency")
              .agg(F.collect_list(F.struct(month.alias("month"), "mean_price")).alias("s"))
              .where(F.size("s") >= min_months)
              .select("komoditas", "province", "regency", F.col("s.month").alias("months"), F.col("s.mean_price").alias("prices")))
    parts = series.groupBy("komoditas").agg(F.ceil(F.count("*") / block_series).cast("int").alias("n_parts"))
    # Each two parts of a commodity's series meet in one block, which compares all of their series.
    own = F.pmod(F.xxhash64("province", "regency"), F.col("n_parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("n_parts") - 1), lambda other: (F.col("n_parts") == 1) | (other != F.col("part")))
    placed = (series.join(parts, "komoditas").withColumn("part", own).withColumn("other", F.explode(others))
              .withColumn("block", F.concat_ws("-", F.least("part", "other"), F.greatest("part", "other"))))
    groups = (placed.select("komoditas", "block", "province", "regency", "months", "prices")
              .groupBy("komoditas", "block").applyInPandas(_group_block(min_months, min_correlation), _GROUPS))
    members = _merge_groups(groups)
    sizes = members.groupBy("komoditas", "first").agg(F.count("*").alias("n_regencies"))
    return members.join(sizes, ["komoditas", "first"]).select(
        "komoditas", "province", "regency", F.col("first.province").alias("cluster_province"),
        F.col("first.regency").alias("cluster_regency"), "n_regencies")
