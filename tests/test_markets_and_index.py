"""Markets, the chained price index, suspect prices and the trend panel. All prices and names are made up for the tests."""

import datetime as dt
import math

import numpy as np
import pytest

from pricelens.operators import history, markets
from pricelens.operators.cleaning import clean_cells, clean_prices, median_prices, suspect_prices
from tests.conftest import grid_cells

MONTHLY = "komoditas string, month date, mean_price double"
REGENCY = "komoditas string, month date, province string, regency string, mean_price double"


def month(n):
    return dt.date(2020 + n // 12, n % 12 + 1, 1)


def index_of(spark, prices):
    rows = [(name, month(n), float(p)) for name, series_ in prices.items() for n, p in series_.items()]
    found = history.food_price_index(spark.createDataFrame(rows, MONTHLY)).collect()
    return {r.month: (r.index_value and round(r.index_value, 9), r.base_month, r.n_commodities) for r in found}


def test_the_index_is_chained_over_shared_commodities(spark):
    prices = {"Rice": {0: 100, 1: 110, 4: 220}, "Salt": {0: 10, 1: 10, 3: 40}, "Egg": {2: 5, 4: 5, 5: 10}, "Once": {1: 999}}
    found = index_of(spark, prices)
    second = round(100 * math.sqrt(1.1), 9)
    assert found[month(0)] == (100, None, 0) and found[month(1)] == (second, month(0), 2)
    # Eggs alone share nothing with an earlier month, so that month has no index and is nobody's base.
    assert found[month(2)] == (None, None, 0)
    assert found[month(3)] == (round(400 * math.sqrt(1.1), 9), month(1), 1)
    assert found[month(4)] == (round(200 * math.sqrt(1.1), 9), month(1), 1)
    assert found[month(5)] == (round(400 * math.sqrt(1.1), 9), month(4), 1)
    dearer = {**prices, "Rice": {n: 7 * p for n, p in prices["Rice"].items()}}
    assert {m: v[1:] for m, v in index_of(spark, dearer).items()} == {m: v[1:] for m, v in found.items()}
    assert index_of(spark, dearer)[month(4)][0] == pytest.approx(found[month(4)][0])


def plain_index(prices):
    """The index by its definition, month after month."""
    out = {}
    months = sorted({n for s in prices.values() for n in s})
    for n in months:
        bases = [m for m in months if m < n and out[m][0] and any(m in s and n in s for s in prices.values())]
        if not bases:
            out[n] = (100.0 if n == months[0] else None, None, 0)
            continue
        base = max(bases)
        ratios = [s[n] / s[base] for s in prices.values() if n in s and base in s]
        out[n] = (out[base][0] * math.prod(ratios) ** (1 / len(ratios)), base, len(ratios))
    return {month(n): (v and round(v, 6), None if b is None else month(b), k) for n, (v, b, k) in out.items()}


@pytest.mark.parametrize("seed", range(3))
def test_the_index_with_scattered_months(spark, seed):
    rng = np.random.default_rng(seed)
    prices = {f"c{i}": {int(n): float(rng.integers(50, 200)) for n in rng.choice(40, 4, replace=False)} for i in range(12)}
    found = {m: (v and round(v, 6), *rest) for m, (v, *rest) in index_of(spark, prices).items()}
    assert found == plain_index(prices)


def test_an_index_of_nothing_is_empty(spark):
    assert history.food_price_index(spark.createDataFrame([], MONTHLY)).collect() == []


def plain_clusters(rows, min_months=12, limit=0.9):
    """Every pair of a commodity's regencies compared on its own, and linked ones merged."""
    prices = {}
    for name, day, province, regency, price in rows:
        prices.setdefault((name, province, regency), {})[day] = price
    cluster = {key: {key} for key in prices}
    for a in prices:
        for b in prices:
            days = sorted(prices[a].keys() & prices[b].keys())
            if a >= b or a[0] != b[0] or len(days) < min_months:
                continue
            x, y = [prices[a][d] for d in days], [prices[b][d] for d in days]
            if min(x) < max(x) and min(y) < max(y) and np.corrcoef(x, y)[0, 1] > limit:
                merged = cluster[a] | cluster[b]
                cluster.update({key: merged for key in merged})
    return {(*key, *min(members)[1:], len(members)) for key, members in cluster.items() if len(members) > 1}


def regency_rows():
    """Three movements shared by 60 regencies, with gaps, constant stretches and few months."""
    rng = np.random.default_rng(5)
    moves = rng.normal(size=(3, 30)).cumsum(axis=1)
    rows = []
    for name in ("Rice", "Salt"):
        for i in range(60):
            noise = rng.choice([0.05, 0.6, 3])
            values = 1000 * (i + 1) * (20 + moves[i % 3] + noise * rng.normal(size=30))
            if i % 10 == 0:
                values[:15] = 500.0 * (i + 1)
            if i % 15 == 4:
                values[:] = 700.1
            months = np.flatnonzero(rng.random(30) < (0.45 if i % 7 == 0 else 0.85))
            rows += [(name, month(int(n)), f"P{i % 4}", f"R{i:02d}", float(values[n])) for n in months]
    return rows


@pytest.mark.parametrize("block_series", [512, 9])
def test_markets_match_a_comparison_of_all_pairs(spark, block_series):
    rows = regency_rows()
    found = markets.market_clusters(spark.createDataFrame(rows, REGENCY), block_series=block_series)
    expected = plain_clusters(rows)
    assert {tuple(r) for r in found.collect()} == expected and 40 < len(expected) < 120


def test_markets_need_enough_shared_months_and_moving_prices(spark):
    def line(regency, first, last, price):
        return [("Rice", month(n), "P", regency, float(price(n))) for n in range(first, last)]

    rows = line("a", 0, 12, lambda n: n + 1) + line("b", 0, 12, lambda n: 5 * n + 5) + line("c", 1, 13, lambda n: n + 1)
    rows += line("d", 0, 20, lambda n: 7) + line("e", 0, 12, lambda n: 50 - n)
    found = markets.market_clusters(spark.createDataFrame(rows, REGENCY)).orderBy("regency").collect()
    assert [tuple(r) for r in found] == [("Rice", "P", "a", "P", "a", 2), ("Rice", "P", "b", "P", "a", 2)]
    assert markets.market_clusters(spark.createDataFrame([], REGENCY)).collect() == []


def test_a_dot_read_as_a_decimal_point_is_suspect(spark):
    cells = grid_cells(spark, "d", [("Rice", " Port City ", 2, ["12,000", "12.500", "13,000", "1.2"]),
                                    ("Rice", "North", 1, ["14,000", "140,001", "-", "120,000"])],
                       ["Jan 2024", "Feb 2024", "no period", "Mar 2024"])
    cleaned = clean_prices(cells.union(cells))
    found = {r.cell: (r.region, r.price, r.median_price, r.suggested_price)
             for r in suspect_prices(cleaned, median_prices(cleaned)).collect()}
    # Seven prices with a median of 13,000; ten times that is not yet exceeded by 120,000.
    assert found == {"12.500": ("Port City", 12.5, 13000, 12500), "1.2": ("Port City", 1.2, 13000, None),
                     "140,001": ("North", 140001, 13000, None)}
