"""The small wide grid (prices made up for the test) with hand-worked answers for every dashboard analysis.

The labels sort differently as text and as dates (April before February as
text), so any text ordering of periods shows up as a wrong answer.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelens.operators import analytics
from pricelens.operators.cleaning import clean_cells
from tests.conftest import grid_cells

LABELS = ["Jan 2024 (I)", "Feb 2024 (I)", "Mar 2024 (I)", "Apr 2024 (I)"]
ROWS = [
    ("Rice", "Semua Provinsi", 0, ["10,000", "11,000", "-", "13,000"]),
    ("Rice", "North", 1, ["9,000", "9,500", "9,500", "10,000"]),
    ("Rice", "Port City", 2, ["11,000", "12,000", "12,000", "12,500"]),
    ("Sugar", "Semua Provinsi", 0, ["20,000", "19,000", "18,000", "15,000"]),
]


@pytest.fixture(scope="module")
def clean(spark):
    return clean_cells(grid_cells(spark, "ds1", ROWS, LABELS)).cache()


def test_long_rows(clean):
    assert clean.count() == 16
    assert clean.where(F.col("price").isNull()).count() == 1


def test_price_change_and_movers(clean):
    changes = {r["komoditas"]: r["change_pct"] for r in analytics.price_change(clean).collect()}
    assert changes == pytest.approx({"Rice": 30.0, "Sugar": -25.0})
    movers = analytics.top_movers(analytics.price_change(clean)).orderBy("side", "rank").collect()
    assert [(r["side"], r["komoditas"]) for r in movers] == [
        ("gainer", "Rice"), ("gainer", "Sugar"), ("loser", "Sugar"), ("loser", "Rice")]


def test_price_index_and_headline(clean):
    idx = analytics.price_index(clean).orderBy("period").collect()
    assert [r["index_value"] for r in idx] == pytest.approx([12500, 12875, 13166.6666667, 12625])
    head = analytics.price_index_headline(analytics.price_index(clean)).first()
    assert head["period"] == dt.date(2024, 4, 1) and head["index_value"] == pytest.approx(12625)


def test_commodity_averages(clean):
    pooled = {r["komoditas"]: r["mean_price"] for r in analytics.commodity_average(clean).collect()}
    assert pooled == pytest.approx({"Rice": 10863.6363636, "Sugar": 18000})
    last = {r["komoditas"]: r["mean_price"] for r in analytics.commodity_average_last_row(clean).collect()}
    assert last["Rice"] == pytest.approx(11875)


def test_region_means_and_disparity(clean):
    means = {r["region"]: r["mean_price"] for r in analytics.region_means(clean).collect()}
    assert means == pytest.approx({"North": 10000, "Port City": 12500})
    pairs = {(r["region_a"], r["region_b"]): (r["gap_pct"], r["severity"])
             for r in analytics.disparity_matrix(analytics.region_means(clean)).collect()}
    assert pairs[("North", "Port City")][0] == pytest.approx(25) and pairs[("North", "Port City")][1] == "danger"
    assert pairs[("Port City", "North")][0] == pytest.approx(20) and pairs[("Port City", "North")][1] == "warning"


def test_repeated_cells_count_once(spark):
    cells = grid_cells(spark, "ds3", ROWS, LABELS)
    doubled = cells.unionByName(cells.where("row_order = 3"))
    idx = analytics.price_index(clean_cells(doubled)).orderBy("period").collect()
    assert [r["index_value"] for r in idx] == pytest.approx([12500, 12875, 13166.6666667, 12625])
