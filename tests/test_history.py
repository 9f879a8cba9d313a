"""History across datasets, worked by hand on small grids. All prices and names are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelens.operators import analytics, history
from pricelens.operators.cleaning import clean_cells, parse_periods
from pricelens.plans.history import merge_price_history_job
from tests.conftest import grid_cells

JAN, FEB, MAR = (dt.date(2024, month, 1) for month in (1, 2, 3))
SAVED = "id string, created_at timestamp_ntz"


def prices_of(cells):
    return history.dataset_prices(clean_cells(cells), parse_periods(cells).select("period_label", "grain"))


def merged(cells, saved):
    rows = history.merge_price_history(prices_of(cells), saved)
    return {(r.komoditas, r.province, r.region, r.grain, r.period): tuple(r)[5:] for r in rows.collect()}


@pytest.fixture(scope="module")
def overlapping(spark):
    """An old dataset, a newer one with a gap, and an undated one, all for one province."""
    old = [("Rice", "Semua Provinsi", 0, ["100", "110"]), ("Rice", "North", 1, ["90", "95"]),
           ("Rice", " Port City ", 2, ["120", "130"])]
    new = [("Rice", "Port City", 2, ["-", "140", "150"]), ("Rice", "North", 1, ["91", "", "99"]),
           ("Rice", "Port City", 2, ["777", "888", "999"])]
    undated = [("Rice", "Port City", 2, ["5", "6"]), ("Rice", "North", 1, ["1", "1"])]
    cells = grid_cells(spark, "a-old", old, ["Jan 2024", "Feb 2024"]).union(
        grid_cells(spark, "b-new", new, ["Jan 2024", "Feb 2024", "Mar 2024"])).union(
        grid_cells(spark, "c-undated", undated, ["Jan 2024", "Feb 2024 (I)"]))
    saved = spark.createDataFrame([("a-old", dt.datetime(2024, 3, 1)), ("b-new", dt.datetime(2024, 5, 1)),
                                   ("c-undated", None), ("d-no-cells", dt.datetime(2025, 1, 1))], SAVED)
    return cells, saved


def test_the_newest_valid_price_wins(overlapping):
    found = merged(*overlapping)
    city = ("Rice", "North", "Port City", 3)
    # The newer dataset's first row has a gap in January, so its repeated row counts there.
    assert found[(*city, JAN)] == (777.0, "b-new", 3, 5.0, 777.0)
    assert found[(*city, FEB)] == (140.0, "b-new", 2, 130.0, 888.0)
    assert found[(*city, MAR)] == (150.0, "b-new", 1, 150.0, 999.0)
    # A gap in the newer dataset leaves the older price in place.
    assert found[("Rice", "North", "North", 3, FEB)] == (95.0, "a-old", 1, 95.0, 95.0)
    # National prices belong to no province; another grain is another series.
    assert found[("Rice", None, None, 3, JAN)] == (100.0, "a-old", 1, 100.0, 100.0)
    assert found[("Rice", "North", "Port City", 2, FEB)] == (6.0, "c-undated", 1, 6.0, 6.0)


def test_repeated_cells_and_the_order_of_datasets_change_nothing(overlapping):
    cells, saved = overlapping
    assert merged(cells.union(cells).orderBy(F.desc("dataset_id")), saved) == merged(cells, saved)


def test_the_merged_history_is_a_stored_table(spark, data_dir, scratch):
    rows = merge_price_history_job(spark, f"{data_dir}/sf0.001", f"{scratch}/history")
    assert spark.read.parquet(f"{scratch}/history").count() == rows.count() > 0
    assert rows.select(*history.HISTORY_KEY).distinct().count() == rows.count()


def test_inflation_compares_exact_months(spark):
    labels = ["Jan 2023", "Mar 2023", "Apr 2023", "Jan 2024", "Feb 2024"]
    rows = [("Rice", "North", 1, ["1"] * 5), ("Rice", "Port City", 2, ["100", "100", "110", "150", "120"])]
    monthly = analytics.rollup_regions(clean_cells(grid_cells(spark, "d", rows, labels)))
    found = {(r.level, r.month): (r.mom_pct, r.yoy_pct) for r in history.inflation_report(monthly).collect()}
    assert len(found) == 15
    for level in (0, 1, 2):
        # March has no February before it, and January 2023 no month at all.
        assert found[level, dt.date(2023, 1, 1)] == found[level, dt.date(2023, 3, 1)] == (None, None)
        assert found[level, dt.date(2023, 4, 1)] == (pytest.approx(10), None)
        assert found[level, dt.date(2024, 1, 1)] == (None, pytest.approx(50))
        assert found[level, dt.date(2024, 2, 1)] == (pytest.approx(-20), None)


def test_seasons_rest_on_complete_years(spark):
    labels = [f"{month} {year}" for year in (2022, 2023, 2024)
              for month in ("Jan", "Feb", "Mar", "Apr", "Mei", "Jun", "Jul", "Agu", "Sep", "Okt", "Nov", "Des")]
    # December is twice as dear in 2022, three times in 2023; 2024 lacks March.
    year = ["100"] * 11
    prices = [*year, "200", *year, "300", *(["100", "100", "-"] + ["900"] * 9)]
    monthly = history.national_monthly_means(clean_cells(grid_cells(
        spark, "d", [("Rice", "Semua Provinsi", None, prices), ("Salt", "Semua Provinsi", 0, ["-"] * 36)], labels)))
    found = {r.month_of_year: r for r in history.seasonal_profile(monthly).collect()}
    assert sorted(found) == list(range(1, 13)) and {r.n_years for r in found.values()} == {2}
    assert found[12].seasonal_index == pytest.approx((200 / (1300 / 12) + 300 / (1400 / 12)) / 2)
    assert sum(r.seasonal_index for r in found.values()) == pytest.approx(12)


def test_commodities_can_be_in_several_groups(spark):
    monthly = spark.createDataFrame([("BERAS Premium", JAN, 10.0), ("Rice flour with egg", JAN, 30.0), ("Beef", JAN, 50.0),
                                     ("Salt", JAN, 1.0), ("rice", FEB, 7.0)],
                                    "komoditas string, month date, mean_price double")
    found = {(r.group_name, r.month): (r.mean_price, r.n_commodities)
             for r in history.commodity_group_trend(monthly).collect()}
    assert found == {("beras", JAN): (20.0, 2), ("daging_telur", JAN): (40.0, 2), ("beras", FEB): (7.0, 1)}
    own = history.commodity_group_trend(monthly, {"salty": ("SALT",)}).collect()
    assert [tuple(r) for r in own] == [("salty", JAN, 1.0, 1)]


def test_superseded_datasets_can_go(spark, overlapping):
    cells, saved = overlapping
    covered = grid_cells(spark, "0-covered", [("Rice", "North", 1, ["7"]), ("Rice", "Port City", 2, ["8"])], ["Jan 2024"])
    cells = cells.union(covered).union(grid_cells(spark, "empty", [("Rice", "North", 1, ["-"])], ["Jan 2024"]))
    prices = prices_of(cells)
    history_rows = history.merge_price_history(prices, saved)
    found = {r.dataset_id: tuple(r)[1:] for r in history.superseded_datasets(cells, prices, history_rows).collect()}
    # The old dataset still has both national prices and North in February; the undated one two weekly prices.
    assert found == {"a-old": (6, 3, 3, False), "b-new": (5, 5, 2, False), "c-undated": (4, 2, 2, False),
                     "0-covered": (2, 0, 0, True), "empty": (0, 0, 0, True)}
    gone = [i for i, row in found.items() if row[-1]]
    after, before = merged(cells.where(~F.col("dataset_id").isin(gone)), saved), merged(cells, saved)
    assert {key: row[:2] for key, row in after.items()} == {key: row[:2] for key, row in before.items()}


def test_backfill_asks_for_the_months_without_prices(spark):
    rows = [("Rice", "Semua Provinsi", 0, ["1"] * 6), ("Rice", "North", 1, ["-", "5", "-", "-", "5", "-"]),
            ("Rice", "Port City", 2, ["-", "-", "-", "-", "6", "-"]), ("Salt", "North", 1, ["1"] * 6)]
    clean = clean_cells(grid_cells(spark, "d", rows, ["Nov 2023", "Des 2023", "Jan 2024", "Feb 2024", "Mar 2024", "Apr 2024"]))
    provinces = spark.createDataFrame([("1", "North"), ("2", "South")], "province_id string, province_name string")
    listed = spark.createDataFrame([("cat_1", "Rice"), ("cat_2", "Salt")], "comcat_id string, commodity_name string")
    found = {(r.province_id, r.comcat_id, r.start_date, r.end_date, r.n_months)
             for r in history.plan_backfill(clean, provinces, listed).collect()}
    whole = (dt.date(2023, 11, 1), dt.date(2024, 4, 30), 6)
    assert found == {("1", "cat_1", dt.date(2023, 11, 1), dt.date(2023, 11, 30), 1),
                     ("1", "cat_1", JAN, dt.date(2024, 2, 29), 2),
                     ("1", "cat_1", dt.date(2024, 4, 1), dt.date(2024, 4, 30), 1),
                     ("2", "cat_1", *whole), ("2", "cat_2", *whole)}
    assert history.plan_backfill(clean.limit(0), provinces, listed).count() == 0


def test_region_names_link_to_the_listing(spark):
    names = ["KAB.  Sujo", "Kabupaten\tsujo ", "Kota Sujo", "Sujo", "kab Gama", "Kabila", " "]
    rows = [("Rice", " north ISLE", 1, ["1"]), *(("Rice", name, 2, ["1"]) for name in names)]
    cells = grid_cells(spark, "d", rows, ["Jan 2024"]).union(grid_cells(spark, "e", rows[:2], ["Jan 2024"])).union(
        grid_cells(spark, "f", [("Rice", "Kota Sujo", 2, ["-"])], ["Jan 2024"]))
    provinces = spark.createDataFrame([("1", "North  Isle", 2), ("2", "NORTH ISLE ", 1), ("3", None, 3)],
                                      "province_id string, province_name string, listed_order int")
    regencies = spark.createDataFrame(
        [("11", "1", "Kabupaten Sujo", 1), ("21", "2", "Kabupaten Sujo", 5), ("22", "2", "Kab. Sujo", 4),
         ("23", "2", "KABUPATEN GAMA", 6), ("24", "2", None, 7), ("25", "2", "Kabupaten ila", 8)],
        "regency_id string, province_id string, regency_name string, listed_order int")
    found = {(r.province, r.region): tuple(r)[2:] for r in history.link_regions(clean_cells(cells), provinces, regencies).collect()}
    assert found == {("north ISLE", "KAB.  Sujo"): ("2", "22", 2), ("north ISLE", "Kabupaten\tsujo"): ("2", "22", 1),
                     ("north ISLE", "Kota Sujo"): ("2", None, 1), ("north ISLE", "Sujo"): ("2", None, 1),
                     ("north ISLE", "kab Gama"): ("2", "23", 1), ("north ISLE", "Kabila"): ("2", None, 1),
                     (None, "Kota Sujo"): (None, None, 1)}
