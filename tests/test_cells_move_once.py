"""Work within a dataset leaves its cells where their first shuffle put them."""

import pytest

from pricelens.operators import analytics, history, reshape
from pricelens.operators.cleaning import clean_cells, parse_periods, placed_cells
from pricelens.sources.store import DatasetStore
from tests.conftest import grid_cells

LABELS = ["Jan 2024", "Feb 2024"]


@pytest.fixture()
def cells(spark):
    """Made-up cells, with joins planned as for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield grid_cells(spark, "d", [("Rice", "A", 2, ["1", "2"]), ("Rice", "B", 2, ["3", ""]), ("Egg", "A", 2, ["5", "4"])], LABELS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _moves(df):
    """The shuffles of a plan, without those of its distinct period labels."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.split("\n") if "Exchange hashpartitioning" in line and "(period_label" not in line]


def test_region_means_read_the_cells_once(cells):
    means = analytics.region_means(clean_cells(cells))
    assert len(_moves(means)) == 1
    assert [(r["region"], r["mean_price"], r["n_prices"]) for r in means.collect()] == [("A", 3.0, 2)]


def test_a_preview_moves_the_cells_once(cells):
    preview = reshape.dataset_preview(cells, 2)
    assert len(_moves(preview)) == 1
    assert {(r["row_order"], r["total_rows"]) for r in preview.collect()} == {(0, 3), (1, 3)}


def test_stored_cells_move_once(spark, cells, scratch):
    store = DatasetStore(spark, f"{scratch}/store", buckets=1)
    stored = store.cells_to_write(cells)
    assert len(_moves(stored)) == 1
    assert "REBALANCE" not in stored._jdf.queryExecution().executedPlan().toString()
    assert stored.count() == 6


def test_a_datasets_province_comes_with_its_cells(spark):
    cells = grid_cells(spark, "d", [("Rice", "Semua Provinsi", 0, ["9", "9"]), ("Rice", " P ", 1, ["1", "2"]),
                                    ("Rice", "Q", 1, ["1", "2"]), ("Rice", "A", 2, ["3", ""])], LABELS)
    grains = parse_periods(cells).select("period_label", "grain")
    placed = history.dataset_prices(placed_cells(cells), grains)
    assert placed._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_COL") == 1
    assert {(r["province"], r["region"]) for r in placed.collect()} == {(None, None), ("P", "P"), ("P", "Q"), ("P", "A")}
    assert sorted(placed.collect(), key=str) == sorted(history.dataset_prices(clean_cells(cells), grains).collect(), key=str)


def test_gaps_in_the_history_are_found_without_reading_the_cells_again(spark, cells):
    provinces = spark.createDataFrame([("1", "P")], "province_id string, province_name string")
    categories = spark.createDataFrame([("c", "Rice")], "comcat_id string, commodity_name string")
    gaps = history.plan_backfill(placed_cells(cells), provinces, categories)
    assert "REPARTITION_BY_COL" not in gaps._jdf.queryExecution().executedPlan().toString()
    assert [r["n_months"] for r in gaps.collect()] == [2]


def test_regions_are_paired_without_reading_the_cells_again(cells):
    pairs = analytics.disparity_matrix(analytics.region_means(clean_cells(cells.unionByName(
        cells.where("name = 'A'").selectExpr("dataset_id", "row_order + 9 as row_order", "komoditas", "'C' as name", "level",
                                             "period_label", "'6' as cell")))))
    assert len(_moves(pairs)) == 1
    assert {(r["region_a"], r["region_b"], r["gap_pct"]) for r in pairs.collect()} == {("A", "C", 100.0), ("C", "A", 50.0)}


def test_the_dashboards_analyses_read_kept_prices(cells):
    for name, found in analytics.analyze_cells(cells).items():
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        kept = [line for line in plan.split("\n") if "LogicalRDD" in line]
        assert kept and not any("reason#" in line or "period_label#" in line for line in kept), name
