"""From reply bodies to each request's dashboard, worked by hand. Names, replies and prices are made up for the test."""

import datetime as dt

import pytest

from pricelens.plans.ingest import ingest_to_dashboard
from pricelens.sources.store import DatasetStore, save_dataset
from tests.conftest import grid_cells
from tests.test_fetches import _fetches

RICE = ('[{"name": "Semua Provinsi", "level": 0, "Jan 2024": "100", "Feb 2024": "-", "Mar 2024": "130", "Apr 2024": ""},'
        ' {"name": "North", "level": 1, "Jan 2024": "90", "Mar 2024": "110"}]')
SALT = '{"data": [{"NAME": "Semua Provinsi", "LEVEL": 0, "Jan 2024": "50", "Apr 2024": "40", "Total 2024 x": "9"}]}'
OIL = '{"data": [{"NAME": "Semua Provinsi", "LEVEL": 0, "Jan 2024": "10", "Apr 2024": "11"}]}'


@pytest.fixture(scope="module")
def inputs(spark):
    fetches = _fetches(spark, [(1, 10, "rice", 1, 200, None, RICE), (2, 10, "salt", 1, 500, "failed", None),
                               (3, 10, "salt", 2, 200, None, SALT), (4, 10, "oil", 1, 200, None, OIL),
                               (5, 11, "rice", 1, 200, None, '[{"name": "North", "level": 1, "Jan 2024": "-"}]'),
                               (6, 12, "rice", 1, 200, None, "[]")])
    requests = spark.createDataFrame(
        [(10, "north", "2024-01-01", "2024-04-30", 3), (11, "nowhere", "2024-01-01", "2024-01-31", 3),
         (12, "north", "2024-01-01", "2024-01-31", 3)],
        "request_id long, provinsi string, tanggal_mulai string, tanggal_selesai string, tipe_laporan int")
    provinces = spark.createDataFrame([("1", "North", 1)], "province_id string, province_name string, listed_order int")
    return requests, fetches, provinces


def rows(found):
    return {r.dataset_id: tuple(r)[1:] for r in found.collect()}


def test_each_request_becomes_a_dataset_with_its_dashboard(spark, inputs, scratch):
    found = rows(ingest_to_dashboard(spark, *inputs, DatasetStore(spark, f"{scratch}/store")))
    # April has valid prices of salt and oil alone; rice has none there, so it is no mover.
    assert found == {
        "10": ("North_Jan-24_s.d_Apr-24.xlsx", 4, ["OIL", "RICE", "SALT"], dt.date(2024, 4, 1), pytest.approx(25.5),
               "OIL", pytest.approx(10), "SALT", pytest.approx(-20)),
        "11": (None, 1, ["RICE"], None, None, None, None, None, None)}


def test_repeated_and_partial_runs_give_the_same_rows(spark, inputs, scratch):
    requests, fetches, provinces = inputs
    store = DatasetStore(spark, f"{scratch}/store")
    save_dataset(store, grid_cells(spark, "other", [("Salt", "North", 1, ["7"])], ["Jan 2024"]))
    once = rows(ingest_to_dashboard(spark, requests, fetches, provinces, store))
    apart = {}
    for request in (11, 10):
        apart |= rows(ingest_to_dashboard(spark, requests, fetches.where(f"request_id = {request}"), provinces, store))
    assert apart == once
    # Each request has one catalog entry, and the dataset that was there before is as it was.
    assert sorted(r.id for r in store.read_catalog().collect()) == ["10", "11", "other"]
    assert [r.cell for r in store.read_cells().where("dataset_id = 'other'").collect()] == ["7"]
