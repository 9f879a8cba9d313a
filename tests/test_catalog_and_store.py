"""Catalog statistics, the dataset store and workbooks, on rows made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pricelens.operators import analytics, catalog
from pricelens.operators.cleaning import clean_cells
from pricelens.operators.ranking import global_rank
from pricelens.operators.reshape import pivot_grid, unpivot_wide
from pricelens.plans.ingest import ingest_price_grids
from pricelens.sources import store as st
from tests.conftest import CELL_SCHEMA, grid_cells

JOBS = ("job_id string, submitted_at timestamp_ntz, status string, current int, total int, berhasil int, "
        "gagal array<string>, total_rows bigint, provinsi string, finished_at string")
CATALOG = "id string, name string, timestamp string, rows bigint, komoditas_count int, komoditas array<string>, provinsi string"

REQUESTS = ("request_id bigint, submitted_at timestamp_ntz, provinsi string, kabkota_target array<string>, "
            "tanggal_mulai string, tanggal_selesai string, tipe_laporan int, komoditas_filter array<string>")
FETCHES = ("fetch_id bigint, request_id bigint, comcat_id string, commodity string, attempt int, "
           "fetched_at timestamp_ntz, landed_at timestamp_ntz, http_status int, error string, body string")


def test_recent_jobs_filter_after_taking_five(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(f"j{i}", t + dt.timedelta(days=i), "done" if i < 5 else "running", 1, 1, 1, [], 1, "P", None)
            for i in range(6)]
    got = catalog.recent_jobs(spark.createDataFrame(rows, JOBS)).orderBy("position").collect()
    assert [(r["job_id"], r["position"]) for r in got] == [("j4", 2), ("j3", 3), ("j2", 4), ("j1", 5)]


def test_totals_and_popularity(spark):
    ds = spark.createDataFrame([("a", "f", None, 10, 2, ["Rice", "Rice"], None),
                                ("b", "g", "2024-01-01T00:00:00", None, 1, ["Sugar"], "Unknown"),
                                ("c", "h", "bad", 5, 1, ["Rice", None], "Bali")], CATALOG)
    jobs = spark.createDataFrame([("j", dt.datetime(2024, 1, 1), "done", 1, 1, 1, [], 1, "P", None)], JOBS)
    tot = catalog.catalog_totals(ds, jobs).first()
    assert (tot["total_jobs"], tot["total_files"], tot["total_rows"]) == (1, 3, 15)
    pop = {r["komoditas"]: (r["occurrences"], r["rank"]) for r in catalog.popular_commodities(ds).collect()}
    assert pop == {"Rice": (3, 1), "Sugar": (1, 2)}
    prov = {r["provinsi"]: (r["n_datasets"], r["rank"]) for r in catalog.popular_provinces(ds).collect()}
    assert prov == {"Unknown": (2, 1), "Bali": (1, 2)}
    listing = {r["id"]: r["position"] for r in catalog.list_datasets(ds).collect()}
    assert listing == {"b": 1, "a": 2, "c": 3}
    stats = catalog.dashboard_stats(ds, jobs).first()
    assert stats["top_commodities"] == ["Rice", "Sugar"] and stats["top_provinces"] == ["Unknown", "Bali"]


def test_global_rank_distributed_matches_single_task(spark):
    df = spark.range(0, 3000).select((F.col("id") % 37).alias("a"), F.col("id").alias("b")).repartition(5)
    order = [F.col("a").desc(), F.col("b").asc()]
    one = global_rank(df, order).orderBy("rank").collect()
    many = global_rank(df, order, single_task_rows=10).orderBy("rank").collect()
    assert one == many and [r["rank"] for r in many] == list(range(1, 3001))


CELLS = [("d1", 0, "Rice", "Semua Provinsi", 0, "Jan 2024", "1,000"),
         ("d1", 0, "Rice", "Semua Provinsi", 0, "Feb 2024", ""),
         ("d1", 1, "Sugar", " Kota A ", None, "Jan 2024", "2,000"),
         ("d1", 1, "Sugar", " Kota A ", 2, "Feb 2024", None),
         ("d1", 1, "Sugar", " Kota A ", 2, "Feb 2024", None),
         ("d2", 3, "Rice", "X", 1, "05/01/2024", "n/a"),
         ("d3", 0, "Tofu", "Y", 2, "Jan 2024", "7")]


def test_store_save_load_delete(spark, scratch):
    cells = spark.createDataFrame(CELLS, CELL_SCHEMA)
    cat = spark.createDataFrame([("d1", "one.xlsx", None, 2, 2, ["Rice", "Sugar"], " Bali "),
                                 ("d2", "two.xlsx", None, 1, 1, ["Rice"], "Unknown")], CATALOG)
    store = st.DatasetStore(spark, f"{scratch}/store", buckets=4)
    regs = {r["dataset_id"]: r for r in st.save_dataset(store, cells, cat).collect()}
    assert regs["d1"]["n_rows"] == 2 and regs["d1"]["commodities"] == ["Rice", "Sugar"]
    assert regs["d1"]["province"] == "Bali" and regs["d3"]["province"] == "Unknown" and regs["d3"]["name"] is None
    ids = spark.createDataFrame([("d1",), ("zz",)], "id string")
    loaded, missing = st.load_dataset(store, ids)
    assert loaded.count() == 4 and [r["dataset_id"] for r in missing.collect()] == ["zz"]
    remaining = st.delete_datasets(store, st.unknown_province_ids(store.read_catalog()))
    assert sorted(r["id"] for r in remaining.collect()) == ["d1"]
    left = sorted({r["dataset_id"] for r in store.read_cells().collect()})
    assert left == ["d1"] and store.catalog_versions() == [1, 2]
    unused = st.compact(store)
    assert len(unused) == 1 and {r["dataset_id"] for r in store.read_cells().collect()} == {"d1"}


def test_saving_again_replaces_a_dataset(spark, scratch):
    store = st.DatasetStore(spark, f"{scratch}/store", buckets=2)
    assert store.read_cells().count() == 0 and store.read_catalog().count() == 0
    st.save_dataset(store, spark.createDataFrame(CELLS, CELL_SCHEMA))
    corrected = [("d1", 0, "007", "", 0, "Jan 2024", "1,100")]
    st.save_dataset(store, spark.createDataFrame(corrected, CELL_SCHEMA))
    cells = sorted(tuple(r) for r in store.read_cells().collect())
    assert [c for c in cells if c[0] == "d1"] == corrected
    assert [c for c in cells if c[0] != "d1"] == CELLS[-2:]
    assert {r["id"]: r["rows"] for r in store.read_catalog().collect()} == {"d1": 1, "d2": 1, "d3": 1}


def test_a_failed_save_loses_nothing(spark, scratch):
    store = st.DatasetStore(spark, f"{scratch}/store", buckets=2)
    st.save_dataset(store, spark.createDataFrame(CELLS, CELL_SCHEMA))
    before = sorted(map(str, store.read_cells().collect()))
    cells = spark.createDataFrame([("d1", 0, "Rice", "A", 0, "Jan 2024", "9")], CELL_SCHEMA)
    store.write_cells(cells)  # Stops before its catalog version.
    broken = store.entries().withColumn("name", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up"):
        store.write_entries(broken)
    assert sorted(map(str, store.read_cells().collect())) == before
    st.save_dataset(store, cells)
    assert [r["cell"] for r in store.read_cells().where("dataset_id = 'd1'").collect()] == ["9"]


def test_ingested_requests_can_be_analysed_and_deleted(spark, scratch):
    store = st.DatasetStore(spark, f"{scratch}/store", buckets=2)
    provinces = spark.createDataFrame([("1", "Bali", 0)], "province_id string, province_name string, listed_order int")

    def ingest(request, fetch, prices):
        requests = spark.createDataFrame([(request, None, "Bali", [], "2024-01-01", "2024-02-28", 3, [])], REQUESTS)
        fetches = [(fetch + i, request, f"c{i}", name, 1, dt.datetime(2024, 3, 1), None, 200, None, json.dumps(
            [{"name": "Semua Provinsi", "level": 0, "Jan 2024": first, "Feb 2024": last}]))
            for i, (name, first, last) in enumerate(prices)]
        return ingest_price_grids(spark, requests, spark.createDataFrame(fetches, FETCHES), provinces, store)

    assert ingest(1, 10, [("Rice", "100", "110"), ("Sugar", "200", "180")]).count() == 4
    assert ingest(2, 20, [("Rice", "100", "300")]).count() == 2
    cells, missing = st.load_dataset(store, spark.createDataFrame([("1",)], "id string"))
    assert missing.count() == 0 and cells.select("row_order").distinct().count() == 2
    clean = clean_cells(cells)
    change = {r["komoditas"]: r["change_pct"] for r in analytics.price_change(clean).collect()}
    assert change == {"Rice": pytest.approx(10), "Sugar": pytest.approx(-10)}
    index = {r["period"].month: r["index_value"] for r in analytics.price_index(clean).collect()}
    assert index == {1: 150, 2: 145}
    left = st.delete_datasets(store, spark.createDataFrame([("1",)], "id string"))
    assert [r["id"] for r in left.collect()] == ["2"]
    assert {r["dataset_id"] for r in store.read_cells().collect()} == {"2"}


def test_pivot_round_trip(spark):
    labels = ["Jan 2024 (I)", "Feb 2024 (I)", "Mar 2024 (I)"]
    cells = grid_cells(spark, "d", [("Rice", "A", 0, ["1", None, "3"]), ("Rice", "B", 2, ["4", "5", "-"])], labels)
    wide = pivot_grid(cells)
    assert wide.columns[5:] == labels
    back = sorted(tuple(r) for r in unpivot_wide(wide, labels).collect())
    assert back == sorted(tuple(r) for r in cells.collect())

