"""Cells are packed into wide rows, and come out as the distinct cells."""

import re
import zipfile

from pricelens.operators.cleaning import clean_cells, distinct_cells
from pricelens.sources import store as st
from tests.conftest import CELL_SCHEMA

LABELS = ["Jan 2024", "Feb 2024", "Mar 2024"]


def _cell(row, label, cell, level=2, name="X"):
    return ("d", row, "Rice", name, level, label, cell)


def test_distinct_cells_in_any_order(spark):
    rows = [_cell(0, "Jan 2024", "1"), _cell(1, "Jan 2024", None), _cell(0, "Feb 2024", "2"),
            _cell(0, "Jan 2024", "1"), _cell(1, "Jan 2024", None), _cell(0, "Jan 2024", "1", level=None)]
    found = distinct_cells(spark.createDataFrame(rows, CELL_SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(set(rows), key=str)


def test_a_store_writes_repeated_cells_once(spark, scratch):
    store = st.DatasetStore(spark, f"{scratch}/store")
    run = store.write_cells(spark.createDataFrame([_cell(0, "Jan 2024", "1")] * 3, CELL_SCHEMA))
    assert spark.read.parquet(f"{store.cells_path}/run={run}").count() == 1


def test_ids_without_cells_are_found_from_distinct_ids(spark):
    cells = spark.createDataFrame([_cell(0, "Jan 2024", "1")], CELL_SCHEMA)
    _, missing = st.load_cells(cells, spark.createDataFrame([("d",), ("e",)], "id string"))
    assert [r["dataset_id"] for r in missing.collect()] == ["e"]
    plan = missing._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 2
