import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelens.functions import is_national, parse_period, period_grain, price_reject_reason, trim_ws, valid_price


@pytest.mark.parametrize("cell,price,reason", [
    ("12,500", 12500.0, None),
    ("12.500", 12.5, None),
    ("1,250abc", 1250.0, None),
    (" 7e2", 700.0, None),
    ("+3", 3.0, None),
    (".5", 0.5, None),
    ("5.", 5.0, None),
    ("-", None, "missing"),
    ("  -  ", None, "missing"),
    ("", None, "missing"),
    (None, None, "missing"),
    ("Rp 5", None, "not_numeric"),
    ("n/a", None, "not_numeric"),
    ("NaN", None, "not_numeric"),
    ("0", None, "not_positive"),
    ("-5", None, "not_positive"),
    ("1e999", None, "not_positive"),
    ("1.2.3", 1.2, None),
    ("12 500", 12.0, None),
])
def test_price_cells(spark, cell, price, reason):
    row = (spark.createDataFrame([(cell,)], "cell string")
           .select(valid_price("cell").alias("p"), price_reject_reason("cell").alias("r")).first())
    assert row["p"] == price
    assert row["r"] == reason


@pytest.mark.parametrize("label,period,grain", [
    ("Apr 2020 (I)", dt.date(2020, 4, 1), 2),
    ("Agu 2020 (III)", dt.date(2020, 8, 15), 2),
    ("aug 2020 (III)", dt.date(2020, 8, 15), 2),
    ("Des 2020", dt.date(2020, 12, 1), 3),
    ("  Dec 2020 ", dt.date(2020, 12, 1), 3),
    ("01/04/2020", dt.date(2020, 4, 1), 1),
    ("Feb 2024 (V)", dt.date(2024, 2, 29), 2),
    ("Feb 2023 (V)", None, None),
    ("31/02/2023", None, None),
    ("Foo 2020", None, None),
    ("Apr 2020 (VI)", None, None),
    ("2020-04-01", None, None),
    ("1/4/2020", None, None),
])
def test_period_labels(spark, label, period, grain):
    row = (spark.createDataFrame([(label,)], "label string")
           .select(parse_period("label").alias("p"), period_grain("label").alias("g")).first())
    assert row["p"] == period
    assert row["g"] == grain


def test_national_rule(spark):
    rows = [(0, "X"), (None, "Semua Provinsi"), (None, "Kota A"), (2, "Semua Provinsi Baru"), (1, None),
            (None, None), (2, "semua provinsi")]
    got = [r[0] for r in spark.createDataFrame(rows, "level int, name string")
           .select(is_national("level", "name")).collect()]
    assert got == [True, True, False, True, False, False, False]


def test_trim_ws(spark):
    got = spark.createDataFrame([(" \tKota A \n",), (None,)], "s string").select(trim_ws("s")).collect()
    assert [r[0] for r in got] == ["Kota A", None]


def test_number_parse_is_native(spark):
    plan = (spark.createDataFrame([("1",)], "cell string").select(valid_price("cell"))
            ._jdf.queryExecution().executedPlan().toString())
    assert "Python" not in plan and F is not None
