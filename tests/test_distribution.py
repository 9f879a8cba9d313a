"""Price quantiles and the storage listing on small hand-worked rows."""

from pyspark.sql import functions as F

from pricelens.operators.analytics import price_distribution_quantiles
from pricelens.operators.catalog import list_datasets


def test_quantiles_are_observed_prices_under_any_partitioning(spark):
    prices = spark.range(1, 20_001).select(F.lit("Rice").alias("komoditas"), F.lit("X").alias("region"),
                                           (F.col("id") % 1000 + 1).cast("double").alias("price"))
    answers = {tuple(price_distribution_quantiles(prices.repartition(n)).first()) for n in (1, 3, 7)}
    assert answers == {("Rice", "X", 20_000, 50.0, 250.0, 500.0, 750.0, 950.0)}


def test_a_single_price_is_every_quantile(spark):
    one = spark.createDataFrame([("Rice", "X", 5.0), ("Rice", "X", None)], "komoditas string, region string, price double")
    assert tuple(price_distribution_quantiles(one).first()) == ("Rice", "X", 1, 5.0, 5.0, 5.0, 5.0, 5.0)


def test_only_zoneless_date_times_date_a_dataset(spark):
    stamps = ["2024-01-05T10:00:00.5", "2024-01-05 10:00", "2024-01-05", "2024", "2024-01-05T10:00:00Z",
              "2024-01-05T10:00:00+07:00", "2024-02-31T10:00:00", None]
    rows = [(str(i), "n", s, 1, 1, "p") for i, s in enumerate(stamps)]
    listed = list_datasets(spark.createDataFrame(
        rows, "id string, name string, timestamp string, rows bigint, komoditas_count int, provinsi string"))
    assert {r["id"] for r in listed.collect() if r["created_at"]} == {"0", "1", "2"}
