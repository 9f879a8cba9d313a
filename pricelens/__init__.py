"""pricelens: regional food-price ingest and analytics on Apache Spark.

The package turns logged price-service replies into a long price table,
keeps a catalog of saved datasets and computes movers, price indices,
regional trends and disparities, rolling statistics and linear forecasts
for every dataset, commodity and region at once.
"""

__version__ = "0.1.0"
