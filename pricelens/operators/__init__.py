"""DataFrame -> DataFrame operators of the price engine.

* :mod:`cleaning` - distinct cells, valid prices, reject reasons, periods;
* :mod:`analytics` - movers, price index, averages, regional means, disparity,
  resampling, regional roll-up, quantiles;
* :mod:`series` - axis-aligned series, rolling statistics, Bollinger bands,
  downsampling, regional correlation;
* :mod:`regression` - linear trends, forecasts and backtests;
* :mod:`reshape` - wide-row views, previews, scoping, pivot and unpivot;
* :mod:`catalog` - catalog and job-history statistics;
* :mod:`dimensions` - listings, request resolution and fetch planning;
* :mod:`fetches` - fetch-log outcomes and ingest summaries.
"""
