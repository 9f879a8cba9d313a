"""SQL (DuckDB dialect) stating the results of the jobs in :mod:`pricelens.plans.cells`.

Every statement reads ``price_cells`` as a view and states the job's
result independently of the Spark plan: the same cleaning rules written as
plain SQL. The test suite compares each job with its statement.
"""

from __future__ import annotations

# White space trimmed from names and cells: space, tab, LF, VT, FF, CR.
_WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

_MONTH = """CASE lower({m})
      WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4
      WHEN 'mei' THEN 5 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7
      WHEN 'agu' THEN 8 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'okt' THEN 10
      WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'des' THEN 12 WHEN 'dec' THEN 12 END"""

_WEEKLY = r"^([A-Za-z]{3}) (\d{4}) \((I|II|III|IV|V)\)$"
_MONTHLY = r"^([A-Za-z]{3}) (\d{4})$"
_DAILY = r"^(\d{2})/(\d{2})/(\d{4})$"
_PREFIX = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"

def label_periods_cte(source: str) -> str:
    """CTEs ending in ``labels(period_label, period, t)`` for the labels of ``source``."""
    return LABEL_PERIODS_TEMPLATE.replace("__SOURCE__", source)


LABEL_PERIODS_TEMPLATE = f"""
label_text AS (
  SELECT period_label, trim(period_label, {_WS}) AS t FROM (SELECT DISTINCT period_label FROM __SOURCE__)
),
label_parts AS (
  SELECT period_label, t,
    {_MONTH.format(m=f"regexp_extract(t, '{_WEEKLY}', 1)")} AS w_month,
    CASE regexp_extract(t, '{_WEEKLY}', 3) WHEN 'I' THEN 1 WHEN 'II' THEN 8 WHEN 'III' THEN 15
      WHEN 'IV' THEN 22 WHEN 'V' THEN 29 END AS w_day,
    {_MONTH.format(m=f"regexp_extract(t, '{_MONTHLY}', 1)")} AS m_month
  FROM label_text
),
labels AS (
  SELECT period_label,
    CASE
      WHEN regexp_matches(t, '{_WEEKLY}') AND w_month IS NOT NULL THEN
        try_strptime(regexp_extract(t, '{_WEEKLY}', 2) || '-' || w_month || '-' || w_day, '%Y-%m-%d')::DATE
      WHEN regexp_matches(t, '{_MONTHLY}') AND m_month IS NOT NULL THEN
        try_strptime(regexp_extract(t, '{_MONTHLY}', 2) || '-' || m_month || '-1', '%Y-%m-%d')::DATE
      WHEN regexp_matches(t, '{_DAILY}') THEN
        try_strptime(regexp_extract(t, '{_DAILY}', 3) || '-' || regexp_extract(t, '{_DAILY}', 2)
                     || '-' || regexp_extract(t, '{_DAILY}', 1), '%Y-%m-%d')::DATE
    END AS period,
    t
  FROM label_parts
)"""

# The number read from a cell's numeric prefix, and whether the cell is missing.
NUMBER_SQL = (f"CASE WHEN regexp_extract(replace({{c}}, ',', ''), '{_PREFIX}', 1) <> '' "
              f"THEN TRY_CAST(regexp_extract(replace({{c}}, ',', ''), '{_PREFIX}', 1) AS DOUBLE) END")
MISSING_SQL = f"({{c}} IS NULL OR trim({{c}}, {_WS}) IN ('', '-'))"

LABEL_PERIODS_CTE = LABEL_PERIODS_TEMPLATE.replace("__SOURCE__", "price_cells")

CLEAN_CELLS_CTE = f"""
cells AS (
  SELECT DISTINCT dataset_id, row_order, komoditas, name, level, period_label, cell FROM price_cells
),
{LABEL_PERIODS_CTE},
numbered AS (
  SELECT c.*, l.period, {NUMBER_SQL.format(c="c.cell")} AS number, {MISSING_SQL.format(c="c.cell")} AS missing
  FROM cells c LEFT JOIN labels l USING (period_label)
),
clean0 AS (
  SELECT dataset_id, row_order, komoditas, name, level, period_label, cell, period,
    CASE WHEN NOT missing AND number > 0 AND isfinite(number) THEN number END AS price,
    CASE WHEN missing THEN 'missing' WHEN number IS NULL THEN 'not_numeric'
         WHEN NOT (number > 0 AND isfinite(number)) THEN 'not_positive' END AS reason,
    min(level) OVER (PARTITION BY dataset_id, row_order) AS row_level,
    trim(name, {_WS}) AS region
  FROM numbered
),
clean AS (
  SELECT *, (coalesce(row_level = 0, false) OR coalesce(contains(name, 'Semua Provinsi'), false)) AS is_national
  FROM clean0
),
valid AS (SELECT * FROM clean WHERE price IS NOT NULL AND period IS NOT NULL)"""


def _with(body: str) -> str:
    return f"WITH {CLEAN_CELLS_CTE}\n{body}"


CLEAN_PRICES_SQL = _with(
    "SELECT dataset_id, row_order, komoditas, name, level, period_label, cell, price, reason FROM clean")

PRICE_REJECT_REPORT_SQL = _with(
    "SELECT dataset_id, reason, count(*) AS n_cells FROM clean WHERE reason IS NOT NULL GROUP BY ALL")

PARSE_PERIODS_SQL = f"""WITH {LABEL_PERIODS_CTE}
SELECT period_label, period,
  (CASE WHEN period IS NULL THEN NULL
        WHEN regexp_matches(t, '{_WEEKLY}') THEN 2
        WHEN regexp_matches(t, '{_MONTHLY}') THEN 3
        WHEN regexp_matches(t, '{_DAILY}') THEN 1 END)::INTEGER AS grain
FROM labels"""

UNPARSED_LABELS_SQL = f"""WITH {LABEL_PERIODS_CTE}
SELECT c.period_label, count(*) AS n_cells FROM price_cells c JOIN labels l USING (period_label)
WHERE l.period IS NULL GROUP BY c.period_label"""

SPLIT_LEVELS_SQL = """
SELECT dataset_id, row_order, any_value(komoditas) AS komoditas, any_value(name) AS name,
  min(level) AS level,
  (coalesce(min(level) = 0, false) OR coalesce(contains(any_value(name), 'Semua Provinsi'), false)) AS is_national
FROM price_cells GROUP BY dataset_id, row_order"""

ROWS_PER_COMMODITY_SQL = """
WITH r AS (SELECT DISTINCT dataset_id, row_order, komoditas FROM price_cells)
SELECT dataset_id, komoditas, count(*) AS n_rows,
  (SELECT count(DISTINCT row_order) FROM price_cells p WHERE p.dataset_id = r.dataset_id) AS dataset_rows
FROM r GROUP BY dataset_id, komoditas"""

DISTINCT_COMMODITIES_SQL = f"""
WITH f AS (
  SELECT dataset_id, komoditas, min(row_order) AS first_row FROM price_cells
  WHERE trim(komoditas, {_WS}) <> '' GROUP BY ALL
)
SELECT dataset_id, komoditas, first_row,
  (row_number() OVER (PARTITION BY dataset_id ORDER BY first_row, komoditas))::INTEGER AS position,
  row_number() OVER (PARTITION BY dataset_id ORDER BY first_row, komoditas) = 1 AS is_default
FROM f"""

REGION_OPTIONS_SQL = f"""
WITH rows AS (
  SELECT dataset_id, row_order, any_value(komoditas) AS komoditas, any_value(name) AS name, min(level) AS level
  FROM price_cells GROUP BY ALL
),
names AS (
  SELECT DISTINCT dataset_id, komoditas, trim(name, {_WS}) AS region FROM rows
  WHERE NOT (coalesce(level = 0, false) OR coalesce(contains(name, 'Semua Provinsi'), false))
    AND trim(name, {_WS}) <> ''
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, komoditas ORDER BY region) AS position,
    count(*) OVER (PARTITION BY dataset_id, komoditas) AS n_names
  FROM names
)
SELECT dataset_id, komoditas, region, position::INTEGER AS position, position <= 3 AS selected,
  greatest(n_names - 10, 0)::INTEGER AS overflow
FROM ranked WHERE position <= 10"""

DATASET_PREVIEW_SQL = """
WITH rows AS (SELECT DISTINCT dataset_id, row_order FROM price_cells),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY row_order) AS rn,
    count(*) OVER (PARTITION BY dataset_id) AS total_rows FROM rows
)
SELECT DISTINCT c.dataset_id, c.row_order, c.komoditas, c.name, c.level, c.period_label, c.cell, r.total_rows
FROM price_cells c JOIN ranked r USING (dataset_id, row_order) WHERE r.rn <= 50"""

FILTER_SCOPE_SQL = _with("""
SELECT dataset_id, row_order, komoditas, name, level, period_label, cell, period FROM clean
WHERE period BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'""")

_BOUNDS = """bounds AS (
  SELECT dataset_id, min(period) AS first_period, max(period) AS last_period
  FROM clean WHERE period IS NOT NULL GROUP BY dataset_id
)"""

PRICE_CHANGE_BODY = f""", {_BOUNDS},
ends AS (
  SELECT c.dataset_id, c.row_order, any_value(c.komoditas) AS komoditas, any_value(c.region) AS region,
    any_value(b.first_period) AS first_period, any_value(b.last_period) AS last_period,
    max(CASE WHEN c.period = b.first_period THEN c.price END) AS first_price,
    max(CASE WHEN c.period = b.last_period THEN c.price END) AS last_price
  FROM clean c JOIN bounds b USING (dataset_id)
  WHERE c.is_national AND c.price IS NOT NULL AND b.first_period < b.last_period
    AND (c.period = b.first_period OR c.period = b.last_period)
  GROUP BY c.dataset_id, c.row_order
),
changes AS (
  SELECT *, (last_price - first_price) / first_price * 100.0 AS change_pct FROM ends
  WHERE first_price IS NOT NULL AND last_price IS NOT NULL
)"""

PRICE_CHANGE_SQL = f"WITH {CLEAN_CELLS_CTE}{PRICE_CHANGE_BODY}\nSELECT * FROM changes"

TOP_MOVERS_SQL = f"""WITH {CLEAN_CELLS_CTE}{PRICE_CHANGE_BODY},
ranked AS (
  SELECT dataset_id, 'gainer' AS side,
    row_number() OVER (PARTITION BY dataset_id ORDER BY change_pct DESC, row_order ASC) AS rank,
    row_order, komoditas, change_pct FROM changes
  UNION ALL
  SELECT dataset_id, 'loser' AS side,
    row_number() OVER (PARTITION BY dataset_id ORDER BY change_pct ASC, row_order DESC) AS rank,
    row_order, komoditas, change_pct FROM changes
)
SELECT dataset_id, side, rank::INTEGER AS rank, row_order, komoditas, change_pct FROM ranked WHERE rank <= 3"""

PRICE_INDEX_SQL = _with("""
SELECT dataset_id, period, avg(price) AS index_value, count(*) AS n_prices FROM valid GROUP BY ALL""")

PRICE_INDEX_HEADLINE_SQL = _with("""
, idx AS (SELECT dataset_id, period, avg(price) AS index_value FROM valid GROUP BY ALL)
SELECT dataset_id, max(period) AS period, arg_max(index_value, period) AS index_value FROM idx GROUP BY ALL""")

COMMODITY_AVERAGE_SQL = _with("""
SELECT dataset_id, komoditas, avg(price) AS mean_price, count(*) AS n_prices
FROM clean WHERE price IS NOT NULL GROUP BY ALL""")

COMMODITY_AVERAGE_LAST_ROW_SQL = _with("""
, per_row AS (
  SELECT dataset_id, row_order, komoditas, avg(price) AS mean_price FROM clean
  WHERE price IS NOT NULL GROUP BY ALL
)
SELECT dataset_id, komoditas, max(row_order) AS row_order, arg_max(mean_price, row_order) AS mean_price
FROM per_row GROUP BY dataset_id, komoditas""")

REGION_MEANS_BODY = f""", {_BOUNDS},
means AS (
  SELECT c.dataset_id, c.region, b.last_period AS period, avg(c.price) AS mean_price, count(*) AS n_prices
  FROM clean c JOIN bounds b ON c.dataset_id = b.dataset_id AND c.period = b.last_period
  WHERE NOT c.is_national AND c.price IS NOT NULL
  GROUP BY c.dataset_id, c.region, b.last_period
)"""

REGION_MEANS_SQL = f"WITH {CLEAN_CELLS_CTE}{REGION_MEANS_BODY}\nSELECT * FROM means"

DISPARITY_MATRIX_SQL = f"""WITH {CLEAN_CELLS_CTE}{REGION_MEANS_BODY},
pairs AS (
  SELECT a.dataset_id, a.region AS region_a, b.region AS region_b,
    abs(a.mean_price - b.mean_price) / a.mean_price * 100.0 AS gap_pct
  FROM means a JOIN means b ON a.dataset_id = b.dataset_id AND a.region <> b.region
)
SELECT *, CASE WHEN gap_pct > 20 THEN 'danger' WHEN gap_pct > 10 THEN 'warning' ELSE 'normal' END AS severity
FROM pairs"""

RESAMPLE_PRICES_SQL = _with("""
SELECT dataset_id, row_order, any_value(komoditas) AS komoditas, any_value(region) AS region,
  any_value(row_level) AS level, date_trunc('month', period)::DATE AS month,
  avg(price) AS mean_price, count(*) AS n_prices
FROM valid GROUP BY dataset_id, row_order, date_trunc('month', period)::DATE""")

ROLLUP_REGIONS_SQL = _with("""
, province AS (SELECT dataset_id, min(region) AS province FROM clean WHERE row_level = 1 GROUP BY ALL),
obs AS (
  SELECT v.komoditas, date_trunc('month', v.period)::DATE AS month, p.province, v.region AS regency, v.price
  FROM valid v JOIN province p USING (dataset_id) WHERE v.row_level = 2
)
SELECT komoditas, month, 2 AS level, province, regency, avg(price) AS mean_price, count(*) AS n_prices
FROM obs GROUP BY komoditas, month, province, regency
UNION ALL
SELECT komoditas, month, 1, province, NULL, avg(price), count(*) FROM obs GROUP BY komoditas, month, province
UNION ALL
SELECT komoditas, month, 0, NULL, NULL, avg(price), count(*) FROM obs GROUP BY komoditas, month""")

NATIONAL_TOP_MOVERS_SQL = _with("""
, monthly AS (
  SELECT komoditas, date_trunc('month', period)::DATE AS month, avg(price) AS mean_price
  FROM valid WHERE is_national GROUP BY ALL
),
ends AS (
  SELECT komoditas, min(month) AS first_month, max(month) AS last_month,
    arg_min(mean_price, month) AS first_mean, arg_max(mean_price, month) AS last_mean
  FROM monthly GROUP BY komoditas HAVING count(*) >= 2
),
changes AS (SELECT *, (last_mean - first_mean) / first_mean * 100.0 AS change_pct FROM ends),
ranked AS (
  SELECT 'gainer' AS side, row_number() OVER (ORDER BY change_pct DESC, komoditas) AS rank, * FROM changes
  UNION ALL
  SELECT 'loser' AS side, row_number() OVER (ORDER BY change_pct ASC, komoditas) AS rank, * FROM changes
)
SELECT side, rank::INTEGER AS rank, komoditas, first_month, last_month, first_mean, last_mean, change_pct
FROM ranked WHERE rank <= 3""")

_NUMBERED = """numbered_prices AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, row_order ORDER BY period, period_label) - 1 AS x,
    count(*) OVER (PARTITION BY dataset_id, row_order) AS n
  FROM valid
)"""

_FITS = f""", {_NUMBERED},
fits AS (
  SELECT dataset_id, row_order, any_value(komoditas) AS komoditas, any_value(region) AS region,
    count(*)::INTEGER AS n_points, regr_slope(price, x) AS slope, regr_intercept(price, x) AS intercept,
    arg_max(price, x) AS last_price
  FROM numbered_prices GROUP BY dataset_id, row_order HAVING count(*) >= 3
)"""

TREND_FIT_SQL = f"WITH {CLEAN_CELLS_CTE}{_FITS}\nSELECT * FROM fits"

FORECAST_SQL = f"""WITH {CLEAN_CELLS_CTE}{_FITS}
SELECT dataset_id, row_order, h::INTEGER AS h, '+' || h || ' periode' AS label,
  slope * (n_points + h - 1) + intercept AS value
FROM fits, range(1, 9) t(h)"""

FORECAST_BACKTEST_SQL = f"""WITH {CLEAN_CELLS_CTE}, {_NUMBERED},
fit AS (
  SELECT dataset_id, row_order, any_value(komoditas) AS komoditas, any_value(n) AS n,
    regr_slope(price, x) FILTER (WHERE x < n - 8) AS slope,
    regr_intercept(price, x) FILTER (WHERE x < n - 8) AS intercept
  FROM numbered_prices WHERE n >= 11 GROUP BY dataset_id, row_order
)
SELECT f.dataset_id, f.row_order, f.komoditas, (f.n - 8)::INTEGER AS n_fit,
  avg(abs(f.slope * p.x + f.intercept - p.price)) AS mae,
  avg(abs(f.slope * p.x + f.intercept - p.price) / p.price * 100.0) AS mape
FROM fit f JOIN numbered_prices p USING (dataset_id, row_order)
WHERE p.x >= f.n - 8
GROUP BY f.dataset_id, f.row_order, f.komoditas, f.n"""

_AXIS = """axis AS (
  SELECT dataset_id, period, (row_number() OVER (PARTITION BY dataset_id ORDER BY period) - 1)::INTEGER AS position,
    count(*) OVER (PARTITION BY dataset_id) AS axis_len
  FROM (SELECT DISTINCT dataset_id, period FROM clean WHERE period IS NOT NULL)
),
wide AS (
  SELECT dataset_id, row_order, any_value(komoditas) AS komoditas, any_value(region) AS region,
    bool_or(is_national) AS is_national
  FROM clean GROUP BY dataset_id, row_order
),
row_prices AS (
  SELECT dataset_id, row_order, period, max(price) AS price FROM valid GROUP BY ALL
),
grid AS (
  SELECT w.dataset_id, w.row_order, w.komoditas, w.region, w.is_national, a.position, a.axis_len, a.period, p.price
  FROM wide w JOIN axis a USING (dataset_id)
  LEFT JOIN row_prices p ON p.dataset_id = w.dataset_id AND p.row_order = w.row_order AND p.period = a.period
)"""

_GRID_WITH = f"WITH {CLEAN_CELLS_CTE}, {_AXIS}"


def _trailing(n: int) -> str:
    return f"(PARTITION BY dataset_id, row_order ORDER BY position ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


MOVING_AVERAGE_SQL = f"""{_GRID_WITH}
SELECT dataset_id, row_order, period, price,
  CASE WHEN count(price) OVER {_trailing(3)} = 3 THEN avg(price) OVER {_trailing(3)} END AS ma
FROM grid"""

MOVING_AVERAGE_ZERO_FILL_SQL = f"""{_GRID_WITH}
SELECT dataset_id, row_order, period, price,
  CASE WHEN position >= 2 THEN sum(coalesce(price, 0)) OVER {_trailing(3)} / 3 END AS ma
FROM grid"""

ROLLING_STDDEV_SQL = f"""{_GRID_WITH}
SELECT dataset_id, row_order, period, price,
  CASE WHEN count(price) OVER {_trailing(3)} = 3 THEN stddev_pop(price) OVER {_trailing(3)} END AS sd
FROM grid"""

_BANDS = f""",
bands AS (
  SELECT *, middle + 2 * sd AS upper, middle - 2 * sd AS lower, price > middle + 2 * sd AS alert FROM (
    SELECT dataset_id, row_order, komoditas, region, position, axis_len, period, price,
      count(price) OVER {_trailing(20)} AS n_valid,
      avg(price) OVER {_trailing(20)} AS middle,
      stddev_pop(price) OVER {_trailing(20)} AS sd
    FROM grid) WHERE n_valid = 20
)"""

BOLLINGER_ALERTS_SQL = f"""{_GRID_WITH}{_BANDS}
SELECT dataset_id, row_order, period, price, middle, upper, lower, alert FROM bands"""

EARLY_WARNING_SCAN_SQL = f"""{_GRID_WITH}{_BANDS}
SELECT dataset_id, row_order, komoditas, region, period, price, upper,
  CASE WHEN upper <> 0 THEN (price - upper) / upper * 100.0 END AS excess_pct
FROM bands WHERE position = axis_len - 1 AND alert"""

DOWNSAMPLE_SQL = f"""{_GRID_WITH},
chunked AS (
  SELECT *, CASE WHEN axis_len > 50 THEN floor(position / ceil(axis_len / 50.0)) ELSE position END AS chunk FROM grid
),
marked AS (
  SELECT *,
    min(position) OVER c AS c_first, max(position) OVER c AS c_last,
    min(price) OVER c AS c_min, max(price) OVER c AS c_max
  FROM chunked WINDOW c AS (PARTITION BY dataset_id, row_order, chunk)
),
marked2 AS (
  SELECT *,
    min(CASE WHEN price = c_min THEN position END) OVER c AS min_pos,
    min(CASE WHEN price = c_max THEN position END) OVER c AS max_pos
  FROM marked WINDOW c AS (PARTITION BY dataset_id, row_order, chunk)
)
SELECT dataset_id, row_order, period, price, position FROM marked2
WHERE position IN (c_first, c_last) OR position = min_pos OR position = max_pos"""

_TREND_ROWS = """winners AS (
  SELECT dataset_id, komoditas, region, min(row_order) AS row_order FROM wide GROUP BY ALL
)"""

TREND_SERIES_SQL = f"""{_GRID_WITH}, {_TREND_ROWS}
SELECT g.dataset_id, g.komoditas, g.region, g.is_national, g.period, g.price
FROM grid g JOIN winners w USING (dataset_id, row_order)"""

REGION_CORRELATION_SQL = f"""{_GRID_WITH}, {_TREND_ROWS},
obs AS (
  SELECT p.dataset_id, w.komoditas, w.region, p.period, p.price
  FROM row_prices p JOIN winners w USING (dataset_id, row_order)
  JOIN wide x USING (dataset_id, row_order) WHERE NOT x.is_national
),
pairs AS (
  SELECT a.dataset_id, a.komoditas, a.region AS region_a, b.region AS region_b, a.price AS pa, b.price AS pb
  FROM obs a JOIN obs b ON a.dataset_id = b.dataset_id AND a.komoditas = b.komoditas
    AND a.period = b.period AND a.region < b.region
),
stats AS (
  SELECT dataset_id, komoditas, region_a, region_b, count(*) AS n_shared,
    covar_pop(pa, pb) AS cov, stddev_pop(pa) AS sa, stddev_pop(pb) AS sb
  FROM pairs GROUP BY ALL HAVING count(*) >= 3
)
SELECT dataset_id, komoditas, region_a, region_b, n_shared::INTEGER AS n_shared,
  CASE WHEN sa <> 0 AND sb <> 0 THEN cov / (sa * sb) END AS correlation
FROM stats"""

PRICE_VOLATILITY_SQL = _with("""
, monthly AS (
  SELECT komoditas, date_trunc('month', period)::DATE AS month, avg(price) AS mean_price
  FROM valid WHERE is_national GROUP BY ALL
)
SELECT komoditas, year(month)::INTEGER AS year, count(*)::INTEGER AS n_months, avg(mean_price) AS mean_price,
  stddev_pop(mean_price) AS sd_price, stddev_pop(mean_price) / avg(mean_price) * 100.0 AS cv_pct
FROM monthly GROUP BY komoditas, year(month) HAVING count(*) >= 3""")

REGIONAL_SPREAD_SQL = _with("""
, means AS (
  SELECT komoditas, date_trunc('month', period)::DATE AS month, region, avg(price) AS mean_price
  FROM valid WHERE row_level = 2 GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY komoditas, month ORDER BY mean_price ASC, region ASC) AS lo_rank,
    row_number() OVER (PARTITION BY komoditas, month ORDER BY mean_price DESC, region DESC) AS hi_rank,
    count(*) OVER (PARTITION BY komoditas, month) AS n_regions
  FROM means
)
SELECT l.komoditas, l.month, l.n_regions::INTEGER AS n_regions, l.region AS cheapest, l.mean_price AS min_price,
  h.region AS dearest, h.mean_price AS max_price, (h.mean_price - l.mean_price) / l.mean_price * 100.0 AS spread_pct
FROM ranked l JOIN ranked h ON l.komoditas = h.komoditas AND l.month = h.month
WHERE l.lo_rank = 1 AND h.hi_rank = 1 AND l.n_regions >= 2""")

SUSPECT_PRICES_SQL = _with(f"""
, medians AS (SELECT komoditas, median(price) AS median_price FROM clean WHERE price IS NOT NULL GROUP BY ALL),
undotted AS (
  SELECT dataset_id, row_order, period_label, komoditas, region, cell, price, median_price,
    CASE WHEN NOT {MISSING_SQL.format(c="replace(cell, '.', '')")}
      THEN {NUMBER_SQL.format(c="replace(cell, '.', '')")} END AS other
  FROM clean JOIN medians USING (komoditas)
  WHERE price > median_price * 10 OR price < median_price / 10
)
SELECT * EXCLUDE (other), CASE WHEN other BETWEEN median_price / 10 AND median_price * 10 THEN other END AS suggested_price
FROM undotted""")

TREND_CHART_SQL = f"""{_GRID_WITH}{_BANDS}, {_TREND_ROWS},
offered AS ({REGION_OPTIONS_SQL}),
opening AS ({DISTINCT_COMMODITIES_SQL}),
shown AS (
  SELECT w.* FROM winners w JOIN offered o USING (dataset_id, komoditas, region) WHERE o.selected
  UNION ALL
  SELECT dataset_id, komoditas, arg_min(region, row_order), min(row_order) FROM wide w
  WHERE is_national AND NOT EXISTS (
    SELECT 1 FROM offered o WHERE o.dataset_id = w.dataset_id AND o.komoditas = w.komoditas)
  GROUP BY dataset_id, komoditas
)
SELECT g.dataset_id, g.komoditas, g.region, g.period, g.price, b.middle, b.upper, b.lower, b.alert, o.is_default
FROM shown s JOIN grid g USING (dataset_id, row_order)
JOIN opening o ON o.dataset_id = g.dataset_id AND o.komoditas = g.komoditas
LEFT JOIN bands b ON b.dataset_id = g.dataset_id AND b.row_order = g.row_order AND b.period = g.period"""

STATED_RESULTS = {
    "clean_prices": CLEAN_PRICES_SQL,
    "price_reject_report": PRICE_REJECT_REPORT_SQL,
    "parse_periods": PARSE_PERIODS_SQL,
    "unparsed_labels": UNPARSED_LABELS_SQL,
    "split_levels": SPLIT_LEVELS_SQL,
    "rows_per_commodity": ROWS_PER_COMMODITY_SQL,
    "distinct_commodities": DISTINCT_COMMODITIES_SQL,
    "region_options": REGION_OPTIONS_SQL,
    "dataset_preview": DATASET_PREVIEW_SQL,
    "filter_scope": FILTER_SCOPE_SQL,
    "price_change": PRICE_CHANGE_SQL,
    "top_movers": TOP_MOVERS_SQL,
    "price_index": PRICE_INDEX_SQL,
    "price_index_headline": PRICE_INDEX_HEADLINE_SQL,
    "commodity_average": COMMODITY_AVERAGE_SQL,
    "commodity_average_last_row": COMMODITY_AVERAGE_LAST_ROW_SQL,
    "region_means": REGION_MEANS_SQL,
    "disparity_matrix": DISPARITY_MATRIX_SQL,
    "resample_prices": RESAMPLE_PRICES_SQL,
    "rollup_regions": ROLLUP_REGIONS_SQL,
    "national_top_movers": NATIONAL_TOP_MOVERS_SQL,
    "price_volatility": PRICE_VOLATILITY_SQL,
    "regional_spread": REGIONAL_SPREAD_SQL,
    "trend_fit": TREND_FIT_SQL,
    "forecast": FORECAST_SQL,
    "forecast_backtest": FORECAST_BACKTEST_SQL,
    "moving_average": MOVING_AVERAGE_SQL,
    "moving_average_zero_fill": MOVING_AVERAGE_ZERO_FILL_SQL,
    "rolling_stddev": ROLLING_STDDEV_SQL,
    "bollinger_alerts": BOLLINGER_ALERTS_SQL,
    "early_warning_scan": EARLY_WARNING_SCAN_SQL,
    "downsample": DOWNSAMPLE_SQL,
    "trend_series": TREND_SERIES_SQL,
    "region_correlation": REGION_CORRELATION_SQL,
    "trend_chart": TREND_CHART_SQL,
    "suspect_prices": SUSPECT_PRICES_SQL,
}
