"""SQL (DuckDB dialect) stating the results of the jobs in :mod:`pricelens.plans.requests`."""

from __future__ import annotations

_WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

NORMALIZE_PROVINCES_SQL = f"""
WITH c AS (
  SELECT province_id, trim(province_name, {_WS}) AS province_name FROM provinces
  WHERE province_id IS NOT NULL AND province_id <> '' AND trim(province_name, {_WS}) <> ''
)
SELECT *, (row_number() OVER (ORDER BY province_name, province_id))::INTEGER AS position FROM c"""

NORMALIZE_REGENCIES_SQL = f"""
WITH c AS (
  SELECT regency_id, province_id, trim(regency_name, {_WS}) AS regency_name FROM regencies
  WHERE regency_id IS NOT NULL AND regency_id <> '' AND trim(regency_name, {_WS}) <> ''
)
SELECT *, (row_number() OVER (PARTITION BY province_id ORDER BY regency_name, regency_id))::INTEGER AS position
FROM c"""

_CATS = """cats AS (
  SELECT comcat_id, commodity_name FROM commodities
  WHERE starts_with(comcat_id, 'cat') AND commodity_name IS NOT NULL AND commodity_name <> ''
)"""

COMMODITY_CATEGORIES_SQL = f"WITH {_CATS} SELECT * FROM cats"

_SELECTED = """selected AS (
  SELECT DISTINCT r.request_id, c.comcat_id, c.commodity_name FROM requests r JOIN cats c
  ON coalesce(len(r.komoditas_filter), 0) = 0 OR list_contains(r.komoditas_filter, c.commodity_name)
)"""

SELECT_COMMODITIES_SQL = f"WITH {_CATS}, {_SELECTED} SELECT * FROM selected"

_RESOLVED = """cands AS (
  SELECT * FROM provinces WHERE province_id IS NOT NULL AND province_name IS NOT NULL
),
matches AS (
  SELECT r.request_id, c.province_id, c.province_name, c.listed_order FROM requests r JOIN cands c ON
    CASE WHEN regexp_full_match(r.provinsi, '[0-9]+')
      THEN TRY_CAST(r.provinsi AS HUGEINT) = TRY_CAST(c.province_id AS HUGEINT)
      ELSE r.provinsi <> '' AND contains(lower(c.province_name), lower(r.provinsi)) END
),
firsts AS (
  SELECT request_id, arg_min(province_id, listed_order) AS province_id,
    arg_min(province_name, listed_order) AS province_name FROM matches GROUP BY request_id
),
resolved AS (
  SELECT r.request_id, f.province_id, f.province_name FROM requests r LEFT JOIN firsts f USING (request_id)
)"""

RESOLVE_PROVINCE_SQL = f"WITH {_RESOLVED} SELECT * FROM resolved"

_REGENCY_MATCHES = """pairs AS (
  SELECT rp.request_id, g.regency_id, g.regency_name, g.listed_order,
    coalesce(len(list_filter(r.kabkota_target, lambda t: contains(lower(g.regency_name), lower(t)) OR t = g.regency_id)) > 0,
             false) AS hit
  FROM resolved rp JOIN requests r USING (request_id)
  JOIN regencies g ON g.province_id = rp.province_id AND g.regency_name IS NOT NULL
  WHERE rp.province_id IS NOT NULL
),
regency_matches AS (
  SELECT * FROM (SELECT *, bool_or(hit) OVER (PARTITION BY request_id) AS filtered FROM pairs)
  WHERE NOT filtered OR hit
)"""

RESOLVE_REGENCIES_SQL = f"""WITH {_RESOLVED}, {_REGENCY_MATCHES}
SELECT request_id, regency_id, trim(regency_name, {_WS}) AS regency_name, filtered FROM regency_matches"""

RECOMMEND_REGENCIES_SQL = f"""
WITH names AS (
  SELECT DISTINCT p.province_id, trim(g.regency_name, {_WS}) AS regency_name
  FROM provinces p JOIN regencies g USING (province_id)
  WHERE p.province_id IS NOT NULL AND g.regency_name IS NOT NULL
),
hits AS (
  SELECT n.province_id, n.regency_name, s.seed_order FROM names n JOIN seed_cities s
  ON s.city <> '' AND contains(lower(n.regency_name), lower(s.city))
),
fg AS (SELECT province_id, min(seed_order) AS seed_order FROM hits GROUP BY province_id),
seeded AS (
  SELECT DISTINCT h.province_id, h.regency_name, true AS from_seed FROM hits h JOIN fg USING (province_id, seed_order)
),
rest AS (
  SELECT province_id, regency_name, false AS from_seed FROM (
    SELECT *, row_number() OVER (PARTITION BY province_id ORDER BY regency_name) AS rn FROM names
    WHERE province_id NOT IN (SELECT province_id FROM fg)) WHERE rn <= 3
)
SELECT * FROM seeded UNION ALL SELECT * FROM rest"""

_DATE_SHAPE = "'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'"


def _valid_date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, {_DATE_SHAPE}) THEN "
            f"try_strptime({c}, '%Y-%m-%d')::DATE END")


VALIDATE_REQUESTS_SQL = f"""
WITH v AS (
  SELECT request_id, {_valid_date('tanggal_mulai')} AS start_date, {_valid_date('tanggal_selesai')} AS end_date,
    coalesce(tipe_laporan, 2) AS grain FROM requests
)
SELECT request_id, start_date, end_date, start_date IS NOT NULL AS start_valid, end_date IS NOT NULL AS end_valid,
  coalesce(start_date <= end_date, false) AS range_ok, grain,
  CASE grain WHEN 1 THEN 'Harian' WHEN 2 THEN 'Mingguan' WHEN 3 THEN 'Bulanan' END AS grain_label
FROM v"""


def _file_date(c: str) -> str:
    parts = f"string_split({c}, '-')"
    month = (f"coalesce(CASE {parts}[2] WHEN '01' THEN 'Jan' WHEN '02' THEN 'Feb' WHEN '03' THEN 'Mar' "
             f"WHEN '04' THEN 'Apr' WHEN '05' THEN 'Mei' WHEN '06' THEN 'Jun' WHEN '07' THEN 'Jul' "
             f"WHEN '08' THEN 'Agu' WHEN '09' THEN 'Sep' WHEN '10' THEN 'Okt' WHEN '11' THEN 'Nov' "
             f"WHEN '12' THEN 'Des' END, {parts}[2])")
    return f"CASE WHEN len({parts}) = 3 THEN {month} || '-' || right({parts}[1], 2) ELSE {c} END"


NAME_DATASETS_SQL = f"""WITH {_RESOLVED}
SELECT r.request_id,
  translate(p.province_name, ' /', '__') || '_' || {_file_date('r.tanggal_mulai')} || '_s.d_'
    || {_file_date('r.tanggal_selesai')} || '.xlsx' AS file_name
FROM resolved p JOIN requests r USING (request_id)
WHERE p.province_id IS NOT NULL AND r.tanggal_mulai IS NOT NULL AND r.tanggal_selesai IS NOT NULL"""

PLAN_FETCHES_SQL = f"""WITH {_CATS}, {_SELECTED}, {_RESOLVED}, {_REGENCY_MATCHES},
ids AS (
  SELECT request_id, CASE WHEN bool_or(filtered) THEN string_agg(regency_id, ',' ORDER BY listed_order)
    ELSE '' END AS regency_ids
  FROM regency_matches GROUP BY request_id
)
SELECT s.request_id, s.comcat_id, s.commodity_name, p.province_id, coalesce(i.regency_ids, '') AS regency_ids,
  r.tanggal_mulai AS start_date, r.tanggal_selesai AS end_date, coalesce(r.tipe_laporan, 2) AS grain,
  1 AS price_type_id
FROM selected s JOIN resolved p USING (request_id) JOIN requests r USING (request_id)
LEFT JOIN ids i USING (request_id)
WHERE p.province_id IS NOT NULL"""

STATED_RESULTS = {
    "normalize_provinces": NORMALIZE_PROVINCES_SQL,
    "normalize_regencies": NORMALIZE_REGENCIES_SQL,
    "commodity_categories": COMMODITY_CATEGORIES_SQL,
    "select_commodities": SELECT_COMMODITIES_SQL,
    "resolve_province": RESOLVE_PROVINCE_SQL,
    "resolve_regencies": RESOLVE_REGENCIES_SQL,
    "recommend_regencies": RECOMMEND_REGENCIES_SQL,
    "validate_requests": VALIDATE_REQUESTS_SQL,
    "name_datasets": NAME_DATASETS_SQL,
    "plan_fetches": PLAN_FETCHES_SQL,
}
