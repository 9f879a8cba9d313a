"""SQL (DuckDB dialect) stating the results of the jobs in :mod:`pricelens.plans.catalog`."""

from __future__ import annotations

_WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

CATALOG_TOTALS_SQL = """
SELECT (SELECT count(*) FROM job_records) AS total_jobs, count(*) AS total_files,
  coalesce(sum(coalesce(rows, 0)), 0)::BIGINT AS total_rows
FROM datasets"""

POPULAR_COMMODITIES_SQL = """
WITH occ AS (
  SELECT k AS komoditas, count(*) AS occurrences FROM datasets, unnest(komoditas) u(k)
  WHERE k IS NOT NULL GROUP BY k
)
SELECT komoditas, occurrences,
  (row_number() OVER (ORDER BY occurrences DESC, komoditas ASC))::INTEGER AS rank FROM occ"""

POPULAR_PROVINCES_SQL = """
WITH c AS (SELECT coalesce(provinsi, 'Unknown') AS provinsi, count(*) AS n_datasets FROM datasets GROUP BY 1)
SELECT provinsi, n_datasets,
  (row_number() OVER (ORDER BY n_datasets DESC, provinsi ASC))::INTEGER AS rank FROM c"""

LIST_DATASETS_SQL = """
WITH l AS (SELECT id, name, TRY_CAST("timestamp" AS TIMESTAMP) AS created_at, rows, komoditas_count, provinsi
           FROM datasets)
SELECT *, (row_number() OVER (ORDER BY created_at DESC NULLS LAST, id ASC))::INTEGER AS position FROM l"""

RECENT_JOBS_SQL = """
WITH latest AS (
  SELECT *, (row_number() OVER (ORDER BY submitted_at DESC, job_id DESC))::INTEGER AS position FROM job_records
)
SELECT job_id, submitted_at, status, provinsi, berhasil, total_rows, finished_at, position
FROM latest WHERE position <= 5 AND status IN ('done', 'done_empty')"""

DASHBOARD_STATS_SQL = """
WITH occ AS (
  SELECT k AS komoditas, count(*) AS n FROM datasets, unnest(komoditas) u(k) WHERE k IS NOT NULL GROUP BY k
),
prov AS (SELECT coalesce(provinsi, 'Unknown') AS provinsi, count(*) AS n FROM datasets GROUP BY 1)
SELECT (SELECT count(*) FROM job_records) AS total_jobs,
  (SELECT count(*) FROM datasets) AS total_files,
  (SELECT coalesce(sum(coalesce(rows, 0)), 0)::BIGINT FROM datasets) AS total_rows,
  coalesce((SELECT list(komoditas ORDER BY n DESC, komoditas) FROM
     (SELECT * FROM occ ORDER BY n DESC, komoditas LIMIT 5)), []::VARCHAR[]) AS top_commodities,
  coalesce((SELECT list(provinsi ORDER BY n DESC, provinsi) FROM
     (SELECT * FROM prov ORDER BY n DESC, provinsi LIMIT 5)), []::VARCHAR[]) AS top_provinces"""

RECONCILE_CATALOG_SQL = """
WITH stored AS (SELECT dataset_id, list(DISTINCT komoditas) AS stored FROM price_cells GROUP BY dataset_id),
listed AS (SELECT id AS dataset_id, komoditas AS listed FROM datasets),
j AS (SELECT coalesce(l.dataset_id, s.dataset_id) AS dataset_id, l.listed, s.stored
      FROM listed l FULL OUTER JOIN stored s ON l.dataset_id = s.dataset_id)
SELECT dataset_id, listed IS NOT NULL AS in_catalog, stored IS NOT NULL AS has_cells,
  CASE WHEN listed IS NOT NULL AND stored IS NOT NULL THEN
    coalesce((SELECT list(DISTINCT x ORDER BY x) FROM unnest(listed) t(x) WHERE NOT list_contains(stored, x)), [])
  ELSE []::VARCHAR[] END AS listed_not_stored,
  CASE WHEN listed IS NOT NULL AND stored IS NOT NULL THEN
    coalesce((SELECT list(DISTINCT x ORDER BY x) FROM unnest(stored) t(x) WHERE NOT list_contains(listed, x)), [])
  ELSE []::VARCHAR[] END AS stored_not_listed
FROM j"""

VALIDATE_SHAPE_SQL = """
WITH shape AS (
  SELECT dataset_id, count(DISTINCT row_order) AS stored_rows, count(DISTINCT period_label) AS n_labels
  FROM price_cells GROUP BY dataset_id
)
SELECT d.id AS dataset_id, d.rows AS catalog_rows, coalesce(s.stored_rows, 0) AS stored_rows,
  (CASE WHEN s.stored_rows IS NULL THEN 0 ELSE s.n_labels + 3 END)::INTEGER AS n_columns,
  coalesce(d.rows = coalesce(s.stored_rows, 0), false) AS match,
  CASE WHEN coalesce(s.stored_rows, 0) = 0 THEN 'no_rows'
       WHEN NOT coalesce(d.rows = coalesce(s.stored_rows, 0), false) THEN 'row_count_mismatch' END AS issue
FROM datasets d LEFT JOIN shape s ON s.dataset_id = d.id"""

STATED_RESULTS = {
    "catalog_totals": CATALOG_TOTALS_SQL,
    "popular_commodities": POPULAR_COMMODITIES_SQL,
    "popular_provinces": POPULAR_PROVINCES_SQL,
    "list_datasets": LIST_DATASETS_SQL,
    "recent_jobs": RECENT_JOBS_SQL,
    "dashboard_stats": DASHBOARD_STATS_SQL,
    "reconcile_catalog": RECONCILE_CATALOG_SQL,
    "validate_shape": VALIDATE_SHAPE_SQL,
}

SAVE_DATASET_SQL = f"""
WITH per_ds AS (
  SELECT dataset_id, count(DISTINCT row_order) AS n_rows, list(DISTINCT komoditas ORDER BY komoditas) AS commodities
  FROM price_cells GROUP BY dataset_id
)
SELECT p.dataset_id, d.name, p.n_rows, len(p.commodities)::INTEGER AS commodity_count, p.commodities,
  CASE WHEN d.provinsi IS NULL OR trim(d.provinsi, {_WS}) = '' THEN 'Unknown' ELSE trim(d.provinsi, {_WS}) END
    AS province
FROM per_ds p LEFT JOIN datasets d ON d.id = p.dataset_id"""

LOAD_DATASET_SQL = """
SELECT DISTINCT dataset_id, row_order, komoditas, name, level, period_label, cell FROM price_cells
WHERE dataset_id IN (SELECT id FROM datasets)"""

STATED_RESULTS.update({
    "save_dataset": SAVE_DATASET_SQL,
    "load_dataset": LOAD_DATASET_SQL,
})
