-- Expected months without a chosen file, per dataset.
WITH m AS (
  SELECT file_id, dataset, file_name, header, landed_at,
         CASE WHEN length(regexp_replace(regexp_replace(file_name, '\.csv$', ''), '[^0-9]', '', 'g')) >= 6
              THEN right(regexp_replace(regexp_replace(file_name, '\.csv$', ''), '[^0-9]', '', 'g'), 6)
              ELSE regexp_replace(regexp_replace(file_name, '\.csv$', ''), '[^0-9]', '', 'g') END AS month,
         coalesce(contains(regexp_replace(file_name, '\.csv$', ''), '_filled'), false) AS is_filled
  FROM extract_files),
sel AS (
  SELECT * FROM m
  WHERE length(month) = 6 AND month BETWEEN '202401' AND '202605'
  QUALIFY row_number() OVER (PARTITION BY dataset, month ORDER BY is_filled, file_name, file_id) = 1),
expected AS (
  SELECT d.dataset, strftime(g.m, '%Y%m') AS month
  FROM (VALUES ('listing'), ('sold')) d(dataset),
       generate_series(DATE '2024-01-01', DATE '2026-05-01', INTERVAL 1 MONTH) g(m))
SELECT e.dataset, e.month FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM sel s WHERE s.dataset = e.dataset AND s.month = e.month)
