-- Layout columns (distinct header names of the chosen files, fill columns
-- removed) missing from each chosen file's header.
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
kept AS (
  SELECT dataset, file_id, file_name,
         CASE WHEN is_filled THEN list_slice(header, 1, len(header) - 2) ELSE header END AS h
  FROM sel),
layout AS (
  SELECT DISTINCT dataset, unnest(h) AS column FROM kept)
SELECT k.dataset, k.file_id, k.file_name, l.column
FROM kept k JOIN layout l ON k.dataset = l.dataset
WHERE NOT list_contains(k.h, l.column)
