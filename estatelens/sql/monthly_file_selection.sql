-- One chosen file per dataset and month: last six digits of the stem,
-- months 202401-202605, regular files before _filled ones, then by name.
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
  QUALIFY row_number() OVER (PARTITION BY dataset, month ORDER BY is_filled, file_name, file_id) = 1)
SELECT dataset, month, file_id, file_name, is_filled,
       CASE WHEN is_filled THEN list_slice(header, len(header) - 1, len(header))
            ELSE []::VARCHAR[] END AS dropped_columns,
       (CASE WHEN is_filled THEN len(header) - 2 ELSE len(header) END)::INTEGER AS width
FROM sel
