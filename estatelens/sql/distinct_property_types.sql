-- PropertyType values of the chosen files before filtering.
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
u AS (
  SELECT 'listing' AS dataset, PropertyType FROM listing_extract
  WHERE file_id IN (SELECT file_id FROM sel WHERE dataset = 'listing')
  UNION ALL
  SELECT 'sold' AS dataset, PropertyType FROM sold_extract
  WHERE file_id IN (SELECT file_id FROM sel WHERE dataset = 'sold'))
SELECT dataset, PropertyType, count(*)::BIGINT AS rows FROM u GROUP BY dataset, PropertyType
