-- Spread of the three key measures of the combined sold table.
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
comb_sold AS (
  SELECT * FROM sold_extract
  WHERE file_id IN (SELECT file_id FROM sel WHERE dataset = 'sold') AND PropertyType = 'Residential')
SELECT 'ClosePrice' AS field, min(v) AS min, max(v) AS max, avg(v) AS mean,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS p75,
       quantile_cont(v, 0.99) AS p99
FROM (SELECT (CASE WHEN regexp_full_match(trim(ClosePrice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(ClosePrice) AS DOUBLE) WHEN regexp_full_match(lower(trim(ClosePrice)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(ClosePrice), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) AS v FROM comb_sold) HAVING count(v) > 0
UNION ALL SELECT 'LivingArea' AS field, min(v) AS min, max(v) AS max, avg(v) AS mean,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS p75,
       quantile_cont(v, 0.99) AS p99
FROM (SELECT (CASE WHEN regexp_full_match(trim(LivingArea), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(LivingArea) AS DOUBLE) WHEN regexp_full_match(lower(trim(LivingArea)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(LivingArea), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) AS v FROM comb_sold) HAVING count(v) > 0
UNION ALL SELECT 'DaysOnMarket' AS field, min(v) AS min, max(v) AS max, avg(v) AS mean,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS p75,
       quantile_cont(v, 0.99) AS p99
FROM (SELECT (CASE WHEN regexp_full_match(trim(DaysOnMarket), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(DaysOnMarket) AS DOUBLE) WHEN regexp_full_match(lower(trim(DaysOnMarket)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(DaysOnMarket), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) AS v FROM comb_sold) HAVING count(v) > 0
