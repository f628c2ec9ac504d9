-- Whole-table interquartile fences of the metrics rows.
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
  WHERE file_id IN (SELECT file_id FROM sel WHERE dataset = 'sold') AND PropertyType = 'Residential'),
districts AS (
  SELECT feature_id, DistrictName AS name, crs,
         CASE json_extract_string(geometry, '$.type')
              WHEN 'Polygon' THEN '[' || json_extract(geometry, '$.coordinates')::VARCHAR || ']'
              WHEN 'MultiPolygon' THEN json_extract(geometry, '$.coordinates')::VARCHAR END AS cj
  FROM school_districts WHERE DistrictType = 'Unified'),
typed AS (SELECT feature_id, name, crs, from_json(cj, '[[[["DOUBLE"]]]]') AS g FROM districts),
parts AS (SELECT feature_id, name, crs, unnest(g) AS part, generate_subscripts(g, 1) AS pi FROM typed),
rings AS (SELECT feature_id, name, crs, pi, unnest(part) AS ring, generate_subscripts(part, 1) AS ri FROM parts),
verts AS (SELECT feature_id, name, crs, pi, ri, len(ring) AS n, unnest(ring) AS v,
                 generate_subscripts(ring, 1) AS vi FROM rings),
conv AS (
  SELECT feature_id, name, pi, ri, n, vi,
         CASE WHEN crs = 'EPSG:3857' THEN degrees(v[1] / 6378137.0) ELSE v[1] END AS x,
         CASE WHEN crs = 'EPSG:3857' THEN degrees(atan((exp(v[2] / 6378137.0) - exp(-v[2] / 6378137.0)) / 2)) ELSE v[2] END AS y
  FROM verts),
edges AS (
  SELECT a.feature_id, a.name, a.pi, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
  FROM conv a JOIN conv b ON a.feature_id = b.feature_id AND a.pi = b.pi AND a.ri = b.ri
   AND b.vi = (a.vi % a.n) + 1),
pts AS (
  SELECT row_number() OVER () AS pid, *, (CASE WHEN regexp_full_match(trim(Longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(Longitude) AS DOUBLE) WHEN regexp_full_match(lower(trim(Longitude)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(Longitude), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) AS px, (CASE WHEN regexp_full_match(trim(Latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(Latitude) AS DOUBLE) WHEN regexp_full_match(lower(trim(Latitude)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(Latitude), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) AS py FROM comb_sold),
part_tests AS (
  SELECT p.pid, e.feature_id, e.name, e.pi,
         sum(CASE WHEN (e.y1 > p.py) <> (e.y2 > p.py)
                   AND p.px < e.x1 + (e.x2 - e.x1) * (p.py - e.y1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS crossings,
         bool_or(p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
                 AND (e.x2 - e.x1) * (p.py - e.y1) - (e.y2 - e.y1) * (p.px - e.x1) = 0) AS on_edge
  FROM pts p JOIN edges e
    ON p.px IS NOT NULL AND p.py IS NOT NULL
   AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
   AND p.px <= greatest(e.x1, e.x2)
  GROUP BY p.pid, e.feature_id, e.name, e.pi),
matches AS (
  SELECT DISTINCT pid, feature_id, name FROM part_tests WHERE crossings % 2 = 1 AND NOT on_edge),
boundary AS (SELECT DISTINCT pid FROM part_tests WHERE on_edge),
assigned AS (
  SELECT p.*, m.feature_id, m.name AS SchoolDistrictName
  FROM pts p LEFT JOIN matches m ON p.pid = m.pid),
metrics AS (
  SELECT *, (CASE WHEN regexp_full_match(trim(ClosePrice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(ClosePrice) AS DOUBLE) WHEN regexp_full_match(lower(trim(ClosePrice)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(ClosePrice), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) AS n_price, (CASE WHEN regexp_full_match(trim(LivingArea), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(LivingArea) AS DOUBLE) WHEN regexp_full_match(lower(trim(LivingArea)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(LivingArea), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) AS n_area, (CASE WHEN regexp_full_match(trim(DaysOnMarket), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(DaysOnMarket) AS DOUBLE) WHEN regexp_full_match(lower(trim(DaysOnMarket)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(DaysOnMarket), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) AS n_dom,
         (CASE WHEN (CASE WHEN regexp_full_match(trim(OriginalListPrice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(OriginalListPrice) AS DOUBLE) WHEN regexp_full_match(lower(trim(OriginalListPrice)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(OriginalListPrice), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) = 0 THEN (CASE WHEN (CASE WHEN regexp_full_match(trim(ClosePrice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(ClosePrice) AS DOUBLE) WHEN regexp_full_match(lower(trim(ClosePrice)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(ClosePrice), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN regexp_full_match(trim(ClosePrice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(ClosePrice) AS DOUBLE) WHEN regexp_full_match(lower(trim(ClosePrice)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(ClosePrice), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) < 0 THEN '-inf'::DOUBLE END) WHEN isnan((CASE WHEN regexp_full_match(trim(ClosePrice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(ClosePrice) AS DOUBLE) WHEN regexp_full_match(lower(trim(ClosePrice)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(ClosePrice), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) / (CASE WHEN regexp_full_match(trim(OriginalListPrice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(OriginalListPrice) AS DOUBLE) WHEN regexp_full_match(lower(trim(OriginalListPrice)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(OriginalListPrice), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END)) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(ClosePrice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(ClosePrice) AS DOUBLE) WHEN regexp_full_match(lower(trim(ClosePrice)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(ClosePrice), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) / (CASE WHEN regexp_full_match(trim(OriginalListPrice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(OriginalListPrice) AS DOUBLE) WHEN regexp_full_match(lower(trim(OriginalListPrice)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(OriginalListPrice), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) END) AS price_ratio,
         (CASE WHEN (CASE WHEN regexp_full_match(trim(LivingArea), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(LivingArea) AS DOUBLE) WHEN regexp_full_match(lower(trim(LivingArea)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(LivingArea), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) = 0 THEN (CASE WHEN (CASE WHEN regexp_full_match(trim(ClosePrice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(ClosePrice) AS DOUBLE) WHEN regexp_full_match(lower(trim(ClosePrice)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(ClosePrice), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN regexp_full_match(trim(ClosePrice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(ClosePrice) AS DOUBLE) WHEN regexp_full_match(lower(trim(ClosePrice)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(ClosePrice), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) < 0 THEN '-inf'::DOUBLE END) WHEN isnan((CASE WHEN regexp_full_match(trim(ClosePrice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(ClosePrice) AS DOUBLE) WHEN regexp_full_match(lower(trim(ClosePrice)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(ClosePrice), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) / (CASE WHEN regexp_full_match(trim(LivingArea), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(LivingArea) AS DOUBLE) WHEN regexp_full_match(lower(trim(LivingArea)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(LivingArea), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END)) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(ClosePrice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(ClosePrice) AS DOUBLE) WHEN regexp_full_match(lower(trim(ClosePrice)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(ClosePrice), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) / (CASE WHEN regexp_full_match(trim(LivingArea), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(LivingArea) AS DOUBLE) WHEN regexp_full_match(lower(trim(LivingArea)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(LivingArea), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END) END) AS price_per_sqft,
         strftime((CASE WHEN regexp_full_match(trim(CloseDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?Z?') AND year(try_cast(regexp_replace(trim(CloseDate), 'Z$', '') AS TIMESTAMP)) BETWEEN 1677 AND 2262 THEN try_cast(regexp_replace(trim(CloseDate), 'Z$', '') AS TIMESTAMP) END), '%Y-%m') AS close_yrmo
  FROM assigned),
q AS (
  SELECT 'ClosePrice' AS field, quantile_cont(n_price, 0.25) AS p25, quantile_cont(n_price, 0.75) AS p75 FROM metrics
  UNION ALL SELECT 'LivingArea', quantile_cont(n_area, 0.25), quantile_cont(n_area, 0.75) FROM metrics
  UNION ALL SELECT 'DaysOnMarket', quantile_cont(n_dom, 0.25), quantile_cont(n_dom, 0.75) FROM metrics)
SELECT field, p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper
FROM q WHERE p25 IS NOT NULL
