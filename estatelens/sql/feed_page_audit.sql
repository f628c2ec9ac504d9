-- Per feed page: valid JSON, a value array, its length and a next link.
WITH p AS (
  SELECT page_id, dataset, run_no, page_no, http_status, next_link, body,
         json_valid(body) AS parse_ok,
         CASE WHEN json_valid(body) THEN json_type(body, '$.value') END AS vtype
  FROM feed_pages)
SELECT page_id, dataset, run_no, page_no, http_status, coalesce(parse_ok, false) AS parse_ok,
       coalesce(parse_ok AND vtype = 'ARRAY', false) AS has_value,
       CASE WHEN parse_ok AND vtype = 'ARRAY' THEN json_array_length(body, '$.value')::INTEGER END AS record_count,
       next_link IS NOT NULL AS has_next
FROM p
