-- Mean of the non-null weekly rates per calendar month.
WITH s AS (
  SELECT CASE WHEN regexp_full_match(trim(observation_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(trim(observation_date) AS DATE) END AS d,
         CASE WHEN regexp_full_match(trim(rate_30yr), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(trim(rate_30yr) AS DOUBLE) END AS r
  FROM weekly_rates)
SELECT strftime(d, '%Y-%m') AS year_month, avg(r) AS rate_30yr_fixed
FROM s WHERE d IS NOT NULL AND r IS NOT NULL GROUP BY 1
