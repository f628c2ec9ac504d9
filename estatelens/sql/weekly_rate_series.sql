-- Typed weekly rates: real YYYY-MM-DD dates, numbers by the number rule.
SELECT CASE WHEN regexp_full_match(trim(observation_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(trim(observation_date) AS DATE) END AS date,
       CASE WHEN regexp_full_match(trim(rate_30yr), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(trim(rate_30yr) AS DOUBLE) END AS rate_30yr_fixed
FROM weekly_rates
