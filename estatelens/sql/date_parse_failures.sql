-- Present and unparseable date values per dataset and column.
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
comb_listing AS (
  SELECT * FROM listing_extract
  WHERE file_id IN (SELECT file_id FROM sel WHERE dataset = 'listing') AND PropertyType = 'Residential'),
comb_sold AS (
  SELECT * FROM sold_extract
  WHERE file_id IN (SELECT file_id FROM sel WHERE dataset = 'sold') AND PropertyType = 'Residential')
SELECT 'listing' AS dataset, 'CloseDate' AS column, count(*) FILTER (WHERE (CloseDate IS NOT NULL AND trim(CloseDate) NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'None')))::BIGINT AS present,
       count(*) FILTER (WHERE (CloseDate IS NOT NULL AND trim(CloseDate) NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'None')) AND (CASE WHEN regexp_full_match(trim(CloseDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?Z?') AND year(try_cast(regexp_replace(trim(CloseDate), 'Z$', '') AS TIMESTAMP)) BETWEEN 1677 AND 2262 THEN try_cast(regexp_replace(trim(CloseDate), 'Z$', '') AS TIMESTAMP) END) IS NULL)::BIGINT AS failures FROM comb_listing
UNION ALL
SELECT 'listing' AS dataset, 'PurchaseContractDate' AS column, count(*) FILTER (WHERE (PurchaseContractDate IS NOT NULL AND trim(PurchaseContractDate) NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'None')))::BIGINT AS present,
       count(*) FILTER (WHERE (PurchaseContractDate IS NOT NULL AND trim(PurchaseContractDate) NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'None')) AND (CASE WHEN regexp_full_match(trim(PurchaseContractDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?Z?') AND year(try_cast(regexp_replace(trim(PurchaseContractDate), 'Z$', '') AS TIMESTAMP)) BETWEEN 1677 AND 2262 THEN try_cast(regexp_replace(trim(PurchaseContractDate), 'Z$', '') AS TIMESTAMP) END) IS NULL)::BIGINT AS failures FROM comb_listing
UNION ALL
SELECT 'listing' AS dataset, 'ListingContractDate' AS column, count(*) FILTER (WHERE (ListingContractDate IS NOT NULL AND trim(ListingContractDate) NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'None')))::BIGINT AS present,
       count(*) FILTER (WHERE (ListingContractDate IS NOT NULL AND trim(ListingContractDate) NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'None')) AND (CASE WHEN regexp_full_match(trim(ListingContractDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?Z?') AND year(try_cast(regexp_replace(trim(ListingContractDate), 'Z$', '') AS TIMESTAMP)) BETWEEN 1677 AND 2262 THEN try_cast(regexp_replace(trim(ListingContractDate), 'Z$', '') AS TIMESTAMP) END) IS NULL)::BIGINT AS failures FROM comb_listing
UNION ALL
SELECT 'listing' AS dataset, 'ContractStatusChangeDate' AS column, count(*) FILTER (WHERE (ContractStatusChangeDate IS NOT NULL AND trim(ContractStatusChangeDate) NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'None')))::BIGINT AS present,
       count(*) FILTER (WHERE (ContractStatusChangeDate IS NOT NULL AND trim(ContractStatusChangeDate) NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'None')) AND (CASE WHEN regexp_full_match(trim(ContractStatusChangeDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?Z?') AND year(try_cast(regexp_replace(trim(ContractStatusChangeDate), 'Z$', '') AS TIMESTAMP)) BETWEEN 1677 AND 2262 THEN try_cast(regexp_replace(trim(ContractStatusChangeDate), 'Z$', '') AS TIMESTAMP) END) IS NULL)::BIGINT AS failures FROM comb_listing
UNION ALL
SELECT 'sold' AS dataset, 'CloseDate' AS column, count(*) FILTER (WHERE (CloseDate IS NOT NULL AND trim(CloseDate) NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'None')))::BIGINT AS present,
       count(*) FILTER (WHERE (CloseDate IS NOT NULL AND trim(CloseDate) NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'None')) AND (CASE WHEN regexp_full_match(trim(CloseDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?Z?') AND year(try_cast(regexp_replace(trim(CloseDate), 'Z$', '') AS TIMESTAMP)) BETWEEN 1677 AND 2262 THEN try_cast(regexp_replace(trim(CloseDate), 'Z$', '') AS TIMESTAMP) END) IS NULL)::BIGINT AS failures FROM comb_sold
UNION ALL
SELECT 'sold' AS dataset, 'PurchaseContractDate' AS column, count(*) FILTER (WHERE (PurchaseContractDate IS NOT NULL AND trim(PurchaseContractDate) NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'None')))::BIGINT AS present,
       count(*) FILTER (WHERE (PurchaseContractDate IS NOT NULL AND trim(PurchaseContractDate) NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'None')) AND (CASE WHEN regexp_full_match(trim(PurchaseContractDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?Z?') AND year(try_cast(regexp_replace(trim(PurchaseContractDate), 'Z$', '') AS TIMESTAMP)) BETWEEN 1677 AND 2262 THEN try_cast(regexp_replace(trim(PurchaseContractDate), 'Z$', '') AS TIMESTAMP) END) IS NULL)::BIGINT AS failures FROM comb_sold
UNION ALL
SELECT 'sold' AS dataset, 'ListingContractDate' AS column, count(*) FILTER (WHERE (ListingContractDate IS NOT NULL AND trim(ListingContractDate) NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'None')))::BIGINT AS present,
       count(*) FILTER (WHERE (ListingContractDate IS NOT NULL AND trim(ListingContractDate) NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'None')) AND (CASE WHEN regexp_full_match(trim(ListingContractDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?Z?') AND year(try_cast(regexp_replace(trim(ListingContractDate), 'Z$', '') AS TIMESTAMP)) BETWEEN 1677 AND 2262 THEN try_cast(regexp_replace(trim(ListingContractDate), 'Z$', '') AS TIMESTAMP) END) IS NULL)::BIGINT AS failures FROM comb_sold
UNION ALL
SELECT 'sold' AS dataset, 'ContractStatusChangeDate' AS column, count(*) FILTER (WHERE (ContractStatusChangeDate IS NOT NULL AND trim(ContractStatusChangeDate) NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'None')))::BIGINT AS present,
       count(*) FILTER (WHERE (ContractStatusChangeDate IS NOT NULL AND trim(ContractStatusChangeDate) NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'None')) AND (CASE WHEN regexp_full_match(trim(ContractStatusChangeDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?Z?') AND year(try_cast(regexp_replace(trim(ContractStatusChangeDate), 'Z$', '') AS TIMESTAMP)) BETWEEN 1677 AND 2262 THEN try_cast(regexp_replace(trim(ContractStatusChangeDate), 'Z$', '') AS TIMESTAMP) END) IS NULL)::BIGINT AS failures FROM comb_sold
